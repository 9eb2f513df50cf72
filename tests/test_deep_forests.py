"""Forests whose trees are grown part by part."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from salescast.operators import deep_forests, trees
from salescast.operators.deep_forests import DeepForest
from salescast.operators.histogram_trees import Trainer, grow


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)).round(2)
    made = spark.createDataFrame([(i, v.tolist(), float(v[0] * v[1] + v[2])) for i, v in enumerate(x)], "id long, x array<double>, label double")
    return made.select("id", array_to_vector("x").alias("features"), "label").cache()


def _predictions(forest, rows):
    return np.array([r.prediction for r in forest.transform(rows).orderBy("id").collect()])


@pytest.mark.parametrize("rows_per_part", [100_000, 90])
def test_deep_trees_are_those_grown_from_histograms_of_all_rows(spark, rows, tmp_path, monkeypatch, rows_per_part):
    """Whether or not the samples have to be split first, and also after the forest was stored."""
    monkeypatch.setattr(deep_forests, "ROWS_PER_PART", rows_per_part)
    params = trees.ForestParams(n_trees=4, max_depth=15, min_leaf=2)
    forest = DeepForest.fit(rows, ["id"], params)
    assert forest.parts.count() == 4 if rows_per_part > 600 else forest.parts.count() > 12

    def whole(binned, combine):
        total = sum(tree.value[leaf] for tree, leaf in (
            grow(binned, binned.bootstrap(42, number), binned.label, np.arange(3), 15, 2, 2, combine) for number in range(4)))
        yield pd.DataFrame({"key": binned.key.astype(np.int64), "mean": total / 4 / 2.0 ** 24})

    with Trainer(rows, ["id"], 64) as trainer:
        expected = trainer.run(whole, "key long, mean double").set_index("key")["mean"]
    keys = [r.key for r in rows.orderBy("id").select(F.xxhash64("id").alias("key")).collect()]
    found = _predictions(forest, rows)
    np.testing.assert_allclose(found, expected[keys], atol=1e-6)
    forest.save(spark, str(tmp_path / "forest"))
    np.testing.assert_array_equal(_predictions(DeepForest.load(spark, str(tmp_path / "forest")), rows.repartition(3)), found)


def test_bundles_keep_deep_forests_in_parts(rows):
    class Spec:
        keys, features, target = ("series_id",), ["a"], "sales"

    table = rows.selectExpr("id % 3 AS series_id", "CAST(id AS string) AS period", "label AS a", "label * 2 AS sales")
    bundle = trees.fit_bundle(table, Spec, trees.ForestParams(n_trees=20, max_depth=20))
    assert isinstance(bundle.model, DeepForest)
    worst = bundle.predict(table).agg(F.avg(F.abs(F.col("prediction") - F.col("sales")))).first()[0]
    assert worst < 0.2
