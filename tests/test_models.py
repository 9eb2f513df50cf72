"""Model properties: exact Shapley values, the recursion law, gradients and SARIMA recovery."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from datasets import data_dir
from salescast.operators import forests, histogram_trees, shap, splits, trees
from salescast.operators.features import FeatureSpec
from salescast.operators.forests import fit_forest
from salescast.operators.histogram_trees import Trainer, TreeEnsemble
from salescast.plans.model_jobs import grid_search


def _conditional_expectation(tree, x, subset, node=0):
    if tree.left[node] < 0:
        return tree.value[node]
    f = tree.feature[node]
    left, right = tree.left[node], tree.right[node]
    if f in subset:
        nxt = left if x[f] <= tree.threshold[node] else right
        return _conditional_expectation(tree, x, subset, nxt)
    cover = tree.cover[node]
    return (tree.cover[left] / cover * _conditional_expectation(tree, x, subset, left)
            + tree.cover[right] / cover * _conditional_expectation(tree, x, subset, right))


def _brute_force_shap(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for size in range(m):
            for subset in combinations(others, size):
                w = factorial(size) * factorial(m - size - 1) / factorial(m)
                phi[i] += w * (_conditional_expectation(tree, x, set(subset) | {i})
                               - _conditional_expectation(tree, x, set(subset)))
    return phi


def _training_rows(spark, x, y):
    """Rows with an id, one column per feature and the assembled vector."""
    names = list("abcd")[:x.shape[1]]
    df = spark.createDataFrame([(i, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "id long, " + "".join(f"{n} double, " for n in names) + "label double")
    return VectorAssembler(inputCols=names, outputCol="features").transform(df)


def test_tree_shap_works_out_each_leaf_once_whatever_the_rows(monkeypatch):
    """Values add up on paths of 12 features too, and the work on a leaf doesn't grow with the rows."""
    depth, n = 12, 400
    inner = np.arange(depth)
    # A chain: node 2i splits on feature i, its left child is the leaf 2i + 1 and its right child goes on.
    left, right = np.full(2 * depth + 1, -1), np.full(2 * depth + 1, -1)
    left[2 * inner], right[2 * inner] = 2 * inner + 1, 2 * inner + 2
    feature = np.where(left >= 0, np.arange(2 * depth + 1) // 2, -1)
    cover = np.where(left >= 0, 2.0 ** (depth - np.arange(2 * depth + 1) // 2), 1.0)
    cover[2 * inner + 1] = cover[2 * inner] / 2
    tree = shap.TreeArrays(left, right, feature, np.zeros(2 * depth + 1), np.arange(2 * depth + 1.0), cover)
    x = np.random.default_rng(5).normal(size=(n, depth))
    patterns, shares = [], shap._shapley_shares
    monkeypatch.setattr(shap, "_shapley_shares", lambda share, followed: patterns.append(followed.shape[1]) or shares(share, followed))
    phi, phi3 = np.zeros((n, depth)), np.zeros((3 * n, depth))
    shap.tree_shap(tree, np.repeat(x, 3, axis=0), phi3)
    seen, patterns[:] = list(patterns), []
    shap.tree_shap(tree, x, phi)
    assert patterns == seen and len(seen) == depth + 1
    np.testing.assert_array_equal(phi3[::3], phi)
    np.testing.assert_allclose(phi.sum(axis=1) + tree.expected_value(), tree.predict(x), atol=1e-9)


def test_tree_shap_matches_brute_force_and_adds_up(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    y = 2 * x[:, 0] - x[:, 1] * (x[:, 2] > 0) + 0.1 * rng.normal(size=300)
    data = _training_rows(spark, x, y)
    model = fit_forest(data, ["id"], trees.ForestParams(n_trees=3, max_depth=4, max_bins=32))
    sample = x[:20]
    for t in model.trees:
        phi = np.zeros_like(sample)
        shap.tree_shap(t, sample, phi)
        for r in range(len(sample)):
            np.testing.assert_allclose(phi[r], _brute_force_shap(t, sample[r], 4), atol=1e-9)
        np.testing.assert_allclose(phi.sum(axis=1) + t.expected_value(), t.predict(sample), atol=1e-9)
    frame = shap.shap_frame(data, ["a", "b", "c", "d"], model.trees, "forest", ["id"])
    pred = model.transform(data)
    check = (frame.groupBy("id").agg((F.sum("shap") + F.first("base_value")).alias("total"))
             .join(pred.select("id", "prediction"), "id"))
    assert check.filter(F.abs(F.col("total") - F.col("prediction")) > 1e-6).count() == 0


def _numeric_grad(loss_fn, params, k, idx, eps=1e-6):
    p_plus = [p.copy() for p in params]
    p_minus = [p.copy() for p in params]
    p_plus[k][idx] += eps
    p_minus[k][idx] -= eps
    return (loss_fn(p_plus) - loss_fn(p_minus)) / (2 * eps)


def _wavy(n):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(n, 3))
    return x, np.sin(x[:, 0]) + x[:, 1] * x[:, 2] + 0.1 * rng.normal(size=n)


def _tuning_forest(trainer, params):
    """The trees whose cuts score the tuning grid."""
    def grown(rows, combine):
        for number in range(params.n_trees):
            tree, _ = histogram_trees.grow(rows, rows.bootstrap(params.seed, number), rows.label, np.arange(len(rows.edges)),
                                           params.max_depth, params.min_leaf, params.min_split, combine)
            yield histogram_trees._node_table(number, tree, rows.edges)
    return TreeEnsemble(trainer.run(grown, histogram_trees.NODE_SCHEMA), "forest")


def test_cut_deep_forest_equals_forest_grown_with_the_limits(spark):
    x, y = _wavy(400)
    with Trainer(_training_rows(spark, x, y), ["id"], 32) as trainer:
        deep = _tuning_forest(trainer, trees.ForestParams(n_trees=8, max_depth=6, min_leaf=3))
        for depth, split in [(2, 2), (4, 12), (6, 25)]:
            params = trees.ForestParams(n_trees=4, max_depth=depth, min_leaf=3, min_split=split)
            grown = np.mean([t.predict(x) for t in _tuning_forest(trainer, params).trees], axis=0)
            cut = [histogram_trees.cut_values(t, x, [depth], [split])[0, 0]
                   for t in deep.trees[:4]]
            np.testing.assert_allclose(grown, np.mean(cut, axis=0), atol=1e-12)


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_fit_does_not_depend_on_the_number_of_tasks(spark, kind):
    x, y = _wavy(500)
    params = (trees.ForestParams(n_trees=5, max_depth=4) if kind == "forest"
              else trees.BoostingParams(rounds=12, max_depth=4))
    with Trainer(_training_rows(spark, x, y), ["id"], 32) as trainer:
        fits = []
        for tasks in (1, 3):
            trainer.tasks, trainer.at_once = tasks, 1
            fits.append((_tuning_forest(trainer, params) if kind == "forest" else trainer.boosting(params)).nodes)
    assert fits[0].equals(fits[1])


def test_boosting_of_many_rows_needs_no_barrier_exchange(spark, monkeypatch):
    x, y = _wavy(300)
    params = trees.BoostingParams(rounds=7, max_depth=3)
    monkeypatch.setattr(histogram_trees, "ROUNDS_PER_CHECKPOINT", 3)
    with Trainer(_training_rows(spark, x, y), ["id"], 32) as trainer:
        alone = trainer.boosting(params)
        trainer.tasks = 3
        monkeypatch.setattr(trainer, "run", None)  # tasks wait a second for each exchange there
        assert trainer.boosting(params).nodes.equals(alone.nodes)


def test_forest_does_not_depend_on_partitions_and_learns(spark):
    x, y = _wavy(500)
    data, params = _training_rows(spark, x, y), trees.ForestParams(n_trees=20, max_depth=6)
    fits = [fit_forest(data.repartition(n), ["id"], params) for n in (1, 7)]
    np.testing.assert_allclose(fits[0].nodes, fits[1].nodes)
    error = y - np.mean([t.predict(x) for t in fits[0].trees], axis=0)
    assert np.mean(error ** 2) < 0.25 * np.var(y)
    nothing = fit_forest(data.where("false"), ["id"], params).transform(data)
    assert nothing.where("prediction != 0").count() == 0


def test_forest_sends_histograms_from_few_partitions(spark, monkeypatch):
    seen, fit = [], forests.RandomForestRegressor.fit
    monkeypatch.setattr(forests.RandomForestRegressor, "fit", lambda self, rows: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    x = np.random.default_rng(2).normal(size=(45_000, 1))
    fit_forest(_training_rows(spark, x, x[:, 0]), ["id"], trees.ForestParams(n_trees=1, max_depth=1))
    assert seen == [1]


def test_small_nodes_are_not_split(spark):
    x, y = _wavy(300)
    data = _training_rows(spark, x, y)
    whole, cut = (fit_forest(data, ["id"], trees.ForestParams(n_trees=4, max_depth=5, min_split=m)) for m in (2, 40))
    for full, tree in zip(whole.trees, cut.trees):
        assert (tree.cover[tree.left >= 0] >= 40).all() and len(tree.left) < len(full.left)
        node = np.zeros(len(x), int)
        for _ in range(5):  # walk the whole tree, but stop at small nodes
            goes_on = (full.left[node] >= 0) & (full.cover[node] >= 40)
            left = x[np.arange(len(x)), np.maximum(full.feature[node], 0)] <= full.threshold[node]
            node = np.where(goes_on, np.where(left, full.left[node], full.right[node]), node)
        np.testing.assert_allclose(tree.predict(x), full.value[node])


def test_boosting_shrinks_every_tree_and_draws_features_per_tree(spark):
    x, y = _wavy(600)
    y = y - y.mean()
    with Trainer(_training_rows(spark, x, y), ["id"], 64) as trainer:
        model = trainer.boosting(trees.BoostingParams(rounds=60, max_depth=3, learning_rate=0.1, row_sample=1.0,
                                                      feature_sample=0.67))
    left = y.copy()
    for tree in model.trees:
        assert len(set(tree.feature[tree.feature >= 0])) <= 2
        leaf_means = tree.predict(x)
        for value in np.unique(leaf_means):
            assert value == pytest.approx(0.1 * left[leaf_means == value].mean(), abs=1e-6)
        left -= leaf_means
    assert np.mean(left ** 2) < 0.3 * np.mean(y ** 2)
    curve = model.squared_errors(_training_rows(spark, x, y)).orderBy("round").toPandas()
    assert len(curve) == 60
    assert curve["mse"].iloc[-1] == pytest.approx(np.mean(left ** 2))


def test_only_the_smaller_child_of_a_split_is_counted(monkeypatch):
    counted, count = [], histogram_trees.histograms
    monkeypatch.setattr(histogram_trees, "histograms",
                        lambda *args: counted.append(int((args[4] >= 0).sum())) or count(*args))
    codes = np.random.default_rng(1).integers(0, 16, (1000, 2)).astype(np.uint8)
    label = np.rint((codes[:, 0] + 0.1 * codes[:, 1]) * histogram_trees.UNIT)
    rows = histogram_trees.BinnedRows(codes, label, np.arange(1000, dtype=np.uint64), np.zeros(1000), [np.arange(15.0)] * 2)
    tree, leaf = histogram_trees.grow(rows, np.ones(1000), label, np.arange(2), 4, 1, 2, lambda part: part)
    assert counted[0] == 1000 and max(counted[1:]) <= 500
    for node in np.unique(leaf):
        assert tree.cover[node] == (leaf == node).sum() and tree.value[node] == pytest.approx(label[leaf == node].mean())


def test_grid_scores_equal_separate_fits(spark):
    x, y = _wavy(90)
    months = [f"{2070 + i // 12}-{i % 12 + 1:02d}" for i in range(90)]
    rows = spark.createDataFrame([(1, m, *map(float, r), float(t)) for m, r, t in zip(months, x, y)],
                                 "series_id long, period string, year double, month double, lag_1 double, sales double")

    class Spec:
        keys, features, target = ("series_id",), ["year", "month", "lag_1"], "sales"

    scaler = trees.fit_scaler(rows, Spec)
    got = grid_search(rows, Spec, scaler, 3, [2, 5], [2, 4], [6, 20], [3]).toPandas()
    assert len(got) == 8 and got["chosen"].sum() == 1
    assert got.loc[got["chosen"], "mean_mse"].item() == got["mean_mse"].min()
    data = trees.scaled_rows(splits.contiguous_folds(rows, 3, ["series_id"]), Spec, scaler).persist()
    errors = []
    for fold in range(3):
        number = sorted(r["fold"] for r in data.select("fold").distinct().collect())[fold]
        with Trainer(data, ["series_id", "period"], 64) as whole, \
                Trainer(data.where(F.col("fold") != number), ["series_id", "period"], 64) as part:
            part.edges = whole.edges
            model = _tuning_forest(part, trees.ForestParams(n_trees=5, max_depth=4, min_leaf=3, min_split=6))
        scored = model.transform(data.where(F.col("fold") == number))
        errors.append(scored.select(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0])
    one = got.query("n_trees == 5 and max_depth == 4 and min_split == 6")["mean_mse"].item()
    assert one == pytest.approx(np.mean(errors), rel=1e-5)


@pytest.mark.parametrize("params", [trees.ForestParams(n_trees=7, max_depth=4), trees.BoostingParams(rounds=9, max_depth=3)])
def test_reloaded_bundle_predicts_the_same(spark, tmp_path, params):
    rng = np.random.default_rng(2)
    spec = FeatureSpec(calendar=("month",), lags=(1,), rolling_means=())
    rows = spark.createDataFrame([(s, f"{2070 + i // 12}-{i % 12 + 1:02d}", i % 12 + 1, float(v), float(v * s + i)) for s in (1, 2) for i, v in
                                  enumerate(rng.normal(size=40))], "series_id long, period string, month int, lag_1 double, sales double")
    bundle = trees.fit_bundle(rows, spec, params)
    again = trees.ModelBundle.load(spark, bundle.save(str(tmp_path / "bundle")))
    assert again.spec == spec
    before, after = ([r.prediction for r in b.predict(rows).orderBy("series_id", "period").collect()] for b in (bundle, again))
    assert before == after and len(set(before)) > 5


def test_rewritten_series_get_a_new_model(spark, tmp_path, monkeypatch):
    """Models kept for the session are named by the data they were fitted on."""
    import shutil

    from salescast.plans import model_jobs
    monkeypatch.setattr(model_jobs, "FOREST", trees.ForestParams(n_trees=5, max_depth=3))
    table = tmp_path / "monthly_series.parquet"
    shutil.copyfile(data_dir("sf0.001") + "/monthly_series.parquet", table)
    first = model_jobs.forest_backtest(spark, str(tmp_path)).agg(F.avg("prediction")).first()[0]
    doubled = spark.read.parquet(str(table)).withColumn("sales", F.col("sales") * 2 + 5000).toPandas()
    doubled.to_parquet(table, coerce_timestamps="us")
    second = model_jobs.forest_backtest(spark, str(tmp_path)).agg(F.avg("prediction")).first()[0]
    assert second > 1.5 * first
