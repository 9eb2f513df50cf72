"""Pooled tree models over per-series scaled features, with a saved, reloadable bundle.

One forest or boosted ensemble is fitted on the rows of all series at once
(after per-series z-scoring), so training is a distributed job whatever the
number of series.  Only the model and small metadata reach the
driver.  A bundle holds the model, the per-series scaler table and the
feature spec, so serving reproduces training exactly.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import scaling
from salescast.operators.deep_forests import DeepForest
from salescast.operators.features import FeatureSpec
from salescast.operators.forests import fit_forest
from salescast.operators.histogram_trees import Trainer, TreeEnsemble
from salescast.session import join_path
from salescast.sources import store

DEEP = 12  # beyond this depth a forest has too many nodes to gather, and a histogram for each costs too much


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; every split considers all features."""

    n_trees: int = 1000
    max_depth: int = 6
    min_leaf: int = 1
    min_split: int = 2
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class BoostingParams:
    """Squared-error boosting; each tree draws its own rows and features."""

    rounds: int = 1000
    max_depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    max_bins: int = 64
    seed: int = 42


def scaled_rows(rows: DataFrame, spec: FeatureSpec, scaler: scaling.SeriesScaler) -> DataFrame:
    """Rows with scaled features assembled into ``features`` and the scaled target as ``label``."""
    scaled = scaler.transform(rows, suffix="__z")
    assembler = VectorAssembler(inputCols=[f"{c}__z" for c in spec.features], outputCol="features",
                                handleInvalid="error")
    out = assembler.transform(scaled).withColumn("label", F.col(f"{spec.target}__z"))
    return out.drop(*[f"{c}__z" for c in [*spec.features, spec.target]])


def fit_scaler(train: DataFrame, spec: FeatureSpec) -> scaling.SeriesScaler:
    """Per-series z-scoring of every feature (calendar parts too) and the target."""
    return scaling.fit_standard(train, [*spec.features, spec.target], list(spec.keys))


@dataclass
class ModelBundle:
    """A fitted model with the per-series scaler and feature spec it was trained with."""

    model: TreeEnsemble | DeepForest
    scaler: scaling.SeriesScaler
    spec: FeatureSpec

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Scale, predict and unscale; ``prediction_scaled`` keeps the model's own output."""
        if self.spec.target not in rows.columns:
            rows = rows.withColumn(self.spec.target, F.lit(None).cast("double"))
        assembled = scaled_rows(rows, self.spec, self.scaler)
        scored = self.model.transform(assembled).withColumnRenamed("prediction", "prediction_scaled")
        return self.scaler.inverse(scored, "prediction_scaled", self.spec.target, output)

    def save(self, path: str) -> str:
        spark = self.scaler.table.sparkSession
        self.model.save(spark, join_path(path, "model"))
        self.scaler.long().write.parquet(join_path(path, "scaler"))
        meta = {"kind": self.model.kind, "spec": self.spec.to_json(), "features": self.spec.features}
        store.write_text(spark, join_path(path, "bundle.json"), json.dumps(meta))
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(store.read_text(spark, join_path(path, "bundle.json")))
        spec = FeatureSpec.from_json(meta["spec"])
        stored = join_path(path, "model")
        deep = meta["kind"] == DeepForest.kind
        model = DeepForest.load(spark, stored) if deep else TreeEnsemble.load(spark, stored, meta["kind"])
        long_df = spark.read.parquet(join_path(path, "scaler"))
        scaler = scaling.SeriesScaler.from_long(long_df, list(spec.keys), [*spec.features, spec.target])
        return ModelBundle(model, scaler, spec)


def fit_bundle(train: DataFrame, spec: FeatureSpec, params, scaler: scaling.SeriesScaler | None = None,
               ) -> ModelBundle:
    """Fit a pooled forest (``ForestParams``) or boosted ensemble (``BoostingParams``)."""
    scaler = scaler or fit_scaler(train, spec)
    rows, keys = scaled_rows(train, spec, scaler), [*spec.keys, "period"]
    if isinstance(params, ForestParams) and params.max_depth > DEEP and not train.isEmpty():
        return ModelBundle(DeepForest.fit(rows, keys, params), scaler, spec)
    if isinstance(params, ForestParams):
        return ModelBundle(fit_forest(rows, keys, params), scaler, spec)
    with Trainer(rows, keys, params.max_bins) as trainer:
        return ModelBundle(trainer.boosting(params), scaler, spec)


def boosting_curve(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """Scaled RMSE over ``rows`` of the ensemble truncated after each round."""
    errors = bundle.model.squared_errors(scaled_rows(rows, bundle.spec, bundle.scaler))
    return errors.select("round", F.sqrt("mse").alias("rmse"))
