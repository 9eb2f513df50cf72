"""Model jobs: holdout backtests, comparison, tuning, explanations and recursive forecasts.

Training is pooled across series on per-series scaled serving features.  A
fitted bundle (model, scaler table, feature order) is saved under the job's
folder; within one process, later jobs over the same input and parameters reuse the
bundle instead of refitting the same model with the same seed.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.operators import recursive, sales, scaling, shap, splits, trees
from salescast.operators.evaluation import regression_metrics
from salescast.operators.features import SERVING, FeatureSpec, feature_table
from salescast.operators.histogram_trees import Trainer, held_out_errors
from salescast.plans.common import calendar, current_lines, data_key, job_root
from salescast.plans.feature_jobs import serving_features
from salescast.plans.series_jobs import clean
from salescast.session import fresh_dir, join_path
from salescast.sources import store, tables

FOREST = trees.ForestParams(n_trees=1000, max_depth=6)
BOOSTING = trees.BoostingParams(rounds=1000, max_depth=6, learning_rate=0.05, row_sample=0.8,
                                feature_sample=0.8)

# The small tuning grid: trees, depth, minimum rows to split, minimum rows per leaf.
GRID_TREES = [100, 250, 500]
GRID_DEPTH = [3, 7, 10]
GRID_SPLIT = [5, 10, 15]
GRID_LEAF = [3, 5, 10]
GRID_FOLDS = 5

_BUNDLES: dict = {}
# Session setting: "false" makes every job fit its models afresh instead of loading committed ones.
REUSE_SETTING = "salescast.reuseFittedModels"
_SOURCE = store.source_fingerprint(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _memo_key(spark: SparkSession, data_dir: str, name: str, params=None) -> tuple:
    """Names a result of this session by the series it was made from, so that rewritten series get new models."""
    series = store.input_fingerprint(spark, [tables.table_path(data_dir, "monthly_series")])
    return (id(spark), data_key(data_dir), series, name, repr(params))


def registered(spark: SparkSession, data_dir: str, name: str, inputs: list[str], params, build) -> dict:
    """Fit once per input version: the committed result of ``build(folder)`` for these inputs.

    Results are keyed by the input files' fingerprint, the parameters and the
    library source.  ``build`` writes models and tables under its folder and
    returns their paths; a marker naming them is written last, so a stopped
    fit is simply redone and later jobs over the same inputs load the result.
    """
    fingerprint = store.input_fingerprint(spark, [tables.table_path(data_dir, t) for t in inputs])
    key = hashlib.sha1(f"{fingerprint}|{params!r}|{_SOURCE}".encode("utf-8")).hexdigest()[:16]
    folder = join_path(job_root(spark, name, data_dir), "registry", key)
    if spark.conf.get(REUSE_SETTING, "true").lower() != "true":
        # Reuse switched off: fit into a folder of this run only.
        return build(join_path(folder, store.new_name("fit")))
    marker = store.read_text(spark, join_path(folder, "_DONE.json"))
    if marker:
        return json.loads(marker)
    result = build(join_path(folder, store.new_name("fit")))
    store.write_text(spark, join_path(folder, "_DONE.json"), json.dumps(result))
    return result


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving feature rows with the unshuffled 20% holdout label."""
    return splits.time_split(serving_features(spark, data_dir), 0.2)


def _fitted(spark: SparkSession, data_dir: str, name: str, params) -> tuple[trees.ModelBundle, str]:
    key = _memo_key(spark, data_dir, name, params)
    if key not in _BUNDLES:
        fitted = {}

        def build(folder: str) -> dict:
            rows = holdout_rows(spark, data_dir)
            fitted["bundle"] = trees.fit_bundle(rows.filter(F.col("split") == "train"), SERVING, params)
            return {"bundle": fitted["bundle"].save(join_path(folder, "bundle"))}

        path = registered(spark, data_dir, name, ["monthly_series"], params, build)["bundle"]
        bundle = fitted.get("bundle") or trees.ModelBundle.load(spark, path)
        _BUNDLES[key] = (bundle, path)
    return _BUNDLES[key]


def _test_predictions(spark: SparkSession, data_dir: str, bundle: trees.ModelBundle) -> DataFrame:
    test = holdout_rows(spark, data_dir).filter(F.col("split") == "test")
    return bundle.predict(test)


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled forest (1,000 trees, depth 6, all features per split) on each series' last 20% months."""
    bundle, _ = _fitted(spark, data_dir, "forest_backtest", FOREST)
    pred = _test_predictions(spark, data_dir, bundle)
    return pred.select("series_id", "period", F.col("sales").alias("actual"), "prediction")


def boosting_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same backtest with 1,000 boosting rounds, depth 6, rate 0.05 and 0.8 row and feature sampling."""
    bundle, _ = _fitted(spark, data_dir, "boosting_backtest", BOOSTING)
    pred = _test_predictions(spark, data_dir, bundle)
    return pred.select("series_id", "period", F.col("sales").alias("actual"), "prediction")


def backtest_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the forest and boosting backtests side by side, in sales units."""
    both = (forest_backtest(spark, data_dir).withColumn("model", F.lit("forest"))
            .unionByName(boosting_backtest(spark, data_dir).withColumn("model", F.lit("boosting"))))
    m = regression_metrics(both, "actual", "prediction", ["model"])
    return m.select("model", "n", "mae", "mse", "rmse", "r2")


def boosting_holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled holdout RMSE after each of the 1,000 boosting rounds."""
    bundle, _ = _fitted(spark, data_dir, "boosting_backtest", BOOSTING)
    test = holdout_rows(spark, data_dir).filter(F.col("split") == "test")
    return trees.boosting_curve(bundle, test)


def trained_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a freshly trained forest against those of its bundle read back from storage."""
    rows = holdout_rows(spark, data_dir)
    bundle = trees.fit_bundle(rows.filter(F.col("split") == "train"), SERVING, FOREST)
    folder = fresh_dir(spark, "jobs", "trained_model_round_trip", data_key(data_dir))
    path = bundle.save(join_path(folder, "bundle"))
    test = rows.filter(F.col("split") == "test")
    before = bundle.predict(test).select("series_id", "period", F.col("prediction").alias("before"))
    reloaded = trees.ModelBundle.load(spark, path)
    after = reloaded.predict(test).select("series_id", "period", F.col("prediction").alias("after"))
    return before.join(after, ["series_id", "period"], "inner")


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent TreeSHAP of the backtest forest for every test row and feature, in scaled units.

    The attribution table is written once per process and input; the
    importance ranking reads it instead of explaining the rows again.
    """
    key = _memo_key(spark, data_dir, "shap_attributions")
    if key not in _BUNDLES:
        bundle, _ = _fitted(spark, data_dir, "forest_backtest", FOREST)
        test = holdout_rows(spark, data_dir).filter(F.col("split") == "test")
        scaled = trees.scaled_rows(test, SERVING, bundle.scaler)
        wide = shap.vector_to_columns(scaled.select("series_id", "period", "features"), "features",
                                      SERVING.features)
        frame = shap.shap_frame(wide, SERVING.features, bundle.model.trees, "forest", ["series_id", "period"])
        _BUNDLES[key] = store.publish(frame, job_root(spark, "shap_attributions", data_dir), "attributions")
    return spark.read.parquet(_BUNDLES[key])


def shap_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute Shapley value over the held-out rows."""
    attr = shap_attributions(spark, data_dir)
    means = attr.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature"))
    # Nine rows, one per feature: a global ranking window over them is cheap.
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def grid_search(rows: DataFrame, spec: FeatureSpec, scaler: scaling.SeriesScaler, folds: int = GRID_FOLDS,
                sizes: list[int] = GRID_TREES, depths: list[int] = GRID_DEPTH, min_splits: list[int] = GRID_SPLIT,
                min_leaves: list[int] = GRID_LEAF) -> DataFrame:
    """Mean fold MSE (scaled units) of every grid setting over contiguous per-series folds.

    A tree depends only on its number, the seed and its rows, so the first 100 trees of 500 are the
    forest of 100; limits on depth and rows to split are exact cuts.  One fit for each fold and
    minimum of rows per leaf therefore scores every setting.
    """
    data = splits.contiguous_folds(rows, folds, list(spec.keys))
    schema = "n_trees int, max_depth int, min_split int, min_leaf int, fold int, mse double"
    numbers = [r["fold"] for r in data.select("fold").distinct().orderBy("fold").collect()]
    with Trainer(trees.scaled_rows(data, spec, scaler), [*spec.keys, "period"], 64) as trainer:
        errors = trainer.run_all([(held_out_errors, schema, fold, leaf, sizes, depths, min_splits, 42)
                                  for leaf in min_leaves for fold in numbers])
    setting = ["n_trees", "max_depth", "min_split", "min_leaf"]
    means = errors.groupby(setting, as_index=False)["mse"].mean().rename(columns={"mse": "mean_mse"})
    means = means.sort_values(["mean_mse", *setting], ignore_index=True)
    means["chosen"] = means.index == 0
    return rows.sparkSession.createDataFrame(means, schema.split(", fold")[0] + ", mean_mse double, chosen boolean")


def _tuned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, trees.ModelBundle, str]:
    key = _memo_key(spark, data_dir, "forest_grid_search")
    if key not in _BUNDLES:
        def build(folder: str) -> dict:
            rows = serving_features(spark, data_dir)
            scaler = trees.fit_scaler(rows, SERVING)
            scaler_path = join_path(folder, "scaler")
            scaler.long().write.parquet(scaler_path)
            scaler = scaling.SeriesScaler.from_long(spark.read.parquet(scaler_path), list(SERVING.keys),
                                                    [*SERVING.features, SERVING.target])
            results_path = join_path(folder, "results")
            grid_search(rows, SERVING, scaler).write.parquet(results_path)
            chosen = spark.read.parquet(results_path).filter("chosen").first()
            params = trees.ForestParams(n_trees=chosen["n_trees"], max_depth=chosen["max_depth"],
                                        min_leaf=chosen["min_leaf"], min_split=chosen["min_split"])
            bundle = trees.fit_bundle(rows, SERVING, params, scaler=scaler)
            return {"results": results_path, "bundle": bundle.save(join_path(folder, "bundle"))}

        grid = (GRID_TREES, GRID_DEPTH, GRID_SPLIT, GRID_LEAF, GRID_FOLDS)
        paths = registered(spark, data_dir, "forest_grid_search", ["monthly_series"], grid, build)
        _BUNDLES[key] = (spark.read.parquet(paths["results"]), trees.ModelBundle.load(spark, paths["bundle"]),
                         paths["bundle"])
    return _BUNDLES[key]


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 81-setting grid with five contiguous folds; the chosen setting is refitted and saved."""
    return _tuned(spark, data_dir)[0]


def six_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive six-month forecast per series from the tuned, saved forest.

    The recursion state is written after every step under a folder keyed by
    the model (itself keyed by the input), so rerunning after a stop resumes
    from the last finished step.
    """
    _, _, path = _tuned(spark, data_dir)
    bundle = trees.ModelBundle.load(spark, path)
    history = clean(spark, data_dir).select("series_id", "period", "sales")
    run = hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    root = join_path(job_root(spark, "six_month_forecast", data_dir), "runs", run)
    out = recursive.recursive_forecast(history, SERVING, bundle.predict, horizon=6, checkpoint_root=root)
    return spark.read.parquet(store.publish(out, root, "forecast"))


COMPANY_SPEC = FeatureSpec(keys=("company_code",))


def invoice_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines to company monthly series, features, one pooled forest and a six-month forecast.

    Series, features and model are written once per input version; the
    recursion checkpoints every step beside them, so a rerun after a stop
    resumes where it left off.
    """
    def build(folder: str) -> dict:
        monthly = sales.company_monthly_sales(current_lines(spark, data_dir), calendar(spark, data_dir))
        series_path = join_path(folder, "series")
        monthly.select("company_code", "period", F.col("sales").cast("double").alias("sales")) \
            .write.parquet(series_path)
        feats_path = join_path(folder, "features")
        feature_table(spark.read.parquet(series_path), COMPANY_SPEC).write.parquet(feats_path)
        store.write_text(spark, join_path(folder, "feature_spec.json"), json.dumps(COMPANY_SPEC.to_json()))
        bundle = trees.fit_bundle(spark.read.parquet(feats_path), COMPANY_SPEC, FOREST)
        return {"series": series_path, "features": feats_path, "model": bundle.save(join_path(folder, "model")),
                "recursion": join_path(folder, "recursion")}

    paths = registered(spark, data_dir, "invoice_to_forecast", ["invoice_lines", "bs_months"], FOREST, build)
    bundle = trees.ModelBundle.load(spark, paths["model"])
    series_df = spark.read.parquet(paths["series"])
    out = recursive.recursive_forecast(series_df, COMPANY_SPEC, bundle.predict, horizon=6,
                                       checkpoint_root=paths["recursion"])
    return spark.read.parquet(store.publish(out, paths["recursion"], "forecast"))
