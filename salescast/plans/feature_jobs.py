"""Jobs that turn clean series into features, splits, scaled tables, diagnostics and baselines."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import baselines, diagnostics, features, scaling, splits
from salescast.plans.common import job_root
from salescast.plans.series_jobs import CLEAN_SERIES_CTE, clean
from salescast.sources import store

SCALED_SERVING_COLUMNS = ["lag_1", "lag_11", "lag_12", "lag_13", "rolling_mean_3", "rolling_mean_6", "sales"]


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving feature table (lazy; nothing written)."""
    return features.feature_table(clean(spark, data_dir), features.SERVING)


def serving_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, month lags 1, 11, 12, 13 and leak-free means of 3 and 6, written with its feature order."""
    table = serving_features(spark, data_dir)
    root = job_root(spark, "serving_feature_table", data_dir)
    path = store.publish(table, root, "features",
                         extra={"spec": features.SERVING.to_json()})
    store.write_text(spark, f"{path}/_feature_spec.json", json.dumps(features.SERVING.to_json()))
    return spark.read.parquet(path)


_SERVING_CTE = CLEAN_SERIES_CTE + """,
f AS (
  SELECT c.series_id, c.period, c.y_ AS year, c.m_ AS month, CAST((c.m_ - 1) // 3 + 1 AS INTEGER) AS quarter,
    l1.sales AS lag_1, l11.sales AS lag_11, l12.sales AS lag_12, l13.sales AS lag_13,
    CASE WHEN count(*) OVER w3 = 3 THEN avg(c.sales) OVER w3 END AS rolling_mean_3,
    CASE WHEN count(*) OVER w6 = 6 THEN avg(c.sales) OVER w6 END AS rolling_mean_6,
    c.sales
  FROM clean c
  LEFT JOIN clean l1 ON l1.series_id = c.series_id AND l1.midx = c.midx - 1
  LEFT JOIN clean l11 ON l11.series_id = c.series_id AND l11.midx = c.midx - 11
  LEFT JOIN clean l12 ON l12.series_id = c.series_id AND l12.midx = c.midx - 12
  LEFT JOIN clean l13 ON l13.series_id = c.series_id AND l13.midx = c.midx - 13
  WINDOW w3 AS (PARTITION BY c.series_id ORDER BY c.midx ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w6 AS (PARTITION BY c.series_id ORDER BY c.midx ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
serving AS (
  SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_11 IS NOT NULL AND lag_12 IS NOT NULL
    AND lag_13 IS NOT NULL AND rolling_mean_3 IS NOT NULL AND rolling_mean_6 IS NOT NULL)
"""

SERVING_FEATURE_TABLE_SQL = _SERVING_CTE + "SELECT * FROM serving"


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, year, weekday, row lags 1, 2, 12 and rolling means that include the current month."""
    return features.feature_table(clean(spark, data_dir), features.TRAINING)


TRAINING_FEATURE_TABLE_SQL = CLEAN_SERIES_CTE + """,
f AS (
  SELECT series_id, period, m_ AS month, y_ AS year, CAST(isodow(make_date(y_, m_, 1)) - 1 AS INTEGER) AS weekday,
    lag(sales, 1) OVER w AS lag_1, lag(sales, 2) OVER w AS lag_2, lag(sales, 12) OVER w AS lag_12,
    CASE WHEN count(*) OVER w3 = 3 THEN avg(sales) OVER w3 END AS rolling_mean_3,
    CASE WHEN count(*) OVER w6 = 6 THEN avg(sales) OVER w6 END AS rolling_mean_6, sales
  FROM clean
  WINDOW w AS (PARTITION BY series_id ORDER BY midx),
         w3 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_12 IS NOT NULL
  AND rolling_mean_3 IS NOT NULL AND rolling_mean_6 IS NOT NULL
"""


def calendar_lag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales exactly 1, 11, 12 and 13 calendar months earlier for every series month."""
    return features.calendar_lag_lookup(clean(spark, data_dir))


CALENDAR_LAG_LOOKUP_SQL = CLEAN_SERIES_CTE + """
SELECT c.series_id, c.period, l1.sales AS lag_1, l11.sales AS lag_11, l12.sales AS lag_12, l13.sales AS lag_13,
  CAST((l1.sales IS NOT NULL)::INT + (l11.sales IS NOT NULL)::INT + (l12.sales IS NOT NULL)::INT
       + (l13.sales IS NOT NULL)::INT AS INTEGER) AS n_found
FROM clean c
LEFT JOIN clean l1 ON l1.series_id = c.series_id AND l1.midx = c.midx - 1
LEFT JOIN clean l11 ON l11.series_id = c.series_id AND l11.midx = c.midx - 11
LEFT JOIN clean l12 ON l12.series_id = c.series_id AND l12.midx = c.midx - 12
LEFT JOIN clean l13 ON l13.series_id = c.series_id AND l13.midx = c.midx - 13
"""


def rolling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means of 3 and 6 and the 6-month deviation, with and without the current month."""
    return features.rolling_window_stats(clean(spark, data_dir))


ROLLING_WINDOW_STATS_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period,
  CASE WHEN count(*) OVER i3 = 3 THEN avg(sales) OVER i3 END AS mean_3_incl,
  CASE WHEN count(*) OVER i6 = 6 THEN avg(sales) OVER i6 END AS mean_6_incl,
  CASE WHEN count(*) OVER i6 = 6 THEN stddev_samp(sales) OVER i6 END AS std_6_incl,
  CASE WHEN count(*) OVER p3 = 3 THEN avg(sales) OVER p3 END AS mean_3_prior,
  CASE WHEN count(*) OVER p6 = 6 THEN avg(sales) OVER p6 END AS mean_6_prior,
  CASE WHEN count(*) OVER p6 = 6 THEN stddev_samp(sales) OVER p6 END AS std_6_prior
FROM clean
WINDOW i3 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       i6 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       p3 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       p6 AS (PARTITION BY series_id ORDER BY midx ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""


def lag_sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurrent-model samples: values 1, 11 and 12 rows back (newest first) and the target."""
    return features.lag_sequences(clean(spark, data_dir), (1, 11, 12))


LAG_SEQUENCE_WINDOWS_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, x, y FROM (
  SELECT series_id, period,
    [lag(sales, 1) OVER w, lag(sales, 11) OVER w, lag(sales, 12) OVER w] AS x, sales AS y,
    row_number() OVER w AS t
  FROM clean WINDOW w AS (PARTITION BY series_id ORDER BY midx)) WHERE t > 12
"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction = sales twelve calendar months earlier, with its error."""
    return features.seasonal_naive(clean(spark, data_dir))


SEASONAL_NAIVE_FORECAST_SQL = CLEAN_SERIES_CTE + """
SELECT c.series_id, c.period, c.sales, p.sales AS prediction, c.sales - p.sales AS error,
       abs(c.sales - p.sales) AS abs_error
FROM clean c JOIN clean p ON p.series_id = c.series_id AND p.midx = c.midx - 12
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 20% of each series' feature rows are test, the rest train."""
    return splits.time_split(serving_features(spark, data_dir), 0.2).select("series_id", "period", "split")


HOLDOUT_SPLIT_SQL = _SERVING_CTE + """
SELECT series_id, period,
  CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY period)
            > count(*) OVER (PARTITION BY series_id) - ceil(0.2 * count(*) OVER (PARTITION BY series_id))
       THEN 'test' ELSE 'train' END AS split
FROM serving
"""


def hashed_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled, repeatable 80/20 split of feature rows by hash of (series_id, period) and seed 42."""
    return (splits.hashed_split(serving_features(spark, data_dir), ["series_id", "period"], 0.2, seed=42)
            .select("series_id", "period", "split"))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous, unshuffled folds per series of the serving feature rows."""
    return splits.contiguous_folds(serving_features(spark, data_dir), 5).select("series_id", "period", "fold")


CONTIGUOUS_FOLDS_SQL = _SERVING_CTE + """
SELECT series_id, period, CAST(ntile(5) OVER (PARTITION BY series_id ORDER BY period) - 1 AS INTEGER) AS fold
FROM serving
"""


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series z-scores of the serving features and target, fitted on training rows only."""
    rows = splits.time_split(serving_features(spark, data_dir), 0.2)
    scaler = scaling.fit_standard(rows.filter(F.col("split") == "train"), SCALED_SERVING_COLUMNS)
    root = job_root(spark, "standard_scaling", data_dir)
    stats_path = store.publish(scaler.long(), root, "scaler")
    stats = spark.read.parquet(stats_path)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in SCALED_SERVING_COLUMNS])
    long_rows = rows.select("series_id", "period", F.explode(pairs).alias("_p")).select(
        "series_id", "period", "_p.feature", "_p.value")
    out = long_rows.join(stats, ["series_id", "feature"], "left")
    mean = F.coalesce(F.col("mean"), F.lit(0.0))
    scale = F.coalesce(F.col("scale"), F.lit(1.0))
    return out.select("series_id", "period", "feature", "value", mean.alias("mean"), scale.alias("scale"),
                      ((F.col("value") - mean) / scale).alias("z"))


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series min-max scaling of sales to 0..1 over all rows."""
    return scaling.minmax_columns(clean(spark, data_dir).select("series_id", "period", "sales"))


MINMAX_SCALING_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, sales, lo, hi, CASE WHEN hi = lo THEN 0.0 ELSE (sales - lo) / (hi - lo) END AS scaled
FROM (SELECT series_id, period, sales, min(sales) OVER (PARTITION BY series_id) AS lo,
             max(sales) OVER (PARTITION BY series_id) AS hi FROM clean)
"""


def correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and both PACF variants for lags 0 to 13 of every series, with 95% bands."""
    return diagnostics.correlogram(clean(spark, data_dir), 13)


def selected_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1 to 13 whose autocorrelation or adjusted partial autocorrelation exceeds 0.2."""
    return diagnostics.select_lags(correlogram(spark, data_dir), 0.2)


def merged_lag_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union of all series' selected lags with the number of series choosing each."""
    return diagnostics.merge_lag_sets(selected_lags(spark, data_dir))


def selected_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every series month and each pooled selected lag, the value that many rows earlier."""
    # The merged set holds at most 13 lags (1..13), a bound fixed by the search range.
    lags = [r["lag"] for r in merged_lag_set(spark, data_dir).select("lag").collect()]
    return features.selected_lag_values(clean(spark, data_dir), lags)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month recursive forecast from the mean of the three latest values."""
    return baselines.moving_average_forecast(clean(spark, data_dir), 6, 3)


def seasonal_difference_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast with one ordinary and one seasonal difference and no other terms."""
    return baselines.seasonal_difference_forecast(clean(spark, data_dir), 6, 12)


SEASONAL_DIFFERENCE_FORECAST_SQL = CLEAN_SERIES_CTE + """,
l AS (SELECT c.series_id, c.midx AS last, c.sales AS y_last, p.sales AS y_prev
      FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY midx DESC) AS rn FROM clean) c
      LEFT JOIN clean p ON p.series_id = c.series_id AND p.midx = c.midx - 12 WHERE c.rn = 1),
g AS (SELECT *, CAST(unnest(generate_series(1, 6)) AS INTEGER) AS step FROM l)
SELECT g.series_id, g.step, printf('%04d-%02d', (g.last + g.step) // 12, (g.last + g.step) % 12 + 1)
         AS forecast_period,
       b.sales + g.y_last - g.y_prev AS forecast_sales
FROM g LEFT JOIN clean b ON b.series_id = g.series_id AND b.midx = g.last + g.step - 12
"""
