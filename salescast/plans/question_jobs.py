"""Jobs over published forecasts and the questions users ask about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.values import rescale_units
from salescast.operators import published, questions, series
from salescast.plans.common import calendar, job_root
from salescast.plans.series_jobs import CLEAN_SERIES_CTE, clean
from salescast.session import join_path
from salescast.sources import store, tables


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.latest_run(tables.published_forecasts(spark, data_dir))


def latest_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps of each series' most recent published run."""
    return latest(spark, data_dir)


_LATEST_CTE = """
latest AS (
  SELECT series_id, step, forecast_period, forecast_sales, run_id, model_name, run_at FROM (
    SELECT *, rank() OVER (PARTITION BY series_id ORDER BY run_at DESC, run_id DESC) AS rk
    FROM published_forecasts) WHERE rk = 1)
"""

LATEST_FORECAST_RUN_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM latest"


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published forecast next to the actual sales of its month."""
    return published.with_actuals(tables.published_forecasts(spark, data_dir), clean(spark, data_dir))


_COMPARED_CTE = CLEAN_SERIES_CTE + """,
compared AS (
  SELECT f.forecast_id, f.run_id, f.series_id, f.model_name, f.step, f.forecast_period, f.forecast_sales,
         c.sales AS actual, c.sales - f.forecast_sales AS error
  FROM published_forecasts f LEFT JOIN clean c ON c.series_id = f.series_id AND c.period = f.forecast_period)
"""

FORECAST_VS_ACTUAL_SQL = _COMPARED_CTE + "SELECT * FROM compared"


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often actual sales fall inside the published bands, per model and stated level."""
    return published.interval_coverage(tables.forecast_intervals(spark, data_dir), forecast_vs_actual(spark, data_dir))


FORECAST_INTERVAL_COVERAGE_SQL = _COMPARED_CTE + """,
bands AS (
  SELECT DISTINCT b.*, c.model_name, c.actual FROM forecast_intervals b JOIN compared c USING (forecast_id)
  WHERE c.actual IS NOT NULL AND lower_sales IS NOT NULL AND upper_sales IS NOT NULL
    AND NOT isnan(lower_sales) AND NOT isnan(upper_sales))
SELECT model_name, level_pct, count(*) AS n,
  count(*) FILTER (actual BETWEEN lower_sales AND upper_sales) AS n_inside,
  count(*) FILTER (actual < lower_sales) AS n_below, count(*) FILTER (actual > upper_sales) AS n_above,
  count(*) FILTER (actual BETWEEN lower_sales AND upper_sales) / count(*) AS coverage
FROM bands GROUP BY ALL
"""


def published_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether published forecasts beat the seasonal naive forecast that could be made at the time."""
    return published.skill_over_naive(tables.published_forecasts(spark, data_dir), clean(spark, data_dir),
                                      tables.monthly_series(spark, data_dir))


PUBLISHED_FORECAST_SKILL_SQL = CLEAN_SERIES_CTE + """,
known AS (
  SELECT f.forecast_id, f.model_name, f.step, f.forecast_sales, c.sales AS actual, l.sales AS naive,
    row_number() OVER (PARTITION BY f.forecast_id ORDER BY l.loaded_at DESC, l.period, l.sales DESC NULLS LAST) AS k
  FROM published_forecasts f
  JOIN clean c ON c.series_id = f.series_id AND c.period = f.forecast_period
  JOIN labelled l ON l.series_id = f.series_id AND l.loaded_at <= f.run_at
    AND l.cp = lpad(CAST(CAST(substr(f.forecast_period, 1, 4) AS INTEGER) - 1 AS VARCHAR), 4, '0')
               || substr(f.forecast_period, 5)
  WHERE f.forecast_sales IS NOT NULL AND NOT isnan(f.forecast_sales))
SELECT model_name, step, count(*) AS n, avg(abs(actual - forecast_sales)) AS mae,
  avg(abs(actual - naive)) AS naive_mae,
  avg(abs(actual - forecast_sales)) / nullif(avg(abs(actual - naive)), 0) AS mae_ratio,
  count(*) FILTER (abs(actual - forecast_sales) < abs(actual - naive)) AS n_better
FROM known WHERE k = 1 AND naive IS NOT NULL AND NOT isnan(naive) GROUP BY ALL
"""


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R2 of each published run against actual sales."""
    return published.run_accuracy(forecast_vs_actual(spark, data_dir))


PUBLISHED_FORECAST_ACCURACY_SQL = _COMPARED_CTE + """
SELECT run_id, any_value(series_id) AS series_id, any_value(model_name) AS model_name, count(*) AS n,
  avg(abs(actual - forecast_sales)) AS mae, avg((actual - forecast_sales) ^ 2) AS mse,
  sqrt(avg((actual - forecast_sales) ^ 2)) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - forecast_sales) ^ 2) / var_pop(actual) END AS r2
FROM compared WHERE forecast_sales IS NOT NULL AND actual IS NOT NULL GROUP BY run_id
"""


def published_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per model pooled over all its published forecasts with actuals."""
    return published.model_comparison(forecast_vs_actual(spark, data_dir))


PUBLISHED_MODEL_COMPARISON_SQL = _COMPARED_CTE + """
SELECT model_name, count(*) AS n, count(DISTINCT series_id) AS n_series,
  avg(abs(actual - forecast_sales)) AS mae, sqrt(avg((actual - forecast_sales) ^ 2)) AS rmse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - avg((actual - forecast_sales) ^ 2) / var_pop(actual) END AS r2
FROM compared WHERE forecast_sales IS NOT NULL AND actual IS NOT NULL GROUP BY model_name
"""


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecasts of the same month changed between the earliest and latest runs covering it."""
    return published.revision_drift(tables.published_forecasts(spark, data_dir))


FORECAST_REVISION_DRIFT_SQL = """
WITH r AS (SELECT * FROM published_forecasts WHERE forecast_sales IS NOT NULL)
SELECT series_id, forecast_period, count(DISTINCT run_id) AS n_runs,
  arg_min(forecast_sales, (run_at, run_id)) AS first_value,
  arg_max(forecast_sales, (run_at, run_id)) AS last_value,
  arg_max(forecast_sales, (run_at, run_id)) - arg_min(forecast_sales, (run_at, run_id)) AS change
FROM r GROUP BY series_id, forecast_period HAVING count(DISTINCT run_id) >= 2
"""


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.extract_requests(tables.forecast_questions(spark, data_dir))


def question_request_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question classified as point, invalid_month, average or unknown, with year and months."""
    return requests(spark, data_dir).select("question_id", "kind", "year", "months")


def point_forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point questions answered from the series' forecast in force."""
    return questions.point_lookup(requests(spark, data_dir), latest(spark, data_dir))


def average_forecast_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average questions answered as the mean forecast over the named months."""
    return questions.average_answers(requests(spark, data_dir), latest(spark, data_dir))


def forecast_range_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form-range questions: every month of the range with its forecast and the range mean."""
    return questions.range_answers(tables.forecast_questions(spark, data_dir), latest(spark, data_dir))


FORECAST_RANGE_ANSWERS_SQL = "WITH " + _LATEST_CTE + """,
q AS (SELECT question_id, series_id,
        CAST(substr(from_period, 1, 4) AS INT) * 12 + CAST(substr(from_period, 6, 2) AS INT) - 1 AS lo,
        CAST(substr(to_period, 1, 4) AS INT) * 12 + CAST(substr(to_period, 6, 2) AS INT) - 1 AS hi
      FROM forecast_questions
      WHERE regexp_full_match(from_period, '[0-9]{4}-(0[1-9]|1[0-2])')
        AND regexp_full_match(to_period, '[0-9]{4}-(0[1-9]|1[0-2])')),
m AS (SELECT question_id, series_id, unnest(generate_series(lo, hi)) AS midx FROM q WHERE lo <= hi),
j AS (SELECT m.question_id, printf('%04d-%02d', m.midx // 12, m.midx % 12 + 1) AS period, l.forecast_sales AS value
      FROM m LEFT JOIN latest l ON l.series_id = m.series_id
        AND l.forecast_period = printf('%04d-%02d', m.midx // 12, m.midx % 12 + 1))
SELECT question_id, period, value, avg(value) OVER (PARTITION BY question_id) AS range_mean FROM j
"""


def relative_month_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next, upcoming, current, previous and last month resolved against the local month asked in."""
    return questions.relative_answers(requests(spark, data_dir), latest(spark, data_dir),
                                      calendar(spark, data_dir))


def history_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.history_payload(clean(spark, data_dir))


def forecast_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-ready answers with the series history attached, also written as JSON records."""
    answers = questions.answer_records(requests(spark, data_dir), latest(spark, data_dir))
    out = questions.attach_history(answers, history_payload(spark, data_dir))
    root = job_root(spark, "forecast_question_answers", data_dir)
    path = store.publish(out, root, "answers")
    written = spark.read.parquet(path)
    store.write_json_records(written, join_path(root, store.new_name("json")))
    return written


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' history followed by the forecast in force, in thousands and in fiscal order, as a report shows it."""
    history = clean(spark, data_dir).select("series_id", "period", rescale_units("sales", 1000).alias("sales"))
    ahead = latest(spark, data_dir).select("series_id", F.col("forecast_period").alias("period"),
                                           rescale_units("forecast_sales", 1000).alias("forecast"), "model_name")
    return series.sort_series(series.extend_series(history, ahead), fiscal=True)


SALES_OUTLOOK_SQL = CLEAN_SERIES_CTE + "," + _LATEST_CTE.replace("latest AS", "in_force AS") + """
SELECT series_id, period, sales / 1000 AS sales, NULL AS forecast, NULL AS model_name FROM clean
UNION ALL SELECT series_id, forecast_period, NULL, forecast_sales / 1000, model_name FROM in_force
"""
