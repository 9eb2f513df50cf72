"""Every job with expected-result SQL gives the same rows as DuckDB on the same tables.

Runs on sf0.001 and on the ``odd`` tables (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from datasets import data_dir
from oracle import assert_matches
from salescast.plans import ledger_jobs as L
from salescast.plans import feature_jobs as FJ
from salescast.plans import question_jobs as Q
from salescast.plans import sales_jobs as S
from salescast.plans import series_jobs as SJ

CASES = [
    ("current_invoice_lines", L.current_invoice_lines, L.CURRENT_INVOICE_LINES_SQL),
    ("duplicate_line_report", L.duplicate_line_report, L.DUPLICATE_LINE_REPORT_SQL),
    ("bs_period_assignment", L.bs_period_assignment, L.BS_PERIOD_ASSIGNMENT_SQL),
    ("invoice_line_validation", L.invoice_line_validation, L.INVOICE_LINE_VALIDATION_SQL),
    ("late_entry_report", L.late_entry_report, L.LATE_ENTRY_REPORT_SQL),
    ("deleted_share_report", L.deleted_share_report, L.DELETED_SHARE_REPORT_SQL),
    ("invoice_totals", L.invoice_totals, L.INVOICE_TOTALS_SQL),
    ("monthly_sales_extract", S.monthly_sales_extract, S.MONTHLY_SALES_EXTRACT_SQL),
    ("company_monthly_sales", S.company_monthly_sales, S.COMPANY_MONTHLY_SALES_SQL),
    ("reporting_group_monthly_sales", S.reporting_group_monthly_sales, S.REPORTING_GROUP_MONTHLY_SALES_SQL),
    ("outlet_monthly_series", S.outlet_monthly_series, S.OUTLET_MONTHLY_SERIES_SQL),
    ("fiscal_year_totals", S.fiscal_year_totals, S.FISCAL_YEAR_TOTALS_SQL),
    ("year_over_year_growth", S.year_over_year_growth, S.YEAR_OVER_YEAR_GROWTH_SQL),
    ("top_outlets_by_fiscal_year", S.top_outlets_by_fiscal_year, S.TOP_OUTLETS_BY_FISCAL_YEAR_SQL),
    ("monthly_active_customers", S.monthly_active_customers, S.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    ("monthly_sales_vintages", S.monthly_sales_vintages, S.MONTHLY_SALES_VINTAGES_SQL),
    ("gregorian_monthly_sales", S.gregorian_monthly_sales, S.GREGORIAN_MONTHLY_SALES_SQL),
    ("sales_outlook", Q.sales_outlook, Q.SALES_OUTLOOK_SQL),
    ("clean_monthly_series", SJ.clean_monthly_series, SJ.CLEAN_MONTHLY_SERIES_SQL),
    ("series_extent", SJ.series_extent, SJ.SERIES_EXTENT_SQL),
    ("missing_months", SJ.missing_months, SJ.MISSING_MONTHS_SQL),
    ("fiscal_year_view", SJ.fiscal_year_view, SJ.FISCAL_YEAR_VIEW_SQL),
    ("fiscal_trend_pivot", SJ.fiscal_trend_pivot, SJ.FISCAL_TREND_PIVOT_SQL),
    ("calendar_features", SJ.calendar_features, SJ.CALENDAR_FEATURES_SQL),
    ("period_display_labels", SJ.period_display_labels, SJ.PERIOD_DISPLAY_LABELS_SQL),
    ("recent_periods", SJ.recent_periods, SJ.RECENT_PERIODS_SQL),
    ("period_window_series", SJ.period_window_series, SJ.PERIOD_WINDOW_SERIES_SQL),
    ("trailing_state", SJ.trailing_state, SJ.TRAILING_STATE_SQL),
    ("future_period_grid", SJ.future_period_grid, SJ.FUTURE_PERIOD_GRID_SQL),
    ("serving_feature_table", FJ.serving_feature_table, FJ.SERVING_FEATURE_TABLE_SQL),
    ("training_feature_table", FJ.training_feature_table, FJ.TRAINING_FEATURE_TABLE_SQL),
    ("calendar_lag_lookup", FJ.calendar_lag_lookup, FJ.CALENDAR_LAG_LOOKUP_SQL),
    ("rolling_window_stats", FJ.rolling_window_stats, FJ.ROLLING_WINDOW_STATS_SQL),
    ("lag_sequence_windows", FJ.lag_sequence_windows, FJ.LAG_SEQUENCE_WINDOWS_SQL),
    ("seasonal_naive_forecast", FJ.seasonal_naive_forecast, FJ.SEASONAL_NAIVE_FORECAST_SQL),
    ("holdout_split", FJ.holdout_split, FJ.HOLDOUT_SPLIT_SQL),
    ("contiguous_folds", FJ.contiguous_folds, FJ.CONTIGUOUS_FOLDS_SQL),
    ("minmax_scaling", FJ.minmax_scaling, FJ.MINMAX_SCALING_SQL),
    ("seasonal_difference_forecast", FJ.seasonal_difference_forecast, FJ.SEASONAL_DIFFERENCE_FORECAST_SQL),
    ("latest_forecast_run", Q.latest_forecast_run, Q.LATEST_FORECAST_RUN_SQL),
    ("forecast_vs_actual", Q.forecast_vs_actual, Q.FORECAST_VS_ACTUAL_SQL),
    ("published_forecast_accuracy", Q.published_forecast_accuracy, Q.PUBLISHED_FORECAST_ACCURACY_SQL),
    ("published_model_comparison", Q.published_model_comparison, Q.PUBLISHED_MODEL_COMPARISON_SQL),
    ("forecast_interval_coverage", Q.forecast_interval_coverage, Q.FORECAST_INTERVAL_COVERAGE_SQL),
    ("published_forecast_skill", Q.published_forecast_skill, Q.PUBLISHED_FORECAST_SKILL_SQL),
    ("forecast_revision_drift", Q.forecast_revision_drift, Q.FORECAST_REVISION_DRIFT_SQL),
    ("forecast_range_answers", Q.forecast_range_answers, Q.FORECAST_RANGE_ANSWERS_SQL),
]

LOOSE = {"published_forecast_skill", "top_outlets_by_fiscal_year", "rolling_window_stats", "training_feature_table",
         "serving_feature_table", "trailing_state", "published_forecast_accuracy",
         "published_model_comparison", "forecast_range_answers"}

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(data_dir(d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, dataset, name, job, sql):
    path = data_dir(dataset)
    # Sums of doubles depend on addition order in the last digits.
    digits = 7 if name in LOOSE else 9
    assert_matches(job(spark, path), sql, path, digits=digits)
