"""Jobs over monthly series extracts: cleaning, calendar and fiscal views, extents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import series as S
from salescast.plans.common import job_root
from salescast.sources import store, tables

# Short-history window of the overall-sales experiments.
SHORT_HISTORY = ("2077-01", "2081-12")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean series of the extracts in ``data_dir`` (lazy; nothing written)."""
    return S.clean_series(tables.monthly_series(spark, data_dir))[0]


def clean_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per series and month; rejected labels go to a quarantine table."""
    raw = tables.monthly_series(spark, data_dir)
    clean_df, quarantine = S.clean_series(raw)
    root = job_root(spark, "clean_monthly_series", data_dir)
    store.publish(quarantine, root, "quarantine")
    path = store.publish(clean_df, root, "clean_series")
    return spark.read.parquet(path)


# Expected-result SQL shared by the series jobs: the clean series as a CTE.
CLEAN_SERIES_CTE = r"""
WITH parsed AS (
  SELECT *, trim(period) AS t FROM monthly_series),
parts AS (
  SELECT *,
    regexp_extract(t, '^([0-9]{4})(?:-([0-9]{1,2})|/([0-9]{2})|-([0-9]{2})-[0-9]{2})$', 1) AS y,
    coalesce(nullif(regexp_extract(t, '^([0-9]{4})(?:-([0-9]{1,2})|/([0-9]{2})|-([0-9]{2})-[0-9]{2})$', 2), ''),
             nullif(regexp_extract(t, '^([0-9]{4})(?:-([0-9]{1,2})|/([0-9]{2})|-([0-9]{2})-[0-9]{2})$', 3), ''),
             nullif(regexp_extract(t, '^([0-9]{4})(?:-([0-9]{1,2})|/([0-9]{2})|-([0-9]{2})-[0-9]{2})$', 4), '')) AS m
  FROM parsed),
labelled AS (
  SELECT *, CASE WHEN y <> '' AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 12
                 THEN y || '-' || lpad(CAST(CAST(m AS INTEGER) AS VARCHAR), 2, '0') END AS cp
  FROM parts),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, cp
                                 ORDER BY loaded_at DESC, period, sales DESC NULLS LAST) AS rn
    FROM labelled WHERE cp IS NOT NULL) WHERE rn = 1),
clean AS (
  SELECT series_id, cp AS period, company_code, sales, loaded_at,
         CAST(substr(cp, 1, 4) AS INTEGER) AS y_, CAST(substr(cp, 6, 2) AS INTEGER) AS m_,
         CAST(substr(cp, 1, 4) AS INTEGER) * 12 + CAST(substr(cp, 6, 2) AS INTEGER) - 1 AS midx
  FROM latest WHERE sales IS NOT NULL AND NOT isnan(sales))
"""

CLEAN_MONTHLY_SERIES_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, company_code, sales, loaded_at FROM clean
"""


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: clean months, first and last month, inner gaps and extract problems."""
    return S.series_extent(tables.monthly_series(spark, data_dir))


SERIES_EXTENT_SQL = CLEAN_SERIES_CTE + """,
ids AS (SELECT series_id, count(*) FILTER (WHERE cp IS NULL) AS n_bad_labels FROM labelled GROUP BY series_id),
loads AS (SELECT series_id, cp, count(DISTINCT loaded_at) AS n FROM labelled WHERE cp IS NOT NULL
          GROUP BY series_id, cp),
restated AS (SELECT series_id, count(*) FILTER (WHERE n >= 2) AS n_restated FROM loads GROUP BY series_id),
incomplete AS (SELECT series_id, count(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS n_incomplete
               FROM latest GROUP BY series_id),
ext AS (SELECT series_id, count(*) AS n_months, min(period) AS first_period, max(period) AS last_period,
               max(midx) - min(midx) + 1 - count(*) AS n_missing FROM clean GROUP BY series_id)
SELECT i.series_id, coalesce(e.n_months, 0) AS n_months, e.first_period, e.last_period,
       coalesce(e.n_missing, 0) AS n_missing, i.n_bad_labels,
       coalesce(r.n_restated, 0) AS n_restated, coalesce(c.n_incomplete, 0) AS n_incomplete
FROM ids i LEFT JOIN ext e USING (series_id) LEFT JOIN restated r USING (series_id)
LEFT JOIN incomplete c USING (series_id)
"""


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months absent from each clean series between its first and last month."""
    return S.missing_months(clean(spark, data_dir))


MISSING_MONTHS_SQL = CLEAN_SERIES_CTE + """,
b AS (SELECT series_id, min(midx) AS lo, max(midx) AS hi FROM clean GROUP BY series_id),
g AS (SELECT series_id, unnest(generate_series(lo + 1, hi - 1)) AS midx FROM b WHERE hi - lo >= 2)
SELECT g.series_id, printf('%04d-%02d', g.midx // 12, g.midx % 12 + 1) AS period
FROM g ANTI JOIN clean c ON c.series_id = g.series_id AND c.midx = g.midx
"""


def fiscal_year_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, fiscal month name, fiscal year and fiscal position of every clean month."""
    return S.fiscal_view(clean(spark, data_dir))


_FISCAL_NAMES_SQL = ("['Baishakh','Jestha','Ashadh','Shrawan','Bhadra','Asoj','Kartik','Mangsir',"
                     "'Poush','Magh','Falgun','Chaitra']")

FISCAL_YEAR_VIEW_SQL = CLEAN_SERIES_CTE + f"""
SELECT series_id, period, sales, y_ AS year, m_ AS month, {_FISCAL_NAMES_SQL}[m_] AS month_name,
  CASE WHEN m_ >= 4 THEN y_ || '-' || (y_ + 1) ELSE (y_ - 1) || '-' || y_ END AS fiscal_year,
  CAST((m_ + 8) % 12 AS INTEGER) AS month_order
FROM clean
"""


def fiscal_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly sales per series and fiscal year, in fiscal order."""
    return S.fiscal_trend(S.fiscal_view(clean(spark, data_dir)))


FISCAL_TREND_PIVOT_SQL = CLEAN_SERIES_CTE + """,
v AS (SELECT series_id, sales, m_,
        CASE WHEN m_ >= 4 THEN y_ || '-' || (y_ + 1) ELSE (y_ - 1) || '-' || y_ END AS fiscal_year FROM clean)
SELECT series_id, fiscal_year,
  max(sales) FILTER (WHERE m_ = 4) AS Shrawan, max(sales) FILTER (WHERE m_ = 5) AS Bhadra,
  max(sales) FILTER (WHERE m_ = 6) AS Asoj, max(sales) FILTER (WHERE m_ = 7) AS Kartik,
  max(sales) FILTER (WHERE m_ = 8) AS Mangsir, max(sales) FILTER (WHERE m_ = 9) AS Poush,
  max(sales) FILTER (WHERE m_ = 10) AS Magh, max(sales) FILTER (WHERE m_ = 11) AS Falgun,
  max(sales) FILTER (WHERE m_ = 12) AS Chaitra, max(sales) FILTER (WHERE m_ = 1) AS Baishakh,
  max(sales) FILTER (WHERE m_ = 2) AS Jestha, max(sales) FILTER (WHERE m_ = 3) AS Ashadh,
  CAST(count(*) AS INTEGER) AS n_months
FROM v GROUP BY series_id, fiscal_year
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-of-month date, year, month, quarter and label weekday of every clean month."""
    return S.calendar_parts(clean(spark, data_dir))


CALENDAR_FEATURES_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, make_date(y_, m_, 1) AS period_date, y_ AS year, m_ AS month,
       CAST((m_ - 1) // 3 + 1 AS INTEGER) AS quarter, CAST(isodow(make_date(y_, m_, 1)) - 1 AS INTEGER) AS weekday
FROM clean
"""


def period_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels such as 2082-Baisakh in the history display's spelling."""
    return S.display_labels(clean(spark, data_dir))


_HISTORY_NAMES_SQL = ("['Baisakh','Jestha','Ashadh','Shrawan','Bhadra','Ashoj','Kartik','Mangsir',"
                      "'Poush','Magh','Falgun','Chaitra']")

PERIOD_DISPLAY_LABELS_SQL = CLEAN_SERIES_CTE + f"""
SELECT series_id, period, {_HISTORY_NAMES_SQL}[m_] AS month_name,
       substr(period, 1, 4) || '-' || {_HISTORY_NAMES_SQL}[m_] AS display_label
FROM clean
"""


def recent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last twelve months of every series."""
    return S.recent(clean(spark, data_dir), 12)


RECENT_PERIODS_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, sales, position FROM (
  SELECT series_id, period, sales,
         CAST(row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS INTEGER) AS position
  FROM clean) WHERE position <= 12
"""


def period_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean series restricted to the short-history window 2077-01 to 2081-12."""
    return S.restrict_periods(clean(spark, data_dir), *SHORT_HISTORY)


PERIOD_WINDOW_SERIES_SQL = CLEAN_SERIES_CTE + """
SELECT series_id, period, company_code, sales, loaded_at FROM clean
WHERE midx BETWEEN 2077 * 12 AND 2081 * 12 + 11
"""


def trailing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state a forecast starts from: last month and value, recent means, history mean."""
    return S.trailing_state(clean(spark, data_dir))


TRAILING_STATE_SQL = CLEAN_SERIES_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rn FROM clean)
SELECT series_id, max(period) FILTER (WHERE rn = 1) AS last_period,
       max(sales) FILTER (WHERE rn = 1) AS last_sales,
       avg(sales) FILTER (WHERE rn <= 3) AS mean_last_3, avg(sales) FILTER (WHERE rn <= 6) AS mean_last_6,
       avg(sales) AS history_mean, count(*) AS n_months
FROM r GROUP BY series_id
"""


def history_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' history as parallel text arrays of month labels and sales."""
    return S.history_payload(clean(spark, data_dir))


def future_period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six months to forecast for each series, with calendar parts."""
    return S.future_periods(clean(spark, data_dir), 6)


FUTURE_PERIOD_GRID_SQL = CLEAN_SERIES_CTE + """,
l AS (SELECT series_id, max(midx) AS last FROM clean GROUP BY series_id),
g AS (SELECT series_id, CAST(unnest(generate_series(1, 6)) AS INTEGER) AS step, last FROM l)
SELECT series_id, step, printf('%04d-%02d', (last + step) // 12, (last + step) % 12 + 1) AS period,
       CAST((last + step) // 12 AS INTEGER) AS year, CAST((last + step) % 12 + 1 AS INTEGER) AS month,
       CAST(((last + step) % 12) // 3 + 1 AS INTEGER) AS quarter
FROM g
"""
