"""Jobs that roll current invoice lines up into monthly sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.periods import period_key
from salescast.functions.values import decimal_sum, line_value
from salescast.operators import sales
from salescast.plans.common import calendar, current_lines, job_root
from salescast.session import join_path
from salescast.sources import store, tables

# Companies pooled into the single series of the monthly sales extract.
EXTRACT_COMPANIES = ["06", "0"]

_CURRENT = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1),
kept AS (
  SELECT c.*, m.period, coalesce(c.quantity * c.net_gross_rate, 0) AS value
  FROM cur c JOIN bs_months m
    ON c.sales_date >= m.start_date AND c.sales_date < m.start_date + m.n_days
  WHERE c.deleted_flag = 'N' AND c.company_code IS NOT NULL)
"""


def monthly_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled monthly sales of companies 06 and 0, also written as a headed CSV ordered by month."""
    out = sales.pooled_monthly_sales(current_lines(spark, data_dir), calendar(spark, data_dir),
                                     EXTRACT_COMPANIES)
    csv_dir = join_path(job_root(spark, "monthly_sales_extract", data_dir), store.new_name("csv"))
    store.write_headed_csv(out, csv_dir, order_by=["BS_YEAR_MONTH"])
    return out


MONTHLY_SALES_EXTRACT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1)
SELECT m.period AS BS_YEAR_MONTH,
       CAST(sum(coalesce(c.quantity * c.net_gross_rate, 0)) AS DECIMAL(38,4)) AS SALES_VALUE
FROM cur c LEFT JOIN bs_months m
  ON c.sales_date >= m.start_date AND c.sales_date < m.start_date + m.n_days
WHERE c.deleted_flag = 'N' AND c.company_code IN ('06', '0')
GROUP BY m.period
"""


def company_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales and line count per company and local month."""
    return sales.company_monthly_sales(current_lines(spark, data_dir), calendar(spark, data_dir))


COMPANY_MONTHLY_SALES_SQL = _CURRENT + """
SELECT company_code, period, CAST(sum(value) AS DECIMAL(38,4)) AS sales, count(*) AS n_lines
FROM kept GROUP BY company_code, period
"""


def reporting_group_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per reporting group and local month, companies grouped as the companies table says."""
    return sales.group_monthly_sales(current_lines(spark, data_dir), calendar(spark, data_dir),
                                     tables.companies(spark, data_dir))


REPORTING_GROUP_MONTHLY_SALES_SQL = _CURRENT + """
SELECT g.reporting_group, k.period, CAST(sum(k.value) AS DECIMAL(38,4)) AS sales,
       count(DISTINCT k.company_code) AS n_companies
FROM kept k JOIN companies g ON k.company_code = g.company_code
GROUP BY g.reporting_group, k.period
"""


def outlet_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and distinct invoices per company, outlet and local month."""
    return sales.outlet_monthly_series(current_lines(spark, data_dir), calendar(spark, data_dir))


OUTLET_MONTHLY_SERIES_SQL = _CURRENT + """
SELECT company_code, outlet_id, period, CAST(sum(value) AS DOUBLE) AS sales,
       count(DISTINCT invoice_no) AS n_invoices
FROM kept WHERE outlet_id IS NOT NULL GROUP BY company_code, outlet_id, period
"""


def fiscal_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company sales per fiscal year (from local month 4) and growth over the year before."""
    return sales.fiscal_year_totals(company_monthly_sales(spark, data_dir))


FISCAL_YEAR_TOTALS_SQL = _CURRENT + """,
monthly AS (SELECT company_code, period, sum(value) AS sales FROM kept GROUP BY company_code, period),
fy AS (
  SELECT company_code,
    CASE WHEN CAST(substr(period, 6, 2) AS INT) >= 4 THEN CAST(substr(period, 1, 4) AS INT)
         ELSE CAST(substr(period, 1, 4) AS INT) - 1 END AS fy_start, sales FROM monthly),
tot AS (SELECT company_code, fy_start, CAST(sum(sales) AS DECIMAL(38,4)) AS total, count(*) AS n_months
        FROM fy GROUP BY company_code, fy_start)
SELECT t.company_code, t.fy_start || '-' || (t.fy_start + 1) AS fiscal_year, t.total, t.n_months,
       p.total AS prev_total,
       CASE WHEN p.total IS NULL OR p.total = 0 THEN NULL
            ELSE CAST(t.total AS DOUBLE) / CAST(p.total AS DOUBLE) - 1 END AS growth
FROM tot t LEFT JOIN tot p ON p.company_code = t.company_code AND p.fy_start = t.fy_start - 1
"""


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company monthly sales against the same local month a year earlier."""
    return sales.year_over_year(company_monthly_sales(spark, data_dir))


YEAR_OVER_YEAR_GROWTH_SQL = _CURRENT + """,
monthly AS (SELECT company_code, period, CAST(sum(value) AS DECIMAL(38,4)) AS sales,
                   CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1 AS midx
            FROM kept GROUP BY company_code, period)
SELECT a.company_code, a.period, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales = 0 THEN NULL ELSE CAST(a.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) - 1 END AS growth
FROM monthly a JOIN monthly b ON a.company_code = b.company_code AND b.midx = a.midx - 12
"""


def top_outlets_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling outlets of each company in each fiscal year."""
    return sales.top_outlets(outlet_monthly_series(spark, data_dir), k=10)


TOP_OUTLETS_BY_FISCAL_YEAR_SQL = _CURRENT + """,
om AS (SELECT company_code, outlet_id, period, CAST(sum(value) AS DOUBLE) AS sales
       FROM kept WHERE outlet_id IS NOT NULL GROUP BY company_code, outlet_id, period),
fy AS (
  SELECT company_code, outlet_id,
    CASE WHEN CAST(substr(period, 6, 2) AS INT) >= 4 THEN CAST(substr(period, 1, 4) AS INT)
         ELSE CAST(substr(period, 1, 4) AS INT) - 1 END AS fy_start, sales FROM om),
yearly AS (SELECT company_code, fy_start || '-' || (fy_start + 1) AS fiscal_year, outlet_id,
                  sum(sales) AS sales FROM fy GROUP BY ALL)
SELECT * FROM (
  SELECT company_code, fiscal_year,
         CAST(row_number() OVER (PARTITION BY company_code, fiscal_year ORDER BY sales DESC, outlet_id)
              AS INTEGER) AS rank, outlet_id, sales
  FROM yearly) WHERE rank <= 10
"""


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers and walk-in lines per company and local month."""
    return sales.monthly_active_customers(current_lines(spark, data_dir), calendar(spark, data_dir))


MONTHLY_ACTIVE_CUSTOMERS_SQL = _CURRENT + """
SELECT company_code, period, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS walk_in_lines
FROM kept GROUP BY company_code, period
"""


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct customers per company and local month."""
    return sales.approx_monthly_active_customers(current_lines(spark, data_dir), calendar(spark, data_dir))


def line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of live line values per company."""
    return sales.line_value_quantiles(current_lines(spark, data_dir))


def monthly_sales_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each company month was when it closed and in each of the twelve months after."""
    return sales.sales_vintages(tables.invoice_lines(spark, data_dir), calendar(spark, data_dir))


# Works out the ledger anew for every close of a month, and picks the periods that are 0 to 12 months old then.
MONTHLY_SALES_VINTAGES_SQL = """
WITH months AS (SELECT period, start_date, start_date + n_days AS next_start, start_date + n_days - 1 AS last_day,
                       row_number() OVER (ORDER BY start_date) AS m FROM bs_months),
closes AS (SELECT last_day, m FROM months WHERE last_day < (SELECT CAST(max(entered_at) AS DATE) FROM invoice_lines)),
known AS (
  SELECT * FROM (
    SELECT l.*, c.m AS close, row_number() OVER (PARTITION BY l.line_id, c.m ORDER BY l.revision DESC) AS rn
    FROM invoice_lines l JOIN closes c ON CAST(l.entered_at AS DATE) <= c.last_day) WHERE rn = 1),
latest AS (SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn FROM invoice_lines l) WHERE rn = 1),
final AS (
  SELECT company_code, period, CAST(sum(coalesce(quantity * net_gross_rate, 0)) AS DECIMAL(38,4)) AS latest_sales
  FROM latest JOIN months ON sales_date >= start_date AND sales_date < next_start
  WHERE deleted_flag = 'N' AND company_code IS NOT NULL GROUP BY ALL),
aged AS (
  SELECT k.company_code, p.period, CAST(k.close - p.m AS INTEGER) AS age,
         CAST(sum(coalesce(k.quantity * k.net_gross_rate, 0)) AS DECIMAL(38,4)) AS sales, count(*) AS n_lines
  FROM known k JOIN months p ON k.sales_date >= p.start_date AND k.sales_date < p.next_start AND k.close - p.m BETWEEN 0 AND 12
  WHERE k.deleted_flag = 'N' AND k.company_code IS NOT NULL GROUP BY ALL)
SELECT a.company_code, a.period, a.age, a.sales, a.n_lines, f.latest_sales,
       CAST(a.sales AS DOUBLE) / nullif(CAST(f.latest_sales AS DOUBLE), 0) AS share_known
FROM aged a LEFT JOIN final f USING (company_code, period)
"""


def gregorian_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company sales by Gregorian month, for comparison with partners who don't use the local calendar."""
    kept = sales.kept_company_lines(current_lines(spark, data_dir), calendar(spark, data_dir))
    return (kept.groupBy("company_code", period_key("sales_date").alias("gregorian_month"))
            .agg(decimal_sum(line_value()).alias("sales"), F.count("*").alias("n_lines")))


GREGORIAN_MONTHLY_SALES_SQL = _CURRENT + """
SELECT company_code, strftime(sales_date, '%Y-%m') AS gregorian_month, CAST(sum(value) AS DECIMAL(38,4)) AS sales, count(*) AS n_lines
FROM kept GROUP BY ALL
"""
