"""Jobs over the invoice ledger: current state, validation, audits and the local calendar."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import ledger
from salescast.plans.common import calendar, current_lines, job_root, publish_and_read
from salescast.session import join_path
from salescast.sources import buckets, store, tables


def current_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge line revisions into the current-state table (upserted, keyed by line_id)."""
    lines = tables.invoice_lines(spark, data_dir)
    return upsert_current_lines(lines, job_root(spark, "current_invoice_lines", data_dir))


def upsert_current_lines(new_rows: DataFrame, root: str, width: int = buckets.BUCKET_KEYS) -> DataFrame:
    """Upsert line versions into the committed current-lines table at ``root``.

    A line is replaced only by a higher revision.  The table is kept in buckets of
    ``width`` neighbouring line numbers; only buckets with a new or changed line are read,
    merged and written anew.  They are committed together afterwards, so a stop before the
    commit leaves the previous table in force and a rerun neither loses nor duplicates lines.
    """
    spark = new_rows.sparkSession
    marker = join_path(root, "_LINES.json")
    folders = json.loads(store.read_text(spark, marker) or "{}")
    incoming = ledger.current_lines(new_rows)
    schema = incoming.schema
    if folders:
        stored = buckets.read_buckets(spark, folders, schema, buckets.buckets_in(new_rows, "line_id", width))
        changed = buckets.newer_rows(incoming, stored, "line_id", "revision").drop("stored").persist()
        touched = buckets.buckets_in(changed, "line_id", width)
        kept = buckets.read_buckets(spark, folders, schema, touched).join(changed.select("line_id"), "line_id", "left_anti")
        merged = kept.unionByName(changed)
    else:
        touched, merged = None, incoming
    if touched != []:
        folders |= buckets.write_buckets(merged, join_path(root, "lines"), "line_id", width)
        store.write_text(spark, marker, json.dumps(folders))
    if touched is not None:
        changed.unpersist()
    return buckets.read_buckets(spark, folders, schema)


CURRENT_INVOICE_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
  FROM invoice_lines) WHERE rn = 1
"""


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line versions the ledger sent more than once, with their copy count."""
    return ledger.duplicate_versions(tables.invoice_lines(spark, data_dir))


DUPLICATE_LINE_REPORT_SQL = """
SELECT line_id, revision, count(*) AS copies FROM invoice_lines
GROUP BY line_id, revision HAVING count(*) >= 2
"""


def bs_period_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local year, month, day and period of each current line's sales date."""
    lookup = calendar(spark, data_dir)
    lines = current_lines(spark, data_dir).select("line_id", "sales_date")
    return (ledger.attach_local_month(lines, lookup, columns=("local_year", "local_month", "local_day",
                                                              "period"))
            .select("line_id", "local_year", "local_month", "local_day", "period"))


BS_PERIOD_ASSIGNMENT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1)
SELECT c.line_id, m.local_year, m.local_month,
       CAST(c.sales_date - m.start_date AS INTEGER) + 1 AS local_day, m.period
FROM cur c LEFT JOIN bs_months m
  ON c.sales_date >= m.start_date AND c.sales_date < m.start_date + m.n_days
"""


def invoice_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first failed rule of each current line; valid and quarantined lines are written apart."""
    lookup = calendar(spark, data_dir)
    checked = ledger.validate_lines(current_lines(spark, data_dir), tables.companies(spark, data_dir), lookup)
    written = publish_and_read(checked, "invoice_line_validation", data_dir, "checked_lines")
    root = job_root(spark, "invoice_line_validation", data_dir)
    store.publish(written.filter(F.col("reason") == "valid").drop("reason"), root, "clean_lines")
    store.publish(written.filter(F.col("reason") != "valid"), root, "quarantine_lines")
    return written.select("line_id", "reason")


INVOICE_LINE_VALIDATION_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1)
SELECT c.line_id,
  CASE WHEN c.company_code IS NULL THEN 'no_company'
       WHEN NOT EXISTS (SELECT 1 FROM companies k WHERE k.company_code = c.company_code) THEN 'unknown_company'
       WHEN c.sales_date IS NULL THEN 'no_date'
       WHEN NOT EXISTS (SELECT 1 FROM bs_months m WHERE c.sales_date >= m.start_date
                        AND c.sales_date < m.start_date + m.n_days) THEN 'date_outside_calendar'
       WHEN c.deleted_flag IS NULL OR c.deleted_flag NOT IN ('N', 'Y') THEN 'bad_flag'
       WHEN c.quantity IS NULL THEN 'no_quantity'
       WHEN c.net_gross_rate IS NULL THEN 'no_rate'
       ELSE 'valid' END AS reason
FROM cur c
"""


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live original entries per company and local month, and those entered after it closed."""
    return ledger.late_entries(tables.invoice_lines(spark, data_dir), calendar(spark, data_dir))


LATE_ENTRY_REPORT_SQL = """
WITH orig AS (SELECT DISTINCT * FROM invoice_lines WHERE revision = 1),
kept AS (
  SELECT o.*, m.period, m.start_date + m.n_days - 1 AS last_day
  FROM orig o JOIN bs_months m
    ON o.sales_date >= m.start_date AND o.sales_date < m.start_date + m.n_days
  WHERE o.deleted_flag = 'N' AND o.company_code IS NOT NULL AND o.sales_date IS NOT NULL)
SELECT company_code, period, count(*) AS n_lines,
  count(*) FILTER (WHERE CAST(entered_at AS DATE) > last_day) AS n_late,
  CAST(sum(CASE WHEN CAST(entered_at AS DATE) > last_day
           THEN coalesce(quantity * net_gross_rate, 0) ELSE 0 END) AS DECIMAL(38,4)) AS late_value,
  CAST(coalesce(max(CASE WHEN CAST(entered_at AS DATE) > last_day
           THEN date_diff('day', last_day, CAST(entered_at AS DATE)) END), 0) AS INTEGER) AS max_days_late
FROM kept GROUP BY company_code, period
"""


def deleted_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted against kept lines and value per company and local month."""
    return ledger.deletion_audit(current_lines(spark, data_dir), calendar(spark, data_dir))


DELETED_SHARE_REPORT_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1),
kept AS (
  SELECT c.*, m.period FROM cur c JOIN bs_months m
    ON c.sales_date >= m.start_date AND c.sales_date < m.start_date + m.n_days
  WHERE c.company_code IS NOT NULL)
SELECT company_code, period, count(*) AS n_lines,
  count(*) FILTER (WHERE deleted_flag = 'N') AS n_live,
  count(*) FILTER (WHERE deleted_flag = 'Y') AS n_deleted,
  count(*) FILTER (WHERE deleted_flag IS NULL OR deleted_flag NOT IN ('N', 'Y')) AS n_other,
  CAST(sum(CASE WHEN deleted_flag = 'Y' THEN coalesce(quantity * net_gross_rate, 0) ELSE 0 END)
       AS DECIMAL(38,4)) AS deleted_value,
  (count(*) FILTER (WHERE deleted_flag = 'Y'))::DOUBLE / count(*) AS deleted_share
FROM kept GROUP BY company_code, period
"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, quantity and value per invoice from its current live lines."""
    return ledger.invoice_totals(current_lines(spark, data_dir))


INVOICE_TOTALS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY revision DESC) AS rn
    FROM invoice_lines) WHERE rn = 1),
kept AS (SELECT * FROM cur WHERE deleted_flag = 'N'),
firsts AS (
  SELECT invoice_no, company_code, outlet_id, sales_date FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY line_no, line_id) AS rn FROM kept)
  WHERE rn = 1)
SELECT k.invoice_no, f.company_code, f.outlet_id, f.sales_date, count(*) AS n_lines,
  CAST(sum(k.quantity) AS DECIMAL(38,2)) AS quantity,
  CAST(sum(coalesce(k.quantity * k.net_gross_rate, 0)) AS DECIMAL(38,4)) AS value
FROM kept k JOIN firsts f USING (invoice_no)
GROUP BY k.invoice_no, f.company_code, f.outlet_id, f.sales_date
"""
