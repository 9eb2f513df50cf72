"""Incremental and streaming monthly sales equal the batch totals, whatever the batching or restarts."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from oracle import normalised
from salescast.plans import ledger_jobs, sales_jobs
from salescast.plans.common import calendar
from salescast.sources import buckets, tables
from salescast.streaming.refresh import MonthlySalesState, incremental_refresh

DATA = data_dir("sf0.001")


def scratch(spark):
    return tempfile.mkdtemp(prefix="incremental-test-")


def rows(df):
    return normalised([tuple(r) for r in df.select("company_code", "period", "sales", "n_lines").collect()])


def test_incremental_refresh_equals_batch_and_resumes(spark):
    expected = rows(sales_jobs.company_monthly_sales(spark, DATA))
    lines = tables.invoice_lines(spark, DATA)
    lookup = calendar(spark, DATA)
    root = scratch(spark)
    first = lines.filter(F.col("entered_at") < F.lit("2020-01-01").cast("timestamp_ntz"))
    # A first run sees only older lines, then stops; the rerun resumes from its mark.
    incremental_refresh(spark, first, lookup, root, n_batches=3)
    state = MonthlySalesState(spark, root, lookup)
    assert state.high_water_mark() is not None
    incremental_refresh(spark, lines, lookup, root, n_batches=5)
    assert rows(state.totals()) == expected


def test_replayed_batch_is_not_counted_twice(spark):
    lines = tables.invoice_lines(spark, DATA)
    lookup = calendar(spark, DATA)
    state = MonthlySalesState(spark, scratch(spark), lookup)
    assert state.apply(lines, batch_id=0)
    before = rows(state.totals())
    assert not state.apply(lines, batch_id=0)
    # The same rows under a new batch id change nothing either: no revision is higher.
    assert state.apply(lines, batch_id=1)
    assert rows(state.totals()) == before == rows(sales_jobs.company_monthly_sales(spark, DATA))


def test_small_batch_rewrites_only_its_buckets(spark):
    """Corrections of two neighbouring lines, one of them deleted, leave all other buckets as they were."""
    lines = tables.invoice_lines(spark, DATA)
    state = MonthlySalesState(spark, scratch(spark), calendar(spark, DATA), width=500)
    state.apply(lines)
    before = state.marker()["lines"]
    assert len(before) > 5
    live = ledger_jobs.current_lines(spark, DATA).filter("deleted_flag = 'N' and company_code is not null and sales_date is not null")
    first = live.agg(F.min("line_id")).first()[0]
    fixed = (live.filter(F.col("line_id").between(first, first + 3)).withColumn("revision", F.lit(9))
             .withColumn("deleted_flag", F.when(F.col("line_id") == first, "Y").otherwise("N")).withColumn("quantity", F.lit(7).cast("decimal(12,2)")))
    state.apply(fixed)
    after = state.marker()["lines"]
    assert [b for b in after if after[b] != before.get(b)] == [str(first - first % 500)]
    whole = MonthlySalesState(spark, scratch(spark), calendar(spark, DATA))
    whole.apply(lines.unionByName(fixed))
    assert rows(state.totals()) == rows(whole.totals()) != rows(sales_jobs.company_monthly_sales(spark, DATA))


def test_current_lines_upsert_in_parts_equals_the_whole(spark):
    lines, root = tables.invoice_lines(spark, DATA), scratch(spark)
    for part in ("revision = 2", "line_id % 3 = 0", "true", "line_id % 2 = 1"):
        merged = ledger_jobs.upsert_current_lines(lines.filter(part), root, width=1000)
    assert merged.exceptAll(ledger_jobs.current_lines(spark, DATA)).isEmpty()
    assert merged.count() == lines.select("line_id").distinct().count()


def test_merged_buckets_keep_the_highest_version(spark):
    schema, root = "id long, version int, text string", scratch(spark)
    stored = spark.createDataFrame([(1, 1, "old"), (2, 5, "old"), (3, 2, "old")], schema)
    incoming = spark.createDataFrame([(1, 2, "new"), (2, 4, "new"), (3, 2, "new"), (14, 1, "new")], schema)
    folders = buckets.merge_buckets(stored, incoming, root, "id", "version", width=10)
    assert sorted(folders) == ["0", "10"]
    kept = sorted(tuple(r) for r in buckets.read_buckets(spark, folders, schema).collect())
    assert kept == [(1, 2, "new"), (2, 5, "old"), (3, 2, "old"), (14, 1, "new")]


def test_current_lines_merge_is_idempotent(spark):
    once = ledger_jobs.current_invoice_lines(spark, DATA)
    again = ledger_jobs.current_invoice_lines(spark, DATA)
    assert once.count() == again.count() == tables.invoice_lines(spark, DATA).select("line_id").distinct().count()
