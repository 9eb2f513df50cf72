"""Shared pieces of the jobs: input loading and publishing of result tables."""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import ledger
from salescast.session import work_dir
from salescast.sources import store, tables


def data_key(data_dir: str) -> str:
    """A short stable name for an input folder, so jobs over different inputs never share tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of one job's tables over the input in ``data_dir``."""
    return work_dir(spark, "jobs", job, data_key(data_dir))


def publish_and_read(df: DataFrame, job: str, data_dir: str, name: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the next version of ``job/name`` and return the written table.

    Reading the written files back cuts the lineage, so later stages of a job
    start from storage instead of recomputing the plan, and a lost executor
    only costs the stage it was running.
    """
    spark = df.sparkSession
    root = job_root(spark, job, data_dir)
    path = store.publish(df, root, name, partition_by=partition_by)
    return spark.read.parquet(path)


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (highest-revision) invoice lines of the ledger in ``data_dir``."""
    return ledger.current_lines(tables.invoice_lines(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> ledger.CalendarLookup:
    return _calendar_cached(spark, data_dir, store.input_fingerprint(spark, [tables.table_path(data_dir, "bs_months")]))


@lru_cache(maxsize=16)
def _calendar_cached(spark: SparkSession, data_dir: str, version: str) -> ledger.CalendarLookup:
    # Validation runs two small actions over the calendar; the validated
    # lookup is reused by every job of the session on the same version of it.
    return ledger.calendar_lookup(tables.bs_months(spark, data_dir))
