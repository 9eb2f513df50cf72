"""Approximate and randomised jobs stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from salescast.plans import feature_jobs, sales_jobs
from salescast.plans.common import current_lines

DATA = data_dir("sf0.01")
DATASETS = [data_dir(d) for d in ("sf0.01", "odd")]


@pytest.mark.parametrize("path", DATASETS)
def test_approx_customers_within_tolerance(spark, path):
    exact = {(r["company_code"], r["period"]): r["customers"]
             for r in sales_jobs.monthly_active_customers(spark, path).collect()}
    approx = {(r["company_code"], r["period"]): r["customers_est"]
              for r in sales_jobs.approx_monthly_active_customers(spark, path).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v + 2 for k, v in exact.items())


@pytest.mark.parametrize("path", DATASETS)
def test_quantiles_rank_error(spark, path):
    got = {r["company_code"]: r for r in sales_jobs.line_value_quantiles(spark, path).collect()}
    values = (current_lines(spark, path)
              .filter((F.col("deleted_flag") == "N") & F.col("company_code").isNotNull()
                      & F.col("quantity").isNotNull() & F.col("net_gross_rate").isNotNull())
              .select("company_code", (F.col("quantity") * F.col("net_gross_rate")).cast("double").alias("v"))
              .toPandas())
    for code, g in values.groupby("company_code"):
        v = np.sort(g["v"].to_numpy())
        n = len(v)
        row = got[code]
        assert row["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = np.searchsorted(v, row[col], side="left")
            hi = np.searchsorted(v, row[col], side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (code, col)


def test_hashed_split_is_stable_and_near_twenty_percent(spark):
    a = feature_jobs.hashed_random_split(spark, DATA)
    b = feature_jobs.hashed_random_split(spark, DATA).repartition(3)
    joined = a.join(b.withColumnRenamed("split", "other"), ["series_id", "period"])
    assert joined.filter(F.col("split") != F.col("other")).count() == 0
    big = spark.range(20000).select(F.col("id").alias("series_id"), F.lit("2081-01").alias("period"))
    from salescast.operators import splits
    share = splits.hashed_split(big, ["series_id", "period"], 0.2, 42).filter("split = 'test'").count() / 20000
    assert 0.19 <= share <= 0.21
