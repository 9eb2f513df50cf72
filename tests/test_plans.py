"""Plan shape: feature and question plans stay in the JVM and never gather into one partition."""

import pytest

from datasets import data_dir
from salescast.plans import  sales_jobs

DATA = data_dir("sf0.001")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_join_is_broadcast_and_scan_pruned(spark):
    plan = physical_plan(sales_jobs.company_monthly_sales(spark, DATA))
    assert "BroadcastHashJoin" in plan
    assert "line_note" not in plan
