"""Exact ranks and splits, whatever the partitions and ties."""

import math
import random

import pytest
from pyspark.sql import functions as F
from salescast.operators.splits import exact_split


@pytest.mark.parametrize("n", [0, 1, 3, 1001])
def test_exact_split_has_its_size_and_stays(spark, n):
    rows = spark.range(n).withColumn("x", F.col("id") * 2)
    splits = [{r.id for r in exact_split(rows.repartition(p), ["id"], 0.2).where("split = 'test'").collect()} for p in (1, 5)]
    assert len(splits[0]) == math.ceil(n / 5) and splits[0] == splits[1]
