"""Partition sizing for jobs whose per-task cost has a large fixed part."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sized(data: DataFrame, rows_per_partition: int, max_partitions: int | None = None) -> DataFrame:
    """Repartition to about ``rows_per_partition`` rows per partition, at most ``max_partitions``.

    Boosting rounds and per-tree scoring pay a fixed cost per task, so tiny
    partitions waste time; forests do heavy work per row (every tree visits
    it), so they want every core busy even on modest inputs.
    """
    n = data.count()
    target = max(1, -(-n // rows_per_partition))
    if max_partitions:
        target = min(target, max_partitions)
    return data.repartition(target) if target != data.rdd.getNumPartitions() else data
