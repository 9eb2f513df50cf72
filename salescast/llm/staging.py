"""Intermediate tables in the shared folder, so that later steps never recompute earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from salescast.session import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    A lost executor then costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores behind it if ``columns`` has it already, in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
