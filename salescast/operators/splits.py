"""Train/test splits and cross-validation folds that never depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.selection import kth_smallest


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def time_split(df: DataFrame, test_fraction: float = 0.2, keys="series_id", order: str = "period") -> DataFrame:
    """Unshuffled holdout: the last ``ceil(f * n)`` rows of each series are ``test``.

    A one-row series is all test.  Each series' split depends only on its own rows.
    """
    k = _keys(keys)
    w = Window.partitionBy(*k).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*k))
    n_test = F.ceil(F.lit(test_fraction) * n)
    return df.withColumn("split", F.when(F.row_number().over(w) > n - n_test, "test").otherwise("train"))


def hashed_split(df: DataFrame, id_cols: list[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Shuffled, repeatable split: a row is test when the hash of its id and the seed falls low.

    The split of a row depends only on its id columns and the seed, so reruns,
    repartitioning and added rows never move it.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < int(test_fraction * 1_000_000), "test").otherwise("train"))


def exact_split(df: DataFrame, id_cols: list[str], test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Shuffled, repeatable split of exact size: the rows with the lowest id hashes, a ``test_fraction`` rounded up, are test.

    Rows are told apart by their ids, so equal ids would go to the same side.
    """
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]))
    rank = df.agg(F.lit("all").alias("_all"), F.ceil(F.count("*") * F.lit(test_fraction)).alias("k"))
    cut = kth_smallest(hashed.withColumn("_all", F.lit("all")), rank, ["_all"], "_hash", F.shiftright("_hash", 48)).first()
    split = F.when(F.col("_hash") <= F.lit(cut["_hash"] if cut else None), "test").otherwise("train")
    return hashed.withColumn("split", split).drop("_hash")


def contiguous_folds(df: DataFrame, k: int = 5, keys="series_id", order: str = "period") -> DataFrame:
    """Contiguous unshuffled folds 0..k-1 per series, larger folds first.

    With fewer than ``k`` rows each row is its own fold.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(order)
    return df.withColumn("fold", (F.ntile(k).over(w) - 1).cast("int"))
