"""Large keyed tables kept in buckets of neighbouring keys, so that a change rewrites only the buckets it touches.

Each bucket lies in a folder of its own and is never changed in place.  Which folder
is in force is a small mapping that the caller commits together with whatever must
agree with it; folders that no committed mapping names are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.session import join_path
from salescast.sources import store

BUCKET_KEYS = 1_000_000  # keys are handed out in order, so a bucket has at most this many rows and their number grows with the table

Folders = dict[str, str]  # a bucket's first key -> where its rows are


def bucket_of(key: str, width: int = BUCKET_KEYS) -> Column:
    """The first key of the bucket that ``key`` belongs to."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def buckets_in(rows: DataFrame, key: str, width: int = BUCKET_KEYS) -> list[str]:
    """The buckets that ``rows`` fall into, one small value for each."""
    return sorted(str(r[0]) for r in rows.select(bucket_of(key, width)).distinct().collect())


def write_buckets(rows: DataFrame, root: str, key: str, width: int = BUCKET_KEYS) -> Folders:
    """Write ``rows``, the whole new content of their buckets, under ``root``; nothing is in force yet."""
    return _write(rows.withColumn("bucket", bucket_of(key, width)).repartition("bucket"), root)


def merge_buckets(stored: DataFrame, incoming: DataFrame, root: str, key: str, version: str, width: int = BUCKET_KEYS) -> Folders:
    """Write each key's row of the highest version, the stored one if none is higher, as ``write_buckets`` does.

    ``stored`` is all that the buckets of ``incoming`` hold.  Rows are shuffled once, to the task that writes their bucket.
    """
    both = stored.withColumn("new", F.lit(False)).unionByName(incoming.withColumn("new", F.lit(True)))
    best = Window.partitionBy("bucket", key).orderBy(F.col(version).desc(), "new")
    placed = both.withColumn("bucket", bucket_of(key, width)).repartition("bucket")
    return _write(placed.withColumn("place", F.row_number().over(best)).filter("place = 1").drop("place", "new"), root)


def _write(placed: DataFrame, root: str) -> Folders:
    path = join_path(root, store.new_name("rows"))
    placed.write.partitionBy("bucket").parquet(path)
    names = [n for n in store.folder_names(placed.sparkSession, path) if n.startswith("bucket=")]
    return {name.removeprefix("bucket="): join_path(path, name) for name in names}


def read_buckets(spark: SparkSession, folders: Folders, schema, only: list[str] | None = None) -> DataFrame:
    """The rows of all buckets, or of those in ``only``."""
    paths = [path for bucket, path in sorted(folders.items()) if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newer_rows(incoming: DataFrame, stored: DataFrame, key: str, version: str) -> DataFrame:
    """``incoming`` rows whose key isn't stored or has a lower version there, with the stored row as ``stored``, if any."""
    old = stored.select(F.col(key), F.struct(*stored.columns).alias("stored"))
    return (incoming.join(old, key, "left")
            .filter(F.col("stored").isNull() | (F.col(version) > F.col(f"stored.{version}"))))
