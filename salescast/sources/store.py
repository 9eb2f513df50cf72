"""Versioned tables in shared storage, plus CSV and JSON sinks.

A table is a folder of immutable versions.  ``publish`` writes a new version
under a fresh name and only then writes a small commit marker naming it, so a
job stopped half way leaves an uncommitted folder that readers never see, and a
rerun simply writes another version.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.session import join_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, hpath = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit marker or a spec) beside its place, then rename it into place.

    A reader sees the old text or the new one, on any file system Spark can reach.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, target = _fs(spark, path)
    new = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(new, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(fs.makeQualified(new), fs.makeQualified(target), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def new_name(prefix: str) -> str:
    """A folder name no earlier run used."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def _marker(root: str, name: str) -> str:
    return join_path(root, name, "_CURRENT.json")


def current_version(spark: SparkSession, root: str, name: str) -> dict | None:
    text = read_text(spark, _marker(root, name))
    return json.loads(text) if text else None


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
            extra: dict | None = None) -> str:
    """Write ``df`` as the next committed version of table ``name``; returns its path."""
    spark = df.sparkSession
    previous = current_version(spark, root, name)
    number = (previous["version"] + 1) if previous else 1
    path = join_path(root, name, f"v{number:06d}-{uuid.uuid4().hex[:8]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    marker = {"version": number, "path": path}
    if extra:
        marker.update(extra)
    write_text(spark, _marker(root, name), json.dumps(marker))
    return path


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The committed version of table ``name``, or None before the first commit."""
    marker = current_version(spark, root, name)
    if marker is None:
        return None
    return spark.read.parquet(marker["path"])


def write_headed_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """A headed CSV with no index column, rows in ``order_by`` order.

    Sorting is a range-partitioned global sort, so on a cluster the output is
    several part files whose concatenation in name order is the ordered table.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_json_records(df: DataFrame, path: str) -> str:
    """One JSON record per row (the records orientation), NULL fields kept."""
    (df.write.mode("errorifexists").option("ignoreNullFields", False).json(path))
    return path


def to_json_records(df: DataFrame, column: str = "record") -> DataFrame:
    """Each row as one JSON text, for handing answers to a caller row by row."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times).

    It changes whenever an input file is added, replaced or rewritten, so it
    can key results derived from those inputs.
    """
    import hashlib

    entries = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        it = fs.listFiles(hpath, True)
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:16]


def source_fingerprint(package_dir: str) -> str:
    """A digest of a package's Python source, so results keyed by it follow code changes."""
    import hashlib

    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package_dir)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode("utf-8"))
                    h.update(fh.read())
    return h.hexdigest()[:16]
