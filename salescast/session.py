"""Session settings and the shared working folder for written tables and models."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for; callers on a cluster size shuffle
# partitions to their data instead of the local default below.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, app_name: str = "salescast") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SCRATCH: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only
    a local-mode session without the setting gets a fresh scratch folder, one
    for the whole application.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to shared storage the "
            "executors can reach before running salescast jobs on a cluster"
        )
    if sc.applicationId not in _SCRATCH:
        _SCRATCH[sc.applicationId] = tempfile.mkdtemp(prefix="salescast-")
        sc.setCheckpointDir(_SCRATCH[sc.applicationId])
    return _SCRATCH[sc.applicationId]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root for tables and models of one job."""
    root = checkpoint_root(spark)
    return join_path(root, "salescast", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never-used folder under the shared root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def join_path(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts if p]])


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


_SHIPPED: set = set()
_SHIPPING = threading.Lock()  # jobs may start from several threads


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Jobs that run Python inside tasks (pandas UDFs, ``mapInPandas``) pickle
    functions by module name, so executors need the package.  When it is not
    installed there, a zip of it is added to the session's Python files.
    """
    with _SHIPPING:
        if id(spark.sparkContext) not in _SHIPPED:
            _ship(spark)


def _ship(spark: SparkSession) -> None:
    sc = spark.sparkContext
    import io
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = join_path(checkpoint_root(spark), "salescast", "pyfiles", uuid.uuid4().hex[:12], "salescast.zip")
    if is_local_path(archive):
        os.makedirs(os.path.dirname(local_path(archive)), exist_ok=True)
        with open(local_path(archive), "wb") as fh:
            fh.write(buffer.getvalue())
    else:
        jvm = sc._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(archive)
        out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, False)
        out.write(bytearray(buffer.getvalue()))
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
