"""Session helpers: shared scratch folders and shipping this package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()

# Parquet writer settings for rows of megabytes; a session hands them to every file it writes
WIDE_ROW_SETTINGS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (a local test session), a fresh folder is made and set, so
    ``DataFrame.checkpoint()`` and the jobs' own outputs have somewhere shared to go.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="pixelmill-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would resolve it on, so that tasks writing through other
    libraries reach the same place. Where that is the local one by default, a plain absolute path."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    plain = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = plain.getFileSystem(conf).makeQualified(plain)
    local = full.toString().startswith("file:") and conf.get("fs.defaultFS", "file:///").startswith("file:")
    return full.toUri().getPath() if local else full.toString()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique (not yet existing) folder path under the checkpoint root for one job run."""
    base = qualified_path(spark, checkpoint_root(spark))
    path = os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if path.startswith("/"):
        os.makedirs(os.path.dirname(path), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``pixelmill`` importable in Python workers, wherever the session was started."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="pixelmill-pkg-")
    zpath = os.path.join(out_dir, "pixelmill.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bounded_arrow_batches(spark: SparkSession, rows: int = 256) -> None:
    """Cap Arrow batches sent to Python at ``rows`` rows, for stages over encoded images.

    Also lets a partitioned write keep one open file per partition value instead of sorting
    wide rows first, and lets Parquet writers look at the size of what they hold after every few rows: by
    default they first do so after 100, which are hundreds of megabytes of pixels.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    current = int(spark.conf.get(key, "10000"))
    if current > rows:
        spark.conf.set(key, str(rows))
    if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0")) < 32:
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "32")
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def spread_rows(df, key: str):
    """Spread rows over every core before a Python-heavy stage (pixel or model work) when the
    scan gives fewer partitions than the session has cores, as when one large file holds a
    single row group. Rows are placed by a hash of ``key``, so a retried task sees the same rows.
    A large input already has more partitions than cores and is returned as it is, with no
    shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
