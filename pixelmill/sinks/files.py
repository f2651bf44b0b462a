"""File-system helpers that go through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly inside ``folder`` (not recursive)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def single_part_to(spark: SparkSession, folder: str, suffix: str, name: str) -> str:
    """Rename the one ``part-*<suffix>`` file Spark wrote into ``folder`` to ``folder/name``."""
    parts = [f for f in list_files(spark, folder, suffix) if f.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {parts}")
    fs, src = _fs(spark, f"{folder}/{parts[0]}")
    _, dst = _fs(spark, f"{folder}/{name}")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {src} to {dst}")
    return f"{folder}/{name}"
