"""Shared fixtures: one local Spark session and DuckDB views over the Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

TABLES = [
    "image_samples", "latents", "caption_annotations", "eval_images", "prompt_sheet", "loss_log",
    "bucket_dirs", "noise_schedule", "timestep_grid",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="pixelmill-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pixelmill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from pixelmill.session import ship_package

    ship_package(session)
    yield session


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con.sql(sql).fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def same_rows(spark_rows, duck_rows) -> bool:
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=repr)
    return a == b
