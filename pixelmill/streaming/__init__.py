"""Structured Streaming jobs over sample files and loss logs that keep arriving.

Each job reads new files with the file source (``maxFilesPerTrigger``), keeps its progress in a
checkpoint folder so a restart resumes where it stopped, and writes its outputs from
``foreachBatch``. Every batch's writes are idempotent: a batch that is run again after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (seen ids) in RocksDB, on disk, unless a provider is already set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:  # a session may fix the provider at start-up
            pass


def read_stream(spark: SparkSession, path: str, schema, max_files: int = 1) -> DataFrame:
    """Parquet files arriving in ``path``, oldest first, ``max_files`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files))
            .option("latestFirst", "false").parquet(path))


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
