"""Writing and hashing whole files from inside Spark tasks.

Tasks write through ``pyarrow.fs``, so the same code serves local disks, HDFS and object stores.
Each file is first written under ``<root>/_staging/<attempt>/`` and then moved to its final name,
so a reader never sees a partial file and a retried task simply replaces the file whole. The
staging folder is made by the job, which removes it when all its files have moved.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import SparkSession

CHUNK = 8 * 1024 * 1024


def filesystem(path: str):
    """``(filesystem, path inside it)`` for a local path or a URI."""
    from pyarrow import fs

    if "://" in path:
        if path.startswith("file://"):
            return fs.LocalFileSystem(), path[len("file://"):]
        return fs.FileSystem.from_uri(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return fs.LocalFileSystem(), path


def join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel.lstrip("/")


def write_atomic(root: str, rel: str, data: bytes) -> None:
    """Write ``data`` to ``root/rel`` via a staging file and a rename."""
    fsys, base = filesystem(root)
    final = join(base, rel)
    stage = join(base, f"_staging/{uuid.uuid4().hex}")
    fsys.create_dir(final.rsplit("/", 1)[0], recursive=True)
    fsys.create_dir(stage.rsplit("/", 1)[0], recursive=True)
    with fsys.open_output_stream(stage) as out:
        out.write(data)
    fsys.move(stage, final)


def write_table_atomic(root: str, rel: str, table: pa.Table, compression: str = "zstd") -> int:
    """Write an Arrow table as one Parquet file at ``root/rel``; returns the file size."""
    import pyarrow.parquet as pq

    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression=compression)
    buf = sink.getvalue().to_pybytes()
    write_atomic(root, rel, buf)
    return len(buf)


def remove_staging(root: str) -> None:
    """Remove the ``_staging`` folder under ``root`` once it is empty. What a lost task left there stays;
    readers skip it."""
    spark = SparkSession.active()
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_staging")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and not len(store.listStatus(path)):
        store.delete(path, False)


def file_digests(path: str) -> tuple[int, str, str]:
    """``(size, sha1 hex, xxh64 hex with seed 0)`` of a file, read in chunks."""
    import xxhash

    fsys, p = filesystem(path)
    sha = hashlib.sha1()
    xx = xxhash.xxh64(seed=0)
    size = 0
    with fsys.open_input_stream(p) as f:
        while True:
            block = f.read(CHUNK)
            if not block:
                break
            size += len(block)
            sha.update(block)
            xx.update(block)
    return size, sha.hexdigest(), xx.hexdigest()


def parquet_rows(path: str) -> int:
    """Number of rows by the file's footer."""
    import pyarrow.parquet as pq

    fsys, p = filesystem(path)
    with fsys.open_input_file(p) as f:
        return pq.read_metadata(f).num_rows


def spread_paths(files, column: str = "path"):
    """One partition for each file, up to 10,000: adaptive execution would put a short list of large
    files into one task."""
    return files.repartition(max(1, min(files.count(), 10_000)), column)


def digests_of_paths(batches, path_col: str = "path"):
    """``mapInArrow`` body: adds ``rows``, ``bytes``, ``sha1`` and ``xxh64`` to the row of each Parquet file."""
    kinds = {"rows": pa.int64(), "bytes": pa.int64(), "sha1": pa.string(), "xxh64": pa.string()}
    for rb in batches:
        found = [(parquet_rows(p), *file_digests(p)) for p in rb.column(path_col).to_pylist()]
        added = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())]
        yield pa.RecordBatch.from_arrays([*rb.columns, *added], names=[*rb.schema.names, *kinds])
