"""Token ids in training order: binary shards of fixed-size records, read in sequence.

Documents are tokenised and packed, each followed by an end token, into sequences of equal length. A
sequence is numbered by its input partition and its place in it, so that no count is needed first. A keyed
Feistel permutation scatters these numbers: four rounds of a keyed hash permute the smallest even power of
two that holds them all, and numbers out of range walk along their cycle until they are back. Range
partitions of the permuted numbers are sorted and written as shards, and a sequence's slot is its rank in
that order. Records have a fixed size, so a reader resumes anywhere with one seek.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixelmill.session import scratch_path
from pixelmill.sinks.objects import remove_staging, write_atomic

from .bpe import SPLIT_PATTERN, ChunkEncoder, _bpe, default_ranks, tokens_by_id
from .tables import stored

ROUNDS = 4
#: Bits for the number of a sequence within its input partition.
PLACE_BITS = 32


def permuted(at: np.ndarray, n: int, key: str) -> np.ndarray:
    """Where the numbers ``at`` go under the keyed permutation of ``0..n-1``."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.frombuffer(hashlib.sha256(key.encode()).digest(), dtype="<u8")
    out = at.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> shift, x & mask
        for k in keys[:ROUNDS]:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


@lru_cache(maxsize=2)
def _encoder(path: str) -> ChunkEncoder:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_bpe(path).ranks, special_tokens={})
    return ChunkEncoder(encoding.encode_ordinary)


def _sequences(batches: Iterator[pa.RecordBatch], path: str, length: int, width: type, parts: int, ranges: int,
               key: str) -> Iterator[pa.RecordBatch]:
    """``(range, place, sequence, n_tokens, doc_ids, record)``: this task's documents packed into records."""
    encoder, last = _encoder(path), len(tokens_by_id(path))
    end, first, n = np.array([last], dtype=np.int32), TaskContext.get().partitionId() << PLACE_BITS, parts << PLACE_BITS
    rows, done = [], 0
    held, docs, size = [], [], 0  # the record that is being filled

    def batch() -> pa.RecordBatch:
        numbers = np.arange(done - len(rows), done) + first
        places = permuted(numbers, n, key)
        columns = [pa.array(places // -(-n // ranges), pa.int32()), pa.array(places), pa.array(numbers)]
        columns += [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.list_(pa.int64()), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, names=["range", "place", "sequence", "n_tokens", "doc_ids", "record"])

    for given in batches:
        for doc, text in zip(given.column(0).to_pylist(), given.column(1)):
            held += [np.frombuffer(encoder.encode(text.as_py() or ""), np.int32), end]
            docs.append(doc)
            size += len(held[-2]) + 1
            if size < length:
                continue
            joined = np.concatenate(held).astype(width)
            for at in range(0, size - length + 1, length):
                rows.append((length, docs, joined[at:at + length].tobytes()))
                docs, done = [doc], done + 1
                if len(rows) == 512:
                    yield batch()
                    rows = []
            size %= length
            held, docs = [joined[len(joined) - size:]], docs if size else []
    if size:
        rows.append((size, docs, np.concatenate([*held, np.full(length - size, last)]).astype(width).tobytes()))
        done += 1
    if rows:
        yield batch()


def _write(batches: Iterator[pa.RecordBatch], root: str, per_shard: int) -> Iterator[pa.RecordBatch]:
    """Write the sorted records of one range as shard files; gives their index."""
    name, done, records = "", 0, []
    for batch in batches:
        shards, offsets = [], []
        for part, row in zip(batch.column(0), batch.column(5)):
            name = f"shard-{part.as_py():06d}-{done // per_shard:06d}.bin"
            records.append(row.as_py())
            shards.append(name)
            offsets.append(done % per_shard * len(records[-1]))
            done += 1
            if len(records) == per_shard:
                write_atomic(root, name, b"".join(records))
                records = []
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.arange(done - len(shards), done)), pa.array(shards, pa.string()), pa.array(offsets, pa.int64()),
             *batch.columns[2:5]], names=["range", "rank", "shard", "byte_offset", "sequence", "n_tokens", "doc_ids"])
    if records:
        write_atomic(root, name, b"".join(records))


def write_training_order(docs: DataFrame, root: str | None = None, key: str = "epoch-0", length: int = 2048,
                         records_per_shard: int = 4096, id_column: str = "doc_id", text_column: str = "text",
                         path: str | None = None) -> DataFrame:
    """Write all documents as shards under ``root`` and return the index of their sequences.

    The index has one row per sequence: ``slot`` (from 0 without gaps), ``shard, byte_offset, n_tokens,
    doc_ids`` (in order) and ``sequence``, whose order is that of the input. Shards sorted by name hold the
    slots in sequence. Records hold ``length`` little-endian unsigned ids of two bytes, or four for
    vocabularies that need them; the last record of an input partition is filled up with end tokens. A null
    text is empty. ``docs`` must give the same rows whenever a lost task reads them again, as a stored table
    does. An empty table gives no shards.
    """
    spark, path = docs.sparkSession, path or default_ranks()
    root = root or scratch_path(spark, "training-order")
    width = np.uint16 if len(tokens_by_id(path)) < 1 << 16 else np.uint32
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    parts = max(1, rows.rdd.getNumPartitions())  # tokens take about the space of the stored texts: as many ranges
    packed = rows.mapInArrow(lambda b: _sequences(b, path, length, width, parts, parts, key),
                             "range int, place long, sequence long, n_tokens int, doc_ids array<long>, record binary")
    ranged = packed.repartitionById(parts, F.col("range")).sortWithinPartitions("place")
    written = stored(ranged.mapInArrow(
        lambda b: _write(b, root, records_per_shard),
        "range int, rank long, shard string, byte_offset long, sequence long, n_tokens int, doc_ids array<long>"), "shard-index")
    sizes = written.groupBy("range").count()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sizes.select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    index = written.join(F.broadcast(starts), "range").select(
        (F.col("start") + F.col("rank")).alias("slot"), "shard", "byte_offset", "n_tokens", "doc_ids", "sequence")
    index.write.parquet(f"{root}/index")
    remove_staging(root)
    return spark.read.schema(index.schema).parquet(f"{root}/index")
