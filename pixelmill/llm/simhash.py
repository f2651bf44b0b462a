"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

A fingerprint keeps, for each of 64 bits, what most of a text's word shingles hash to. Two
fingerprints within ``max_distance`` bits agree on all but ``max_distance`` of eight or more equal
blocks, so grouping by every such choice of blocks brings each close pair together at least once.
The blocks left out hold few bits, which bounds a group of distinct fingerprints by construction:
65,536 for two bits. Groups are compared by bit planes: plane ``b`` holds bit ``b`` of 64
fingerprints a word, saturating carry-save counters add up the differing bits of whole tiles at
once, and a tile is abandoned when every pair in it has exceeded the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_roots
from .tables import stored

TILE = 1024
SEED = 42


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included; zero without a word.

    A-Z count as a-z, words are separated by blanks and the control characters 9 to 13, and a text
    of fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text_column, words: int = 3):
    """Column of fingerprints as signed 64-bit integers."""
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), words) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return run.asNondeterministic()(text_column)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``(64, words)``: bit ``i`` of word ``w`` in plane ``b`` is bit ``b`` of value ``64 w + i``."""
    padded = np.zeros(-(-len(values) // 64) * 64, dtype="<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(left: np.ndarray, right: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs ``left[i], right[j]`` that differ in at most that many bits."""
    planes = bit_planes(right)
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    n_counters = (max_distance + 1).bit_length()
    # Counters start so high that one differing bit too many carries out of the last of them.
    start = (1 << n_counters) - max_distance - 1
    counters = [np.full((len(left), planes.shape[1]), full if start >> k & 1 else 0, dtype=np.uint64)
                for k in range(n_counters)]
    over = np.zeros_like(counters[0])
    for b in range(64):
        flip = np.where(left >> np.uint64(b) & np.uint64(1), full, np.uint64(0))
        carry = planes[b][None, :] ^ flip[:, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if b % 4 == 3 and (over == full).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    hits = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
    return np.nonzero(hits)


def _tile_links(values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect every close pair of ``values``."""
    low, high = [], []
    for i in range(0, len(values), TILE):
        for j in range(0, i + 1, TILE):
            left, right = values[i:i + TILE], values[j:j + TILE]
            a, b = close_pairs(left, right, max_distance)
            if len(a):
                nodes = np.concatenate([left, right])
                root = local_roots(len(nodes), a, b + len(left))
                moved = root != np.arange(len(nodes))
                low.append(nodes[root[moved]])
                high.append(nodes[moved])
    if not low:
        return values[:0], values[:0]
    return np.concatenate(low), np.concatenate(high)


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of a partition sorted by key; small groups share a tile."""
    def emit(keys: np.ndarray, values: np.ndarray):
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        values = values[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        ends = np.cumsum(sizes)
        at = group = 0
        while group < len(sizes):  # as many whole groups as a tile holds, or one larger group
            last = max(group + 1, int(np.searchsorted(ends, at + TILE, side="right")))
            a, b = _tile_links(values[at:ends[last - 1]], max_distance)
            keep = a != b
            if keep.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[keep].view(np.int64)), pa.array(b[keep].view(np.int64))], names=["a", "b"])
            at, group = int(ends[last - 1]), last

    held_keys, held = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        held_keys = np.concatenate([held_keys, batch.column(0).to_numpy(zero_copy_only=False)])
        held = np.concatenate([held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        if len(held_keys):
            whole = int(np.searchsorted(held_keys, held_keys[-1]))  # the last group may go on
            if whole:
                yield from emit(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
    if len(held_keys):
        yield from emit(held_keys, held)


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``prints (fingerprint)`` within the distance."""
    blocks = max_distance + 6
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for left_out in combinations(range(blocks), max_distance):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks) if i not in left_out)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))
    keyed = prints.select("fingerprint").distinct().select(F.explode(keys).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _links(batches, max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3,
                    max_distance: int = 2) -> DataFrame:
    """``(id, fingerprint long, component_id)`` for every row with an id.

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked; ``component_id`` is
    the smallest id reachable by links. Null and blank texts have fingerprint zero and are linked
    like any other. Repeated ids keep their rows. Other columns are ignored; an empty table gives an
    empty result.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column), words).alias("fingerprint")),
                    "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    # Components are named by a fingerprint first, so that copies never enter the link table.
    found = connected_components(fingerprint_links(prints, max_distance)).select(
        F.col("node").alias("fingerprint"), F.col("component"))
    named = first.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
