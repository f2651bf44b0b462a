"""Removal of passages that occur more than once anywhere in a corpus, byte by byte.

A string of ``length`` bytes is repeated if it starts at two places. Suffixes in sorted order show this at
once, as equal strings stand side by side, but sorting the suffixes of a whole corpus moves each text many
times. Here each stretch of text (a shard) gives only some of its suffixes, and the shards' Burrows-Wheeler
columns are merged:

- Every string of ``length`` bytes has an anchor, the 40 bytes within it that hash lowest. Equal strings
  have equal anchors at equal places, so only the suffixes at anchors are sorted, about one in eighty.
- Anchors that occur once are dropped. The others travel with the text around them to the task of their
  anchor; equal texts of a shard travel once.
- There the shards' suffixes are interleaved by refinement: all start as one block, and every round looks
  at eight more bytes and splits the blocks in which they differ. The round in which two neighbours part
  gives the length of their common prefix.
- Then the order is carried to the left, a byte a round: the byte before each suffix, its entry in the
  Burrows-Wheeler transform, splits the blocks, which keeps suffixes in order without sorting them again.
  After ``o`` rounds, neighbours of one block that share ``length - o`` bytes from the anchor on are
  repeated strings that start ``o`` bytes before it.

Passages in many texts are no burden to a single task. Where strings have a choice, they take an anchor that
is not among the frequent ones, so text around a common passage goes elsewhere, and what keeps a frequent
anchor is the common passage itself, which is equal in all texts and travels once a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bit_table import bit_table, in_table
from .tables import stored

ANCHOR = 40
#: Bytes of text in a shard.
SHARD_BITS = 21
#: An anchor is frequent if it occurs so often in a shard, and so often in all of those shards.
OFTEN_IN_SHARD, OFTEN = 8, 512
FREQUENT_BITS = 22
#: The table of anchors that occur again has 16 bits for each of them, up to 64 MB; a fuller one lets more text travel.
MOST_REPEATED_BITS = 29
#: Suffixes merged at once, if no anchor has more.
MERGED = 1 << 15

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTES = (np.arange(1, 257, dtype=np.uint64) * _MIX ^ np.arange(1, 257, dtype=np.uint64) * _MIX >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """``(bytes, starts, [(text hash, size, offset)])``: texts one after the other, long ones in overlapping parts.
    Texts too short to hold a string of ``length`` bytes are left out."""
    parts, places, size = [], [], 0

    def shard():
        starts = np.cumsum([0, *map(len, parts)])
        return np.frombuffer(b"".join(parts), np.uint8), starts, places

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            for at in range(0, len(text) - length + 1, (1 << SHARD_BITS) - length + 1):
                part = text[at:at + (1 << SHARD_BITS)]
                if size + len(part) > 1 << SHARD_BITS:
                    yield shard()
                    parts, places, size = [], [], 0
                parts.append(part)
                places.append((doc, len(text), at))
                size += len(part)
    if parts:
        yield shard()


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position on."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = left[:len(right)] * _MIX
        out += right
        out ^= out >> np.uint64(31)
        return out

    hashes, eight = _BYTES[text], None
    for width in (1, 2, 4, 8, 16):
        eight = hashes if width == 8 else eight
        hashes = joined(hashes, hashes[width:])
    return joined(hashes, eight[32:])


def _frequent(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(gram, n)`` of all anchors that a shard could have often."""
    for text, _, _ in _shards(batches, length):
        grams = np.sort(gram_hashes(text))
        more = OFTEN_IN_SHARD - 1
        found, n = np.unique(grams[more:][grams[more:] == grams[:-more]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n + more)], names=["gram", "n"])


def anchored(text: np.ndarray, starts: np.ndarray, length: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(first, last, at, gram)``: the strings that start from ``first`` to ``last`` have their anchor at ``at``.

    ``frequent`` marks anchors, by the lowest bits of their hash, that strings take only without a choice.
    """
    grams = gram_hashes(text)
    low = grams >> np.uint64(SHARD_BITS + 1) << np.uint64(SHARD_BITS)
    low |= frequent[(grams & np.uint64(len(frequent) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    low |= np.arange(len(grams), dtype=np.uint64)  # of equal anchors, the first counts
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    at = (low & np.uint64((1 << SHARD_BITS) - 1)).astype(np.int64)
    for end in starts[1:-1].tolist():
        at[end - length + 1:end] = -1  # these would run on into the next text
    first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    last = np.append(first[1:] - 1, len(at) - 1)
    kept = at[first] >= 0
    first, last = first[kept], last[kept]
    return first, last, at[first], grams[at[first]]


def _anchors(batches: Iterator[pa.RecordBatch], length: int, frequent) -> Iterator[pa.RecordBatch]:
    """``(gram, n)`` of the anchors of each shard."""
    marks = np.unpackbits(frequent.value.view(np.uint8), bitorder="little")
    for text, starts, _ in _shards(batches, length):
        grams, n = np.unique(anchored(text, starts, length, marks)[3], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])


def _contexts(batches: Iterator[pa.RecordBatch], length: int, frequent, repeated) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that may be repeated, with all places in the shard where it occurs."""
    marks = np.unpackbits(frequent.value.view(np.uint8), bitorder="little")
    for text, starts, places in _shards(batches, length):
        first, last, at, gram = anchored(text, starts, length, marks)
        some = in_table(repeated.value, gram)
        first, last, at, gram = first[some], last[some], at[some], gram[some]
        part = np.searchsorted(starts, first, side="right") - 1
        offset = first - starts[part]
        whole, found = text.tobytes(), {}
        for g, a, b, lead, p, o in zip(gram.view(np.int64).tolist(), first.tolist(), (last + length).tolist(), (at - first).tolist(),
                                       part.tolist(), offset.tolist()):
            doc, size, start = places[p]
            seen = found.setdefault((g, lead, whole[a:b]), [0, {}])
            seen[0] += 1
            seen[1][doc, size, start + o] = None  # equal texts share their places
        rows = list(found.items())
        for i in range(0, len(rows), 1 << 14):
            keys, seen = zip(*rows[i:i + (1 << 14)])
            grams, leads, texts = zip(*keys)
            copies, at = zip(*seen)
            offsets = np.cumsum([0, *map(len, at)])
            flat = np.array([place for own in at for place in own], np.int64)
            own = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["doc", "size", "at"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams, pa.int64()), pa.array(leads, pa.int32()), pa.array(texts, pa.binary()), pa.array(copies, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), own)], names=["gram", "lead", "context", "copies", "places"])


_CONTEXTS = "gram long, lead int, context binary, copies int, places array<struct<doc: long, size: long, at: long>>"


def interleaved(right: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, shared)`` of suffixes given as rows of eight-byte symbols: their sorted order, and how many bytes
    each has in common with the one before it, ``length`` at most."""
    order, shared = np.arange(len(right)), np.full(len(right), length)
    shared[:1] = 0
    tied, block = np.arange(len(right)), np.zeros(len(right), np.int64)
    for r in range(right.shape[1]):
        if not len(tied):
            break
        symbols = right[order[tied], r]
        moved = np.lexsort((symbols, block))
        order[tied], symbols = order[tied][moved], symbols[moved]
        apart, parted = block[1:] != block[:-1], symbols[1:] != symbols[:-1]
        new = np.flatnonzero(parted & ~apart)
        differ = symbols[new] ^ symbols[new + 1]
        same = sum((differ >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8))
        shared[tied[new + 1]] = np.minimum(8 * r + same, length)
        block = np.concatenate([[0], np.cumsum(apart | parted)])
        more = np.bincount(block)[block] > 1
        tied, block = tied[more], block[more]
    return order, shared


def merge(contexts: list[bytes], lead: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(near, far)`` for each context, whose anchor is ``lead`` bytes after its start: the repeated strings that start
    nearest to the anchor and farthest before it. ``far`` is -1 if no string of the context is in another one."""
    n = len(contexts)
    sizes = np.fromiter(map(len, contexts), np.int64, n)
    text = np.frombuffer(b"".join(contexts) + bytes(2 * length), np.uint8)
    start = np.cumsum(sizes) - sizes
    width = -(-length // 8) * 8
    anchor = start + lead
    right = text[anchor[:, None] + np.arange(width)]
    right[np.arange(width) >= (start + sizes - anchor)[:, None]] = 0
    order, shared = interleaved(right.view(">u8").astype(np.uint64), length)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    least = lead - (sizes - length)  # the string that starts last
    near, far = np.full(n, length), np.full(n, -1)
    now, block, bits = order, np.cumsum(shared < ANCHOR), np.uint64(max(1, n.bit_length()))
    for o in range(int(lead.max(initial=0)) + 1):
        held = np.flatnonzero(least[now] <= o)
        suffixes, blocks = now[held], block[held]
        alike = np.cumsum(shared < length - o)[rank[suffixes]]
        same = (blocks[1:] == blocks[:-1]) & (alike[1:] == alike[:-1])
        hit = suffixes[np.append(same, False) | np.insert(same, 0, False)] if len(suffixes) else suffixes
        near[hit], far[hit] = np.minimum(near[hit], o), o
        left = lead[now] > o
        now, block = now[left], block[left]
        if not len(now):
            break
        # The byte before each suffix leads the order now; within a byte, the order stays.
        key = (block * 256 + text[anchor[now] - o - 1]).astype(np.uint64) << bits | np.arange(len(now), dtype=np.uint64)
        key.sort()
        now = now[(key & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)]
        key >>= bits
        block = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        more = np.bincount(block)[block] > 1
        now, block = now[more], block[more]
    return near, far


def _merged(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(doc, size, start, end)``: repeated stretches, from a partition of contexts sorted by anchor."""
    def emit(table: pa.Table) -> pa.RecordBatch:
        lead = table["lead"].to_numpy().astype(np.int64)
        contexts = table["context"].to_pylist()
        near, far = merge(contexts, lead, length)
        places = table["places"].combine_chunks()
        several = table["copies"].to_numpy() > 1  # more than once in a shard: all of it is repeated
        sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
        near[several], far[several] = (lead - (sizes - length))[several], lead[several]
        row = np.repeat(np.arange(len(lead)), np.diff(places.offsets.to_numpy()))
        kept = np.flatnonzero(far[row] >= 0)
        row, flat = row[kept], places.flatten().take(pa.array(kept))
        at = flat.field("at").to_numpy()
        return pa.RecordBatch.from_arrays(
            [flat.field("doc"), flat.field("size"), pa.array(at + (lead - far)[row]), pa.array(at + (lead - near)[row] + length)],
            names=["doc", "size", "start", "end"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= MERGED:
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            whole = int(np.searchsorted(grams, grams[-1]))  # the last anchor may go on
            if whole:
                yield emit(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if sum(map(len, held)):
        yield emit(pa.Table.from_batches(held))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes that its spans cover, and what was removed."""
    kept, removed = [], []
    for text, own in zip(texts, spans):
        text, joined = text.as_py(), []
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
            if joined and start <= joined[-1]["end"]:
                joined[-1]["end"] = max(end, joined[-1]["end"])
            else:
                joined.append({"start": start, "end": end})
        edges = [0, *(x for s in joined for x in (s["start"], s["end"])), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else text)
        removed.append(joined)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["kept", "removed"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 200) -> DataFrame:
    """``(id, n_bytes, kept, removed)`` for every row: its text as UTF-8 without the bytes covered by a string of
    ``length`` bytes that also starts elsewhere, in the same text or another, and the removed runs ``[start, end)``.

    Strings are judged on the given texts, overlaps count, and no string spans two texts, so a passage goes
    wherever it occurs. A null text is empty. Texts shorter than ``length`` stay whole. Repeated rows and ids
    are rows of their own; other columns are ignored, and an empty table gives an empty result.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    # Texts are told apart by their hash and size, so equal ones share their spans.
    texts = rows.select(F.xxhash64("text").alias("doc"), "text")
    often = texts.mapInArrow(lambda b: _frequent(b, length), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(bit_table(often.where(F.col("n") >= OFTEN).select("gram"), FREQUENT_BITS))
    counts = texts.mapInArrow(lambda b: _anchors(b, length, frequent), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    again = stored(counts.where("n > 1").select("gram"), "repeated-anchors")
    bits = min(MOST_REPEATED_BITS, max(16, (16 * again.count()).bit_length()))
    repeated = spark.sparkContext.broadcast(bit_table(again, bits))
    contexts = texts.mapInArrow(lambda b: _contexts(b, length, frequent, repeated), _CONTEXTS)
    merged = contexts.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        lambda b: _merged(b, length), "doc long, size long, start long, end long")
    spans = merged.distinct().groupBy("doc", "size").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    keyed = rows.withColumn("doc", F.xxhash64("text")).withColumn("size", F.octet_length("text").cast("long"))
    cut = F.arrow_udf(_without, "struct<kept: binary, removed: array<struct<start: long, end: long>>>")
    found = keyed.join(spans, ["doc", "size"], "left").select("id", "size", cut("text", "spans").alias("found"))
    return found.select(F.col("id").alias(id_column), F.col("size").alias("n_bytes"), "found.kept", "found.removed")
