"""Phrases that occur far more often than their parts suggest, by dynamic itemset counting.

Each word is stored as a hash. The texts are dealt into shards, which are scanned in a cycle. A phrase is counted
from the first scan before which both phrases one word shorter that it holds have reached the threshold, whatever
its own length, and for one full cycle, after which its count is complete. So lengths overlap in time, and few
scans in all are needed. What has reached the threshold before each scan is kept as a bit table of fixed size. A
table may hold phrases by mistake, but it only ever grows, so each phrase still starts once and is counted in every
shard exactly once.

Hashes can only add to a count, so no frequent phrase is missed. A last scan of the texts counts those that were
found, and the longest ones, by their words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pixelmill.session import scratch_path

from .bit_table import bit_table, in_table
from .tables import stored

#: Scans in a cycle.
SHARDS = 3
#: Bytes of text looked at together, to count phrases and to store codes; longer texts are cut at a sign that ends a piece.
CHUNK = 1 << 22
SMALL_CHUNK = 1 << 18
#: Hashed words looked at together.
CHUNK_WORDS = 1 << 20
#: Counts by hash are shuffled in so many ranges of hashes.
RANGE_BITS = 9
TABLE_BITS = 24

_BREAK = re.compile(rb"[.,;:!?\x0a-\x0d]")
_KIND = np.zeros(256, np.uint8)  # 0: part of a word
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
_BYTES = (np.arange(1, 257, dtype=np.uint64) * _MIX ^ np.arange(1, 257, dtype=np.uint64) * _MIX >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Words:
    """The words of some texts: their codes, the text that each is in, and their letters joined by blanks.

    A code is a hash of the word and its language; its lowest bit tells whether the word begins a piece.
    """

    def __init__(self, texts: list[bytes], langs: list[str]):
        raw = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        kind = _KIND[raw]
        inside = np.concatenate([[False], kind == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        self.size = end - start
        self.letters = _LOWER[raw[kind == 0]]  # all words without what is between them
        self.at = np.cumsum(self.size) - self.size
        self.doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")
        self.codes = np.zeros(len(start), np.uint64)
        if len(start):
            place = (np.arange(len(self.letters)) - np.repeat(self.at, self.size)).astype(np.uint64)
            values = _BYTES[self.letters] ^ place * np.uint64(0xC2B2AE3D27D4EB4F)
            own = np.array([xxhash.xxh64_intdigest(x) for x in langs], np.uint64)[self.doc]
            piece = np.searchsorted(np.flatnonzero(kind == 2), start)
            begins = np.diff(piece, prepend=-1) != 0
            self.codes = _mixed(_mixed(np.add.reduceat(_mixed(values), self.at)) + own) & ~_ONE | begins

    @cached_property
    def text(self) -> np.ndarray:
        """The letters with a blank after each word."""
        text = np.full(len(self.letters) + len(self.size), 0x20, np.uint8)
        text[np.arange(len(self.letters)) + np.repeat(np.arange(len(self.size)), self.size)] = self.letters
        return text

    def phrases(self, first: np.ndarray, length: int) -> pa.Array:
        """Text of the phrases of ``length`` words that start at ``first``."""
        last = first + length - 1
        start = self.at[first] + first
        size = self.at[last] + last + self.size[last] - start
        offsets = np.concatenate([[0], np.cumsum(size)])
        data = self.text[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        return pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _keys(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hash of the phrase that starts at each word, and whether it lies in one piece."""
    piece, codes = np.cumsum(codes & _ONE, dtype=np.int32), codes & ~_ONE
    keys = _mixed(codes)
    for length in range(1, longest + 1):
        n = max(0, len(codes) - length + 1)
        if length > 1:
            keys = _mixed(keys[:n] * _MIX + codes[length - 1:])
        yield keys, piece[:n] == piece[length - 1:]


def _chunks(batches: Iterator[pa.RecordBatch], chunk: int) -> Iterator[tuple[list[bytes], list[str]]]:
    texts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, at = text.as_py(), 0
            while at < len(text):
                cut = _BREAK.search(text, at + chunk)
                end = cut.start() if cut else len(text)
                texts.append(text[at:end])
                langs.append(lang)
                size, at = size + end - at, end
                if size >= chunk:
                    yield texts, langs
                    texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(codes, shard)``: the codes of each text's words, and texts dealt to the shards in turn."""
    for texts, langs in _chunks(batches, SMALL_CHUNK):
        words = Words(texts, langs)
        ends = np.searchsorted(words.doc, np.arange(len(texts) + 1)) * 8
        codes = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(words.codes)])
        yield pa.RecordBatch.from_arrays([codes, pa.array(np.arange(len(texts), dtype=np.int32) % SHARDS)], names=["codes", "shard"])


def _stored_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Codes of whole texts, about ``CHUNK_WORDS`` at once."""
    for batch in batches:
        column = batch.column(0)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        data, row = column.buffers()[2], 0
        while row < len(column):
            upto = max(row + 1, int(np.searchsorted(ends, int(ends[row]) + 8 * CHUNK_WORDS, side="right")) - 1)
            if ends[upto] > ends[row]:
                yield np.frombuffer(data, np.uint64, (ends[upto] - ends[row]) // 8, ends[row])
            row = upto


def _scan(batches: Iterator[pa.RecordBatch], now, before, longest: int) -> Iterator[pa.RecordBatch]:
    """Hashes and counts of the phrases that started with the table ``now`` and not yet with ``before``, which is None in
    the first cycle; then single words are counted too. A row has those of one range: ``(part, keys, n)``."""
    bounds = np.arange(1, 1 << RANGE_BITS, dtype=np.uint64) << np.uint64(64 - RANGE_BITS)
    for codes in _stored_codes(batches):
        known, done, started = None, None, []
        for length, (keys, whole) in enumerate(_keys(codes, longest), 1):
            if length == 1:
                active = whole if before is None else np.zeros_like(whole)
            else:
                active = known[:len(keys)] & known[1:] & whole
                if before is not None:
                    active &= ~(done[:len(keys)] & done[1:])
            started.append(keys[active])
            if length == longest:
                break
            known = in_table(now.value, keys) & whole
            if before is not None:
                done = in_table(before.value, keys) & whole
            if len(keys) < 2 or not known.any():
                break
        found, n = np.unique(np.concatenate(started), return_counts=True)
        if len(found):
            ends = pa.py_buffer((np.concatenate([[0], np.searchsorted(found, bounds), [len(found)]]) * 8).astype(np.int32))
            values = [pa.Array.from_buffers(pa.binary(), 1 << RANGE_BITS, [None, ends, pa.py_buffer(x)]) for x in (found, n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << RANGE_BITS, dtype=np.int32)), *values], names=["part", "keys", "n"])


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` and the sum of each one's ``n``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def _values(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["keys"].to_pylist()), np.uint64), np.frombuffer(b"".join(rows["n"].to_pylist()), np.int64)


def _merge(scan: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """For one range of hashes, its counts in this ``scan``, and ``often``: hashes that reach ``least`` over all given scans."""
    def merged(rows: pa.Table) -> pa.Table:
        now = pc.equal(rows["scan"], scan)
        keys, n = _sums(*_values(rows.filter(now)))
        earlier, before = _values(rows.filter(pc.invert(now)))
        every, total = _sums(np.concatenate([keys, earlier]), np.concatenate([n, before]))
        return pa.table({"part": rows["part"][:1], "keys": [keys.tobytes()], "n": [n.tobytes()], "scan": pa.array([scan], pa.int32()),
                         "often": [every[total >= least].tobytes()]})
    return merged


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64))], names=["key"])


def _count(batches: Iterator[pa.RecordBatch], often, longest: int) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` of the phrases in the table ``often`` and of the longest ones that hold two of these; without
    a phrase, the number of a language's words."""
    for texts, langs in _chunks(batches, CHUNK):
        words, names, total = Words(texts, langs), np.array(langs, object), Counter()
        for lang, n in zip(langs, np.bincount(words.doc, minlength=len(langs)).tolist()):
            total[lang] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.nulls(len(total), pa.binary()), pa.array(total.values(), pa.int64())],
                                         names=["lang", "phrase", "n"])
        held = None
        for length, (keys, active) in enumerate(_keys(words.codes, longest), 1):
            if length > 1:
                active = active & held[:len(keys)] & held[1:]
            if length < longest:
                active = active & in_table(often.value, keys)
            at = np.flatnonzero(active)
            if not len(at):
                break
            at = at[np.argsort(keys[at])]
            first = np.flatnonzero(np.concatenate([[True], keys[at[1:]] != keys[at[:-1]]]))
            n, first = np.diff(first, append=len(at)), at[first]
            yield pa.RecordBatch.from_arrays([pa.array(names[words.doc[first]], pa.string()), words.phrases(first, length), pa.array(n)],
                                             names=["lang", "phrase", "n"])
            held = active


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """Bit table of all phrases of up to ``longest`` words that occur ``least`` times or more, and perhaps of a few others.

    ``texts`` has the columns ``lang`` and ``text`` (bytes). Counts by hash are kept for the scans of one cycle.
    """
    spark, path = texts.sparkSession, scratch_path(texts.sparkSession, "phrase-shards")
    texts.mapInArrow(_encode, "codes binary, shard int").write.partitionBy("shard").parquet(path)
    shards = spark.read.schema("codes binary, shard int").parquet(path)
    tables = [spark.sparkContext.broadcast(np.zeros((1 << TABLE_BITS) // 64, np.uint64))]
    counts = []
    for scan in range(SHARDS * longest):  # each length takes a cycle at most
        now, before = tables[scan], tables[scan - SHARDS] if scan >= SHARDS else None
        if before is not None and np.array_equal(now.value, before.value):
            break
        found = shards.where(F.col("shard") == scan % SHARDS).select("codes").mapInArrow(
            lambda b, now=now, before=before: _scan(b, now, before, longest), "part int, keys binary, n binary")
        cycle = [found.withColumn("scan", F.lit(scan)), *(c.drop("often") for c in counts[1 - SHARDS:])]
        counts.append(stored(reduce(DataFrame.unionByName, cycle).groupBy("part").applyInArrow(
            _merge(scan, least), "part int, keys binary, n binary, scan int, often binary"), "phrase-counts"))
        often = counts[-1].select("often").mapInArrow(_unfold, "key long")
        tables.append(spark.sparkContext.broadcast(now.value | bit_table(often, TABLE_BITS)))
        if before is not None:
            before.destroy()  # its scan is stored
    return tables[-1].value


def phrase_counts(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 100,
                  longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, n)`` of all phrases of up to ``longest`` words that occur ``least`` times or more in a language,
    and ``(lang, words)``, the number of all its words.

    A-Z count as a-z. The signs ``.,;:!?`` and line ends cut a text into pieces, blanks and tabs cut these into
    words, and a phrase lies within a piece. A null language is ``und``, and a null text is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("binary").alias("text")).where(F.length("text") > 0)
    often = docs.sparkSession.sparkContext.broadcast(frequent_phrases(texts, least, longest - 1))
    found = texts.mapInArrow(lambda b: _count(b, often, longest), "lang string, phrase binary, n long")
    counts = stored(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-counts")
    words = counts.where(F.col("phrase").isNull() & (F.col("n") > 0)).select("lang", F.col("n").alias("words"))
    return counts.where(F.col("phrase").isNotNull() & (F.col("n") >= least)).select("lang", F.col("phrase").cast("string").alias("phrase"), "n"), words


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or more words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut in two so that ``score``, a thousand times ``a n / (l r)`` rounded down, is
    lowest; ``l`` and ``r`` count its parts (of equal cuts, the first) and ``n`` all words of the language. Phrases that
    occur only within one longer phrase are left out. Ties in score go by ``a``, then by the phrase. Counting is as in
    :func:`phrase_counts`; other columns are ignored, and an empty table gives an empty result.
    """
    counts, words = phrase_counts(docs, lang_column, text_column, least, longest)
    counts = counts.withColumn("parts", F.split("phrase", " "))
    phrases = counts.where(F.size("parts") > 1)

    def part(start, size):
        return F.array_join(F.slice("parts", start, size), " ")

    size = F.size("parts")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    for name, amount in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(amount)), ["lang", name])
    scored = cuts.join(F.broadcast(words) if words.count() < 10_000 else words, "lang").withColumn(
        "score", F.expr("(cast(1000 as decimal(4, 0)) * cast(a as decimal(16, 0)) * cast(words as decimal(17, 0)))"
                        " div (cast(l as decimal(18, 0)) * cast(r as decimal(19, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # What a longer phrase always brings along, one that is a word longer does already.
    longer = phrases.where(size > 2)
    inner = reduce(DataFrame.unionByName, [longer.select("lang", part(F.lit(start), size - 1).alias("phrase"), F.col("n").alias("a")) for start in (1, 2)])
    own = lowest.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    flat = own.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    best = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
