"""Benchmark items inside long documents: size-partitioned MinHash search, then exact containment.

An item is its set of word shingles. An item of ``n`` shingles that a document contains to the share
``t`` misses at most ``(1 - t) n`` of them, so at least one of its ``floor((1 - t) n) + 1`` smallest
shingle hashes is in the document. Items are partitioned by size and each partition keeps as many
minimum hashes as its largest item needs; documents are probed with all their shingles, whatever
their length. The document's shingles then decide exactly. An item of fewer words than a shingle is
one sequence, which a document contains as a whole or not at all.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored, unused

#: Letters of scripts that write words without blanks between them.
UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0x100000001B3)
SLICE_BYTES = 1 << 20
FILTER_BITS = 22


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * MULTIPLIER
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = np.full(n, BASE), np.full(n, inverse)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """For every code point: 1 for letters and digits, 2 for those that are words of their own, 3 for marks on letters, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    kinds = np.char.isalnum(points.view("U1")).astype(np.uint8)
    kinds[[i for i in np.flatnonzero(kinds == 0).tolist() if unicodedata.category(chr(i))[0] == "M" and not UNSPACED.match(chr(i))]] = 3
    kinds[[i for i in np.flatnonzero(kinds).tolist() if UNSPACED.match(chr(i))]] = 2
    return kinds


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, text_of)``: hashes of the words of all texts, and the position of each word's text.

    Words are runs of letters and digits with their marks, in lower case; in scripts without blanks every letter is one.
    The hash of a word is a polynomial over its letters, from differences of running sums.
    """
    data = np.frombuffer("\0".join([*texts, ""]).lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    kinds = np.concatenate([[0], letter_kinds()[data], [0]])
    run, alone = (kinds == 1) | (kinds == 3), kinds[1:-1] == 2
    begin = np.flatnonzero(run[1:-1] & ~run[:-2] | alone)
    end = np.flatnonzero(run[1:-1] & ~run[2:] | alone) + 1
    lettered = kinds[1:-1][begin] != 3  # a mark without a letter is no word
    begin, end = begin[lettered], end[lettered]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    hashes = mixed((sums[end] - sums[begin]) * down[begin])
    return hashes, np.searchsorted(np.flatnonzero(data == 0), begin)  # a NUL within a text was replaced


def shingles(hashes: np.ndarray, text_of: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, text_of)`` of the shingles of ``words`` words within the texts."""
    n = max(0, len(hashes) - words + 1)
    joined = np.zeros(n, dtype=np.uint64)
    for i in range(words):
        joined = mixed(joined * BASE + hashes[i:i + n])
    whole = text_of[:n] == text_of[words - 1:words - 1 + n]
    return joined[whole], text_of[:n][whole]


def text_slices(texts: pa.Array):
    """``(first row, texts)`` for runs of rows of about a megabyte each; null becomes empty."""
    rows, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = (text.as_py() or "").replace("\0", " ")
        rows.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield first, rows
            rows, size, first = [], 0, i + 1
    if rows:
        yield first, rows


class ItemIndex:
    """MinHash sketches of items, partitioned by size, with their exact shingle sets."""

    def __init__(self, items: list[tuple[int, str]], words: int, share: float, least_words: int = 1):
        every, text_of = word_hashes([text.replace("\0", " ") for _, text in items])
        lengths = np.bincount(text_of, minlength=len(items))
        hashes, owner = shingles(every, text_of, words)
        starts = np.searchsorted(owner, np.arange(len(items) + 1))
        self.ids, self.sets = [], []
        #: Items shorter than a shingle: for each length, the hashes of their sequences and the ids of each.
        self.short: dict[int, tuple[np.ndarray, list[list[int]]]] = {}
        for n in range(1, words):
            sequences = defaultdict(list)
            for h, k in zip(*(x.tolist() for x in shingles(every, text_of, n))):
                if lengths[k] == n >= least_words:
                    sequences[h].append(items[k][0])
            if sequences:
                order = sorted(sequences)
                self.short[n] = np.array(order, dtype=np.uint64), [sequences[h] for h in order]
        partitions = defaultdict(list)
        for k, (item, _) in enumerate(items):
            own = np.unique(hashes[starts[k]:starts[k + 1]])  # sorted: the minimum hashes come first
            if len(own) and lengths[k] >= least_words:
                partitions[len(own).bit_length()].append(len(self.ids))
                self.ids.append(item)
                self.sets.append(own)
        minima, owners = [], []
        for members in partitions.values():
            largest = max(len(self.sets[k]) for k in members)
            kept = math.floor((1 - share) * largest + 1e-9) + 1
            for k in members:
                minima.append(self.sets[k][:kept])
                owners.append(np.full(len(minima[-1]), k))
        values = np.concatenate([np.empty(0, np.uint64), *minima])
        order = np.argsort(values, kind="stable")
        self.minima, self.owners = values[order], np.concatenate([np.empty(0, int), *owners])[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.minima >> np.uint64(64 - FILTER_BITS)] = True
        self.share = share

    def matches(self, texts: list[str], words: int):
        """``(text, item id, shared, size)`` for items contained to the share, by exact shingle sets."""
        every, word_text = word_hashes(texts)
        for n, (wanted, ids) in self.short.items():
            hashes, owner = shingles(every, word_text, n)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            hit = wanted[at] == hashes
            for text, k in np.unique(np.stack([owner[hit], at[hit]], axis=1), axis=0).tolist():
                yield from ((text, item, 1, 1) for item in ids[k])
        hashes, owner = shingles(every, word_text, words)
        starts = np.searchsorted(owner, np.arange(len(texts) + 1))
        near = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.minima, hashes[near], side="left")
        high = np.searchsorted(self.minima, hashes[near], side="right")
        text_of = np.searchsorted(starts, near, side="right") - 1
        candidates = defaultdict(set)
        for text, a, b in zip(text_of[high > low], low[high > low], high[high > low]):
            candidates[int(text)].update(self.owners[a:b].tolist())
        for text, items in candidates.items():
            own = np.unique(hashes[starts[text]:starts[text + 1]])
            for k in sorted(items):
                wanted = self.sets[k]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared >= self.share * len(wanted) - 1e-9:
                    yield text, self.ids[k], shared, len(wanted)


MATCHES = "array<struct<item_id: long, shared: int, size: int>>"


def contained_items(text_column, items: list[tuple[int, str]], words: int = 5, share: float = 0.8, least_words: int = 1):
    """Column of the items that a text contains: ``array<struct<item_id, shared, size>>``."""
    @F.arrow_udf(MATCHES)
    def run(texts: pa.Array) -> pa.Array:
        if "index" not in state:
            state["index"] = ItemIndex(sent.value, words, share, least_words)
        found = [[] for _ in range(len(texts))]
        for first, rows in text_slices(texts):
            for text, item, shared, size in state["index"].matches(rows, words):
                found[first + text].append({"item_id": item, "shared": shared, "size": size})
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("shared", pa.int32()), ("size", pa.int32())]))
        return pa.array(found, kind)

    from pyspark.sql import SparkSession

    sent, state = SparkSession.active().sparkContext.broadcast(items), {}
    return run.asNondeterministic()(text_column)


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", text_column: str = "text",
               item_id: str = "item_id", item_text: str = "text", words: int = 5, share: float = 0.8,
               block_bytes: int = 32 << 20, least_words: int = 1) -> DataFrame:
    """``docs`` with a column ``name``: the items whose shingles the text contains to ``share`` or more.

    An existing column of that name is replaced; all others stay. The items are sent to the workers in blocks of
    about ``block_bytes`` of text, which take ten times that much memory. A benchmark of one block is searched for in
    the pass over ``docs`` that the caller makes. A larger one takes a pass for each block, so that a worker never
    holds more than one; their finds are stored and joined to the documents. An item shorter than a shingle counts
    as one and is found as a whole sequence of words. Items of fewer than ``least_words`` words, or of none, null
    texts and empty tables match nothing.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    n = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))

    def found_in(block: int) -> F.Column:
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == block).collect()
        return contained_items(F.col(text_column), [(r.id, r.text) for r in rows], words, share, least_words)

    if n == 1:
        return docs.withColumn(name, found_in(0))
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    finds = [stored(rows.select(row, found_in(k).alias("found")).where(F.size("found") > 0), "benchmark-finds") for k in range(n)]
    leaks = reduce(DataFrame.union, finds).groupBy(row).agg(F.flatten(F.collect_list("found")).alias("found"))
    found = rows.drop(name).join(leaks.withColumnRenamed("found", name), row, "left")
    columns = docs.columns if len(docs.drop(name).columns) < len(docs.columns) else [*docs.columns, name]
    return found.withColumn(name, F.coalesce(name, F.array().cast(MATCHES))).select(*columns)
