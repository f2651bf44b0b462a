"""Language identification with bit-sliced Bloom filters of n-grams.

One table serves all languages: a slot holds one bit per language. The AND of an n-gram's slots is
the set of languages whose filters contain it. Counting the bits of each language over a text and
taking off what its filter answers by chance gives the share of n-grams known in each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
GRAM = 5  # bytes
SLOT_BITS = 20
PROBES = 3
SLICE_BYTES = 1 << 20
UNKNOWN = "und"
#: A language holds an n-gram that is at least this often in it, relative to the language that has it most.
LEAST_SHARE = 0.2


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)``: hashes of the n-grams from every byte of the lower-cased texts, which end
    in blanks, and where each text begins."""
    parts = [text.lower().encode("utf-8", "surrogatepass") + b" " * GRAM for text in texts]
    data = np.frombuffer(b"".join(parts) + b" " * GRAM, dtype=np.uint8)
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    n = int(sizes.sum())
    packed = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        packed |= data[i:i + n].astype(np.uint64) << np.uint64(8 * i)
    packed *= np.uint64(0x9E3779B97F4A7C15)
    packed ^= packed >> np.uint64(32)
    packed *= np.uint64(0xD6E8FEB86659FD93)
    return packed, np.concatenate([[0], np.cumsum(sizes)])


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Table positions of each n-gram."""
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [(hashes >> np.uint64(64 - SLOT_BITS * (i + 1))) & mask for i in range(PROBES)]


@dataclass
class LanguageFilters:
    """``table[slot]`` has bit ``l`` set if language ``l`` uses the slot."""

    languages: list[str]
    table: np.ndarray

    def shares(self, texts: list[str]) -> np.ndarray:
        """``(text, language)``: share of the n-grams known in each language, corrected for chance."""
        hashes, starts = grams(texts)
        known = np.full(len(hashes), np.iinfo(self.table.dtype).max, dtype=self.table.dtype)
        for at in slots(hashes):
            known &= self.table[at]
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            bit = self.table.dtype.type(1 << k)
            chance = ((self.table & bit) > 0).mean() ** PROBES
            hits = np.add.reduceat((known & bit) > 0, starts[:-1], dtype=np.int64) / np.diff(starts)
            out[:, k] = (hits - chance) / (1 - chance) if chance < 1 else 0
        return np.clip(out, 0, 1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language with the largest share, the first by name among equals, and that share."""
        out = []
        best = self.shares([t or "" for t in texts]) if self.languages and texts else None
        for i, text in enumerate(texts):
            if best is None or not text or not LETTER.search(text):
                out.append((UNKNOWN, 0.0))
            else:
                k = int(best[i].argmax())
                out.append((self.languages[k], float(best[i, k])))
        return out


def text_runs(texts: pa.Array) -> Iterator[list[str | None]]:
    """Runs of texts of about a megabyte each."""
    rows, size = [], 0
    for text in texts:
        rows.append(text.as_py())
        size += len(rows[-1] or "")
        if size >= SLICE_BYTES:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` of each batch's texts."""
    for batch in batches:
        for lang in batch.column(0).unique():
            own = batch.column(1).filter(pa.compute.equal(batch.column(0), lang))
            for rows in text_runs(own):
                gram, n = np.unique(grams(rows)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", lang_column: str = "lang",
                    text_column: str = "text", sample: int = 500) -> LanguageFilters:
    """Filters for the languages of ``labelled``, from about ``sample`` texts of each.

    Rows without text or language are left out. The sample is drawn by a hash of the id, so it is the
    same in every run. At most 64 languages fit a slot; more raise an error.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                           F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(65).collect()}
    if len(counts) > 64:
        raise ValueError("more than 64 languages")
    languages = sorted(counts)
    if not languages:
        return LanguageFilters([], np.zeros(1 << SLOT_BITS, dtype=np.uint8))
    rate = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample / counts[k]))))
    drawn = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30)
    # From here on a language is its place in the list, as its name may hold any sign.
    places = [str(k) for k in range(len(languages))]
    place = F.create_map(*(F.lit(x) for pair in zip(languages, places) for x in pair))
    found = rows.where(drawn).select(place[F.col("lang")].alias("lang"), "text").mapInArrow(_count_grams, "lang string, gram long, n long")
    found = found.groupBy("gram").pivot("lang", places).agg(F.sum("n")).na.fill(0)
    found = found.where(F.greatest(*(F.col(f"`{k}`") for k in places), F.lit(0)) > 1).toArrow()
    counted = np.stack([found.column(k).to_numpy() for k in places], axis=1).astype(float)
    often = counted / np.maximum(counted.sum(axis=0), 1)
    held = often >= np.maximum(LEAST_SHARE * often.max(axis=1, keepdims=True, initial=0), 1e-300)
    kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(languages) <= np.iinfo(t).bits)
    table = np.zeros(1 << SLOT_BITS, dtype=kind)
    for k in range(len(languages)):
        for at in slots(found.column("gram").to_numpy()[held[:, k]].view(np.uint64)):
            table[at] |= kind(1 << k)
    return LanguageFilters(languages, table)


def predict_language(text_column, filters: LanguageFilters):
    """Column of structs ``lang`` and ``score`` (0 to 1) for whole texts.

    ``lang`` is ``und`` for a null text, one without a letter, or if no language was learned.
    """
    from pyspark.sql import SparkSession

    sent = SparkSession.active().sparkContext.broadcast(filters)

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        found = [x for rows in text_runs(texts) for x in sent.value.predict(rows)]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang", "score"])

    return run.asNondeterministic()(text_column)
