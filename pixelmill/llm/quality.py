"""Text quality by a support vector machine on Naive Bayes features.

Features say which n-grams a text has: words, word pairs, and runs of up to three word shapes (case,
digits, signs, ending, and whether the word repeats the one before). Each is scaled by the log ratio of
its rates in good and bad texts; a linear hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_BITS = 18
WORDS_KEPT = 300_000


@lru_cache(maxsize=WORDS_KEPT)
def word_codes(word: str) -> int:
    """Hash of the lower-cased word in the high bits, its shape in the lowest seven."""
    shape = (word.isupper() + 2 * word.islower() + 4 * any(map(str.isdigit, word)) + 8 * (word[-1] in ".,;:?!")
             + 16 * (not word[-1].isalnum() and word[-1] not in ".,;:?!\"')") + 32 * (not any(map(str.isalnum, word))))
    return xxhash.xxh64_intdigest(word.lower().encode("utf-8", "surrogatepass")) << 7 & (1 << 64) - 1 | shape


def hashed(codes: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of 64-bit codes of one kind of n-gram."""
    h = (codes + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return (h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - FEATURE_BITS)


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of the features of a whole text; a text without words has none."""
    words = (text or "").split()
    codes = np.fromiter(map(word_codes, words), dtype=np.uint64, count=len(words))
    word, shape = codes >> np.uint64(7), codes & np.uint64(127)
    shape[1:] |= (word[1:] == word[:-1]).astype(np.uint64) << np.uint64(6)
    two, three = shape[:-1] << np.uint64(7) | shape[1:], shape[2:]
    if len(words) > 2:
        three = two[:-1] << np.uint64(7) | three
    return np.unique(np.concatenate([
        hashed(word, 1), hashed(word[:-1] * np.uint64(31) + word[1:], 2), hashed(shape, 3), hashed(two, 4), hashed(three, 5),
    ])).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, own: np.ndarray) -> float:
        return (float(self.weights[own].sum()) / np.sqrt(len(own)) if len(own) else 0.0) + self.bias

    def score(self, text: str | None) -> float:
        """Probability, from 0 to 1, that the text is good."""
        z = self.slope * self.margin(features(text)) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, smooth: float = 1.0, passes: int = 20) -> QualityModel:
    """Fit the model to feature lists and labels 0 or 1.

    Both classes weigh the same in the hinge loss. A fifth of the rows is kept out to turn margins into
    probabilities. Without rows of both classes the score is the share of good ones, or one half.
    """
    size = 1 << FEATURE_BITS
    y = np.where(labels == 1, 1.0, -1.0)
    if len(np.unique(y)) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return QualityModel(np.zeros(size), 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(0).permutation(len(rows))
    kept_out, train = order[::5], np.setdiff1d(order, order[::5])
    if len(np.unique(y[train])) < 2 or len(np.unique(y[kept_out])) < 2:
        kept_out = train = order
    rates = []
    for sign in (1, -1):
        n = np.full(size, smooth)
        for i in train[y[train] == sign]:
            n[rows[i]] += 1
        rates.append(n / n.sum())
    ratio = np.log(rates[0] / rates[1])

    x = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([v @ v + 1 for v in x])  # one for the bias
    bound = cost * len(train) / (2 * np.where(y == 1, (y[train] == 1).sum(), (y[train] == -1).sum()))
    w, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(1)
    for _ in range(passes):
        for i in rng.permutation(train):
            r = rows[i]
            gradient = y[i] * (w[r] @ x[i] + bias) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), bound[i])
            if new != dual[i]:
                step = (new - dual[i]) * y[i]
                w[r] += step * x[i]
                bias += step
                dual[i] = new
    model = QualityModel(w * ratio, bias, 1.0, 0.0)

    margins, good = np.array([model.margin(rows[i]) for i in kept_out]), (y[kept_out] == 1).sum()
    target = np.where(y[kept_out] == 1, (good + 1) / (good + 2), 1 / (len(kept_out) - good + 2))
    a = np.zeros(2)
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):  # Newton steps of a logistic fit with soft targets
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        a = a - np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * a)
    return QualityModel(model.weights, model.bias, float(a[0]), float(a[1]))


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = 4000) -> QualityModel:
    """Fit the model to about ``sample`` labelled documents, drawn by a hash of the id.

    Labels other than 0 and 1 and rows without id are left out; of repeated labels the smaller counts.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    known = known.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).alias("label"))
    n = known.count()
    drawn = known.where(F.pmod(F.xxhash64("id", F.lit("quality sample")), F.lit(1 << 30)) < min(1.0, sample / max(1, n)) * (1 << 30))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).tolist() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.int32()))],
                                             names=["id", "label", "features"])

    found = texts.join(F.broadcast(drawn), "id").select("id", F.col("label").cast("int").alias("label"), "text")
    found = found.mapInArrow(numbered, f"id {dict(found.dtypes)['id']}, label int, features array<int>").toArrow().sort_by("id")
    rows = [np.asarray(r.values.to_numpy(), dtype=np.int32) if len(r) else np.empty(0, np.int32)
            for chunk in found.column("features").chunks for r in chunk]
    return fit(rows, found.column("label").to_numpy())


def quality_score(text_column, model: QualityModel):
    """Column of scores from 0 to 1 for whole texts; null counts as empty."""
    from pyspark.sql import SparkSession

    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.score(t.as_py()) for t in texts], pa.float64())

    return run.asNondeterministic()(text_column)
