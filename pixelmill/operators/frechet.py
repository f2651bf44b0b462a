"""Distance between image sets: the Fréchet distance of normal distributions fitted to image features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions.png import decode_png
from pixelmill.operators.images import Decoder, decoded

SMALLEST = 1e-6  # distances below this are rounding errors


def image_features(df: DataFrame, extract: Callable[[np.ndarray], Sequence[float]], image_col: str = "image",
                   decode: Decoder | None = None, out: str = "features") -> DataFrame:
    """Replace the encoded images by ``extract`` of their RGB pixels; images that do not decode are left out."""

    def features(images: pd.Series) -> pd.Series:
        pixels = (decoded(decode or decode_png, b) for b in images)
        return pd.Series([None if p is None else [float(v) for v in extract(p)] for p in pixels])

    # non-deterministic: the filter below must not make the optimiser evaluate it twice
    made = df.withColumn(out, F.pandas_udf(features, "array<double>").asNondeterministic()(F.col(image_col)))
    return made.drop(image_col).filter(F.col(out).isNotNull())


def feature_moments(df: DataFrame, size: int, by: Sequence[str] = (), col: str = "features") -> DataFrame:
    """``(*by, images, mean, covariance)`` of feature vectors of length ``size``; the covariance, row by row,
    divides by ``n - 1`` and is null for one image. Partial aggregates leave one row per task and group."""
    item = [F.get(F.col(col), F.lit(i)) for i in range(size)]
    pairs = {(i, j): F.covar_samp(item[i], item[j]).alias(f"c{i}_{j}") for i in range(size) for j in range(i, size)}
    sums = df.groupBy(*by).agg(F.count(F.lit(1)).alias("images"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(item)],
                               *pairs.values())
    full = F.array(*[F.col(f"c{min(i, j)}_{max(i, j)}") for i in range(size) for j in range(size)])
    return sums.select(*by, "images", F.array(*[F.col(f"m{i}") for i in range(size)]).alias("mean"),
                       F.when(F.col("images") > 1, full).alias("covariance"))


def _root(c: np.ndarray) -> np.ndarray:
    values, vectors = np.linalg.eigh(c)
    return (vectors * np.sqrt(np.clip(values, 0, None))) @ vectors.T


def distance(m1, c1, m2, c2) -> float | None:
    """``|m1 - m2|^2 + trace(c1 + c2 - 2 (c1 c2)^(1/2))``; null without both covariances."""
    if c1 is None or c2 is None:
        return None
    m1, m2 = np.asarray(m1, dtype=float), np.asarray(m2, dtype=float)
    c1, c2 = (np.asarray(c, dtype=float).reshape(len(m1), len(m1)) for c in (c1, c2))
    # c1 c2 has the eigenvalues of the symmetric r c2 r, where r r = c1; singular values of r1 r2 are their roots
    cross = np.linalg.svd(_root(c1) @ _root(c2), compute_uv=False).sum()
    d = float(((m1 - m2) ** 2).sum() + np.trace(c1) + np.trace(c2) - 2 * cross)
    return d if d >= SMALLEST else 0.0


def frechet_distances(real: DataFrame, generated: DataFrame, size: int, by: Sequence[str]) -> DataFrame:
    """``(*by, images, distance)``: how far each group of ``generated`` features lies from all ``real`` ones.

    Both tables hold ``features`` of length ``size``. Only their moments, one row for each group, are joined.
    """
    base = feature_moments(real, size).select(F.col("mean").alias("m"), F.col("covariance").alias("c"))
    both = feature_moments(generated, size, by).join(F.broadcast(base))  # one row

    def distances(m1: pd.Series, c1: pd.Series, m2: pd.Series, c2: pd.Series) -> pd.Series:
        return pd.Series([distance(*x) for x in zip(m1, c1, m2, c2)], dtype="float64")

    found = F.pandas_udf(distances, "double")("mean", "covariance", "m", "c")
    return both.select(*by, "images", F.when(F.col("c").isNotNull() & F.col("covariance").isNotNull(), found).alias("distance"))
