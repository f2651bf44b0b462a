"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..n-1`` and links ``a[i]-b[i]``, the smallest node reachable from each node."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is the smallest node.

    Alternates two grouped steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node of its neighbourhood. The number of rounds grows
    with the logarithm of the longest chain, and no step holds more than two rows of a hub at once.
    Nulls and self-links are ignored; an empty table gives an empty result.
    """
    def hooked(pairs: DataFrame, larger: bool) -> DataFrame:
        """Link the chosen neighbours of each node, and the node itself, to the smallest of them."""
        if larger:
            both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
                pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
        else:
            both = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        joined = both.join(low, "u")
        moved = joined.where(F.col("v") > F.col("u")) if larger else joined
        out = moved.select(F.col("low").alias("a"), F.col("v").alias("b"))
        if not larger:
            out = out.union(low.select(F.col("low").alias("a"), F.col("u").alias("b")))
        return out.where("a <> b").distinct()

    pairs = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    for _ in range(max_rounds):
        # A star forest is the fixed point: every node has one neighbour below it, which has none.
        above = pairs.groupBy("b").agg(F.count("*").alias("n"))
        chained = pairs.select(F.col("a").alias("b")).join(above, "b", "left_semi")
        if above.where("n > 1").select("b").union(chained).isEmpty():
            break
        pairs = stored(hooked(hooked(pairs, larger=True), larger=False), "links")
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        pairs.select("a", "a").distinct())
