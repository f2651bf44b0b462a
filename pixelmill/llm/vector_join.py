"""Exact join of all vectors within a cosine, by pivots and the triangle inequality.

Unit vectors with a cosine of ``c`` lie ``r = sqrt(2 - 2 c)`` apart. Every vector belongs to the cell of
its nearest pivot. A vector can only have a partner in another cell if it is within ``r`` of the border
between the two cells and within ``r`` of that cell's farthest member, so it is copied to those cells
alone, and only to cells of a higher number: each pair meets once. Cells join independently. Large cells
are cut into blocks of members that each meet the whole cell, so no task grows with a cell.

How far copies spread depends on the data: vectors that cluster stay in a few cells, while isotropic
vectors of high dimension are near every border, and the join then compares most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_roots
from .tables import stored

BLOCK = 2048
HOME, SAME_CELL, VISITOR = 0, 1, 2

#: Pivots that every vector is compared with.
MOST_PIVOTS = 4096


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of unit rows in double precision."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread_out(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows of ``x``, each the farthest from those before."""
    chosen, nearest = [0], x @ x[0]
    while len(chosen) < min(n, len(x)) and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[chosen[-1]])
    return x[chosen]


def cells_of(x: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each row, its distance from the pivot, and its cosines with all pivots."""
    cosines = x @ pivots.T
    cell = cosines.argmax(axis=1)
    return cell, np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(x)), cell])), cosines


def _places(x: np.ndarray, pivots: np.ndarray, reach: np.ndarray, radius: float) -> list[list[int]]:
    """The own cell of each row, then the cells of higher number where it may have partners."""
    cell, _, cosines = cells_of(x, pivots)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    own = cosines[np.arange(len(x)), cell]
    near = own[:, None] - cosines <= radius * between[cell] + 1e-9
    near &= np.sqrt(np.maximum(0, 2 - 2 * cosines)) <= reach + radius + 1e-9
    near &= np.arange(len(pivots)) > cell[:, None]
    return [[int(c), *np.flatnonzero(row).tolist()] for c, row in zip(cell, near)]


def _linked(home: np.ndarray, guests: np.ndarray, least: float) -> np.ndarray:
    """Matrix of pairs with a cosine of ``least`` or more, decided in double precision.

    Single precision settles all pairs but those within its error of the limit.
    """
    cosine = home.astype(np.float32) @ guests.astype(np.float32).T
    hit = cosine >= least
    a, b = np.nonzero(np.abs(cosine - least) < 1e-4)
    for i in range(0, len(a), 1 << 16):
        p, q = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        hit[p, q] = np.einsum("ij,ij->i", home[p], guests[q]) >= least
    return hit


def _join_blocks(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """``(id, n, other)`` from rows sorted by block and role: link counts, and links enough to connect."""
    block, ids, copies, home = None, np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in batches:
        keys, roles, own, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        x = unit_rows(batch.column(4))
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (roles[1:] != roles[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            if keys[a] != block:
                block, ids, copies, home = keys[a], own[:0], n[:0], x[:0]
            if roles[a] == HOME:
                ids, copies, home = np.append(ids, own[a:b]), np.append(copies, n[a:b]), np.concatenate([home, x[a:b]])
                continue
            for i in range(a, b if len(ids) else a, BLOCK):
                guests = slice(i, min(b, i + BLOCK))
                hit = _linked(home, x[guests], least) & (ids[:, None] != own[guests])
                p, q = np.nonzero(hit)
                if not len(p):
                    continue
                nodes = np.concatenate([ids, own[guests]])
                root = local_roots(len(nodes), p, q + len(ids))
                moved = root != np.arange(len(nodes))
                counted, found = ids, hit @ n[guests]
                if roles[a] == VISITOR:
                    counted, found = nodes, np.concatenate([found, copies @ hit])
                some = found > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([counted[some], nodes[moved]])),
                     pa.array(np.concatenate([found[some], np.zeros(moved.sum(), np.int64)])),
                     pa.array(np.concatenate([counted[some], nodes[root[moved]]]))], names=["id", "n", "other"])


def similar_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    least_cosine: float = 0.95, pivots: int | None = None, pivot_sample: int = 2000) -> DataFrame:
    """``(id, n_links, component_id)`` for every row of ``vectors``.

    ``n_links`` counts the other rows with a cosine of ``least_cosine`` or more; ``component_id`` is the
    smallest id reachable by links. Null and zero vectors and those with null or non-finite parts link
    with nothing. Shorter vectors count as padded with zeros. Rows that share an id are rows of their own, and
    null ids are no component's smallest unless it has no other. ``pivots`` grow with the number of vectors
    unless given, and are chosen from about ``pivot_sample`` rows or four for each; they change the work, never
    the result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    sound = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    # Equal vectors are joined once, under the smallest number of their rows and with their count.
    keyed = rows.where(sound).withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("v"))))
    keyed = stored(keyed.withColumns({"key": F.sha2(F.array_join(F.col("v").cast("array<string>"), ","), 256),
                                      "row": F.monotonically_increasing_id()}), "vectors")
    groups = keyed.groupBy("key").agg(F.min("row").alias("first_id"), F.min("id").alias("least_id"), F.count("*").alias("copies"), F.any_value("v").alias("v"))
    groups = stored(groups, "distinct-vectors")
    total = groups.count()
    pivots = pivots or min(MOST_PIVOTS, max(16, total // (2 * BLOCK)))
    pivot_sample = max(pivot_sample, 4 * pivots)
    sample = groups.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < min(1.0, pivot_sample / max(1, total)) * (1 << 30))
    drawn = sample.select("key", "v").toArrow().sort_by("key").column("v").combine_chunks()
    if not len(drawn):
        drawn = groups.select("v").limit(1).toArrow().column("v").combine_chunks()
    centres = spread_out(unit_rows(drawn), pivots) if len(drawn) else np.zeros((1, max(1, size)))

    @F.arrow_udf("cell int, distance double")
    def cell(v: pa.Array) -> pa.Array:
        found, distance, _ = cells_of(unit_rows(v), centres)
        return pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(distance)], names=["cell", "distance"])

    sizes = groups.select(cell("v").alias("at")).groupBy("at.cell").agg(F.count("*").alias("n"), F.max("at.distance").alias("far")).collect()
    reach, blocks = np.full(len(centres), -9.0), {r.cell: -(-r.n // BLOCK) for r in sizes}
    for r in sizes:
        reach[r.cell] = r.far
    radius = float(np.sqrt(2 - 2 * least_cosine))

    @F.arrow_udf("array<int>")
    def places(v: pa.Array) -> pa.Array:
        return pa.array(_places(unit_rows(v), centres, reach, radius), pa.list_(pa.int32()))

    n_blocks = F.create_map(*(F.lit(int(x)) for item in (blocks or {0: 1}).items() for x in item))
    placed = groups.select("first_id", "copies", "v", F.posexplode(places("v")).alias("rank", "cell"))
    own_block = F.pmod(F.xxhash64("first_id"), n_blocks[F.col("cell")]).cast("int")
    guest = F.when(F.col("rank") == 0, SAME_CELL).otherwise(VISITOR)
    copies = F.transform(F.sequence(F.lit(0), n_blocks[F.col("cell")] - 1), lambda b: F.struct(b.alias("block"), guest.alias("role")))
    homes = F.when(F.col("rank") == 0, F.array(F.struct(own_block.alias("block"), F.lit(HOME).alias("role")))).otherwise(
        F.array().cast("array<struct<block:int,role:int>>"))
    dealt = placed.withColumn("to", F.explode(F.concat(homes, copies))).select(
        (F.col("cell").cast("long") * (1 << 32) + F.col("to.block")).alias("key"), F.col("to.role").alias("role"), "first_id", "copies", "v")
    dealt = dealt.repartition("key").sortWithinPartitions("key", "role")
    found = stored(dealt.mapInArrow(lambda b: _join_blocks(b, least_cosine), "id long, n long, other long"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("n").alias("n")).withColumnRenamed("id", "first_id")
    parts = connected_components(found.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = groups.select("key", "first_id", "least_id", "copies").join(counts, "first_id", "left").join(
        parts.withColumnRenamed("node", "first_id"), "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "component").select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = keyed.select("id", "key").join(named, "key").select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).withColumnRenamed("id", id_column)
