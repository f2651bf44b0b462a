"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each row that it is among them.

The rows of each group, in order, are the leaves of a tree in which every eight consecutive nodes become the
digest of their digests; the groups' roots form one more tree. Only every third level is stored, about one
digest in 500 beside the leaves. A proof needs the siblings on every level, so the levels in between are
regenerated for one aligned subtree at a time, from the at most 512 stored nodes below it, and discarded when
the siblings are out. No task ever holds more than such a subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.operators.ordering import quantile_range, running_position

from .tables import stored

FANOUT = 8
#: Levels from one stored level to the next.
STRIDE = 3
SPAN = FANOUT ** STRIDE

PROOF = "array<struct<before: string, after: string>>"
_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: of each value's length in bytes, a colon and the value as text, or ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _subtree(digests: list[str], nodes: int) -> list[list[str]]:
    """The levels above ``digests`` up to the next stored one, or to the root of a group of so many nodes."""
    levels = [digests]
    while nodes > 1 and len(levels) <= STRIDE:
        below, nodes = levels[-1], -(-nodes // FANOUT)
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _parent(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    nodes = table["nodes"][0].as_py()
    top = _subtree(table["digest"].to_pylist(), nodes)[-1]
    return pa.table({"tree": table["tree"][:1], "at": [table["at"][0].as_py() // SPAN], "nodes": [-(-nodes // SPAN)], "digest": top},
                    schema=pa.schema([("tree", pa.string()), ("at", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())]))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every third level above ``leaves (tree, at, nodes, digest, ...)``, the leaves first; the last one has one node a tree."""
    levels = [leaves]
    while not levels[-1].where("nodes > 1").isEmpty():
        grouped = levels[-1].select("tree", "at", "nodes", "digest").groupBy("tree", F.expr(f"at div {SPAN}"))
        levels.append(stored(grouped.applyInArrow(_parent, "tree string, at long, nodes long, digest string"), "manifest-level"))
    return levels


def _prove(nodes: pa.Table, parent: pa.Table) -> pa.Table:
    """The nodes of one subtree with their proofs: siblings within it, then those of the stored node above."""
    if not nodes.num_rows:
        return nodes.append_column("roots", pa.array([], pa.list_(pa.string()))).append_column("proof", pa.array([], _PROOF))
    nodes = nodes.sort_by("at")
    levels = _subtree(nodes["digest"].to_pylist(), nodes["nodes"][0].as_py())
    above, proofs = parent["proof"][0].as_py(), []
    for i in range(nodes.num_rows):
        proof = []
        for level in levels[:-1]:
            run = i - i % FANOUT
            proof.append({"before": "".join(level[run:i]), "after": "".join(level[i + 1:run + FANOUT])})
            i //= FANOUT
        proofs.append(proof + above)
    roots = pa.array([parent["roots"][0].as_py()] * nodes.num_rows, pa.list_(pa.string()))
    return nodes.append_column("roots", roots).append_column("proof", pa.array(proofs, _PROOF))


def proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with ``roots`` and ``proof``, given those of each tree's last node: ``(tree, roots, proof)``."""
    above = tops.withColumn("at", F.lit(0).cast("long"))
    for i, level in reversed(list(enumerate(levels))):
        last = i == len(levels) - 1  # its nodes are roots and need no siblings
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in level.schema) + f", roots array<string>, proof {PROOF}"
        subtree = F.col("at") if last else F.expr(f"at div {SPAN}")
        above = level.groupBy("tree", subtree).cogroup(above.select("tree", "at", "roots", "proof").groupBy("tree", "at")).applyInArrow(_prove, schema)
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the stored root only for the original leaf."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in order, from the lowest level to the highest, each from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def manifest(rows: DataFrame, group_column: str, id_column: str, columns: Sequence[str], also: dict[str, Column] | None = None) -> DataFrame:
    """``(id, also..., leaf, subroot, root, proof)`` for every row.

    A leaf digests ``columns``; leaves ascend by id within their group, and groups by name, bytewise. A null
    group comes first and is a group like any other; null ids come first in theirs, and rows of equal ids
    follow their digest. Equal rows are leaves of their own. ``also`` keeps expressions over the rows. An empty
    table gives an empty result.
    """
    also = also or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf_digest(*(F.col(c) for c in columns)).alias("digest"),
                                F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in also.items())).alias("also")), "manifest-rows")
    placed = running_position(leaves, ["tree"], quantile_range(leaves, "id"), ["id", "digest"], out="at", total="nodes")
    levels = stored_levels(stored(placed.select("tree", "at", "nodes", "digest", "id", "also"), "manifest-leaves"))
    # The groups' roots are the leaves of the upper tree. Their first letters order them as their names do.
    names = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = running_position(names, ["tree"], F.substring("name", 1, 3), ["name"], out="at", total="nodes")
    tops = stored_levels(stored(upper.select("tree", "at", "nodes", "digest", "name"), "manifest-groups"))
    whole = tops[-1].select("tree", F.array("digest").alias("roots"), F.lit(None).cast(PROOF).alias("proof"))
    groups = proven(tops, whole.withColumn("proof", F.expr(f"cast(array() as {PROOF})")))
    below = groups.select(F.col("name").alias("tree"), F.concat(F.array("digest"), "roots").alias("roots"), "proof")
    found = proven(levels, below)
    return found.select(F.col("id").alias(id_column), *(F.col(f"also.{n}").alias(n) for n in also), F.col("digest").alias("leaf"),
                        F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")
