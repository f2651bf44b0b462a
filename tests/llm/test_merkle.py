"""Manifest digests and proofs against a plain tree."""

from hashlib import sha256

from pyspark.sql import functions as F

from pixelmill.llm import merkle


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings in order."""
    siblings, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(place):
            run = i // 8 * 8
            siblings[leaf] += nodes[run:i] + nodes[i + 1:run + 8]
        place = [i // 8 for i in place]
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return (nodes or [None])[0], siblings


def test_manifest_equals_plain_tree(spark):
    sizes = {None: 3, "a": 1, "b": 8, "c": 9, "d": 530, "é": 64, "": 65, "A": 2} | {f"x{i}": 1 for i in range(70)}
    rows = [(i * 3, f"text {lang} {i}", lang) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "no id", "c"), (6, None, "c"), (6, None, "c"), (6, "Ä:", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(7)

    def leaf(row: tuple) -> str:
        return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([x[2] for x in sorted(groups[g])]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    expected = [(x[2], trees[g][0], root, digest(own + upper[i])) for i, g in enumerate(order) for x, own in zip(sorted(groups[g]), trees[g][1])]
    found = merkle.manifest(df, "lang", "doc_id", df.columns, {"proof_length": F.lit("x")}).withColumns({
        "digest": merkle.proof_digest(F.col("proof")), "again": merkle.folded(F.col("leaf"), F.col("proof")),
        "other": merkle.folded(F.sha2(F.lit("other"), 256), F.col("proof"))}).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.digest) for r in found) == sorted(expected)
    assert all(r.again == root != r.other for r in found)
    assert merkle.manifest(df.limit(0), "lang", "doc_id", df.columns).isEmpty()
    one = merkle.manifest(df.where("text = 'no id'"), "lang", "doc_id", df.columns).collect()
    assert [(r.leaf == r.subroot == r.root, r.proof) for r in one] == [(True, [])]
