"""Near-duplicates, similar vectors and training order, against brute force and round trips."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pixelmill.llm import bpe, components, simhash, training_order, vector_join


def smallest_reachable(ids: list, linked: set[tuple]) -> dict:
    """Brute-force components."""
    out = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(out[a], out[b])
            changed |= out[a] != low or out[b] != low
            out[a] = out[b] = low
    return out


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 580)] + [(900 + i, 900 + (i + 1) % 9) for i in range(9)]
    links += [tuple(rng.sample(range(2000, 2060), 2)) for _ in range(45)] + [(7, 7), (8, None)]
    df = spark.createDataFrame([rng.choice([(a, b), (b, a)]) for a, b in links], "a long, b long")
    clean = {(a, b) for a, b in links if b is not None and a != b}
    expected = smallest_reachable(sorted({x for p in clean for x in p}), clean)
    rows = components.connected_components(df).collect()
    assert len(rows) == len(expected) and {r.node: r.component for r in rows} == expected
    assert components.connected_components(df.limit(0)).isEmpty()


def test_close_pairs_equal_counted_bits():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.concatenate([base, base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)), base ^ np.uint64(0b1011)])
    for distance in (0, 1, 2, 3, 5):
        pairs = set(zip(*(x.tolist() for x in simhash.close_pairs(values, values, distance))))
        assert pairs == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if int(a ^ b).bit_count() <= distance}


def test_near_duplicates_equal_brute_force(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    texts += [t + " end" for t in texts[:60]] + [t.replace(" ", "\n", 1).upper() for t in texts[:20]] + [None, "", " \n", "one", "One"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")

    def fingerprint(text):
        words = [w for w in (text or "").encode().lower().split()]
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    linked = {(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2}
    expected = smallest_reachable(range(len(texts)), linked)
    rows = simhash.near_duplicates(df).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert simhash.near_duplicates(df.limit(0)).isEmpty()


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "tall", "sweet", "loud"))
    rows = [(5, one), (1, one), (1, one), (None, one), (7, two), (7, one), (None, three), (None, three), (9, four), (9, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (7, two), (None, three), (9, four)], key=str)


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 12))
    near = [base[i % 60] + rng.normal(size=12) * s for i, s in enumerate(rng.uniform(0, 0.5, 400))]
    x = np.concatenate([base, near, base[:20], base[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [None, [0.0] * 12, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] * 12]
    df = spark.createDataFrame(rows + [(len(x) + i, v) for i, v in enumerate(bad)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hit = unit @ unit.T >= 0.95
    np.fill_diagonal(hit, False)
    expected = smallest_reachable(range(len(x)), set(zip(*(p.tolist() for p in np.nonzero(hit)))))
    found = {r.vec_id: r for r in vector_join.similar_vectors(df, pivots=7).collect()}
    assert len(found) == len(x) + len(bad)
    assert [found[i].n_links for i in range(len(x))] == hit.sum(axis=1).tolist()
    assert {i: found[i].component_id for i in range(len(x))} == expected
    assert all(found[len(x) + i].n_links == 0 and found[len(x) + i].component_id == len(x) + i for i in range(len(bad)))
    assert vector_join.similar_vectors(df.limit(0)).isEmpty()


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.permuted(np.arange(n), n, "key")
        assert sorted(slots.tolist()) == list(range(n))
    assert (training_order.permuted(np.arange(1000), 1000, "a") != training_order.permuted(np.arange(1000), 1000, "b")).mean() > 0.9


def test_shards_read_back_to_the_documents(spark, tmp_path):
    texts = ["some words and more " * k for k in range(60)] + [None, ""]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    index = training_order.write_training_order(spark.read.parquet(path), str(tmp_path / "out"), length=64, records_per_shard=20)
    rows = index.orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    tokens = bpe._bpe(bpe.default_ranks()).tokens
    numbers = np.array([r.sequence for r in rows])
    places = training_order.permuted(numbers, spark.read.parquet(path).rdd.getNumPartitions() << training_order.PLACE_BITS, "epoch-0")
    assert (np.diff(places) > 0).all() and (np.diff(numbers) < 0).any()
    assert sorted(rows, key=lambda r: (r.shard, r.byte_offset)) == rows
    stream, docs = [], []
    for r in sorted(rows, key=lambda r: r.sequence):  # back to the order of the documents
        with open(tmp_path / "out" / r.shard, "rb") as f:
            f.seek(r.byte_offset)
            stream += np.frombuffer(f.read(128), "<u2")[:r.n_tokens].tolist()
        docs += r.doc_ids if docs[-1:] != r.doc_ids[:1] else r.doc_ids[1:]
    end = len(tokens)
    found = "".join("\0" if t == end else tokens[t].decode() for t in stream).split("\0")[:-1]
    assert dict(zip(docs, found)) == {i: t or "" for i, t in enumerate(texts)}
    empty = spark.read.parquet(path).where(F.col("doc_id") < 0)
    assert training_order.write_training_order(empty, str(tmp_path / "none")).isEmpty()
