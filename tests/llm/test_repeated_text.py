"""Removal of repeated passages, against a table of all strings."""

import random
from collections import Counter

import numpy as np

from pixelmill.llm import repeated_text


def brute(texts: list[bytes], length: int) -> list[tuple[bytes, list]]:
    """Each text without the repeated strings, and the removed runs."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(int)))
        out.append((bytes(np.frombuffer(t, np.uint8)[~gone]), [tuple(e) for e in edges.reshape(-1, 2).tolist()]))
    return out


def odd_texts() -> list:
    """Made-up texts with passages in common."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghé ", k=rng.randint(1, 9))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    common, line, longer = prose(60), prose(12), prose(300)
    texts = [prose(rng.randint(0, 200)) for _ in range(60)]
    texts += [prose(20) + common + prose(20) for _ in range(40)] + [prose(30) + line + prose(30) for _ in range(60)]
    texts += [longer[:rng.randint(100, 900)] + prose(3) + longer[rng.randint(0, 900):] for _ in range(40)]
    texts += [texts[0], texts[0], texts[5] * 3, "x" * 1000, "x" * 199, "x" * 200 + "y", "ab" * 300, "\0" * 450 + "end", common[:205], None, "", "short"]
    return texts


def test_kept_text_equals_brute_force(spark, monkeypatch):
    texts = odd_texts()
    rows = [(i % 150, t, i) for i, t in enumerate(texts)]  # some ids repeat
    df = spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(5)
    for length in (200, 64):
        expected = brute([(t or "").encode() for t in texts], length)
        found = [(r.doc_id, bytes(r.kept), [tuple(s) for s in r.removed], r.n_bytes) for r in repeated_text.without_repeats(df, length=length).collect()]
        assert sorted(found) == sorted((i % 150, *e, len((t or "").encode())) for (i, (t, e)) in enumerate(zip(texts, expected)))
    assert repeated_text.without_repeats(df.limit(0)).isEmpty()


def test_frequent_anchors_and_small_shards_change_nothing(spark, monkeypatch):
    """Runs the stages in this process, with shards and merges so small that texts are cut and anchors frequent."""
    for name, value in {"SHARD_BITS": 11, "OFTEN": 8, "MERGED": 50}.items():
        monkeypatch.setattr(repeated_text, name, value)
    import pyarrow as pa

    class Sent:
        def __init__(self, value):
            self.value = value

    texts = [(t or "").encode() for t in odd_texts()]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.binary())], names=["doc", "text"])]
    often = np.concatenate([b.column(0).to_numpy() for b in repeated_text._frequent(batches, 200)]).view(np.uint64)
    bits = np.zeros(1 << 16, np.uint64)
    slots = often & np.uint64((1 << 22) - 1)
    np.bitwise_or.at(bits, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
    assert bits.any()
    everything = Sent(np.full(1 << 10, 0xFFFFFFFFFFFFFFFF, np.uint64))
    rows = pa.Table.from_batches(repeated_text._contexts(batches, 200, Sent(bits), everything)).sort_by("gram")
    gone = [np.zeros(len(t), bool) for t in texts]
    for batch in repeated_text._merged(rows.to_batches(20), 200):
        for doc, _, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            gone[doc][start:end] = True
    assert [bytes(np.frombuffer(t, np.uint8)[~g]) for t, g in zip(texts, gone)] == [kept for kept, _ in brute(texts, 200)]
