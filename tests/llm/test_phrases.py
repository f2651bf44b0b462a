"""Collocations against plain counts of all phrases."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pixelmill.llm import phrases


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    held = {(q[0], *q[i:i + k]) for q, b in often.items() for k in range(2, len(q) - 1) for i in range(1, len(q) - k + 1) if b >= f[(q[0], *q[i:i + k])]}
    out = {}
    for p, a in often.items():
        if p not in held:
            lang, words = p[0], p[1:]
            cuts = [(1000 * a * n[lang] // (f[p[:k + 1]] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[p[:k + 1]], f[(lang, *words[k:])]))
    return [(lang, i, w.decode(), -a, left, right, n[lang], -s) for lang, found in out.items() for i, (s, a, w, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("least, top", [(12, 2000), (5, 40)])
def test_collocations_equal_plain_counts(spark, monkeypatch, least, top):
    rng = random.Random(8)
    words = ["the", "of", "Red", "red", "tall", "é", "Éa", " ", "it's", "x"] + [f"w{i}" for i in range(40)]
    fixed = ["new york city hall", "of the", "one two three four five six", "ice  cream", "ha ha ha ha ha ha"]
    rows = []
    for _ in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.1 else rng.choice(words[:rng.choice([10, 50])]) for _ in range(rng.randint(0, 90))]
        text = "".join(p + rng.choice([" ", " ", " ", " ", "\t", ", ", ".\n", "\r", "  "]) for p in parts)
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text))
    rows += [("en", None), ("fr", ""), ("fr", ". , ;"), ("fr", "only few words"), ("en", "la la " * 3000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    found = phrases.collocations(df, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, least, top))
    assert phrases.collocations(df.limit(0)).isEmpty()


def test_a_scan_gives_rows_by_range_of_hashes_not_by_phrase():
    text = " ".join(f"w{i}" for i in range(5000)).encode()
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], names=["lang", "text"])
    codes = (b.select(["codes"]) for b in phrases._encode(iter([batch])))
    nothing = SimpleNamespace(value=np.zeros(1 << 10, np.uint64))
    rows = pa.Table.from_batches(phrases._scan(codes, nothing, None, 4))
    assert len(rows) <= 1 << phrases.RANGE_BITS
    assert sum(len(keys) for keys in rows["keys"].to_pylist()) == 8 * 5000
    assert sum(np.frombuffer(n, np.int64).sum() for n in rows["n"].to_pylist()) == 5000
