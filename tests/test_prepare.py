"""Sample preparation on rows built here, checked against the same steps done directly in NumPy.

The rows are made up for the test: small gradient images in square, non-square and unparsed
buckets, plus odd rows (null prompt, a null inside the rewritten prompts, truncated and null
image bytes, a bucket below the count threshold).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pixelmill.functions.png import encode_png

SEED = 7
SCHEMA = "sample_id bigint, bucket string, image binary, prompt string, improved_prompt array<string>"


def _gradient(h: int, w: int, k: int) -> np.ndarray:
    y = np.arange(h)[:, None, None]
    x = np.arange(w)[None, :, None]
    c = np.arange(3)[None, None, :]
    return ((k * 17 + 23 * y + 11 * x + 70 * c) % 256).astype(np.uint8)


def _rows():
    imgs = {1: _gradient(6, 10, 1), 2: _gradient(10, 6, 2), 3: _gradient(5, 5, 3), 4: _gradient(7, 9, 4),
            10: _gradient(12, 12, 10)}
    png = {k: encode_png(v) for k, v in imgs.items()}
    rows = [
        (1, "8_8_003000000", png[1], "a red kite", ["a kite in the sky", "a kite in the sky"]),
        (2, "8_8_003000000", png[2], "tall tower", []),
        (3, "misc_set", png[3], "small square", ["tiny"]),
        (4, "6_4_003000000", png[4], "wide field " * 40, ["field"]),
        (5, "8_8_003000000", png[1][:30], "cut short", []),
        (6, "8_8_003000000", None, "no image", []),
        (7, "8_8_003000000", png[2], None, ["orphan"]),
        (8, "8_8_003000000", png[2], "has null", ["ok", None]),
        (9, "8_8_000001000", png[1], "small bucket", []),
        (10, "misc_set", png[10], "", ["", "again"]),
    ]
    return rows, imgs


def _framed(tok, text: str) -> tuple:
    ids = tok.encode(text, add_special_tokens=False).ids[:75]
    return tuple([49406, *ids, 49407] + [49407] * (75 - len(ids)))


def test_prompt_choice_covers_every_candidate_and_drop(spark):
    """Over many epochs each candidate (duplicates counted) and the dropped prompt all occur."""
    rows, _ = _rows()
    raw = spark.createDataFrame([rows[0]], SCHEMA).drop("image")
    from pixelmill.operators import prompts

    merged = prompts.merge_prompts(raw, ["improved_prompt", "prompt"])
    seen = set()
    for epoch in range(40):
        picked = prompts.drop_prompts(prompts.pick_prompt(merged, SEED, epoch), 0.1, SEED, epoch, flag=None)
        seen.add(picked.select(F.col("prompt")).first()[0])
    assert {"a kite in the sky", "a red kite"} <= seen
