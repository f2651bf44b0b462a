"""Sets of 64-bit hashes as bit tables of a fixed size, small enough to send to every worker."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The table of ``2 ** bits`` bits in which each value of the first column sets one.

    Its size depends on ``bits`` alone. A value that was not in the column may meet a set bit, so users of a
    table must stay right when it holds too much.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    words = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("set")).toArrow()
    table = np.zeros(max(1, (1 << bits) // 64), dtype=np.int64)
    table[words["word"].to_numpy()] = words["set"].to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` meet a set bit."""
    slots = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
