"""Counter-based random draws that are pure functions of a row.

Every random decision hashes ``seed | epoch | salt | key...`` with md5 and keeps the first 48 bits.
The draw depends only on the row's key, so task retries, repartitioning and a different number of
executors cannot change it. ``rand()`` and ``monotonically_increasing_id()`` depend on partitioning
and are never used.

DuckDB equivalent of :func:`hash48`: ``('0x' || substr(md5(key), 1, 12))::BIGINT``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_48 = float(2**48)


def _key(seed, epoch, salt: str, *keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(str(epoch)), F.lit(salt)]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(c.cast("string"))
    return F.concat_ws("|", *parts)


def hash48(seed, epoch, salt: str, *keys) -> Column:
    """A 48-bit non-negative integer drawn from md5 of the key."""
    return F.conv(F.substring(F.md5(_key(seed, epoch, salt, *keys)), 1, 12), 16, 10).cast("bigint")


def uniform(seed, epoch, salt: str, *keys) -> Column:
    """A double strictly between 0 and 1: ``(h + 0.5) / 2^48``."""
    return (hash48(seed, epoch, salt, *keys).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_48)


def randint(seed, epoch, salt: str, n, *keys) -> Column:
    """An integer uniform over ``0 .. n-1`` (``n`` a Column or int)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(hash48(seed, epoch, salt, *keys), n_col.cast("bigint"))


def gap_micros(u: Column) -> Column:
    """An exponential(1) gap ``-ln(u)`` rounded to integer millionths (exact to sum)."""
    return F.round(-F.log(u) * F.lit(1_000_000.0)).cast("bigint")


def hash48_py(seed, epoch, salt: str, *keys) -> int:
    """Python twin of :func:`hash48`, for tests and per-row NumPy generators."""
    import hashlib

    key = "|".join([str(seed), str(epoch), salt, *[str(k) for k in keys]])
    return int(hashlib.md5(key.encode()).hexdigest()[:12], 16)


def uniform_py(seed, epoch, salt: str, *keys) -> float:
    return (hash48_py(seed, epoch, salt, *keys) + 0.5) / TWO_POW_48


def normal_py(u1: float, u2: float) -> float:
    """Box-Muller transform of two uniforms to one standard normal value."""
    return math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)
