"""Seeded orders and dense 0-based positions without a single-partition window.

A global ``row_number()`` needs every row in one task. Instead, :func:`running_position` cuts the
sort key into ordered ranges, counts each range (a small table), prefix-sums the counts and adds
``row_number() - 1`` inside each range. Each range is one window partition, so the work spreads
over as many tasks as there are ranges, whatever the size of the largest group.

Range keys must be monotone in the sort order:

- :func:`hash_range` uses the top bits of a uniform 48-bit hash (balanced by construction);
- :func:`quantile_range` freezes approximate quantile bounds of a numeric column as literals;
- any coarse column that sorts the same way as the order (a source file name, ``pos div k``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions.rng import hash48

DEFAULT_RANGE_BITS = 10

# rows that one task numbers
RANGE_ROWS = 1_000_000

_RANGE = "_pm_range"
_START = "_pm_start"
_TOTAL = "_pm_total"
_N = "_pm_n"


def _cols(names):
    return [F.col(c) if isinstance(c, str) else c for c in names]


def hash_range(h: Column | str, bits: int = DEFAULT_RANGE_BITS) -> Column:
    """The top ``bits`` bits of a 48-bit hash: ``2^bits`` equal-probability ordered ranges."""
    h = F.col(h) if isinstance(h, str) else h
    return F.shiftright(h, 48 - bits)


def quantile_range(df: DataFrame, column: str, n_ranges: int = 64, rel_error: float = 0.001) -> Column:
    """Ordered ranges of a numeric column, cut at approximate quantiles frozen as literals.

    One pass over the column computes at most ``n_ranges - 1`` bounds, which go back to the driver
    as numbers (bounded by ``n_ranges``, not by the data). Many bounds are compared in two steps: first with
    every k-th of them, then with those in between.
    """
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(df.approxQuantile(column, probs, min(rel_error, 0.25 / n_ranges)))) if n_ranges > 1 else []
    c = F.col(column)
    if len(bounds) < 64:
        expr = F.lit(0)
        for b in bounds:
            expr = expr + F.when(c >= F.lit(b), 1).otherwise(0)
        return expr
    size = math.isqrt(len(bounds))
    blocks = [bounds[i:i + size] for i in range(0, len(bounds), size)]
    reached = F.size(F.filter(F.lit([b[0] for b in blocks]), lambda b: c >= b))
    within = F.element_at(F.array(*map(F.lit, blocks)), F.greatest(reached, F.lit(1)))
    return F.coalesce(F.greatest(reached - 1, F.lit(0)) * size + F.size(F.filter(within, lambda b: c >= b)), F.lit(0))


def ranges_for(df: DataFrame) -> int:
    """So many ranges that each holds about ``RANGE_ROWS`` rows of a stored table, 64 at least."""
    return max(64, -(-df.count() // RANGE_ROWS))


def running_position(
    df: DataFrame,
    partition_by: Sequence[str],
    range_key: Column,
    order_by: Sequence,
    out: str = "pos",
    weight: Column | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order_by`` order within ``partition_by``.

    With ``weight``, ``out`` is instead the exclusive running sum of ``weight`` (a byte offset, for
    example). ``range_key`` must sort the same way as ``order_by``. With ``total``, the group's
    count (or weight sum) is added as that column.
    """
    part = list(partition_by)
    w_col = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    staged = df.withColumn(_RANGE, range_key).withColumn(_N, w_col)
    counts = staged.groupBy(*part, _RANGE).agg(F.sum(_N).alias(_N))
    before = Window.partitionBy(*part).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(_START, F.coalesce(F.sum(_N).over(before), F.lit(0)).cast("bigint"))
    if total:
        offsets = offsets.withColumn(_TOTAL, F.sum(_N).over(Window.partitionBy(*part)).cast("bigint"))
    offsets = offsets.drop(_N)
    inside = Window.partitionBy(*part, _RANGE).orderBy(*_cols(order_by))
    if weight is None:
        local = F.row_number().over(inside) - F.lit(1)
    else:
        local = F.sum(_N).over(inside.rowsBetween(Window.unboundedPreceding, -1))
        local = F.coalesce(local, F.lit(0))
    joined = staged.join(offsets, [*part, _RANGE], "inner")
    res = joined.withColumn(out, (F.col(_START) + local).cast("bigint"))
    if total:
        res = res.withColumnRenamed(_TOTAL, total)
    return res.drop(_RANGE, _START, _N)


def shuffle_key(seed, epoch, id_col: str, salt: str = "shuffle") -> Column:
    """The seeded sort key of a permutation: a 48-bit hash of the row id."""
    return hash48(seed, epoch, salt, id_col)


def seeded_shuffle(
    df: DataFrame,
    id_col: str,
    seed,
    epoch: int = 0,
    partition_by: Sequence[str] = (),
    out: str = "pos",
    key_col: str = "shuffle_key",
    bits: int = DEFAULT_RANGE_BITS,
    total: str | None = None,
) -> DataFrame:
    """A reproducible uniform permutation: ``out`` runs over ``0..n-1`` within ``partition_by``.

    Rows are ordered by ``(hash48(seed, epoch, id), id)``; the hash is kept as ``key_col``.
    """
    keyed = df.withColumn(key_col, shuffle_key(seed, epoch, id_col))
    return running_position(
        keyed, partition_by, hash_range(key_col, bits), [key_col, id_col], out=out, total=total
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` order.

    Runs as a grouped ``min`` over a struct led by the order columns, so map-side partial
    aggregation collapses a hot key before the shuffle; no task ever holds a whole group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest]).alias("_pm_first")
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_pm_first"))
    return agg.select(*keys, *[F.col(f"_pm_first.{c}").alias(c) for c in [*order_by, *rest]])


def take_sorted(df: DataFrame, order_by: Sequence[str], n: int, sort_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (all if fewer), returned sorted by ``sort_by``.

    Plans as a per-partition top-k followed by one merge of at most ``n`` rows per partition.
    """
    return df.orderBy(*order_by).limit(int(n)).orderBy(*sort_by)


def buffered_shuffle(
    df: DataFrame,
    in_pos: str,
    id_col: str,
    buffer_size: int | None,
    seed,
    epoch: int = 0,
    partition_by: Sequence[str] = (),
    out: str = "out_pos",
    salt: str = "buffer",
) -> DataFrame:
    """A local shuffle: rows move fewer than ``buffer_size`` positions either way.

    Each row's key is ``in_pos + buffer_size * u`` with ``u`` uniform in (0, 1); ``out`` is the
    dense position by that key. A row with ``in_pos <= p - buffer_size`` always precedes the row at
    ``p``, and one with ``in_pos >= p + buffer_size`` always follows, so ``|out - in| < buffer``.
    ``buffer_size=None`` keeps the input order.
    """
    if not buffer_size:
        return df.withColumn(out, F.col(in_pos).cast("bigint"))
    from pixelmill.functions.rng import uniform

    key = F.col(in_pos).cast("double") + F.lit(float(buffer_size)) * uniform(seed, epoch, salt, id_col)
    keyed = df.withColumn("_pm_bkey", key)
    rng = F.floor(F.col("_pm_bkey") / F.lit(65536.0))
    res = running_position(keyed, partition_by, rng, ["_pm_bkey", id_col], out=out)
    return res.drop("_pm_bkey")
