"""Aspect-ratio buckets: parse ``<height>_<width>_<count>`` names, filter and weight them.

Bucket counts come from the folder name and are never verified against the rows; the true row
count is reported next to the declared one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_PATTERN = r"^([0-9]+)_([0-9]+)_([0-9]+)$"
DEFAULT_MIN_SAMPLES = 2_048_000


def bucket_fields(name: Column) -> dict[str, Column]:
    """Native expressions for a bucket name's parsed flag, target size and declared count.

    Three groups of ASCII digits joined by ``_`` give ``(target_height, target_width, declared)``;
    any other name gives declared 1 and null targets.
    """
    parsed = name.rlike(BUCKET_PATTERN)
    th = F.when(parsed, F.regexp_extract(name, BUCKET_PATTERN, 1).try_cast("int"))
    tw = F.when(parsed, F.regexp_extract(name, BUCKET_PATTERN, 2).try_cast("int"))
    declared = F.when(parsed, F.regexp_extract(name, BUCKET_PATTERN, 3).try_cast("bigint")).otherwise(
        F.lit(1).cast("bigint")
    )
    return {
        "parsed": F.coalesce(parsed, F.lit(False)),
        "target_height": th,
        "target_width": tw,
        "declared": declared,
    }


def parse_buckets(df: DataFrame, col: str = "bucket") -> DataFrame:
    """Add ``parsed``, ``target_height``, ``target_width`` and ``declared`` for column ``col``."""
    for name, expr in bucket_fields(F.col(col)).items():
        df = df.withColumn(name, expr)
    return df


def keep_bucket(name: Column, min_samples: int = DEFAULT_MIN_SAMPLES) -> Column:
    """True when the name does not parse or declares at least ``min_samples`` rows."""
    f = bucket_fields(name)
    return (~f["parsed"]) | (f["declared"] >= F.lit(int(min_samples)))


def filter_buckets(df: DataFrame, min_samples: int | None = DEFAULT_MIN_SAMPLES, col: str = "bucket") -> DataFrame:
    """Drop rows of parsed buckets that declare fewer than ``min_samples`` rows; none with ``None``."""
    return df if min_samples is None else df.filter(keep_bucket(F.col(col), min_samples))


def source_weights(df: DataFrame, min_samples: int = DEFAULT_MIN_SAMPLES, col: str = "bucket") -> DataFrame:
    """One row per bucket: targets, declared count, kept flag, mixing probability, true rows.

    ``prob = declared / sum(declared of kept buckets)``; null for dropped buckets. The row count
    is a partial (map-side) aggregate; the probability is a window over the per-bucket result.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("actual_rows"))
    parsed = parse_buckets(counts, col)
    kept = parsed.withColumn("kept", keep_bucket(F.col(col), min_samples))
    total = F.sum(F.when(F.col("kept"), F.col("declared"))).over(Window.partitionBy())
    out = kept.withColumn(
        "prob", F.when(F.col("kept"), F.col("declared").cast("double") / total.cast("double"))
    )
    return out.select(col, "target_height", "target_width", "declared", "kept", "prob",
                      F.col("actual_rows").cast("bigint").alias("actual_rows"))


def resolve_target_size(df: DataFrame, resolution=None, bucket_col: str = "bucket",
                        size_col: str = "original_size", out: str = "target_size") -> DataFrame:
    """``out = [h, w]``: the configured resolution, else the bucket's size, else the image's own.

    ``resolution`` is None, an int ``r`` (meaning ``r x r``) or a pair ``(h, w)``.
    """
    if resolution is not None:
        h, w = (resolution, resolution) if isinstance(resolution, int) else tuple(resolution)
        return df.withColumn(out, F.array(F.lit(int(h)).cast("bigint"), F.lit(int(w)).cast("bigint")))
    f = bucket_fields(F.col(bucket_col))
    from_bucket = F.when(
        f["target_height"].isNotNull() & f["target_width"].isNotNull(),
        F.array(f["target_height"].cast("bigint"), f["target_width"].cast("bigint")),
    )
    return df.withColumn(out, F.coalesce(from_bucket, F.col(size_col).cast("array<bigint>")))
