"""Evaluation-set jobs over the caption annotation table.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per table. The SQL
constants state the same results for DuckDB over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators.ordering import running_position, quantile_range, seeded_shuffle as _shuffle
from pixelmill.operators.ordering import shuffle_key, take_sorted
from pixelmill.plans import evalset
from pixelmill.session import scratch_path, table
from pixelmill.sinks.manifest import write_manifest
from pixelmill.sources.manifest import read_tsv

SEED = 2023
N = 30_000

_STRIP = (
    "'^[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}"
    "\\x{205f}\\x{3000}]+|[\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}"
    "\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+\\z'"
)
_CLEAN = f"regexp_replace(replace(caption, chr(10), ''), {_STRIP}, '', 'g')"
_H = f"('0x' || substr(md5('{SEED}|0|shuffle|' || id), 1, 12))::BIGINT"

CLEAN_CAPTIONS_SQL = f"SELECT id, image_id, {_CLEAN} AS caption FROM caption_annotations"

SEEDED_SHUFFLE_SQL = (
    f"SELECT id, row_number() OVER (ORDER BY {_H}, id) - 1 AS pos FROM caption_annotations"
)

ONE_CAPTION_PER_IMAGE_SQL = f"""
SELECT id, image_id, caption FROM (
  SELECT id, image_id, {_CLEAN} AS caption,
         row_number() OVER (PARTITION BY image_id ORDER BY {_H}, id) AS rn
  FROM caption_annotations) WHERE rn = 1
"""

TAKE_FIRST_SORTED_SQL = f"""
SELECT id, image_id, pos FROM (
  SELECT id, image_id, row_number() OVER (ORDER BY {_H}, id) - 1 AS pos FROM caption_annotations)
WHERE pos < {N} ORDER BY id
"""

BUILD_EVAL_MANIFEST_SQL = f"""
WITH reps AS (
  SELECT id, image_id, {_CLEAN} AS caption, {_H} AS h,
         row_number() OVER (PARTITION BY image_id ORDER BY {_H}, id) AS rn
  FROM caption_annotations)
SELECT id, image_id, caption FROM (
  SELECT * FROM reps WHERE rn = 1 ORDER BY h, id LIMIT {N}) ORDER BY id
"""

WRITE_MANIFEST_TSV_SQL = f"""
SELECT row_number() OVER (ORDER BY id) AS line_no, id, image_id, caption
FROM ({BUILD_EVAL_MANIFEST_SQL})
"""


def clean_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every annotation with its caption cleaned (LFs deleted, white space stripped)."""
    ann = table(spark, data_dir, "caption_annotations").select("id", "image_id", "caption")
    return evalset.clean_captions(ann)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each annotation in the seeded permutation (seed 2023, epoch 0)."""
    ann = table(spark, data_dir, "caption_annotations").select("id")
    return _shuffle(ann, "id", SEED, 0).select("id", "pos")


def one_caption_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """One random caption per image: the first of its annotations in the seeded order."""
    ann = table(spark, data_dir, "caption_annotations")
    return evalset.one_caption_per_image(ann, SEED).select("id", "image_id", "caption")


def take_first_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30,000 annotations of the seeded order, with their position, sorted by id."""
    ann = table(spark, data_dir, "caption_annotations").select("id", "image_id")
    keyed = ann.withColumn("shuffle_key", shuffle_key(SEED, 0, "id"))
    top = take_sorted(keyed, ["shuffle_key", "id"], N, ["shuffle_key", "id"])
    # the kept rows are at most N, so numbering them is a bounded one-range position
    ranked = running_position(top, [], F.lit(0), ["shuffle_key", "id"], out="pos")
    return ranked.select("id", "image_id", "pos").orderBy("id")


def build_eval_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick and write the evaluation manifest; returns the rows read back from the file."""
    ann = table(spark, data_dir, "caption_annotations")
    rows = evalset.build_eval_manifest(ann, N, SEED)
    out = scratch_path(spark, "eval-manifest")
    path = write_manifest(rows, out)
    back = read_tsv(spark, path, "id BIGINT, image_id BIGINT, caption STRING")
    return back.orderBy("id")


def write_manifest_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest and read it back, numbering records after the header from 1."""
    ann = table(spark, data_dir, "caption_annotations")
    rows = evalset.build_eval_manifest(ann, N, SEED)
    out = scratch_path(spark, "manifest-tsv")
    path = write_manifest(rows, out)
    back = read_tsv(spark, path, "id BIGINT, image_id BIGINT, caption STRING")
    # one file with embedded line breaks is read by one task, so this counts records in file order
    return back.select((F.monotonically_increasing_id() + 1).alias("line_no"), "id", "image_id", "caption")
