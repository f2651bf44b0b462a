"""Cleaning a document table for training: each stage reads what the stage before it kept.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns a DataFrame;
all but the last return the columns of ``docs``. ``run`` applies them to the document table and stores
every result in the shared checkpoint folder, so that a lost executor never costs a finished stage.
Further columns of ``docs``, whatever their names, pass through all stages but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm import bpe, decontaminate, language, secret_scan, simhash
from pixelmill.llm.tables import stored, unused
from pixelmill.session import ship_package, table

#: Least share of n-grams known in the best language; text in any learned language lies far above it.
LEAST_LANGUAGE_SCORE = 0.1
#: Benchmark items of fewer words are common phrases, which documents hold by chance.
LEAST_ITEM_WORDS = 8


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled documents teach."""
    ship_package(spark)
    filters = language.learn_languages(docs)
    name = unused(docs, "language")
    found = docs.withColumn(name, language.predict_language(F.col("text"), filters))
    kept = (F.col(name)["lang"] != language.UNKNOWN) & (F.col(name)["score"] >= LEAST_LANGUAGE_SCORE)
    return found.where(kept).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or any if all ids are null."""
    ship_package(spark)
    # Ids may repeat or be null. The rows' own numbers are stored, as they could change when computed again.
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))  # null ids come last
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "text"), "key")
    dropped = groups.where("key.row <> component_id.row").select(F.col("key.row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark of ``LEAST_ITEM_WORDS`` words or more."""
    ship_package(spark)
    name = unused(docs, "leaks")
    found = decontaminate.with_leaks(docs, table(spark, data_dir, "benchmark"), name, least_words=LEAST_ITEM_WORDS)
    return found.where(F.size(name) == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark and set ``n_chars`` to the new length; every document stays."""
    ship_package(spark)
    clean = docs.withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: ``(doc_id, lang, source, ids, n_tokens)``."""
    ship_package(spark)
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text")).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; returns the stored result of the last."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
