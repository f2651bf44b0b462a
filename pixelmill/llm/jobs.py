"""The operators applied to the tables of a data folder; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.session import ship_package, spread_rows, table

from . import (bpe, decontaminate, html_text, language, merkle, phrases, quality, repeated_text, secret_scan, simhash, token_counts,
               training_order, vector_join)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table, spread over all cores where its files give fewer tasks than cores."""
    ship_package(spark)
    return spread_rows(table(spark, data_dir, "documents"), "doc_id")


def part(column: str, parts: int) -> F.Column:
    """Which of ``parts`` fixed parts a row falls into, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two parts in three that are not held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(part("doc_id", 3) == 1, F.lit(False))
    filters = language.learn_languages(table(spark, data_dir, "documents").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decode(F.col("ids")).alias("bytes"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("bytes", 256).alias("decoded_sha256"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    found = documents(spark, data_dir).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != "random")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def count_document_tokens(spark: SparkSession, data_dir: str, limit: int = 2048) -> DataFrame:
    """Token count of every document, whether it exceeds ``limit``, and where a cut would have to be."""
    found = documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), limit).alias("found"))
    return found.select("doc_id", "n_bytes", F.col("found.n_tokens").alias("n_tokens"),
                        (F.col("found.n_tokens") > limit).alias("over_limit"), F.col("found.cut_chars").alias("cut_chars"))


def score_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(part("doc_id", 4) == 2, F.lit(False))
    model = quality.learn_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains, with the share of shingles found."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = decontaminate.with_leaks(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item_id").alias("item_id"), F.col("leak.shared").alias("n_shared"),
        F.col("leak.size").alias("n_shingles"), (F.col("leak.shared") / F.col("leak.size")).alias("containment"))


def order_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the shards that hold every document's tokens in training order."""
    ship_package(spark)
    return training_order.write_training_order(table(spark, data_dir, "documents"))


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    ship_package(spark)
    found = vector_join.similar_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    ship_package(spark)
    pages = spread_rows(table(spark, data_dir, "pages"), "page_id")
    found = pages.select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur twice or more."""
    found = repeated_text.without_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest digests and proofs of all documents, checked with every third text in lower case."""
    docs = table(spark, data_dir, "documents")
    ship_package(spark)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = merkle.leaf_digest(*(F.translate("text", upper, lower) if c == "text" else F.col(c) for c in columns))
    given = {"changed": F.when(part("doc_id", 3) == 0, changed)}
    found = merkle.manifest(docs, "lang", "doc_id", columns, given)
    folded = merkle.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    out = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(documents(spark, data_dir))
