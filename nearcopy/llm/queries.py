"""Jobs over the stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.llm import (alignment, embeddings, mixing, near_dedup, nearest, quality_rules, secret_scan,
                          sentence_pieces, token_counts, toxicity, url_filter, warc)
from nearcopy.session import scratch_path

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files below the shared folder and read the records back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the toxic labels."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, copied examples told apart from live ones."""
    return secret_scan.secret_report(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that weighs sources by the root of their size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs).select("row.*", "block", "slot", "place")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words and tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    return sentence_pieces.encode_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary align in every document."""
    return alignment.align_documents(_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
