"""Prepare the ``documents`` table for language-model training.

Toxic documents go, one document of each near-duplicate group stays, live-looking
secrets are cut out, sources are interleaved to their target weights, and what
remains is encoded. Each stage takes ``(spark, docs, data_dir)``; its result is
stored below the shared checkpoint folder and read again by the next one, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearcopy.llm import mixing, near_dedup, secret_scan, sentence_pieces, toxicity
from nearcopy.session import cut_lineage


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; the ``labels`` table teaches what that is."""
    return toxicity.remove_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut secrets that look live out of the texts."""
    return secret_scan.mask_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put documents in the order of the source mixture, which ``mixture_position`` keeps when rows are stored and read."""
    return mixing.mixture_order(docs, position_col="mixture_position")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and its position in the source mixture to sort by."""
    return sentence_pieces.encode_documents(docs, keep=("doc_id", "source", "mixture_position"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
