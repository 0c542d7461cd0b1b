"""The corpus pipeline's last stages on small rows made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from nearcopy.llm import mixing


def test_result_keeps_the_mixture_over_several_files(spark, scratch):
    docs = spark.range(900).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 7).alias("text"),
        F.when(F.col("id") < 700, "large").otherwise("small").alias("source"))
    corpus_pipeline.mix_sources(spark, docs, "").repartition(5, "doc_id").write.parquet(f"{scratch}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    got = [r["doc_id"] for r in encoded.orderBy("mixture_position").collect()]
    want = mixing.mix_sources(docs).orderBy("slot", "place").select("row.doc_id").collect()
    assert got == [r["doc_id"] for r in want]
