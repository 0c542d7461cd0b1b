"""Clashing column names and repeated rows, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from nearcopy.llm import embeddings, mixing, near_dedup, quality_rules

DOC = "doc_id long, text string, source string, row string, columns string, mixture_position long"


def test_columns_with_names_that_operators_use(spark):
    rows = [(i, f"text {i % 3} with some words of its own number {i % 3}", "s", "r", "c", 5) for i in range(6)]
    docs = spark.createDataFrame(rows, DOC)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["row"] for r in kept.collect()} == {"r"}
    mixed = mixing.mixture_order(docs, position_col="mixture_position")
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert len({r["mixture_position"] for r in mixed.collect()}) == 6
    with pytest.raises(ValueError):
        near_dedup.drop_near_duplicates(docs, threshold=0.5)


def test_a_good_document_repeated_many_times_sets_no_cutoff(spark):
    plain = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, plain, "en")] * 400 + [(2, plain.upper(), "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels)
    assert judged.count() == 401 and judged.filter(~F.col("kept")).isEmpty()


def test_an_id_with_two_vectors_does_not_join_their_groups(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    rows = [(1, a, 0), (5, a, 0), (5, b, 1), (7, b, 1), (9, [0.001, 1.0], 1)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, got.select("vec_id", "n_links", "component_id").collect())) == [
        (1, 1, 1), (5, 1, 1), (5, 2, 5), (7, 2, 5), (9, 2, 5)]
