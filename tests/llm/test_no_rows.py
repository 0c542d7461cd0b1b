"""Operators on empty tables, and near-duplicate search among long texts, on rows made up for the tests."""

import numpy as np
import pytest

from nearcopy.llm import (mixing, near_dedup, quality_rules, secret_scan, sentence_pieces, token_counts, toxicity, warc)

LABELS = "doc_id long, toxic int, quality int"


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string")


@pytest.mark.parametrize("operator", [
    near_dedup.near_duplicate_groups, near_dedup.drop_near_duplicates, secret_scan.secret_report,
    secret_scan.mask_live_secrets, sentence_pieces.encode_documents, token_counts.count_tokens, mixing.mixture_order])
def test_no_documents_give_no_rows(no_docs, operator):
    assert operator(no_docs).collect() == []


@pytest.mark.parametrize("operator", [toxicity.score_documents, toxicity.remove_toxic, quality_rules.judge_quality])
def test_no_documents_and_no_labels(spark, no_docs, operator):
    labels = spark.createDataFrame([], LABELS)
    assert operator(no_docs, labels).collect() == []
    docs = spark.createDataFrame([(1, "some words " * 6, "en", "s"), (2, None, None, None)], no_docs.schema)
    assert operator(docs, labels).count() == 2


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    assert warc.read_archives(spark, f"{scratch}/archives").collect() == []


def test_buckets_of_long_texts_are_cut_by_bytes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    texts = []
    for group in range(6):
        words = [f"g{group}w{i}" for i in range(300)]
        for _ in range(5):
            words[int(rng.integers(300))] = f"n{len(texts)}"
            texts.append((len(texts), " ".join(words), group))
    texts_table = spark.createDataFrame([(n, t, len(t)) for n, t, _ in texts], "number long, text string, bytes long")
    # one bucket holds all texts, none of them grouped yet
    rest = texts_table.selectExpr("7L band", "number", "number AS group", "bytes")
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(near_dedup, "TASK_BYTES", 12000)
    links = near_dedup._among_themselves(rest, texts_table, 0.8).collect()
    root = list(range(len(texts)))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    assert root == [5 * group for _, _, group in texts]
