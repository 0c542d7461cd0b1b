"""Crawl and verdict jobs over a few made-up files whose results are worked out by hand."""

import tempfile
from datetime import datetime

import pytest

from nearcopy.operators import documents as docs
from nearcopy.plans import crawls, verdicts

COLOURS, NUMBERS = "red green blue", "one two three four"


@pytest.fixture(scope="module")
def tables(spark):
    """Two crawls of one root: ``old.txt`` moves to ``new.txt``, ``b.txt`` changes in case and punctuation only."""
    folder = tempfile.mkdtemp(prefix="nearcopy-test-")
    day = lambda d: datetime(2026, 3, d)
    listed = [
        # entry, crawl, path, text, day of modification
        (1, 1, "a.txt", COLOURS, 1), (2, 1, "b.txt", COLOURS, 1), (3, 1, "old.txt", NUMBERS, 1),
        (4, 2, "a.txt", COLOURS, 3), (5, 2, "new.txt", NUMBERS, 1), (6, 2, "b.txt", "Red, green: blue!", 2),
    ]
    spark.createDataFrame(
        [(e, s, "/r", p, "file", bytearray(t.encode()), len(t), None, day(m), day(10 + s)) for e, s, p, t, m in listed],
        "entry_id long, scan_id long, root string, rel_path string, entry_kind string, content binary, size_bytes long, "
        "read_error string, modified_at timestamp, listed_at timestamp",
    ).write.parquet(f"{folder}/text_files.parquet")
    spark.createDataFrame(
        [(s, "/r/", day(10 + s), day(10 + s), "complete", "w") for s in (1, 2)],
        "scan_id long, root string, started_at timestamp, finished_at timestamp, status string, walker_host string",
    ).write.parquet(f"{folder}/scans.parquet")
    judged = [(1, 2, True, "ann"), (2, 1, True, "Bob "), (1, 2, False, "cy"), (3, 1, False, "ann"), (1, 99, True, "ann")]
    spark.createDataFrame(
        [(n, a, b, yes, who, day(20)) for n, (a, b, yes, who) in enumerate(judged)],
        "verdict_id long, entry_a long, entry_b long, is_duplicate boolean, reviewer string, judged_at timestamp",
    ).write.parquet(f"{folder}/pair_verdicts.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_moved_and_changed_files(spark, tables):
    assert rows(crawls.moved_files(spark, tables), "scan_id", "new_path", "old_path") == [(2, "new.txt", "old.txt")]
    drift = rows(crawls.version_drift(spark, tables), "rel_path", "scan_id", "prev_scan_id", "changed", "similarity")
    assert drift == [("a.txt", 2, 1, False, 1.0), ("b.txt", 2, 1, True, 1.0)]


def test_first_modified_file_is_the_original(spark, tables):
    got = rows(crawls.original_of_copies(spark, tables), "entry_id", "original_id", "cluster_size", "is_original")
    assert got == [(3, 3, 2, True), (4, 6, 2, False), (5, 3, 2, False), (6, 6, 2, True)]


def test_reports_name_every_pair(spark, tables, scratch):
    line = 'Similarity between "{}" and "{}": {}%'
    first = [line.format("a.txt", "b.txt", "100.00"), line.format("a.txt", "old.txt", "0.00"), line.format("b.txt", "old.txt", "0.00")]
    crawls.write_scan_reports(spark, tables, scratch)
    written = spark.read.text(f"{scratch}/report")
    assert rows(written.filter("scan_id = 1"), "value") == [(x,) for x in first]
    assert written.filter("scan_id = 2").count() == 3 and spark.read.parquet(f"{scratch}/load_errors").count() == 0
    current = rows(crawls.root_similarity_report(spark, tables).filter("similarity > 0"), "root", "line")
    assert current == [("/r", first[0]), ("/r", line.format("new.txt", "old.txt", "100.00"))]


def test_judged_pairs_and_reviewers(spark, tables, scratch):
    scored = rows(verdicts.score_pairs(spark, tables), "entry_lo", "entry_hi", "matches", "similarity")
    assert scored == [(1, 2, 100, 1.0), (1, 3, 0, 0.0), (1, 99, None, None)]
    agreement = rows(verdicts.reviewer_agreement(spark, tables), "reviewer", "verdicts", "on_labeled", "agree", "agreement")
    assert agreement == [("ann", 2, 2, 2, 1.0), ("bob", 1, 1, 1, 1.0), ("cy", 1, 1, 0, 0.0)]
    verdicts.write_quarantine(spark, tables, scratch)
    assert rows(spark.read.parquet(f"{scratch}/quarantine"), "verdict_id", "problem") == [(4, "unknown entry")]


def test_signing_starts_no_job_while_planning(spark):
    context = spark.sparkContext
    texts = spark.createDataFrame([(1, COLOURS), (1, COLOURS), (2, NUMBERS)], "doc_id long, text string").distinct()
    context.setJobGroup("planning", "signatures")
    signed = docs.signatures(texts)
    assert not context.statusTracker().getJobIdsForGroup("planning")
    assert signed.count() == 2


EVENT = ("event_id long, root string, rel_path string, action string, entry_id long, occurred_at timestamp, "
         "received_at timestamp")
