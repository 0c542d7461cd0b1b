"""The streamed current corpus, on crawl listings made up for the tests."""

import datetime as dt

from nearcopy.sources import crawl
from nearcopy.streaming import corpus

FILES = ("entry_id long, scan_id long, root string, rel_path string, entry_kind string, listed_at timestamp, "
         "read_error string, content binary")


def at(minute):
    return dt.datetime(2024, 1, 1, 0, minute)


def listing(entry, scan, path, minute, text=b"text", error=None):
    return (entry, scan, "/data/", path, "file", at(minute), error, None if error else text)


def test_each_batch_changes_its_own_paths_only(spark, scratch):
    scans = spark.createDataFrame([(1, at(0)), (2, at(10)), (3, at(20))], "scan_id long, started_at timestamp")
    feed = f"{scratch}/feed"

    def arrive(*rows):
        spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(feed)
        return corpus.follow_current_corpus(spark, feed, scans, f"{scratch}/state")

    def current(changes):
        return {r.rel_path: (r.scan_id, r.entry_id, r.text)
                for r in corpus.current_corpus(changes, spark.read.parquet(feed)).collect()}

    changes = arrive(listing(1, 2, "a.txt", 11, b"new"), listing(2, 1, "b.txt", 1), listing(3, 1, "c.txt", 1), listing(4, 1, "d.md", 1))
    assert current(changes) == {"a.txt": (2, 1, "new"), "b.txt": (1, 2, "text"), "c.txt": (1, 3, "text")}
    assert changes.count() == 3

    # an earlier crawl that arrives late, a later crawl that cannot read the file, and a crawl that nobody knows
    changes = arrive(listing(5, 1, "a.txt", 2, b"old"), listing(6, 3, "b.txt", 21, error="denied"), listing(7, 9, "c.txt", 30))
    assert changes.count() == 3

    # the same crawls list two of the files again: one has become unreadable, one readable
    changes = arrive(listing(8, 2, "a.txt", 12, error="denied"), listing(9, 3, "b.txt", 22, b"back"), listing(10, 1, "c.txt", 3, b"\xff"))
    assert current(changes) == {"a.txt": (1, 5, "old"), "b.txt": (3, 9, "back")}
    assert changes.count() == 6
    batch = crawl.merge_corpora(spark.read.parquet(feed), scans)
    assert {r.rel_path: (r.scan_id, r.entry_id, r.text) for r in batch.collect()} == current(changes)


def test_stored_listings_give_the_merged_corpus(spark, small_dir):
    files, scans = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("text_files", "scans"))
    got = corpus.current_corpus_stream(spark, small_dir)
    want = crawl.merge_corpora(files, scans)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
