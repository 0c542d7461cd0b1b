"""Crawl-by-crawl jobs against a direct model that replays the crawls one by one, and over a few odd rows."""

from datetime import datetime
from hashlib import sha256

import pytest

from nearcopy.operators import documents as docs
from nearcopy.plans import crawls


@pytest.fixture()
def odd_crawls(spark, scratch):
    """Two made-up crawls: texts without shingles, an unreadable file, a path listed again and a row stored twice."""
    day = lambda d: datetime(2026, 3, d)
    listed = [
        # entry, crawl, path, bytes, day of listing
        (1, 1, "a.txt", b"replaced later on", 1), (2, 1, "a.txt", b"", 2), (3, 1, "b.txt", b"word", 1), (4, 1, "c.txt", None, 1),
        (5, 2, "a.txt", b"", 3), (6, 2, "b.txt", b"\xff", 3), (7, 2, "d.txt", b"word", 3), (7, 2, "d.txt", b"word", 3),
        (8, 9, "e.txt", b"word", 3),  # of a crawl that is not known
    ]
    spark.createDataFrame(
        [(e, s, "/r", p, "file", content and bytearray(content), None, day(d)) for e, s, p, content, d in listed],
        "entry_id long, scan_id long, root string, rel_path string, entry_kind string, content binary, read_error string, "
        "listed_at timestamp",
    ).write.parquet(f"{scratch}/text_files.parquet")
    spark.createDataFrame([(1, "/r/", day(1)), (2, "/r", day(3)), (3, "/r", day(4))],
                          "scan_id long, root string, started_at timestamp").write.parquet(f"{scratch}/scans.parquet")
    return scratch


def _sorted_rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_incremental_matches_over_odd_rows(spark, odd_crawls):
    found = crawls.incremental_scan_matches(spark, odd_crawls)
    assert _sorted_rows(found, "scan_id", "rel_path", "other_path", "similarity") == [
        (1, "a.txt", "b.txt", 1.0), (1, "b.txt", "a.txt", 1.0),
        (2, "d.txt", "a.txt", 1.0), (2, "d.txt", "a.txt", 1.0), (2, "d.txt", "b.txt", 1.0), (2, "d.txt", "b.txt", 1.0)]


def test_incremental_matches_read_the_listings_once(spark, odd_crawls):
    found = crawls.incremental_scan_matches(spark, odd_crawls)
    assert not [path for path in found.inputFiles() if "text_files" in path]


def _replay(spark, data_dir):
    loaded = crawls.load_texts(spark, data_dir).toPandas()
    scans = spark.read.parquet(f"{data_dir}/scans.parquet").toPandas()
    listed = spark.read.parquet(f"{data_dir}/text_files.parquet").select("scan_id").distinct().toPandas()
    scans = scans[scans.scan_id.isin(listed.scan_id)].copy()
    scans["nroot"] = scans.root.str.rstrip("/")
    return loaded, scans.sort_values(["started_at", "scan_id"])


def test_incremental_scan_matches_equal_replay(spark, mid_dir):
    got = {(r.scan_id, r.rel_path, r.other_path): r.similarity
           for r in crawls.incremental_scan_matches(spark, mid_dir).collect()}
    loaded, scans = _replay(spark, mid_dir)
    texts = sorted(set(loaded.text))
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    sig = {texts[r.i]: r.signature for r in docs.with_signature(docs.canonicalize(frame, "text")).collect()}
    want = {}
    for _, grp in scans.groupby("nroot"):
        corpus, previous = {}, {}
        for s in grp.scan_id:
            here = loaded[loaded.scan_id == s]
            current = dict(zip(here.rel_path, here.text))
            corpus.update(current)
            for key, text in current.items():
                if previous.get(key) == text:
                    continue
                for other, other_text in corpus.items():
                    if other != key:
                        matches = sum(a == b for a, b in zip(sig[text], sig[other_text]))
                        if matches >= 80:
                            want[(s, key, other)] = matches / 100
            previous = current
    assert got == want
