"""Rows the stored tables do not hold, made up for the tests."""
from nearcopy.sources.crawl import load_errors, load_texts


def test_valid_bytes_load_whatever_the_listing_says(spark):
    files = spark.createDataFrame(
        [(1, 1, "/r", "a.txt", "file", bytearray(b"text"), "slow read"), (2, 1, "/r", "b.txt", "file", bytearray(b"\xff"), None)],
        "entry_id long, scan_id long, root string, rel_path string, entry_kind string, content binary, read_error string",
    ).selectExpr("*", "timestamp'2026-02-01' AS listed_at")
    assert [r["entry_id"] for r in load_texts(files).collect()] == [1]
    assert [r["entry_id"] for r in load_errors(files).collect()] == [2]
