"""Jobs of many steps keep on disk only what later steps read."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from nearcopy.operators import pairs
from nearcopy.plans import documents
from nearcopy.session import checkpoint_root, cut_lineage


@pytest.fixture()
def new_tables(spark):
    """Names of the stored tables that appeared since the test began."""
    root = urlparse(checkpoint_root(spark)).path
    before = set(os.listdir(root))
    return lambda: sorted(set(os.listdir(root)) - before)


def test_storing_a_table_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in Path(folder).rglob("shuffle_*")}
    before = files()
    stored = cut_lineage(spark.range(1000).repartition(7, "id"))
    assert stored.count() == 1000
    assert not {f for f in files() - before if f.name.endswith(".data") and f.stat().st_size > 1000}


def test_tables_of_the_pair_search_go_before_sets_are_compared(spark, small_dir, new_tables):
    found = documents.approx_jaccard_near_duplicates(spark, small_dir)
    assert not [name for name in new_tables() if "signatures" in name or "slots" in name or "band" in name]
    assert found.count() > 0


def test_best_partners_are_searched_in_steps(spark, new_tables, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)
    sent = []
    by_tile = pairs._by_tile
    monkeypatch.setattr(pairs, "_by_tile", lambda tiled, groups: sent.append(tiled.count()) or by_tile(tiled, groups))
    signed = spark.createDataFrame([(i, [i % 7, i % 5, i % 3]) for i in range(100)], "id long, signature array<int>")
    found = pairs.best_partners(signed, "id", "signature", 3, 2)
    assert sum(sent) == 1000 and max(sent) <= 300  # ten tiles a row, about two of them at a time
    assert [name.split("-")[1] for name in new_tables()] == ["best"]
    for i, others in found.groupBy("key").agg({"other": "collect_set"}).collect():
        scored = sorted((-sum(i % p == j % p for p in (7, 5, 3)), j) for j in range(100) if j != i)
        assert set(others) == {j for _, j in scored[:2]}
