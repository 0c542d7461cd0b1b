"""Large inputs of pair jobs: what crosses a shuffle grows with the rows, and results stay exact."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcopy.operators import pairs as pr
from nearcopy.operators import similarity as sim

N = 40


@pytest.fixture()
def signed(spark):
    rng = np.random.default_rng(5)
    sigs = rng.integers(-4, 4, size=(240, N))
    sigs[100:] = np.where(rng.random((140, N)) < 0.3, sigs[100:], sigs[rng.integers(0, 9, 140)])
    rows = [(i, [int(x) for x in s]) for i, s in enumerate(sigs)]
    matches = {(i, j): int((sigs[i] == sigs[j]).sum()) for i, j in itertools.combinations(range(len(sigs)), 2)}
    return spark.createDataFrame(rows, "doc_id long, signature array<int>"), matches


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(pr, "TILE_ROWS", 10)
    monkeypatch.setattr(pr, "GRID", 3)


def test_a_row_is_sent_to_a_bounded_number_of_tiles(signed, small_blocks):
    blocks, _ = pr._prepare(signed[0], None, "doc_id", ["signature"], 10)
    assert pr._assign_tiles(blocks).groupBy("doc_id").count().agg(F.max("count")).first()[0] == 3


def test_histogram_of_blocks_larger_than_a_tile(signed, small_blocks):
    df, matches = signed
    counted = {r.matches: r.pairs for r in pr.match_histogram(df, "doc_id", "signature", N).collect() if r.pairs}
    assert counted == {m: list(matches.values()).count(m) for m in set(matches.values())}


def test_scores_of_blocks_larger_than_a_tile(signed, small_blocks):
    df, matches = signed
    assert {(r.doc_a, r.doc_b): r.matches for r in sim.all_pair_scores(df, n=N).collect()} == matches


def test_best_partners_of_blocks_larger_than_a_tile(signed, small_blocks):
    df, matches = signed
    found = {(r.key, r["rank"]): (r.other, r.matches) for r in pr.best_partners(df, "doc_id", "signature", N, 5).collect()}
    for i in range(240):
        scored = sorted((-matches[min(i, j), max(i, j)], j) for j in range(240) if j != i)
        assert [found[i, r + 1] for r in range(5)] == [(j, -m) for m, j in scored[:5]]


def test_listed_pairs_are_made_where_blocks_meet(signed, small_blocks):
    df, matches = signed
    listed = pr.list_pairs(df.select("doc_id"), "doc_id", key_a="doc_a", key_b="doc_b")
    assert sorted(map(tuple, listed.collect())) == sorted(matches)
    assert "Arrow" not in listed._jdf.queryExecution().toString()


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8])
def test_pairs_that_cannot_agree_enough_end_in_the_join(signed, threshold):
    df, matches = signed
    found = {(r.doc_a, r.doc_b): r.matches for r in sim.near_duplicates(df, threshold=threshold, n=N).collect()}
    assert found == {p: m for p, m in matches.items() if m >= threshold * N}
    rows = df.select("doc_id", pr.slot_bits("signature", N).alias("_bits"), F.lit(0).alias("g"), F.lit(240).alias("_size"))
    least = int(np.ceil(0.9 * N))
    met = {tuple(r) for r in pr.member_pairs(rows, "doc_id", ["g"], "a", "b", N, least).select("a", "b").collect()}
    assert {p for p, m in matches.items() if m >= least} <= met and len(met) < len(matches) / 10


def test_a_row_of_a_large_table_is_sent_ten_times_at_most(spark):
    blocks, _ = pr._prepare(spark.range(20_000), None, "id", [], pr.TILE_ROWS)
    assert pr._assign_tiles(blocks).groupBy("id").count().agg(F.max("count")).first()[0] == 10
