"""Pair engines against a brute-force NumPy model on made-up signatures.

The signatures are invented: slot values come from a small alphabet so that
many pairs agree on many slots, and one large group of identical copies
stands in for a hot key. Tiles and buckets are made tiny so that every code
path (several blocks, off-diagonal tiles, large buckets) runs.
"""

import itertools

import numpy as np
import pytest

from nearcopy.operators import pairs as pr
from nearcopy.operators import similarity as sim
from nearcopy.operators.components import connected_components

N = 20


def _signatures(seed=3, docs=60, copies=25):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 3, size=(6, N))
    rows = []
    for i in range(docs):
        sig = base[i % 6].copy()
        flip = rng.random(N) < rng.choice([0.0, 0.1, 0.3, 0.8])
        sig[flip] = rng.integers(0, 50, size=flip.sum())
        rows.append(sig)
    hot = rng.integers(100, 200, size=N)
    rows += [hot.copy() for _ in range(copies)]
    return np.array(rows, dtype=np.int64)


@pytest.fixture()
def small_tiles(monkeypatch):
    monkeypatch.setattr(pr, "TILE_ROWS", 7)
    monkeypatch.setattr(pr, "BLOCK_ROWS", 4)


def _frame(spark, sigs, key_type="long"):
    keys = [i * 3 + 1 for i in range(len(sigs))]
    if key_type == "string":
        keys = [f"k{i:03d}/é" for i in range(len(sigs))]
    rows = [(k, [int(x) for x in s]) for k, s in zip(keys, sigs)]
    return spark.createDataFrame(rows, f"doc_id {key_type}, signature array<int>"), keys


def _brute(sigs, keys):
    out = {}
    for i, j in itertools.combinations(range(len(sigs)), 2):
        a, b = sorted((keys[i], keys[j]))
        out[(a, b)] = int((sigs[i] == sigs[j]).sum())
    return out


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_all_pairs_match_brute_force(spark, small_tiles, key_type):
    sigs = _signatures()
    df, keys = _frame(spark, sigs, key_type)
    got = {(r.doc_a, r.doc_b): r.matches for r in sim.all_pair_scores(df, "doc_id", N).collect()}
    assert got == _brute(sigs, keys)


@pytest.mark.parametrize("threshold", [0.0, 0.3, 0.5, 0.7, 0.8, 0.95, 1.0])
def test_banded_search_is_lossless(spark, small_tiles, threshold):
    sigs = _signatures()
    df, keys = _frame(spark, sigs)
    m = sim.min_matches(threshold, N)
    want = {p: v for p, v in _brute(sigs, keys).items() if v >= m}
    rows = sim.near_duplicates(df, "doc_id", threshold, N).collect()
    got = {(r.doc_a, r.doc_b): r.matches for r in rows}
    assert len(rows) == len(got)
    assert got == want


def test_histogram_and_best_partners(spark, small_tiles):
    sigs = _signatures()
    df, keys = _frame(spark, sigs)
    brute = _brute(sigs, keys)
    hist = {r.matches: r.pairs for r in pr.match_histogram(df, "doc_id", "signature", N).collect()}
    assert sum(hist.values()) == len(brute)
    for m in range(N + 1):
        assert hist.get(m, 0) == sum(1 for v in brute.values() if v == m)
    best = pr.best_partners(df, "doc_id", "signature", N, 3).collect()
    by_key = {}
    for (a, b), v in brute.items():
        if v > 0:
            by_key.setdefault(a, []).append((-v, b))
            by_key.setdefault(b, []).append((-v, a))
    want = {(k, r + 1, o) for k, c in by_key.items() for r, (_, o) in enumerate(sorted(c)[:3])}
    assert {(r.key, r.rank, r.other) for r in best} == want


def test_band_candidates(spark, small_tiles):
    sigs = _signatures()
    df, keys = _frame(spark, sigs)
    got = {(r.doc_a, r.doc_b): r.bands for r in sim.band_candidates(df, "doc_id", N, 5).collect()}
    want = {}
    for i, j in itertools.combinations(range(len(sigs)), 2):
        equal = sum(bool((sigs[i][b:b + 5] == sigs[j][b:b + 5]).all()) for b in range(0, N, 5))
        if equal:
            want[tuple(sorted((keys[i], keys[j])))] = equal
    assert got == want


def test_grouped_pairs_never_cross_groups(spark, small_tiles):
    sigs = _signatures(docs=30, copies=5)
    rows = [(i % 3, i, [int(x) for x in s]) for i, s in enumerate(sigs)]
    df = spark.createDataFrame(rows, "g int, doc_id long, signature array<int>")
    got = {(r.g, r.doc_a, r.doc_b) for r in sim.all_pair_scores(df, "doc_id", N, ["g"]).collect()}
    want = {(g, a, b) for g in range(3) for a, b in itertools.combinations([i for i in range(len(sigs)) if i % 3 == g], 2)}
    assert got == want


def test_pairs_between_two_tables(spark):
    sigs = _signatures(docs=20, copies=3)
    left = spark.createDataFrame([(i, [int(x) for x in s]) for i, s in enumerate(sigs[:9])], "item_id long, signature array<int>")
    right = spark.createDataFrame([(i, [int(x) for x in s]) for i, s in enumerate(sigs[9:])], "doc_id long, signature array<int>")
    got = {(r.item_id, r.doc_id): r.matches for r in sim.near_pairs_between(left, right, "item_id", "doc_id", 5 / N, N).collect()}
    want = {(i, j): int((sigs[i] == sigs[9 + j]).sum()) for i in range(9) for j in range(len(sigs) - 9)}
    assert got == {k: v for k, v in want.items() if v >= 5}


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (20, 20), (5, 4), (30, 31), (31, 32), (32, 33), (33, 34)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 30: 30, 31: 30, 32: 30, 33: 30, 34: 30}


def test_list_pairs_count(spark, small_tiles):
    df = spark.range(0, 40).withColumnRenamed("id", "doc_id")
    got = pr.list_pairs(df, "doc_id", key_a="a", key_b="b").collect()
    assert len(got) == 40 * 39 // 2
    assert all(r.a < r.b for r in got)
    assert len({(r.a, r.b) for r in got}) == len(got)


@pytest.mark.parametrize("copies", [0, 40, 300])
def test_matches_matrix_equals_slot_by_slot_count(copies):
    rng = np.random.default_rng(copies)
    # small value range so unrelated rows also share some slots
    a = rng.integers(-50, 50, size=(300, 24)).astype(np.int32)
    b = rng.integers(-50, 50, size=(200, 24)).astype(np.int32)
    a[:copies] = a[0]
    b[: min(copies, len(b))] = a[0]
    expected = (a[:, None, :] == b[None, :, :]).sum(axis=2)
    assert (pr.matches_matrix(a, b) == expected).all()
    assert pr.matches_matrix(a[:0], b).shape == (0, 200)
    assert pr.matches_matrix(a, b[:0]).shape == (300, 0)


def test_matches_matrix_full_int_range():
    rng = np.random.default_rng(7)
    a = rng.integers(-(2**31), 2**31 - 1, size=(64, 100), dtype=np.int64).astype(np.int32)
    a[5] = np.int32(2147483647)
    a[6] = np.int32(-(2**31))
    b = a[::-1].copy()
    expected = (a[:, None, :] == b[None, :, :]).sum(axis=2)
    assert (pr.matches_matrix(a, b) == expected).all()
