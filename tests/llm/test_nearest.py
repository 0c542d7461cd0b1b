"""Nearest neighbours of vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcopy.llm.nearest import nearest_in_shard, nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, rank string"


def full_search(ids, vectors, k):
    """``{query: [(id, score), ...]}`` for every fifth id, from all products."""
    products = vectors @ vectors.T
    return {q: sorted(((i, s) for i, s in zip(ids, row) if i != q), key=lambda r: (-r[1], r[0]))[:k]
            for q, row in zip(ids, products) if q % 5 == 0}


def test_neighbours_of_a_table_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(60, 8)) * rng.uniform(0.2, 3, size=(60, 1)))
    vectors[40:] = vectors[40]  # equal vectors rank by id
    rows = [(i, v.tolist(), "r") for i, v in enumerate(vectors)]
    odd = [(100, None, "r"), (105, [0.0] * 8, "r"), (110, [float("inf")] * 8, "r"), (115, [None] * 8, "r"),
           (None, rows[0][1], "r"), (120, [1.0, 2.0], "r"), rows[5], rows[5]]
    df = spark.createDataFrame(rows + odd, VECTORS)
    got = nearest_neighbours(df, F.col("vec_id") % 5 == 0, k=6, recall=1.0).collect()
    found = {q: [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
             for q in {r["query_id"] for r in got}}
    want = full_search(range(60), vectors.astype(float), 6)
    assert found.keys() == want.keys()
    for q in want:
        assert [i for i, _ in found[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in found[q]], [s for _, s in want[q]], rtol=1e-12)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], "r"), (1, [0.5, 0.5], "r")], VECTORS)
    assert [tuple(r) for r in nearest_neighbours(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == []
    with pytest.raises(ValueError):
        nearest_neighbours(df, F.lit(True), k=0)


@pytest.mark.parametrize("spread", [0.3, None])
def test_recall(spread):
    """In clusters and in evenly spread data the aim is met; clusters need few rows for it."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32))
    if spread:
        vectors = vectors[:150].repeat(40, axis=0) + spread * rng.normal(size=(6000, 32))
    ids = np.arange(6000)
    asked = ids[::20]
    query, row, _ = nearest_in_shard(ids, vectors, asked, vectors[asked], 20, 0.95)
    products = vectors[asked] @ vectors.T
    products[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-products, axis=1)[:, :20]
    found = set(zip(query.tolist(), row.tolist()))
    assert np.mean([(q, i) in found for q, rows in enumerate(near.tolist()) for i in rows]) >= 0.9
