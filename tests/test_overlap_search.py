"""Searches through the rarest elements, compared with all pairs."""

import random

import pytest

from nearcopy.operators import similarity as sim
from nearcopy.params import min_matches
from nearcopy.plans import crawls

N = 20


@pytest.fixture(scope="module")
def signed(spark):
    """Made-up signatures that agree in many ways; some values are in nearly all of them, some rows are copies."""
    pick = random.Random(4)
    base = [[pick.randrange(1000) for _ in range(N)] for _ in range(12)]
    rows = []
    for i in range(150):
        row = [v if pick.random() < 0.6 else pick.randrange(1000) for v in base[i % 12]]
        rows.append([7, *row[1:]] if i % 9 else row)
    rows += [rows[0]] * 5
    return spark.createDataFrame([(i, i % 2, r) for i, r in enumerate(rows)], "id int, side int, signature array<int>").cache()


def matching(rows, threshold):
    """``{(a, b): matches}`` for all pairs a < b."""
    equal = {(a.id, b.id): sum(x == y for x, y in zip(a.signature, b.signature)) for a in rows for b in rows if a.id < b.id}
    return {pair: m for pair, m in equal.items() if m >= min_matches(threshold, N)}


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.5, 0.8])
def test_no_pair_is_missed_at_any_threshold(signed, threshold):
    want = matching(signed.collect(), threshold)
    got = sim.near_duplicates(signed, "id", threshold, N)
    assert {(r.doc_a, r.doc_b): r.matches for r in got.collect()} == want and got.count() == len(want)
    left, right = signed.filter("side = 0"), signed.filter("side = 1").withColumnRenamed("id", "other")
    between = sim.near_pairs_between(left, right, "id", "other", threshold, N).collect()
    assert sorted((min(r.id, r.other), max(r.id, r.other)) for r in between) == sorted(p for p in want if (p[0] + p[1]) % 2)


def test_low_thresholds_do_not_compare_all_pairs(signed):
    plan = sim.near_duplicates(signed, "id", 0.3, N)._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" not in plan and "Cross" not in plan


def containers(sets, share=0.8):
    """The best container of each set from all pairs."""
    found = {}
    for a, small in sets.items():
        inside = [(-len(small & large), len(large), b) for b, large in sets.items()
                  if small and len(large) > len(small) and len(small & large) * 10 >= share * 10 * len(small)]
        if inside:
            less, _, b = min(inside)
            found[a] = (b, len(small), -less)
    return found


def test_contained_files(spark, mid_dir):
    from nearcopy.operators import documents as docs

    current = crawls.merge_corpora(spark, mid_dir).select("entry_id", "text")
    rows = docs.with_shingles(docs.canonicalize(current, "text")).select("entry_id", "shingles").collect()
    got = crawls.contained_files(spark, mid_dir).collect()
    assert {r.entry_id: (r.container_id, r.shingles, r.shared) for r in got} == containers({r.entry_id: set(r.shingles) for r in rows})
    assert all(r.containment == r.shared / r.shingles for r in got)
