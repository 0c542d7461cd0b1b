"""The prefix trie of conversations made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from nearcopy.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, members string"


def plain_trie(told):
    """All nodes of ``{id: [(role, text), ...]}`` from a dictionary of prefixes."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            members[tuple(told[conv][:depth])].append(conv)
    for prefix in filter(None, members):
        children[prefix[:-1]].append(prefix)
    nodes = {}
    for prefix in sorted(members, key=len, reverse=True):
        own, below = members[prefix], [nodes[child] for child in children[prefix]]
        repeated = (len(own) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        ends = ",".join(str(c) for c in own if len(told[c]) == len(prefix))
        nodes[prefix] = (own[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(own), len(below),
                         sum(n[5] for n in below) or 1, repeated + sum(n[6] for n in below),
                         hashlib.sha256(ends.encode()).hexdigest())
    return Counter(nodes.values())


@pytest.mark.parametrize("block", [3, 16_384])
def test_trie_equals_a_dictionary_of_prefixes(spark, block):
    pick = random.Random(5)
    told = {c * 40_000: [(pick.choice(["user", "bot"]), pick.choice(["a", "bé", ""])) for _ in range(pick.randrange(6))]
            for c in range(-20, 100)}
    told |= {c: [("user", "same")] * 3 for c in range(1, 60)} | {7_000_000: [("user", "same")] * 300}
    rows = [(c, None if t == 0 else t, r or None, x or None, "m") for c, turns in told.items() for t, (r, x) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "m")], TURNS)
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert Counter(map(tuple, prefix_trie(turns, ids, block=block).collect())) == plain_trie(told)


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    root = prefix_trie(none, spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")).collect()
    assert list(map(tuple, root)) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
