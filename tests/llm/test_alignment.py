"""Token alignment on texts made up for the test, odd ones included."""

import hashlib
from collections import Counter, defaultdict

from nearcopy.llm import alignment

TEXTS = ["the house of the international agreement", "", None, " ", "  two  spaces ", "tabs\tand\n\nlines", "你好吗 and 東京",
         "▁marked", "x<|endoftext|>y </s> <unk>", "Straße, naïve façade!", "\0zero", "word" * 3000, "the house", "the house",
         "a" + "́" * 3, "​﻿|;,"]


def one_by_one(a, b, text):
    """Ids of both vocabularies and the groups between bytes where tokens of both end."""
    if not text:
        return [], [], []
    (left,), (right,) = a.encode([text]), b.encode([text])
    if any(b"".join(v.tokens[i] for i in ids) != f" {text}".encode() for v, ids in ((a, left), (b, right))):
        return [], [], []
    ends = []
    for vocabulary, ids in ((a, left), (b, right)):
        at, found = 0, {}
        for n, i in enumerate(ids):
            at += len(vocabulary.tokens[i])
            found[at] = n + 1
        ends.append(found)
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((left[i:ends[0][end]], right[j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return left, right, groups


def test_alignment_equals_a_plain_comparison_of_byte_offsets(spark):
    rows = [(i, text, 1, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int, kept string")
    got = {r["doc_id"]: r for r in alignment.align_documents(docs).collect()}
    a, b = map(alignment.load_vocabulary, alignment.default_vocabularies())
    aligned = [one_by_one(a, b, text) for text in TEXTS]
    counts = Counter((x[-1], y[-1]) for _, _, groups in aligned for x, y in groups)
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    assert len(got) == len(TEXTS)
    for i, (left, right, groups) in enumerate(aligned):
        links = [(x[-1], y[-1]) for x, y in groups]
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert got[i].asDict() == {
            "doc_id": i, "n_a": len(left), "n_b": len(right), "n_groups": len(groups), "n_links": len(links),
            "n_best": sum(counts[p] == highest[p[1]] for p in links), "count_sum": sum(counts[p] for p in links),
            "groups_sha256": hashlib.sha256(shown.encode()).hexdigest() if groups else ""}, TEXTS[i]
    assert not got[7]["n_a"] and got[8]["n_a"]  # a text with the mark for spaces is not spelled exactly


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    path = alignment.default_vocabularies()[0]
    coder = Tokenizer.from_file(path)
    coder.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert list(alignment.load_vocabulary(path).encode([text])[0]) == coder.encode(" " + text, add_special_tokens=False).ids
