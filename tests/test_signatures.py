from pyspark.sql import functions as F

from nearcopy.functions.murmur import murmur3_32
from nearcopy.operators import documents as docs
from nearcopy.operators import similarity as sim

# Small made-up corpus: exact and near copies, an unrelated text, a one-word
# text and an empty text.
CORPUS = [
    ("a", "The quick brown fox jumps over the lazy dog."),
    ("b", "THE QUICK, brown fóx -- jumps over the lazy dog!"),
    ("c", "The quick brown fox leaps over the lazy dog."),
    ("d", "Completely unrelated words appear here"),
    ("e", "alpha"),
    ("f", ""),
]


def _sigs(spark, n=100, k=2):
    df = spark.createDataFrame(CORPUS, "doc_id string, text string")
    return docs.signatures_with_sizes(df, "doc_id", "text", k, n)


def test_signature_of_a(spark):
    sig = {r.doc_id: r.signature for r in _sigs(spark, n=4).collect()}
    assert sig["a"] == [-1219117878, -2059310724, -1974282083, -1973714090]


def test_signature_is_slotwise_min_of_shingle_hashes(spark):
    sig = {r.doc_id: r.signature for r in _sigs(spark, n=6).collect()}
    words = "completely unrelated words appear here".split(" ")
    shingles = {" ".join(words[i:i + 2]) for i in range(len(words) - 1)}
    assert sig["d"] == [min(murmur3_32(s, seed) for s in shingles) for seed in range(6)]
    assert sig["e"] == [2147483647] * 6


def test_all_pairs_scores(spark):
    scores = sim.all_pair_scores(_sigs(spark), "doc_id", 100)
    got = {(r.doc_a, r.doc_b): r.similarity for r in scores.collect()}
    assert len(got) == 15
    assert got[("a", "b")] == 1.0
    assert got[("a", "c")] == 0.55 and got[("b", "c")] == 0.55
    assert got[("e", "f")] == 1.0
    assert sum(1 for v in got.values() if v == 0.0) == 11


def test_shorter_signature_is_prefix(spark):
    long = {r.doc_id: r.signature for r in _sigs(spark, n=12).collect()}
    short = {r.doc_id: r.signature for r in _sigs(spark, n=5).collect()}
    assert all(long[d][:5] == short[d] for d in long)


def test_set_signature_equals_text_signature(spark):
    df = spark.createDataFrame(CORPUS, "doc_id string, text string")
    canon = docs.with_shingles(docs.canonicalize(df))
    both = docs.with_set_signature(docs.with_signature(canon, 2, 8, out="s1"), "shingles", 8, out="s2")
    assert all(r.s1 == r.s2 for r in both.collect())


def test_hash_rows_have_every_seed(spark):
    df = spark.createDataFrame([(1, "x y z")], "doc_id int, canonical_text string")
    rows = docs.hash_rows(df, "doc_id", 2, 3).collect()
    assert sorted((r.shingle, r.seed, r.hash) for r in rows) == sorted(
        (s, seed, murmur3_32(s, seed)) for s in ("x y", "y z") for seed in range(3)
    )
