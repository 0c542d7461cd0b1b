from pyspark.sql import functions as F
from hypothesis import given, settings, strategies as st

from nearcopy.functions import text as tx
from nearcopy.operators import documents as docs

# Canonical forms: (input, expected), including made-up tricky inputs.
CANONICAL_CASES = [
    (None, ""),
    ("  Hello,\tWORLD!\r\n", "hello world"),
    ("Crème Brûlée", "creme brulee"),
    ("don't re-use snake_case 3.14", "don t re use snake case 3 14"),
    ("Ёлка Йод", "елка иод"),
    ("Straße Øre Łódź", "straße øre łodz"),
    ("ΟΔΟΣ", "οδος"),
    ("İstanbul", "istanbul"),
    ("ﬁn x² ½ Ａ", "ﬁn x² ½ ａ"),
    ("a\N{NO-BREAK SPACE}b\N{ZERO WIDTH SPACE}c", "a b c"),
    ("\N{ZERO WIDTH NO-BREAK SPACE}hi", "hi"),
    ("你好，世界", "你好 世界"),
    ("\U0000d55c", "\U00001112\U00001161\U000011ab"),
    ("हिन्दी", "हनद"),
    ("!!! \U0001f642", ""),
]


def _canon(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, text string")
    rows = df.select("id", tx.canonical_text("text").alias("c")).collect()
    return {r.id: r.c for r in rows}


def test_canonical_cases(spark):
    got = _canon(spark, [c[0] for c in CANONICAL_CASES])
    for i, (_, expected) in enumerate(CANONICAL_CASES):
        assert got[i] == expected, CANONICAL_CASES[i]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=8))
def test_canonical_is_idempotent(spark, values):
    once = _canon(spark, values)
    twice = _canon(spark, [once[i] for i in range(len(values))])
    assert once == twice


def _shingles(spark, text, k, raw=False):
    df = spark.createDataFrame([(1, text)], "doc_id int, canonical_text string")
    rows = docs.shingle_rows(df, "doc_id", k, raw=raw).collect()
    return sorted(r.shingle for r in rows)


def test_shingle_sets(spark):
    assert _shingles(spark, "a b c", 2) == ["a b", "b c"]
    assert _shingles(spark, "a b a b", 2) == ["a b", "b a"]
    assert _shingles(spark, "a b c", 3) == ["a b c"]
    assert _shingles(spark, "a", 2) == []
    assert _shingles(spark, "", 2) == []
    assert _shingles(spark, "", 1) == [""]


def test_raw_shingles_keep_java_split_rules(spark):
    assert _shingles(spark, " a  b  ", 2, raw=True) == sorted([" a", "a ", " b"])
    assert _shingles(spark, "  ", 1, raw=True) == []


def test_tokenize_empty_text_gives_one_empty_word(spark):
    df = spark.createDataFrame([(1, ""), (2, "x y x")], "doc_id int, canonical_text string")
    rows = sorted((r.doc_id, r.pos, r.token) for r in docs.tokenize(df).collect())
    assert rows == [(1, 0, ""), (2, 0, "x"), (2, 1, "y"), (2, 2, "x")]


def test_tokenizing_split_is_not_inside_the_shingle_lambda(spark):
    df = spark.createDataFrame([(1, "Some Text here")], "doc_id int, text string")
    plan = docs.with_shingles(docs.canonicalize(df))._jdf.queryExecution().optimizedPlan().toString()
    lambda_parts = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert lambda_parts
    assert not any("split(" in line and "regexp_replace" in line for line in lambda_parts)
