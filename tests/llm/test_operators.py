"""Training-data operators on small rows made up for the tests, odd ones included."""

import hashlib
import io
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearcopy.llm import (embeddings, mixing, near_dedup, quality_rules, secret_scan, sentence_pieces, token_counts,
                          toxicity, url_filter, warc)
from nearcopy.llm.pieces import UNKNOWN_PENALTY, load_pieces

DOCS = "doc_id long, text string, lang string, source string, slot string, kept string"


def frame(spark, texts, source="s"):
    """Documents with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", source, "x", "y") for i, t in texts], DOCS)


def components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(n):
            if i != j and linked(i, j):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_vector_groups_equal_full_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 16))
    vectors = [base[i % 12] + rng.normal(size=16) * rng.choice([0, 0.1, 0.2]) for i in range(120)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 2, "x") for i, v in enumerate(vectors)]
    odd = [(200, None, 1, "x"), (201, [0.0] * 16, 1, "x"), (202, [float("nan")] * 16, 1, "x"), (203, rows[0][1], None, "x"),
           (204, [None] * 16, 0, "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, links string")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(df).collect()}
    x = np.array([r[1] for r in rows])
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    near = lambda i, j: i % 2 == j % 2 and cosine[i, j] >= 0.98
    root = components(len(rows), near)
    assert len(got) == len(rows) + 5
    for i in range(len(rows)):
        links = sum(near(i, j) for j in range(len(rows)) if j != i)
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links, root[i], root[i] == i)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(200, 205))
    assert embeddings.near_duplicate_vectors(df.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    large = "ä<p>" * 500
    pages = [(1, "http://a/\r\nx", large), (2, None, large), (3, "http://b", "small"), (4, "http://c", "small"), (5, "u", None),
             (2, None, large), (None, "u", large)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, f"{scratch}/w")
    got = warc.read_archives(spark, f"{scratch}/w").collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in got) == Counter(
        [(1, "revisit", 2), (2, "response", None), (2, "response", None), (3, "response", None), (4, "response", None),
         (5, "response", None), (None, "response", None)])
    text = {p: h or "" for p, _, h in pages}
    for r in got:
        payload = text[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_reader_rejects_damage():
    member = warc.record_member(1, "http://a", b"payload")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(member + b"\0" + member))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member[:-9])))


def test_toxicity_learns_from_positive_and_unlabelled(spark):
    rng = np.random.default_rng(5)
    words = [a + b for a in ("ba", "do", "fi", "gu", "ke") for b in ("ral", "ston", "mer", "lin")]
    texts = []
    for i in range(1500):
        text = list(rng.choice(words, 30))
        if i % 8 == 0:
            text[3:3] = ["nasty" + rng.choice(["", "ly", "ness"])] * 2  # made-up insult
        texts.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 1500, 2)], "doc_id long, toxic int")
    got = toxicity.score_documents(frame(spark, texts + [(None, None), (9000, "")]), labels).collect()
    judged = [r["predicted"] == int(r["doc_id"] % 8 == 0) for r in got if r["doc_id"] is not None and r["held_out"]]
    assert len(got) == 1502 and np.mean(judged) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    assert toxicity.score_documents(frame(spark, texts[:3]), labels.limit(0)).filter("predicted = 1").count() == 0


def spans_by_hand(text):
    found = []
    for no, (kind, pattern, group, least) in enumerate((
            ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), no, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(s[2] for s in sorted(found))


def test_secrets(spark):
    # credentials made up for the test
    live = "Zq8" + "vX3kP9" * 4
    texts = [(1, f"é😀 password = 'abc' token=key: secret=abcdef12 {'ab12' * 8}"), (2, "AKIA" + "Q7" * 9 + " API_KEY:\"0123456789\""),
             (3, None), (4, ""), (5, f"call {live} now"), (6, "secret=token =abcdefgh passwd:x.y.z.w=")]
    copied = "Kq7" + "aB3dE6" * 4
    docs = frame(spark, texts)
    for n in range(3):
        docs = docs.union(frame(spark, [(10 + n, f"sample {copied}")], source=f"owner{n}"))
    got = {r["doc_id"]: r for r in secret_scan.secret_report(docs).collect()}
    for i, text in texts:
        assert got[i]["base_sha256"] == hashlib.sha256(spans_by_hand(text or "").encode()).hexdigest()
    assert got[5]["spans"] == f"owned:5:{5 + len(live)}" and got[10]["spans"] == "" and got[10]["n_examples"] == 1
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_live_secrets(docs).collect()}
    assert masked[5] == "call [secret] now" and masked[10] == f"sample {copied}" and masked[3] is None


def test_token_copied_widely_by_one_owner_is_an_example(spark):
    # tokens made up for the test
    sample, reused = "Tq5" + "mN8pR2" * 4, "Wx4" + "cV7bL1" * 4
    docs = frame(spark, [(n, f"see {sample}") for n in range(100)] + [(100 + n, f"see {reused}") for n in range(5)])
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_live_secrets(docs).collect()}
    assert masked[0] == f"see {sample}" and masked[100] == "see [secret]"


def test_text_with_very_many_secrets(spark):
    # passwords made up for the test, between letters of several bytes; the hexadecimal ones overlap another pattern
    lines = [f"é{n} password={n:08d}{'ab12' * 6 if n % 3 else 'x'}😀" for n in range(40000)]
    docs = frame(spark, [(1, "\n".join(lines))])
    got = secret_scan.secret_report(docs).first()
    assert got["n_assign"] == 40000 and got["base_sha256"] == hashlib.sha256(spans_by_hand("\n".join(lines)).encode()).hexdigest()
    assert secret_scan.mask_live_secrets(docs).first()["text"] == "\n".join(f"é{n} [secret]😀" for n in range(40000))


def test_mixture_stays_within_one_block(spark):
    # a third and 19 equal others, over many thousand slots; uneven weights; more than a thousand sources
    for weights, n in (([9.5] + [1] * 19, 60000), ([5, 3, 0.1, 1e-4, 2**0.5], 40000), ([1 + i % 7 for i in range(1500)], 6000)):
        total, seen = sum(weights), [0] * len(weights)
        for t, (source, slot) in enumerate(mixing.block_slots(weights, [n] * len(weights))):
            assert slot == t
            seen[source] += 1
            if t % 97 == 0 or t > n - 50:
                assert all(abs(x - (t + 1) * w / total) < 1 + 1e-9 for x, w in zip(seen, weights))
            if t == n - 1:
                break
    # a source that is used up leaves the others within one block of their shares
    own = [slot for source, slot in mixing.block_slots([1, 3], [500, 2]) if source == 0]
    assert len(own) == 500 and all(abs(k + 1 - (slot + 1) / 4) <= 1 for k, slot in enumerate(own))
    docs = frame(spark, [(i, "t") for i in range(300)], "big").union(frame(spark, [(i, "t") for i in range(40)] + [(1, "t")], None))
    got = mixing.mix_sources(docs, block_docs=4).select("row.source", "slot", "place").collect()
    assert len(got) == 341 and len({(r["slot"], r["place"]) for r in got}) == 341
    assert mixing.mixture_order(docs).columns == docs.columns and mixing.mix_sources(docs.limit(0)).count() == 0
    wide = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 1200, 0).otherwise(F.col("id")).alias("source"))
    got = mixing.mix_sources(wide, block_docs=2).select("row.source", "block", "slot", "place").collect()
    assert len(got) == 9000 and len({(r["slot"], r["place"]) for r in got}) == 9000
    sizes = Counter(r["source"] for r in got)
    slots = list(mixing.block_slots([sizes[s]**0.5 for s in sorted(sizes)], [-(-sizes[s] // 2) for s in sorted(sizes)]))
    assert sorted({r["slot"] for r in got if r["source"] == 0})[:50] == [slot for s, slot in slots if s == 0][:50]


TEXTS = ["", " ", "a", "  two  spaces ", "é€😀\U0010ffff", "mark ▁ in text", "\0\1", "and the band ended", "x" * 3000, "中文 字"]


def best_score(text, pieces, unknown):
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[s] + pieces[text[s:end]] for s in range(max(0, end - 16), end) if text[s:end] in pieces]
        best.append(max(options if text[end - 1] in pieces else [*options, best[end - 1] + unknown]))
    return best[-1]


def test_pieces_round_trip_and_best_segmentation(spark):
    table = load_pieces()
    score = {table.texts[i].decode(): s for i, s in zip(table.ids, table.scores)}
    docs = frame(spark, list(enumerate(TEXTS)) + [(99, None)])
    encoded = sentence_pieces.encode_documents(docs)
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert all(r["exact"] for r in rows.values()) and rows[99]["token_ids"] == []
    decoded = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_documents(encoded).collect()}
    assert [decoded[i] for i in range(len(TEXTS))] == TEXTS
    for i in (2, 3, 7, 8):
        total = sum(score[table.texts[t].decode()] for t in rows[i]["token_ids"])
        assert total == pytest.approx(best_score(" " + TEXTS[i], score, min(score.values()) - UNKNOWN_PENALTY))
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs).collect()}
    assert counts == {i: len(r["token_ids"]) for i, r in rows.items()}


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "com/fr/": "allow"}
    urls = ["http://A.Example.org/es/1?x", "http://example.org", "http://xorg/", None, "no scheme/de/", "https://b.com/de/9#t",
            "http://b.com/fr/://x", "http://b.com?q=/de/"] + [f"http://c.com/de/{i}" for i in range(40)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(df, rules).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1][:3] == ("example.org", "", None) and got[2][2] is None and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2:] == ("com/de/", "block") and got[6][:3] == ("b.com", "/fr/://x", "com/fr/") and got[7][:2] == ("b.com", "")
    assert {v[3] for v in got.values()} == {"allow", "block"} and url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_url_templates_follow_deep_paths(spark):
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    rules = {"x.com/a/b/c/d/ads/k": "block", "x.com/a/b/c/d/news/k": "allow"}
    urls = [f"http://x.com/a/b/c/d/{part}/{start}{name}" for part in ("ads", "news") for start in "kq" for name in names]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(df, rules).collect()
    assert len(got) == len(urls) and all(r["verdict"] == ("block" if "/ads/" in r["path"] else "allow") for r in got)


def test_near_duplicate_groups_equal_full_comparison(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(400)]
    base = [list(rng.choice(words, 120)) for _ in range(6)]
    texts = []
    for i in range(150):
        text = list(base[i % 6])
        for _ in range(int(rng.integers(0, 7))):
            text[int(rng.integers(120))] = str(rng.choice(words))
        texts.append(" ".join(text))
    texts += ["", "", "one two", "One, two!", "x " * 5000]
    shingles = []
    for text in texts:
        w = re.findall(r"\w+", text.lower())
        shingles.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())

    def near(i, j):
        a, b = shingles[i], shingles[j]
        return bool(a) and bool(b) and sum((a & b).values()) >= 0.8 * sum((a | b).values())

    root = components(len(texts), near)
    docs = frame(spark, list(enumerate(texts)) + [(3, texts[3]), (None, texts[0]), (None, None)])
    got = near_dedup.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["group_id"] for r in got if r["doc_id"] is not None} == dict(enumerate(root))
    kept = Counter(r["group_id"] for r in got if r["kept"] and r["doc_id"] is not None)
    assert kept == Counter(set(root)) and near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa
    a, b = "a b c d e f g h " * 9, "a b c d e f g h " * 6 + "q r s t u v w"
    found = near_dedup.signatures(*near_dedup.shingles(pa.array([a, b])), slots=8192)
    exact = near_dedup.similarity(pa.array([a]), pa.array([b]))[0]
    assert abs((found[0] == found[1]).mean() - exact) < 0.03


def test_quality_measures_and_bound(spark):
    texts = ["", None, "one two three", "a b c d e f a b c d e g", "x\ny z\n\nx\n \ny z", "p#q *r\t" * 40, "a b c d e " * 3 + "tail",
             " ".join(f"w{i}" for i in range(50))]
    labels = spark.createDataFrame([(7, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(frame(spark, list(enumerate(texts))), labels).collect()}
    for i, text in enumerate(texts):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        at = defaultdict(list)
        for k in range(len(w) - 4):
            at[tuple(w[k:k + 5])].append(k)
        repeated = len({k + n for places in at.values() if len(places) > 1 for k in places for n in range(5)})
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert r["base_failed"] == (len(w) < 10 or 100 * repeated > 20 * len(w)) and not (r["base_failed"] and r["kept"])
    assert got[7]["kept"]
    cases = [(0, 40), (3, 1000), (1, 20000), (90, 20000)]
    df = spark.createDataFrame(cases, "k long, n long")
    chance = df.select("k", "n", quality_rules.binomial_at_most(F.col("k"), F.col("n"), 0.005).alias("p")).collect()
    for r in chance:
        exact = sum(math.exp(math.lgamma(r["n"] + 1) - math.lgamma(i + 1) - math.lgamma(r["n"] - i + 1) + i * math.log(0.005)
                             + (r["n"] - i) * math.log(0.995)) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(exact, rel=1e-6)


def test_quality_rules_reject_in_strata_with_few_hundred_labels(spark):
    # texts made up for the test: plain ones are good, those full of symbols, capitals or repeated lines are not
    plain = lambda i: " ".join(f"word{i}x{n}" for n in range(12))
    bad = [" ".join(f"a{n}#%" for n in range(12)), plain(0).upper(), "\n".join(f"again\nl{n} m{n}" for n in range(6))]
    rows = [(1000 * s + i, plain(i), lang) for s, (lang, n) in enumerate((("en", 300), ("de", 300), (None, 300), ("is", 20))) for i in range(n)]
    extra = [(9000 + 10 * s + i, text, lang) for s, lang in enumerate(("en", "de", None, "is")) for i, text in enumerate(bad)]
    docs = spark.createDataFrame(rows + extra, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], 1) for r in rows], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(got[r[0]]["kept"] for r in rows) and not any(got[r[0]]["base_failed"] for r in extra)
    assert {r[2] for r in extra if got[r[0]]["kept"]} == {"is"}
    # 7 of 300 good documents above a cutoff are too many for it
    odd = docs.withColumn("text", F.when(F.col("doc_id") < 7, F.upper("text")).otherwise(F.col("text")))
    assert all(r["kept"] for r in quality_rules.judge_quality(odd, labels).filter("doc_id < 7").collect())
