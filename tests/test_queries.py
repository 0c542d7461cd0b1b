"""Jobs over the stored tables, checked against reference SQL run in DuckDB
and against known corpus figures."""

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearcopy.plans import benchmark, crawls, documents, verdicts
from nearcopy.operators import similarity as sim

TABLES = ["documents", "text_files", "scans", "file_events", "pair_verdicts", "dedup_settings", "benchmark"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _same(spark_df, duck_df, key):
    left = spark_df.toPandas()
    right = duck_df[list(left.columns)]
    left = left.sort_values(key).reset_index(drop=True)
    right = right.sort_values(key).reset_index(drop=True)
    assert len(left) == len(right)
    for col in left.columns:
        a, b = left[col], right[col]
        if pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            a = pd.to_datetime(a, utc=True)
            b = pd.to_datetime(b, utc=True)
        if pd.api.types.is_float_dtype(a):
            assert ((a - b.astype(float)).abs().fillna(0) < 1e-9).all(), col
        else:
            assert list(a.astype(object).where(a.notna(), None)) == list(b.astype(object).where(b.notna(), None)), col


@pytest.mark.parametrize("job,sql,key", [
    (documents.canonicalize, documents.CANONICALIZE_SQL, ["doc_id"]),
    (documents.tokenize, documents.TOKENIZE_SQL, ["doc_id", "pos"]),
    (documents.build_shingles, documents.BUILD_SHINGLES_SQL, ["doc_id", "shingle"]),
    (crawls.load_texts, crawls.LOAD_TEXTS_SQL, ["scan_id", "root", "rel_path"]),
    (crawls.load_errors, crawls.LOAD_ERRORS_SQL, ["entry_id"]),
    (crawls.merge_corpora, crawls.MERGE_CORPORA_SQL, ["root", "rel_path"]),
    (crawls.scan_health, crawls.SCAN_HEALTH_SQL, ["scan_id"]),
])
def test_job_equals_reference_sql(spark, mid_dir, job, sql, key):
    _same(job(spark, mid_dir), _duck(mid_dir, sql), key)


def test_minhash_signatures_equal_reference_sql(spark, mid_dir):
    got = documents.minhash_signatures(spark, mid_dir).toPandas()
    want = _duck(mid_dir, documents.MINHASH_SIGNATURES_SQL)
    assert dict(zip(got.doc_id, map(tuple, got.signature))) == dict(zip(want.doc_id, map(tuple, want.signature)))


def test_find_duplicates_equals_reference_sql(spark, small_dir):
    _same(documents.find_duplicates(spark, small_dir), _duck(small_dir, documents.FIND_DUPLICATES_SQL), ["doc_a", "doc_b"])


def test_near_duplicate_pairs_equal_reference_sql(spark, mid_dir):
    _same(documents.near_duplicate_pairs(spark, mid_dir), _duck(mid_dir, documents.NEAR_DUPLICATE_PAIRS_SQL),
          ["doc_a", "doc_b"])


@pytest.mark.parametrize("job,sql,key", [
    (documents.similarity_histogram, documents.SIMILARITY_HISTOGRAM_SQL, ["matches"]),
    (documents.top_similar_documents, documents.TOP_SIMILAR_DOCUMENTS_SQL, ["doc_id", "rank"]),
    (documents.lsh_candidate_pairs, documents.LSH_CANDIDATE_PAIRS_SQL, ["doc_a", "doc_b"]),
    (documents.similarity_report, documents.SIMILARITY_REPORT_SQL, ["line"]),
    (documents.approx_similarity_quantiles, documents.APPROX_SIMILARITY_QUANTILES_SQL, ["q"]),
])
def test_pair_jobs_equal_reference_sql(spark, small_dir, job, sql, key):
    _same(job(spark, small_dir), _duck(small_dir, sql), key)


@pytest.mark.parametrize("job,sql,key", [
    (documents.shingle_set_sizes, documents.SHINGLE_SET_SIZES_SQL, ["doc_id"]),
    (documents.empty_signature_documents, documents.EMPTY_SIGNATURE_DOCUMENTS_SQL, ["doc_id"]),
    (documents.canonical_duplicate_groups, documents.CANONICAL_DUPLICATE_GROUPS_SQL, ["doc_id"]),
    (documents.shingle_document_frequency, documents.SHINGLE_DOCUMENT_FREQUENCY_SQL, ["rank"]),
    (documents.duplicate_rate_by_language, documents.DUPLICATE_RATE_BY_LANGUAGE_SQL, ["lang"]),
    (documents.duplicate_source_matrix, documents.DUPLICATE_SOURCE_MATRIX_SQL, ["source_a", "source_b"]),
    (documents.cross_language_near_duplicates, documents.CROSS_LANGUAGE_NEAR_DUPLICATES_SQL, ["doc_a", "doc_b"]),
    (documents.exact_jaccard_pairs, documents.EXACT_JACCARD_PAIRS_SQL, ["doc_a", "doc_b"]),
    (documents.near_duplicate_clusters, documents.NEAR_DUPLICATE_CLUSTERS_SQL, ["doc_id"]),
    (documents.cluster_size_distribution, documents.CLUSTER_SIZE_DISTRIBUTION_SQL, ["size"]),
    (documents.dedup_corpus, documents.DEDUP_CORPUS_SQL, ["doc_id"]),
    (documents.raw_text_shingles, documents.RAW_TEXT_SHINGLES_SQL, ["doc_id", "shingle"]),
    (benchmark.benchmark_near_copies, benchmark.BENCHMARK_NEAR_COPIES_SQL, ["item_id", "doc_id"]),
    (benchmark.benchmark_shingle_containment, benchmark.BENCHMARK_SHINGLE_CONTAINMENT_SQL, ["item_id"]),
    (crawls.storage_savings, crawls.STORAGE_SAVINGS_SQL, ["root"]),
    (crawls.scan_diff, crawls.SCAN_DIFF_SQL, ["scan_id"]),
])
def test_document_jobs_equal_reference_sql(spark, mid_dir, job, sql, key):
    _same(job(spark, mid_dir), _duck(mid_dir, sql), key)


def test_document_pairs_small(spark, small_dir):
    _same(documents.document_pairs(spark, small_dir), _duck(small_dir, documents.DOCUMENT_PAIRS_SQL), ["doc_a", "doc_b"])


def test_find_duplicates_corpus_figures(spark, mid_dir):
    out = documents.find_duplicates(spark, mid_dir).agg(
        F.count("*").alias("pairs"),
        F.sum((F.col("matches") > 0).cast("long")).alias("above_zero"),
        F.sum((F.col("similarity") >= 0.8).cast("long")).alias("near"),
        F.sum((F.col("similarity") == 1.0).cast("long")).alias("exact"),
        F.sum("matches").alias("matches"),
    ).first()
    assert (out.pairs, out.above_zero, out.near, out.exact, out.matches) == (499500, 92027, 179, 92, 190047)


def test_near_duplicates_equal_filtered_all_pairs(spark, mid_dir):
    sigs = documents.document_signatures(spark, mid_dir).filter("has_shingles")
    fast = {(r.doc_a, r.doc_b, r.matches) for r in sim.near_duplicates(sigs, "doc_id", 0.8).collect()}
    full = {(r.doc_a, r.doc_b, r.matches) for r in sim.all_pair_scores(sigs, "doc_id").filter("matches >= 80").collect()}
    assert fast == full and len(fast) == 178


def test_similarity_histogram_sums_to_all_pairs(spark, small_dir):
    hist = documents.similarity_histogram(spark, small_dir).collect()
    assert len(hist) == 101
    assert sum(r.pairs for r in hist) == 19900
    assert sum(r.matches * r.pairs for r in hist) == 9163


def test_clusters_follow_pairs(spark, small_dir):
    clusters = {r.doc_id: (r.cluster_id, r.cluster_size) for r in documents.near_duplicate_clusters(spark, small_dir).collect()}
    pairs = documents.near_duplicate_pairs(spark, small_dir).collect()
    for p in pairs:
        assert clusters[p.doc_a][0] == clusters[p.doc_b][0]
    assert all(cid <= d for d, (cid, _) in clusters.items())
    sizes = {}
    for cid, _ in clusters.values():
        sizes[cid] = sizes.get(cid, 0) + 1
    assert all(sizes[cid] == size for cid, size in clusters.values())


def test_threshold_quality_counts(spark, small_dir):
    rows = verdicts.threshold_quality(spark, small_dir).collect()
    assert len(rows) == 11
    labelled = verdicts.verdict_consensus(spark, small_dir).filter("label is not null").count()
    for r in rows:
        positives = verdicts.verdict_consensus(spark, small_dir).filter("label").count()
        assert r.tp + r.fn == positives
        assert r.tp + r.fp <= labelled


@pytest.mark.parametrize("job,sql,key", [
    (crawls.selection_audit, crawls.SELECTION_AUDIT_SQL, ["scan_id", "reason"]),
    (crawls.file_version_history, crawls.FILE_VERSION_HISTORY_SQL, ["root", "rel_path"]),
    (crawls.exact_duplicate_groups, crawls.EXACT_DUPLICATE_GROUPS_SQL, ["first_root", "first_path"]),
    (verdicts.verdict_validation, verdicts.VERDICT_VALIDATION_SQL, ["verdict_id"]),
    (verdicts.verdict_consensus, verdicts.VERDICT_CONSENSUS_SQL, ["entry_lo", "entry_hi"]),
])
def test_more_jobs_equal_reference_sql(spark, mid_dir, job, sql, key):
    _same(job(spark, mid_dir), _duck(mid_dir, sql), key)


def test_hash_shingles_equal_reference_sql_per_seed(spark, small_dir):
    got = documents.hash_shingles(spark, small_dir).groupBy("seed").agg(
        F.count("*").alias("rows"), F.sum("hash").alias("total"), F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    want = _duck(small_dir, """
        WITH s AS (""" + documents.BUILD_SHINGLES_SQL + """), hs AS (""" + documents.SHINGLE_HASHES_SQL + """)
        SELECT hs.seed, count(*) AS rows, CAST(sum(hs.hash) AS BIGINT) AS total, min(hs.hash) AS low, max(hs.hash) AS high
        FROM s JOIN hs USING (shingle) GROUP BY hs.seed""")
    _same(got, want, ["seed"])
