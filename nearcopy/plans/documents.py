"""Jobs over a document table ``documents(doc_id, text, ...)``.

These run the chain canonical text -> shingles -> MinHash signature -> pair
scores on the whole table, and the analyses built on top of it. Every job
takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.functions import text as tx
from nearcopy.operators import documents as docs
from nearcopy.operators import pairs as pr
from nearcopy.operators import similarity as sim
from nearcopy.operators.overlap import shared_elements
from nearcopy.params import NEAR_DUPLICATE_THRESHOLD, NUM_HASHES, SHINGLE_SIZE
from nearcopy.session import cut_lineage, temporary_tables
from nearcopy.sources.tables import read_table

ID = "doc_id"

# Reference SQL (DuckDB, tables registered as views under their names) for some jobs below.
# Canonical text: lowercase, strip accents, runs of non-letters/non-numbers to one space, trim.
CANONICALIZE_SQL = r"""
SELECT doc_id,
       trim(regexp_replace(strip_accents(lower(coalesce(text, ''))), '[^\p{L}\p{N}]+', ' ', 'g')) AS canonical_text
FROM documents
"""

TOKENIZE_SQL = r"""
WITH c AS (""" + CANONICALIZE_SQL + r""")
SELECT doc_id, CAST(p - 1 AS INTEGER) AS pos, string_split(canonical_text, ' ')[p] AS token
FROM c, LATERAL (SELECT unnest(generate_series(1, len(string_split(canonical_text, ' ')))) AS p)
"""

BUILD_SHINGLES_SQL = r"""
WITH t AS (""" + TOKENIZE_SQL + r"""),
s AS (
  SELECT doc_id, token || ' ' || lead(token) OVER (PARTITION BY doc_id ORDER BY pos) AS shingle
  FROM t
)
SELECT DISTINCT doc_id, shingle FROM s WHERE shingle IS NOT NULL
"""

# MurmurHash3 x86_32 in plain SQL, over UBIGINT values masked to 32 bits.
# Constants: block multipliers 0xcc9e2d51, 0x1b873593; per-block add 0xe6546b64;
# finalizer multipliers 0x85ebca6b, 0xc2b2ae35.
_M32 = "4294967295"


def _le_block(i: str) -> str:
    """Little-endian 4-byte block ``i`` (0-based) of the padded hex string ``hx``."""
    return (f"('0x' || substr(hx, 8 * {i} + 7, 2) || substr(hx, 8 * {i} + 5, 2)"
            f" || substr(hx, 8 * {i} + 3, 2) || substr(hx, 8 * {i} + 1, 2))::UBIGINT")


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_M32}"


def _premix(x: str) -> str:
    k1 = f"(({x}) * 3432918353) & {_M32}"
    return f"(({_rotl(k1, 15)}) * 461845907) & {_M32}"


# Every distinct shingle hashed under seeds 0..99, as signed 32-bit ints.
SHINGLE_HASHES_SQL = r"""
WITH u AS (SELECT DISTINCT shingle FROM (""" + BUILD_SHINGLES_SQL + r""")),
b AS (SELECT shingle, CAST(octet_length(encode(shingle)) AS UBIGINT) AS len,
             hex(encode(shingle)) || '00000000' AS hx FROM u),
k AS (SELECT shingle, len,
             list_transform(range(0, CAST(len // 4 + 1 AS BIGINT)), lambda i: """ + _premix(_le_block("i")) + r""") AS ks
      FROM b),
h0 AS (
  SELECT shingle, seed,
         xor(xor(list_reduce(list_slice(ks, 1, CAST(len // 4 AS BIGINT)),
                             lambda h, x: ((""" + _rotl("xor(h, x)", 13) + r""") * 5 + 3864292196) & """ + _M32 + r""",
                             CAST(seed AS UBIGINT)),
                 ks[CAST(len // 4 + 1 AS BIGINT)]), len) AS h
  FROM k, range(0, 100) t(seed)
),
h1 AS (SELECT shingle, seed, (xor(h, h >> 16) * 2246822507) & """ + _M32 + r""" AS h FROM h0),
h2 AS (SELECT shingle, seed, (xor(h, h >> 13) * 3266489909) & """ + _M32 + r""" AS h FROM h1),
h3 AS (SELECT shingle, seed, xor(h, h >> 16) AS h FROM h2)
SELECT shingle, CAST(seed AS INTEGER) AS seed,
       CAST(CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END AS INTEGER) AS hash
FROM h3
"""

# Slot i: least hash over the document's shingles under seed i; 2147483647 without shingles.
MINHASH_SIGNATURES_SQL = r"""
WITH s AS (""" + BUILD_SHINGLES_SQL + r"""),
hs AS (""" + SHINGLE_HASHES_SQL + r"""),
m AS (SELECT s.doc_id, hs.seed, min(hs.hash) AS mh FROM s JOIN hs USING (shingle) GROUP BY s.doc_id, hs.seed)
SELECT d.doc_id, list(coalesce(m.mh, 2147483647) ORDER BY t.seed) AS signature
FROM documents d CROSS JOIN range(0, 100) t(seed)
LEFT JOIN m ON m.doc_id = d.doc_id AND m.seed = t.seed
GROUP BY d.doc_id
"""

_SCORED_PAIRS = r"""
WITH g AS (""" + MINHASH_SIGNATURES_SQL + r"""),
p AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b,
         CAST(list_sum(list_transform(range(1, 101),
              lambda i: CASE WHEN a.signature[i] = b.signature[i] THEN 1 ELSE 0 END)) AS BIGINT) AS matches
  FROM g a JOIN g b ON a.doc_id < b.doc_id
)
"""

# Every pair with its equal-slot count and score, zero scores included.
FIND_DUPLICATES_SQL = _SCORED_PAIRS + r"""
SELECT doc_a, doc_b, matches, CAST(matches AS DOUBLE) / 100 AS similarity FROM p
"""

def _near_pairs_sql(min_match: int) -> str:
    """Pairs of documents with shingles at ``min_match`` or more equal slots."""
    return _SCORED_PAIRS + r""",
w AS (SELECT DISTINCT doc_id FROM (""" + BUILD_SHINGLES_SQL + r"""))
SELECT doc_a, doc_b, matches, CAST(matches AS DOUBLE) / 100 AS similarity FROM p
WHERE matches >= """ + str(int(min_match)) + r""" AND doc_a IN (SELECT doc_id FROM w) AND doc_b IN (SELECT doc_id FROM w)
"""


# Pairs of documents with shingles at 80 or more equal slots.
NEAR_DUPLICATE_PAIRS_SQL = _near_pairs_sql(80)

# Per stored language: documents, and those in at least one near-duplicate pair.
DUPLICATE_RATE_BY_LANGUAGE_SQL = r"""
WITH p AS (""" + NEAR_DUPLICATE_PAIRS_SQL + r"""),
inv AS (SELECT doc_a AS doc_id FROM p UNION SELECT doc_b AS doc_id FROM p)
SELECT d.lang, CAST(count(*) AS BIGINT) AS documents, CAST(count(inv.doc_id) AS BIGINT) AS with_duplicate,
       CAST(count(inv.doc_id) AS DOUBLE) / count(*) AS duplicate_share
FROM documents d LEFT JOIN inv ON inv.doc_id = d.doc_id
GROUP BY d.lang
"""

# Near-duplicate pairs counted by the ordered pair of their sources (null first).
DUPLICATE_SOURCE_MATRIX_SQL = r"""
WITH p AS (""" + NEAR_DUPLICATE_PAIRS_SQL + r"""),
s AS (SELECT p.matches, da.source AS sa, db.source AS sb
      FROM p JOIN documents da ON da.doc_id = p.doc_a JOIN documents db ON db.doc_id = p.doc_b),
o AS (SELECT CASE WHEN sb IS NULL OR (sa IS NOT NULL AND sb < sa) THEN sb ELSE sa END AS source_a,
             CASE WHEN sb IS NULL OR (sa IS NOT NULL AND sb < sa) THEN sa ELSE sb END AS source_b, matches
      FROM s)
SELECT source_a, source_b, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(CASE WHEN matches = 100 THEN 1 ELSE 0 END) AS BIGINT) AS exact
FROM o GROUP BY source_a, source_b
"""

# Near-duplicate pairs whose stored languages differ.
CROSS_LANGUAGE_NEAR_DUPLICATES_SQL = r"""
WITH p AS (""" + NEAR_DUPLICATE_PAIRS_SQL + r""")
SELECT p.doc_a, p.doc_b, da.lang AS lang_a, db.lang AS lang_b, p.similarity
FROM p JOIN documents da ON da.doc_id = p.doc_a JOIN documents db ON db.doc_id = p.doc_b
WHERE da.lang IS DISTINCT FROM db.lang
"""

# One sentence per scored pair; the percentage is the equal-slot count with two decimals.
SIMILARITY_REPORT_SQL = r"""
WITH f AS (""" + FIND_DUPLICATES_SQL + r""")
SELECT 'Similarity between "' || CAST(doc_a AS VARCHAR) || '" and "' || CAST(doc_b AS VARCHAR) || '": '
       || printf('%.2f', CAST(matches AS DOUBLE)) || '%' AS line
FROM f
"""

# Shingles of the stored text split on single spaces as Java does (trailing empty words dropped).
RAW_TEXT_SHINGLES_SQL = r"""
WITH t AS (
  SELECT doc_id,
         CASE WHEN coalesce(text, '') = '' THEN ['']
              WHEN rtrim(coalesce(text, ''), ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(text, ' '), ' ') END AS w
  FROM documents
),
p AS (SELECT doc_id, w, unnest(range(1, len(w))) AS i FROM t WHERE len(w) >= 2)
SELECT DISTINCT doc_id, w[i] || ' ' || w[i + 1] AS shingle FROM p
"""

# Connected components of the near-duplicate graph over documents with shingles.
NEAR_DUPLICATE_CLUSTERS_SQL = r"""
WITH RECURSIVE
p AS (""" + NEAR_DUPLICATE_PAIRS_SQL + r"""),
w AS (SELECT DISTINCT doc_id FROM (""" + BUILD_SHINGLES_SQL + r""")),
e AS (SELECT doc_a AS u, doc_b AS v FROM p UNION ALL SELECT doc_b AS u, doc_a AS v FROM p),
reach(node, origin) AS (
  SELECT doc_id, doc_id FROM w
  UNION
  SELECT e.v, r.origin FROM reach r JOIN e ON e.u = r.node
),
c AS (SELECT node AS doc_id, min(origin) AS cluster_id FROM reach GROUP BY node)
SELECT doc_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM c
"""

# Number of clusters of each size.
CLUSTER_SIZE_DISTRIBUTION_SQL = r"""
WITH c AS (""" + NEAR_DUPLICATE_CLUSTERS_SQL + r"""),
k AS (SELECT DISTINCT cluster_id, cluster_size FROM c)
SELECT cluster_size AS size, CAST(count(*) AS BIGINT) AS clusters, CAST(cluster_size * count(*) AS BIGINT) AS documents
FROM k GROUP BY cluster_size
"""

# Documents kept by deduplication: cluster representatives and documents without shingles.
DEDUP_CORPUS_SQL = r"""
WITH c AS (""" + NEAR_DUPLICATE_CLUSTERS_SQL + r""")
SELECT d.doc_id, d.text, d.lang, d.source, d.n_chars FROM documents d
WHERE d.doc_id NOT IN (SELECT doc_id FROM c WHERE doc_id <> cluster_id)
"""

# Exact shingle Jaccard next to the MinHash estimate for pairs at 0.5 or more.
EXACT_JACCARD_PAIRS_SQL = r"""
WITH p AS (""" + _near_pairs_sql(50) + r"""),
s AS (""" + BUILD_SHINGLES_SQL + r"""),
sz AS (SELECT doc_id, count(*) AS n FROM s GROUP BY doc_id),
sh AS (SELECT p.doc_a, p.doc_b, count(*) AS shared
       FROM p JOIN s sa ON sa.doc_id = p.doc_a JOIN s sb ON sb.doc_id = p.doc_b AND sb.shingle = sa.shingle
       GROUP BY p.doc_a, p.doc_b),
j AS (SELECT p.doc_a, p.doc_b, coalesce(sh.shared, 0) AS shared, za.n + zb.n - coalesce(sh.shared, 0) AS union_size,
             p.similarity
      FROM p LEFT JOIN sh USING (doc_a, doc_b)
      JOIN sz za ON za.doc_id = p.doc_a JOIN sz zb ON zb.doc_id = p.doc_b)
SELECT doc_a, doc_b, CAST(shared AS BIGINT) AS shared, CAST(union_size AS BIGINT) AS union_size,
       CAST(shared AS DOUBLE) / union_size AS jaccard, similarity AS estimate,
       similarity - CAST(shared AS DOUBLE) / union_size AS error
FROM j
"""

# Pairs per equal-slot count 0..100, all counts present.
SIMILARITY_HISTOGRAM_SQL = r"""
WITH f AS (""" + FIND_DUPLICATES_SQL + r""")
SELECT CAST(t.m AS BIGINT) AS matches, CAST(t.m AS DOUBLE) / 100 AS similarity, CAST(count(f.doc_a) AS BIGINT) AS pairs
FROM range(0, 101) t(m) LEFT JOIN f ON f.matches = t.m
GROUP BY t.m
"""

# Smallest score whose cumulative pair count reaches q of all pairs.
APPROX_SIMILARITY_QUANTILES_SQL = r"""
WITH h AS (""" + SIMILARITY_HISTOGRAM_SQL + r"""),
c AS (SELECT similarity, sum(pairs) OVER (ORDER BY matches) AS cum, sum(pairs) OVER () AS total FROM h),
qs AS (SELECT CAST(unnest([0.5, 0.9, 0.99, 0.999]) AS DOUBLE) AS q)
SELECT q, (SELECT min(similarity) FROM c WHERE CAST(cum AS DOUBLE) >= q * CAST(total AS DOUBLE)) AS value FROM qs
"""

# Per document: canonical length in code points, words, distinct shingles.
SHINGLE_SET_SIZES_SQL = r"""
WITH c AS (""" + CANONICALIZE_SQL + r"""),
s AS (SELECT doc_id, count(*) AS n FROM (""" + BUILD_SHINGLES_SQL + r""") GROUP BY doc_id)
SELECT c.doc_id, CAST(length(c.canonical_text) AS BIGINT) AS chars,
       CAST(CASE WHEN c.canonical_text = '' THEN 0 ELSE len(string_split(c.canonical_text, ' ')) END AS BIGINT) AS words,
       CAST(coalesce(s.n, 0) AS BIGINT) AS shingles, coalesce(s.n, 0) > 0 AS has_shingles
FROM c LEFT JOIN s USING (doc_id)
"""

# Documents with fewer than two canonical words.
EMPTY_SIGNATURE_DOCUMENTS_SQL = r"""
WITH c AS (""" + CANONICALIZE_SQL + r"""),
w AS (SELECT doc_id, canonical_text,
             CAST(CASE WHEN canonical_text = '' THEN 0 ELSE len(string_split(canonical_text, ' ')) END AS BIGINT) AS words
      FROM c)
SELECT doc_id, canonical_text, words FROM w WHERE words < 2
"""

# Documents sharing their canonical text with another document.
CANONICAL_DUPLICATE_GROUPS_SQL = r"""
WITH c AS (""" + CANONICALIZE_SQL + r"""),
g AS (SELECT canonical_text, min(doc_id) AS group_id, count(*) AS group_size
      FROM c GROUP BY canonical_text HAVING count(*) >= 2)
SELECT c.doc_id, g.group_id, CAST(g.group_size AS BIGINT) AS group_size FROM c JOIN g USING (canonical_text)
"""

# The 100 shingles held by the most documents, ties by shingle.
SHINGLE_DOCUMENT_FREQUENCY_SQL = r"""
WITH f AS (SELECT shingle, count(*) AS documents FROM (""" + BUILD_SHINGLES_SQL + r""") GROUP BY shingle),
r AS (SELECT shingle, documents, row_number() OVER (ORDER BY documents DESC, shingle) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, shingle, CAST(documents AS BIGINT) AS documents,
       CAST(documents AS DOUBLE) / (SELECT count(*) FROM documents) AS share
FROM r WHERE rank <= 100
"""

# Pairs of documents with shingles equal on at least one of 20 bands of 5 slots.
LSH_CANDIDATE_PAIRS_SQL = r"""
WITH g AS (""" + MINHASH_SIGNATURES_SQL + r"""),
w AS (SELECT DISTINCT doc_id FROM (""" + BUILD_SHINGLES_SQL + r""")),
gs AS (SELECT * FROM g WHERE doc_id IN (SELECT doc_id FROM w)),
p AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b,
         CAST(list_sum(list_transform(range(0, 20), lambda j:
              CASE WHEN a.signature[5 * j + 1 : 5 * j + 5] = b.signature[5 * j + 1 : 5 * j + 5] THEN 1 ELSE 0 END))
              AS INTEGER) AS bands
  FROM gs a JOIN gs b ON a.doc_id < b.doc_id
)
SELECT doc_a, doc_b, bands FROM p WHERE bands > 0
"""

# Each document's five best partners above 0, ties by smaller partner id.
TOP_SIMILAR_DOCUMENTS_SQL = r"""
WITH f AS (""" + FIND_DUPLICATES_SQL + r"""),
d AS (SELECT doc_a AS doc_id, doc_b AS other_id, matches FROM f WHERE matches > 0
      UNION ALL SELECT doc_b AS doc_id, doc_a AS other_id, matches FROM f WHERE matches > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY matches DESC, other_id) AS rank FROM d)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, other_id, CAST(matches AS DOUBLE) / 100 AS similarity
FROM r WHERE rank <= 5
"""

DOCUMENT_PAIRS_SQL = r"""
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b FROM documents a JOIN documents b ON a.doc_id < b.doc_id
"""



def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    base = docs.spread(_documents(spark, data_dir).select(ID, "text"), ID)
    return docs.canonicalize(base).select(ID, docs.CANONICAL)


def document_signatures(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE, n: int = NUM_HASHES,
                        keep=()) -> DataFrame:
    """``doc_id, signature, has_shingles`` (plus ``keep`` columns) for every document."""
    return docs.signatures_with_sizes(_documents(spark, data_dir), ID, "text", k, n, keep=keep)


def canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's canonical matching text."""
    return _canonical(spark, data_dir)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's canonical words with their positions."""
    return docs.tokenize(_canonical(spark, data_dir)).select(ID, F.col("pos").cast("int"), "token")


def build_shingles(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE) -> DataFrame:
    """One row per document and distinct ``k``-word shingle."""
    return docs.shingle_rows(_canonical(spark, data_dir), ID, k)


def raw_text_shingles(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE) -> DataFrame:
    """Shingles of the stored text without canonicalization (the stage is optional)."""
    raw = docs.spread(_documents(spark, data_dir).select(ID, F.col("text").alias(docs.CANONICAL)), ID)
    return docs.shingle_rows(raw, ID, k, raw=True)


def hash_shingles(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE, n: int = NUM_HASHES) -> DataFrame:
    """Every shingle of every document hashed under each seed ``0..n-1``."""
    out = docs.hash_rows(_canonical(spark, data_dir), ID, k, n)
    return out.select(ID, "shingle", F.col("seed").cast("int"), F.col("hash").cast("int"))


def minhash_signatures(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE, n: int = NUM_HASHES) -> DataFrame:
    """Each document's ``n``-slot MinHash signature."""
    return document_signatures(spark, data_dir, k, n).select(ID, "signature")


def document_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unordered pair of distinct documents once."""
    ids = _documents(spark, data_dir).select(ID)
    return pr.list_pairs(ids, ID, key_a="doc_a", key_b="doc_b")


def find_duplicates(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE, n: int = NUM_HASHES) -> DataFrame:
    """The whole chain: every pair of documents with matches and similarity."""
    sigs = document_signatures(spark, data_dir, k, n)
    return sim.all_pair_scores(sigs, ID, n)


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable sentence per scored document pair."""
    scored = find_duplicates(spark, data_dir)
    return scored.select(sim.report_line("doc_a", "doc_b", "similarity").alias("line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as a text folder, one line per row."""
    lines.select("line").write.mode("overwrite").text(path)


def near_duplicate_pairs(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD,
                         include_empty: bool = False) -> DataFrame:
    """Pairs with similarity at or above ``threshold`` without scoring every pair.

    Documents without shingles are left out unless ``include_empty``: they
    would all pair with each other at 1.0.
    """
    sigs = document_signatures(spark, data_dir)
    if not include_empty:
        sigs = sigs.filter("has_shingles")
    return sim.near_duplicates(sigs, ID, threshold, NUM_HASHES)


def similarity_histogram(spark: SparkSession, data_dir: str, n: int = NUM_HASHES) -> DataFrame:
    """Number of document pairs per match count ``0..n`` (every count present)."""
    sigs = document_signatures(spark, data_dir, n=n)
    hist = pr.match_histogram(sigs, ID, "signature", n)
    slots = spark.range(0, n + 1).select(F.col("id").alias("matches"))
    out = slots.join(hist, "matches", "left").fillna(0, ["pairs"])
    return out.select(
        "matches", (F.col("matches") / F.lit(float(n))).alias("similarity"), F.col("pairs").cast("long")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the similarity over all pairs, read off the exact histogram.

    The histogram has ``n + 1`` rows whatever the corpus size, so the
    cumulative window over it is tiny; each quantile is the smallest score
    whose cumulative pair count reaches ``q`` of all pairs.
    """
    from pyspark.sql import Window

    hist = similarity_histogram(spark, data_dir)
    w = Window.orderBy("matches").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("pairs").over(w)).withColumn(
        "_total", F.sum("pairs").over(Window.partitionBy())
    )
    picks = cum.agg(
        *[F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_total"), F.col("similarity"))).alias(f"q{i}")
          for i, q in enumerate(QUANTILES)]
    )
    rows = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"q{i}").alias("value"))
                               for i, q in enumerate(QUANTILES)]))
    return picks.select(rows.alias("_r")).select("_r.q", "_r.value")


def top_similar_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each document, its ``k`` most similar other documents (score above 0)."""
    sigs = document_signatures(spark, data_dir)
    best = pr.best_partners(sigs, ID, "signature", NUM_HASHES, k)
    return best.select(
        F.col("key").alias(ID), F.col("rank").cast("int"), F.col("other").alias("other_id"),
        (F.col("matches") / F.lit(float(NUM_HASHES))).alias("similarity"),
    )


def shingle_document_frequency(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` shingles held by the most documents (boilerplate that inflates scores)."""
    from pyspark.sql import Window

    total = _documents(spark, data_dir).count()
    counts = build_shingles(spark, data_dir).groupBy("shingle").agg(F.count(F.lit(1)).alias("documents"))
    ranked = counts.orderBy(F.col("documents").desc(), F.col("shingle").asc()).limit(top)
    w = Window.orderBy(F.col("documents").desc(), F.col("shingle").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "shingle", "documents",
        (F.col("documents") / F.lit(float(max(total, 1)))).alias("share"),
    )


def shingle_set_sizes(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE) -> DataFrame:
    """Per document: canonical length, words and distinct shingles."""
    canon = _canonical(spark, data_dir)
    sized = docs.with_shingle_count(canon, k)
    words = F.when(F.col(docs.CANONICAL) == "", F.lit(0)).otherwise(F.size(tx.words(docs.CANONICAL)))
    return sized.select(
        ID, F.length(docs.CANONICAL).cast("long").alias("chars"), words.cast("long").alias("words"),
        F.col("shingle_count").alias("shingles"), (F.col("shingle_count") > 0).alias("has_shingles"),
    )


def empty_signature_documents(spark: SparkSession, data_dir: str, k: int = SHINGLE_SIZE) -> DataFrame:
    """Documents with fewer than ``k`` words: no shingles, so they all score 1.0 together."""
    canon = _canonical(spark, data_dir)
    words = F.when(F.col(docs.CANONICAL) == "", F.lit(0)).otherwise(F.size(tx.words(docs.CANONICAL)))
    return canon.select(ID, docs.CANONICAL, words.cast("long").alias("words")).filter(F.col("words") < k)


def canonical_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose canonical text is shared with another document."""
    # grouped by the SHA-256 of the canonical text: 32 bytes per document cross the shuffle
    canon = _canonical(spark, data_dir).select(ID, F.sha2(F.col(docs.CANONICAL).cast("binary"), 256).alias("_d"))
    groups = canon.groupBy("_d").agg(
        F.min(ID).alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).filter(F.col("group_size") >= 2)
    return canon.join(groups, "_d").select(ID, "group_id", "group_size")


def approx_distinct_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shingles over the corpus (HyperLogLog++), and documents with shingles."""
    # counted apart: beside an exact distinct count Spark would keep one sketch per document
    long_enough = _canonical(spark, data_dir).filter(F.size(tx.words(docs.CANONICAL)) >= SHINGLE_SIZE)
    documents = long_enough.select(ID).distinct().agg(F.count(ID))
    return build_shingles(spark, data_dir).agg(
        F.approx_count_distinct("shingle", rsd=0.005).cast("long").alias("distinct_shingles")
    ).withColumn("documents", documents.scalar())


def _shingle_overlap(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    """Add ``shared``, ``union_size`` and ``jaccard`` of the shingle sets of each pair ``doc_a, doc_b``.

    Only texts of paired documents are cut into shingles, each named by a 64-bit hash.
    """
    paired = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias(ID)).distinct()
    texts = docs.spread(_documents(spark, data_dir).select(ID, "text").join(paired, ID, "left_semi"), ID)
    sets = docs.with_shingles(docs.canonicalize(texts)).select(
        F.col(ID).alias("key"), F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s))).alias("elements"))
    counted = shared_elements(pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")), cut_lineage(sets, "shingle-sets"))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    overlap = counted.select(F.col("a").alias("doc_a"), F.col("b").alias("doc_b"), "shared", union.alias("union_size"),
                             (F.col("shared") / union).alias("jaccard"))
    return pairs.join(overlap, ["doc_a", "doc_b"])


def exact_jaccard_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Exact shingle Jaccard next to the MinHash estimate for pairs scoring at least ``threshold``."""
    sigs = document_signatures(spark, data_dir).filter("has_shingles")
    pairs = cut_lineage(sim.near_duplicates(sigs, ID, threshold, NUM_HASHES), "near-pairs")
    out = _shingle_overlap(spark, data_dir, pairs)
    return out.select(
        "doc_a", "doc_b", F.col("shared").cast("long"), "union_size", "jaccard",
        F.col("similarity").alias("estimate"), (F.col("similarity") - F.col("jaccard")).alias("error"),
    )


def approx_jaccard_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.8,
                                   candidate_threshold: float = 0.6) -> DataFrame:
    """Pairs whose exact shingle Jaccard is at least ``threshold``.

    MinHash candidates are taken well below the target (a pair at Jaccard 0.8
    scores under 0.6 with 100 slots only about five standard deviations
    out), then each candidate's Jaccard is computed exactly from its sets.
    """
    with temporary_tables(spark):  # the search's own tables go before sets are compared
        sigs = document_signatures(spark, data_dir).filter("has_shingles")
        near = sim.near_duplicates(sigs, ID, candidate_threshold, NUM_HASHES).select("doc_a", "doc_b")
        cand = cut_lineage(near, "near-pairs", keep=True)
    exact = _shingle_overlap(spark, data_dir, cand)
    return exact.filter(F.col("jaccard") >= threshold).select(
        "doc_a", "doc_b", F.col("jaccard").alias("jaccard_estimate")
    )


def lsh_candidate_pairs(spark: SparkSession, data_dir: str, band_size: int = 5) -> DataFrame:
    """Pairs equal on at least one full band of ``band_size`` slots, with the equal-band count."""
    sigs = document_signatures(spark, data_dir).filter("has_shingles")
    return sim.band_candidates(sigs, ID, NUM_HASHES, band_size).select("doc_a", "doc_b", F.col("bands").cast("int"))


def _clusters(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """``doc_id, cluster_id, cluster_size`` over documents with shingles."""
    from nearcopy.operators.components import connected_components

    sigs = document_signatures(spark, data_dir).filter("has_shingles")
    members, edges = sim.near_duplicate_graph(sigs, ID, threshold, NUM_HASHES)
    comps = connected_components(edges, "_rep_a", "_rep_b")
    labelled = members.join(comps.withColumnRenamed("node", "_rep"), "_rep", "left").withColumn(
        "cluster_id", F.coalesce("component", "_rep")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select(ID, "cluster_id", "cluster_size")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the near-duplicate graph (documents with shingles)."""
    return _clusters(spark, data_dir)


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicate clusters there are of each size."""
    clusters = _clusters(spark, data_dir).select("cluster_id", "cluster_size").distinct()
    return clusters.groupBy(F.col("cluster_size").alias("size")).agg(F.count(F.lit(1)).alias("clusters")).select(
        "size", "clusters", (F.col("size") * F.col("clusters")).alias("documents")
    )


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents kept by deduplication: one per near-duplicate cluster, plus shingle-less ones."""
    documents = _documents(spark, data_dir)
    clusters = _clusters(spark, data_dir)
    dropped = clusters.filter(F.col(ID) != F.col("cluster_id")).select(ID)
    return documents.join(dropped, ID, "left_anti").select(ID, "text", "lang", "source", "n_chars")


def write_dedup_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the kept documents and, separately, the dropped ones with their kept ``cluster_id``."""
    documents = _documents(spark, data_dir)
    clusters = _clusters(spark, data_dir)
    dropped = clusters.filter(F.col(ID) != F.col("cluster_id"))
    documents.join(dropped.select(ID), ID, "left_anti").write.mode("overwrite").parquet(f"{out_dir}/kept")
    documents.join(dropped.select(ID, "cluster_id"), ID).write.mode("overwrite").parquet(f"{out_dir}/dropped")


def _involved_documents(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Documents with shingles that have at least one near duplicate."""
    sigs = document_signatures(spark, data_dir).filter("has_shingles")
    members, edges = sim.near_duplicate_graph(sigs, ID, threshold, NUM_HASHES)
    linked = edges.select(F.col("_rep_a").alias("_rep")).unionByName(edges.select(F.col("_rep_b").alias("_rep")))
    with_edge = members.join(linked.distinct(), "_rep", "left_semi")
    copies = members.filter(F.col("_copies") >= 2)
    return with_edge.select(ID).unionByName(copies.select(ID)).distinct()


def duplicate_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored language: documents and how many have a near duplicate (any language)."""
    documents = _documents(spark, data_dir).select(ID, "lang")
    involved = _involved_documents(spark, data_dir).withColumn("_dup", F.lit(1))
    joined = documents.join(involved, ID, "left")
    return joined.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"), F.count("_dup").alias("with_duplicate")
    ).select("lang", "documents", "with_duplicate", (F.col("with_duplicate") / F.col("documents")).alias("duplicate_share"))


def duplicate_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs counted by the (ordered) pair of sources of their documents.

    Counted from the compact graph: within a group of identical signatures the
    pairs are ``c(c-1)/2`` per source and ``c_s * c_t`` across sources; an edge
    between two groups contributes the product of their source counts. No pair
    list is materialised.
    """
    documents = _documents(spark, data_dir).select(ID, "source")
    sigs = document_signatures(spark, data_dir).filter("has_shingles")
    members, edges = sim.near_duplicate_graph(sigs, ID, NEAR_DUPLICATE_THRESHOLD, NUM_HASHES)
    per_rep = members.join(documents, ID).groupBy("_rep", "source").agg(F.count(F.lit(1)).alias("_c"))
    s1 = per_rep.select("_rep", F.col("source").alias("_s1"), F.col("_c").alias("_c1"))
    s2 = per_rep.select("_rep", F.col("source").alias("_s2"), F.col("_c").alias("_c2"))
    inner = s1.join(s2, "_rep").filter(F.col("_s1").eqNullSafe(F.col("_s2")) | _before(F.col("_s1"), F.col("_s2")))
    inner_pairs = inner.select(
        F.col("_s1").alias("source_a"), F.col("_s2").alias("source_b"),
        F.when(F.col("_s1").eqNullSafe(F.col("_s2")), F.col("_c1") * (F.col("_c1") - 1) / 2)
        .otherwise(F.col("_c1") * F.col("_c2")).cast("long").alias("_pairs"),
        F.lit(True).alias("_exact"),
    )
    ea = edges.join(s1.withColumnRenamed("_rep", "_rep_a"), "_rep_a").join(s2.withColumnRenamed("_rep", "_rep_b"), "_rep_b")
    swap = _before(F.col("_s2"), F.col("_s1"))
    cross_pairs = ea.select(
        F.when(swap, F.col("_s2")).otherwise(F.col("_s1")).alias("source_a"),
        F.when(swap, F.col("_s1")).otherwise(F.col("_s2")).alias("source_b"),
        (F.col("_c1") * F.col("_c2")).cast("long").alias("_pairs"),
        (F.col("matches") == NUM_HASHES).alias("_exact"),
    )
    allp = inner_pairs.unionByName(cross_pairs).filter(F.col("_pairs") > 0)
    return allp.groupBy("source_a", "source_b").agg(
        F.sum("_pairs").cast("long").alias("pairs"),
        F.sum(F.when(F.col("_exact"), F.col("_pairs")).otherwise(0)).cast("long").alias("exact"),
    )


def _before(a, b):
    """``a`` sorts strictly before ``b``, with null first."""
    return (a.isNull() & b.isNotNull()) | (a.isNotNull() & b.isNotNull() & (a < b))


def cross_language_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs whose stored languages differ (null differs from any value)."""
    langs = _documents(spark, data_dir).select(ID, "lang")
    pairs = near_duplicate_pairs(spark, data_dir)
    la = langs.select(F.col(ID).alias("doc_a"), F.col("lang").alias("lang_a"))
    lb = langs.select(F.col(ID).alias("doc_b"), F.col("lang").alias("lang_b"))
    out = pairs.join(la, "doc_a").join(lb, "doc_b")
    return out.filter(~F.col("lang_a").eqNullSafe(F.col("lang_b"))).select(
        "doc_a", "doc_b", "lang_a", "lang_b", "similarity"
    )


def folder_pair_scores(spark: SparkSession, roots: list[str], k: int = SHINGLE_SIZE, n: int = NUM_HASHES):
    """Every pair of ``.txt`` files of one or more folder trees, scored; plus the unreadable files.

    Returns ``(scores, errors)``; ``scores`` has ``doc_a, doc_b, matches,
    similarity, line`` with the relative paths as keys.
    """
    from nearcopy.sources.folder import load_folders

    texts, errors = load_folders(spark, roots)
    sigs = docs.signatures(texts, ID, "text", k, n)
    scored = sim.all_pair_scores(sigs, ID, n)
    return scored.withColumn("line", sim.report_line("doc_a", "doc_b", "similarity")), errors
