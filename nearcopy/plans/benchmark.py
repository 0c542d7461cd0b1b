"""Contamination checks: documents that copy items of a benchmark set.

``benchmark(item_id, text)`` holds evaluation items; a document that is a
near copy of an item, or that contains most of an item's shingles, leaks the
item into whatever is trained or tuned on the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.operators import documents as docs
from nearcopy.operators import similarity as sim
from nearcopy.params import NUM_HASHES, SHINGLE_SIZE
from nearcopy.plans.documents import BUILD_SHINGLES_SQL, MINHASH_SIGNATURES_SQL
from nearcopy.sources.tables import read_table

# Reference SQL (DuckDB, tables registered as views under their names). The
# document chain is reused for benchmark items: inside ``_over_items`` a CTE
# named ``documents`` holding the items shadows the documents table.


def _over_items(sql: str) -> str:
    return ("(WITH documents AS (SELECT item_id AS doc_id, text FROM benchmark) SELECT * FROM ("
            + sql + "))")


# (item, document) pairs, both with shingles, at 50 or more equal slots.
BENCHMARK_NEAR_COPIES_SQL = r"""
WITH b AS """ + _over_items(MINHASH_SIGNATURES_SQL) + r""",
wb AS """ + _over_items("SELECT DISTINCT doc_id FROM (" + BUILD_SHINGLES_SQL + ")") + r""",
g AS (""" + MINHASH_SIGNATURES_SQL + r"""),
wg AS (SELECT DISTINCT doc_id FROM (""" + BUILD_SHINGLES_SQL + r""")),
p AS (
  SELECT b.doc_id AS item_id, g.doc_id AS doc_id,
         CAST(list_sum(list_transform(range(1, 101),
              lambda i: CASE WHEN b.signature[i] = g.signature[i] THEN 1 ELSE 0 END)) AS BIGINT) AS matches
  FROM b JOIN g ON b.doc_id IN (SELECT doc_id FROM wb) AND g.doc_id IN (SELECT doc_id FROM wg)
)
SELECT item_id, doc_id, matches, CAST(matches AS DOUBLE) / 100 AS similarity FROM p WHERE matches >= 50
"""

# Per item with shingles: the document holding most of its shingles (ties by smaller id) and that share.
BENCHMARK_SHINGLE_CONTAINMENT_SQL = r"""
WITH bs AS """ + _over_items(BUILD_SHINGLES_SQL) + r""",
ds AS (""" + BUILD_SHINGLES_SQL + r"""),
sz AS (SELECT doc_id AS item_id, count(*) AS n FROM bs GROUP BY doc_id),
hit AS (SELECT bs.doc_id AS item_id, ds.doc_id AS d, count(*) AS c FROM bs JOIN ds USING (shingle) GROUP BY 1, 2),
r AS (SELECT item_id, d, c, row_number() OVER (PARTITION BY item_id ORDER BY c DESC, d) AS rn FROM hit)
SELECT sz.item_id, CAST(sz.n AS BIGINT) AS item_shingles, r.d AS best_doc, CAST(coalesce(r.c, 0) AS BIGINT) AS contained,
       CAST(coalesce(r.c, 0) AS DOUBLE) / sz.n AS containment
FROM sz LEFT JOIN r ON r.item_id = sz.item_id AND r.rn = 1
"""


def _signed(df: DataFrame, key: str) -> DataFrame:
    return docs.signatures_with_sizes(df, key, "text", SHINGLE_SIZE, NUM_HASHES).filter("has_shingles")


def benchmark_near_copies(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """(item, document) pairs whose MinHash similarity reaches ``threshold``."""
    items = _signed(read_table(spark, data_dir, "benchmark"), "item_id")
    documents = _signed(read_table(spark, data_dir, "documents"), "doc_id")
    return sim.near_pairs_between(items, documents, "item_id", "doc_id", threshold)


def _shingles(df: DataFrame, key: str) -> DataFrame:
    canon = docs.canonicalize(docs.spread(df.select(key, "text"), key), "text")
    return docs.shingle_rows(canon, key, SHINGLE_SIZE)


def benchmark_shingle_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark item: the document holding most of its shingles, and that share."""
    items = _shingles(read_table(spark, data_dir, "benchmark"), "item_id")
    documents = _shingles(read_table(spark, data_dir, "documents"), "doc_id")
    sizes = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    shared = items.join(documents, "shingle").groupBy("item_id", "doc_id").agg(F.count(F.lit(1)).alias("contained"))
    # most shared shingles first, then the smaller document id
    best = shared.groupBy("item_id").agg(F.max(F.struct("contained", (-F.col("doc_id")).alias("_neg"))).alias("_b"))
    out = sizes.join(best, "item_id", "left")
    return out.select(
        "item_id", "item_shingles",
        (-F.col("_b._neg")).alias("best_doc"),
        F.coalesce(F.col("_b.contained"), F.lit(0)).cast("long").alias("contained"),
        (F.coalesce(F.col("_b.contained"), F.lit(0)) / F.col("item_shingles")).alias("containment"),
    )
