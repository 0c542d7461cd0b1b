"""Jobs over crawl listings: ``text_files`` (one row per listed entry) and
``scans`` (one row per crawl of a root).

Corpora built here are keyed by (root without trailing ``/``, relative path),
per crawl (``load_texts``) or merged over all crawls (``merge_corpora``).
Pair jobs never cross the crawl or root they are asked for; they reuse the
tile scan and banded search of ``operators.similarity``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearcopy.operators import documents as docs
from nearcopy.operators import similarity as sim
from nearcopy.operators.components import connected_components
from nearcopy.operators.containment import best_containers
from nearcopy.params import NEAR_DUPLICATE_THRESHOLD, NUM_HASHES, SHINGLE_SIZE, min_matches
from nearcopy.session import cut_lineage, scratch_path
from nearcopy.sources import crawl
from nearcopy.sources.tables import read_table
from nearcopy.sources.versioned import VersionedTable

# Reference SQL (DuckDB, tables registered as views under their names) for some jobs below.
_SELECTED = r"""
SELECT *,
       regexp_replace(root, '/+$', '') AS nroot,
       CASE WHEN content IS NOT NULL AND read_error IS NULL
                 AND try(decode(content)) IS NOT NULL THEN decode(content) END AS dtext
FROM text_files
WHERE entry_kind = 'file'
  AND (CASE WHEN rel_path = '' THEN regexp_replace(root, '/+$', '') ELSE rel_path END) LIKE '%.txt'
"""

LOAD_TEXTS_SQL = r"""
WITH sel AS (""" + _SELECTED + r"""),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY scan_id, nroot, rel_path
                               ORDER BY listed_at DESC, entry_id DESC) AS rn
  FROM sel
)
SELECT scan_id, nroot AS root, rel_path, entry_id, dtext AS text
FROM kept WHERE rn = 1 AND dtext IS NOT NULL
"""

LOAD_ERRORS_SQL = r"""
WITH sel AS (""" + _SELECTED + r""")
SELECT entry_id, scan_id, nroot AS root, rel_path, coalesce(read_error, 'invalid utf-8') AS error
FROM sel WHERE dtext IS NULL
"""

MERGE_CORPORA_SQL = r"""
WITH l AS (""" + LOAD_TEXTS_SQL + r"""),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.root, l.rel_path
                                 ORDER BY s.started_at DESC, l.scan_id DESC) AS rn
  FROM l JOIN scans s USING (scan_id)
)
SELECT root, rel_path, scan_id, entry_id, text FROM r WHERE rn = 1
"""

SCAN_HEALTH_SQL = r"""
WITH l AS (""" + LOAD_TEXTS_SQL + r"""),
e AS (""" + LOAD_ERRORS_SQL + r""")
SELECT s.scan_id, s.status, lower(trim(s.walker_host)) AS host,
       CAST(epoch_us(s.finished_at) - epoch_us(s.started_at) AS DOUBLE) / 1e6 AS duration_s,
       (SELECT count(*) FROM text_files f WHERE f.scan_id = s.scan_id) AS entries,
       (SELECT count(*) FROM l WHERE l.scan_id = s.scan_id) AS loaded,
       (SELECT count(*) FROM e WHERE e.scan_id = s.scan_id) AS errors,
       (SELECT count(*) FROM text_files f WHERE f.scan_id = s.scan_id
              AND s.finished_at IS NOT NULL AND f.listed_at > s.finished_at) AS late
FROM scans s
"""


SELECTION_AUDIT_SQL = r"""
WITH f AS (
  SELECT *, regexp_replace(root, '/+$', '') AS nroot,
         entry_kind = 'file' AND (CASE WHEN rel_path = '' THEN regexp_replace(root, '/+$', '') ELSE rel_path END) LIKE '%.txt' AS sel
  FROM text_files
),
r AS (
  SELECT entry_id, row_number() OVER (PARTITION BY scan_id, nroot, rel_path ORDER BY listed_at DESC, entry_id DESC) AS rn
  FROM f WHERE sel
),
t AS (
  SELECT f.scan_id, f.size_bytes,
         CASE WHEN entry_kind <> 'file' THEN 'not a file'
              WHEN NOT ((CASE WHEN rel_path = '' THEN nroot ELSE rel_path END) LIKE '%.txt') THEN 'not txt'
              WHEN read_error IS NOT NULL OR content IS NULL THEN 'read error'
              WHEN try(decode(content)) IS NULL THEN 'invalid utf-8'
              WHEN r.rn > 1 THEN 'repeat listing'
              ELSE 'loaded' END AS reason
  FROM f LEFT JOIN r USING (entry_id)
)
SELECT scan_id, reason, count(*) AS entries, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
FROM t GROUP BY scan_id, reason
"""

FILE_VERSION_HISTORY_SQL = r"""
WITH l AS (""" + LOAD_TEXTS_SQL + r"""),
e AS (""" + LOAD_ERRORS_SQL + r"""),
h AS (
  SELECT l.root, l.rel_path, count(*) AS scans_loaded, count(DISTINCT l.text) AS versions,
         min(s.started_at) AS first_seen, max(s.started_at) AS last_seen
  FROM l JOIN scans s USING (scan_id) GROUP BY l.root, l.rel_path
)
SELECT h.*, (SELECT count(*) FROM e WHERE e.root = h.root AND e.rel_path = h.rel_path) AS failed_reads
FROM h
"""

# Per root: current files, those that are not the kept copy of their byte-identical group, and their bytes.
STORAGE_SAVINGS_SQL = r"""
WITH c AS (""" + MERGE_CORPORA_SQL + r"""),
r AS (SELECT root, octet_length(encode(text)) AS b,
             row_number() OVER (PARTITION BY text ORDER BY root, rel_path) AS rn
      FROM c)
SELECT root, CAST(count(*) AS BIGINT) AS files, CAST(sum(CASE WHEN rn > 1 THEN 1 ELSE 0 END) AS BIGINT) AS redundant,
       CAST(coalesce(sum(CASE WHEN rn > 1 THEN b END), 0) AS BIGINT) AS reclaim_bytes
FROM r GROUP BY root
"""

# Per crawl: keys added, removed, changed and unchanged against the root's previous listed crawl.
SCAN_DIFF_SQL = r"""
WITH l AS (""" + LOAD_TEXTS_SQL + r"""),
o AS (SELECT scan_id, regexp_replace(root, '/+$', '') AS nroot, started_at FROM scans
      WHERE scan_id IN (SELECT scan_id FROM text_files)),
po AS (SELECT scan_id, lag(scan_id) OVER (PARTITION BY nroot ORDER BY started_at, scan_id) AS prev_scan_id FROM o),
j AS (SELECT c.scan_id, po.prev_scan_id, c.text, p.text AS ptext
      FROM l c JOIN po USING (scan_id)
      LEFT JOIN l p ON p.scan_id = po.prev_scan_id AND p.rel_path = c.rel_path),
cnt AS (SELECT scan_id, prev_scan_id,
               sum(CASE WHEN ptext IS NULL THEN 1 ELSE 0 END) AS added,
               sum(CASE WHEN ptext IS NOT NULL AND ptext <> text THEN 1 ELSE 0 END) AS changed,
               sum(CASE WHEN ptext = text THEN 1 ELSE 0 END) AS unchanged
        FROM j GROUP BY scan_id, prev_scan_id),
rem AS (SELECT po.scan_id, count(*) AS removed
        FROM po JOIN l p ON p.scan_id = po.prev_scan_id
        WHERE NOT EXISTS (SELECT 1 FROM l c WHERE c.scan_id = po.scan_id AND c.rel_path = p.rel_path)
        GROUP BY po.scan_id)
SELECT cnt.scan_id, cnt.prev_scan_id, CAST(added AS BIGINT) AS added, CAST(coalesce(rem.removed, 0) AS BIGINT) AS removed,
       CAST(changed AS BIGINT) AS changed, CAST(unchanged AS BIGINT) AS unchanged
FROM cnt LEFT JOIN rem USING (scan_id)
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH c AS (""" + MERGE_CORPORA_SQL + r""")
SELECT arg_min(root, (root, rel_path)) AS first_root, arg_min(rel_path, (root, rel_path)) AS first_path,
       count(*) AS files, count(DISTINCT root) AS roots, max(octet_length(encode(text))) AS bytes
FROM c GROUP BY text HAVING count(*) >= 2
"""



def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def _scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scans")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawl's readable ``.txt`` files as text documents."""
    return crawl.load_texts(_files(spark, data_dir))


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected ``.txt`` entries that could not be loaded, with the reason."""
    return crawl.load_errors(_files(spark, data_dir))


def merge_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current corpus: all crawls merged, later readable versions winning."""
    return crawl.merge_corpora(_files(spark, data_dir), _scans(spark, data_dir))


def _signed(df: DataFrame, k: int = SHINGLE_SIZE, n: int = NUM_HASHES) -> DataFrame:
    """Add ``signature`` and ``has_shingles`` to a corpus with ``entry_id`` and ``text`` columns."""
    canon = docs.canonicalize(docs.spread(df, "entry_id"), "text")
    from nearcopy.functions import text as tx

    return (
        docs.with_signature(canon, k, n)
        .withColumn("has_shingles", F.size(tx.words(docs.CANONICAL)) >= F.lit(k))
        .drop(docs.CANONICAL)
    )


def pairwise_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of documents within each crawl's corpus, zero scores included."""
    loaded = load_texts(spark, data_dir).select("scan_id", "rel_path", "entry_id", "text")
    sigs = _signed(loaded).select("scan_id", "rel_path", "signature")
    return sim.all_pair_scores(sigs, "rel_path", NUM_HASHES, ["scan_id"], "path_a", "path_b")


def scan_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A similarity sentence for every pair of documents of each crawl."""
    scored = pairwise_similarity(spark, data_dir)
    return scored.select("scan_id", "path_a", "path_b", sim.report_line("path_a", "path_b", "similarity").alias("line"))


def write_scan_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the per-crawl report as text folders (``scan_id=<id>/``) and the load errors beside it."""
    scan_similarity_report(spark, data_dir).select("scan_id", "line").write.mode("overwrite").partitionBy(
        "scan_id"
    ).text(f"{out_dir}/report")
    load_errors(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/load_errors")


def _current_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signed(merge_corpora(spark, data_dir))


def root_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of current files within one root with similarity at or above ``threshold``.

    Files without shingles are kept: they all score 1.0 with each other.
    """
    sigs = _current_signed(spark, data_dir).select("root", "rel_path", "signature")
    return sim.near_duplicates(sigs, "rel_path", threshold, NUM_HASHES, ["root"], "path_a", "path_b")


def global_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Pairs of current files anywhere, keyed by entry id; shingle-less files left out."""
    sigs = _current_signed(spark, data_dir).filter("has_shingles").select("entry_id", "signature")
    return sim.near_duplicates(sigs, "entry_id", threshold, NUM_HASHES, None, "entry_a", "entry_b")


def contained_files(spark: SparkSession, data_dir: str, share: float = 0.8) -> DataFrame:
    """Current files of which a larger file holds at least ``share`` of the shingles, with the one that holds most.

    Finds drafts, excerpts and notes merged into larger files, which a score over
    both files' shingles misses. Files without shingles are left out.
    """
    canon = docs.canonicalize(docs.spread(merge_corpora(spark, data_dir).select("entry_id", "text"), "entry_id"), "text")
    shingled = docs.with_shingles(canon.drop("text"), SHINGLE_SIZE)
    sets = shingled.select("entry_id", F.transform("shingles", lambda s: F.xxhash64(s)).alias("elements"))
    return best_containers(sets, "entry_id", "elements", share).select(
        "entry_id", F.col("container").alias("container_id"), F.col("size").alias("shingles"), "shared",
        (F.col("shared") / F.col("size")).alias("containment"))


def root_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A similarity sentence for every pair of current files within each root."""
    sigs = _current_signed(spark, data_dir).select("root", "rel_path", "signature")
    scored = sim.all_pair_scores(sigs, "rel_path", NUM_HASHES, ["root"], "path_a", "path_b")
    return scored.withColumn("line", sim.report_line("path_a", "path_b", "similarity"))


def write_root_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report of every root as a text folder of its own (``root=<root>/``)."""
    root_similarity_report(spark, data_dir).select("root", "line").write.mode("overwrite").partitionBy("root").text(out_dir)


def folder_copies(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD) -> DataFrame:
    """Per ordered pair of folders: how many files of the first have a near duplicate in the second.

    Shows whole folders that repeat others. Files are counted through groups of
    equal signatures and the links between groups, never listed in pairs, so many
    copies in few folders stay cheap. Files without shingles are left out.
    """
    signed = _current_signed(spark, data_dir).filter("has_shingles")
    folder = F.expr("left(rel_path, greatest(length(rel_path) - length(substring_index(rel_path, '/', -1)) - 1, 0))")
    files = cut_lineage(signed.select("entry_id", "root", folder.alias("dir"), "signature"), "signed-files")
    members, edges = sim.near_duplicate_graph(files.select("entry_id", "signature"), "entry_id", threshold, NUM_HASHES)
    placed = members.join(files.select("entry_id", "root", "dir"), "entry_id").groupBy("_rep", "root", "dir").agg(
        F.count(F.lit(1)).alias("copied"))
    placed = cut_lineage(placed, "folders-of-groups")
    near = edges.select(F.explode(F.array(F.struct("_rep_a", "_rep_b"), F.struct(
        F.col("_rep_b").alias("_rep_a"), F.col("_rep_a").alias("_rep_b")))).alias("_e")).select("_e.*")
    others = placed.select(F.col("_rep").alias("_rep_b"), F.col("root").alias("other_root"), F.col("dir").alias("other_dir"))
    reached = others.withColumn("_rep", F.col("_rep_b")).unionByName(others.join(near.withColumnRenamed("_rep_a", "_rep"), "_rep_b"))
    reached = reached.drop("_rep_b").distinct()
    # a group found in many folders is spread over several join keys
    parts = placed.groupBy("_rep").agg(F.ceil(F.count(F.lit(1)) / 256).cast("int").alias("_parts"))
    left = placed.join(parts, "_rep").withColumn("_part", F.pmod(F.xxhash64("root", "dir"), "_parts").cast("int")).drop("_parts")
    right = reached.join(parts, "_rep").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    copied = (
        left.join(right, ["_rep", "_part"]).filter("root != other_root OR dir != other_dir")
        .groupBy("root", "dir", "other_root", "other_dir").agg(F.sum("copied").alias("copied"))
    )
    sizes = files.groupBy("root", "dir").agg(F.count(F.lit(1)).alias("files"))
    return copied.join(sizes, ["root", "dir"]).select(
        "root", "dir", "other_root", "other_dir", "files", "copied", (F.col("copied") / F.col("files")).alias("share"))


def duplicate_rate_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: current files, how many have a near duplicate in the same root, and bytes."""
    current = merge_corpora(spark, data_dir)
    files = current.groupBy("root").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.octet_length("text")).cast("long").alias("bytes"),
    )
    sigs = _current_signed(spark, data_dir).select("root", "rel_path", "signature")
    members, edges = sim.near_duplicate_graph(sigs, "rel_path", NEAR_DUPLICATE_THRESHOLD, NUM_HASHES, ["root"])
    linked = edges.select("root", F.explode(F.array("_rep_a", "_rep_b")).alias("_rep")).distinct()
    # a file has a near duplicate if its signature has copies or a link to another signature
    involved = (
        members.join(linked.withColumn("_linked", F.lit(True)), ["root", "_rep"], "left")
        .filter((F.col("_copies") >= 2) | F.col("_linked"))
        .groupBy("root")
        .agg(F.count(F.lit(1)).alias("with_duplicate"))
    )
    out = files.join(involved, "root", "left").fillna(0, ["with_duplicate"])
    return out.select(
        "root", "files", F.col("with_duplicate").cast("long").alias("with_duplicate"),
        (F.col("with_duplicate") / F.col("files")).alias("duplicate_share"), "bytes",
    )


def _digest(col: str = "text"):
    """SHA-256 of the UTF-8 bytes: byte-identical texts are grouped by digest, so
    the shuffle moves 32 bytes per file instead of the text."""
    return F.sha2(F.col(col).cast("binary"), 256)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more current files with byte-identical text."""
    current = merge_corpora(spark, data_dir).select(
        "root", "rel_path", _digest().alias("_d"), F.octet_length("text").cast("long").alias("_bytes")
    )
    grouped = current.groupBy("_d").agg(
        F.min(F.struct("root", "rel_path")).alias("_first"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("root").alias("roots"),
        F.max("_bytes").alias("bytes"),
    )
    return grouped.filter(F.col("files") >= 2).select(
        F.col("_first.root").alias("first_root"),
        F.col("_first.rel_path").alias("first_path"),
        "files",
        F.col("roots").cast("long").alias("roots"),
        "bytes",
    )


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root, bytes freed by keeping one copy of each byte-identical current file."""
    current = merge_corpora(spark, data_dir).select(
        "root", "rel_path", _digest().alias("_d"), F.octet_length("text").cast("long").alias("_bytes")
    )
    keeper = current.groupBy("_d").agg(F.min(F.struct("root", "rel_path")).alias("_keep"))
    marked = current.join(keeper, "_d").withColumn("_redundant", F.struct("root", "rel_path") != F.col("_keep"))
    return marked.groupBy("root").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("_redundant").cast("long")).alias("redundant"),
        F.coalesce(F.sum(F.when(F.col("_redundant"), F.col("_bytes"))), F.lit(0)).cast("long").alias("reclaim_bytes"),
    )


def scan_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: outcome, duration, entries, loaded keys, load failures and late listings."""
    scans = _scans(spark, data_dir)
    files = _files(spark, data_dir)
    entries = (
        files.select("scan_id", "listed_at")
        .join(scans.select("scan_id", "finished_at"), "scan_id")
        .groupBy("scan_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum((F.col("finished_at").isNotNull() & (F.col("listed_at") > F.col("finished_at"))).cast("long")).alias("late"),
        )
    )
    # one pass over the file bytes gives both loaded keys and load failures
    keys = crawl.selected_entries(files).groupBy("scan_id", "root", "rel_path").agg(
        F.max(F.struct("listed_at", "entry_id", "loads")).alias("_k"),
        F.sum((~F.col("loads")).cast("long")).alias("_failed"),
    )
    per_scan = keys.groupBy("scan_id").agg(
        F.sum(F.col("_k.loads").cast("long")).alias("loaded"), F.sum("_failed").alias("errors")
    )
    out = (
        scans.select(
            "scan_id", "status",
            F.lower(F.trim("walker_host")).alias("host"),
            (F.unix_micros("finished_at") - F.unix_micros("started_at")).cast("double").alias("_us"),
        )
        .join(entries, "scan_id", "left")
        .join(per_scan, "scan_id", "left")
        .fillna(0, ["entries", "late", "loaded", "errors"])
    )
    return out.select(
        "scan_id", "status", "host", (F.col("_us") / 1e6).alias("duration_s"),
        F.col("entries").cast("long"), F.col("loaded").cast("long"), F.col("errors").cast("long"),
        F.col("late").cast("long"),
    )


def selection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and reason, how many listed entries were loaded, unreadable or skipped."""
    files = _files(spark, data_dir)
    root = crawl.normalized_root("root")
    key_w = Window.partitionBy("scan_id", root, "rel_path").orderBy(F.col("listed_at").desc(), F.col("entry_id").desc())
    selected = (F.col("entry_kind") == "file") & crawl.is_txt_path()
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    ranked = files.select(
        "scan_id", "entry_id", "entry_kind", "rel_path", "root", "size_bytes", "read_error", "listed_at",
        F.col("content").isNull().alias("_no_content"), valid.alias("_valid"),
    ).withColumn("_sel", selected)
    # the repeat-listing rank only matters among selected rows of one key
    sel_rank = ranked.filter("_sel").withColumn("_rank", F.row_number().over(key_w)).select("entry_id", "_rank")
    tagged = ranked.join(sel_rank, "entry_id", "left")
    reason = (
        F.when(F.col("entry_kind") != "file", "not a file")
        .when(~crawl.is_txt_path(), "not txt")
        .when(F.col("read_error").isNotNull() | F.col("_no_content"), "read error")
        .when(~F.col("_valid"), "invalid utf-8")
        .when(F.col("_rank") > 1, "repeat listing")
        .otherwise("loaded")
    )
    return tagged.groupBy("scan_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def _ordered_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawls that listed at least one entry, with the previous such crawl of the same root."""
    scans = _scans(spark, data_dir)
    listed = _files(spark, data_dir).select("scan_id").distinct()
    s = scans.join(listed, "scan_id", "left_semi").select(
        "scan_id", crawl.normalized_root("root").alias("root"), "started_at"
    )
    w = Window.partitionBy("root").orderBy("started_at", "scan_id")
    return s.withColumn("prev_scan_id", F.lag("scan_id").over(w))


def _scan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded keys per crawl with a hash of their bytes (for change detection)."""
    loaded = load_texts(spark, data_dir)
    return loaded.select("scan_id", "root", "rel_path", "entry_id", "text",
                         F.sha2(F.col("text").cast("binary"), 256).alias("_digest"))


def scan_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: keys added, removed, changed and unchanged against the root's previous crawl."""
    order = _ordered_scans(spark, data_dir).select("scan_id", "prev_scan_id")
    ver = _scan_versions(spark, data_dir).select("scan_id", "rel_path", "_digest")
    cur = ver.join(order, "scan_id")
    prev = ver.select(F.col("scan_id").alias("prev_scan_id"), "rel_path", F.col("_digest").alias("_prev_digest"))
    here = cur.join(prev, ["prev_scan_id", "rel_path"], "left")
    counts = here.groupBy("scan_id", "prev_scan_id").agg(
        F.sum(F.col("_prev_digest").isNull().cast("long")).alias("added"),
        F.sum((F.col("_prev_digest").isNotNull() & (F.col("_prev_digest") != F.col("_digest"))).cast("long")).alias("changed"),
        F.sum((F.col("_prev_digest") == F.col("_digest")).cast("long")).alias("unchanged"),
    )
    # keys of the previous crawl missing here
    nxt = order.filter(F.col("prev_scan_id").isNotNull())
    prev_keys = ver.select(F.col("scan_id").alias("prev_scan_id"), "rel_path").join(nxt, "prev_scan_id")
    removed = prev_keys.join(ver.select("scan_id", "rel_path"), ["scan_id", "rel_path"], "left_anti").groupBy(
        "scan_id"
    ).agg(F.count(F.lit(1)).alias("removed"))
    out = counts.join(removed, "scan_id", "left").fillna(0, ["removed"])
    return out.select("scan_id", "prev_scan_id", "added", F.col("removed").cast("long"), "changed", "unchanged")


def moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files added in a crawl whose bytes equal a file removed since the root's previous crawl."""
    order = _ordered_scans(spark, data_dir).filter(F.col("prev_scan_id").isNotNull())
    ver = _scan_versions(spark, data_dir).select("scan_id", "root", "rel_path", "_digest", "text")
    cur = ver.join(order.select("scan_id", "prev_scan_id"), "scan_id")
    prev_keys = ver.select(F.col("scan_id").alias("prev_scan_id"), "rel_path")
    added = cur.join(prev_keys, ["prev_scan_id", "rel_path"], "left_anti")
    prev = ver.withColumnRenamed("scan_id", "prev_scan_id").join(order.select("scan_id", "prev_scan_id"), "prev_scan_id")
    removed = prev.join(ver.select("scan_id", "rel_path"), ["scan_id", "rel_path"], "left_anti")
    a = added.select("scan_id", "root", F.col("rel_path").alias("new_path"), "_digest", F.col("text").alias("_ta"))
    r = removed.select("scan_id", F.col("rel_path").alias("old_path"), "_digest", F.col("text").alias("_tr"))
    return a.join(r, ["scan_id", "_digest"]).filter(F.col("_ta") == F.col("_tr")).select(
        "scan_id", "root", "new_path", "old_path"
    )


def version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each file changed since the last earlier crawl of its root that loaded it."""
    scans = _scans(spark, data_dir).select("scan_id", "started_at")
    ver = _scan_versions(spark, data_dir).join(scans, "scan_id")
    w = Window.partitionBy("root", "rel_path").orderBy("started_at", "scan_id")
    seq = ver.withColumn("prev_scan_id", F.lag("scan_id").over(w)).withColumn(
        "_prev_digest", F.lag("_digest").over(w)
    ).withColumn("_prev_entry", F.lag("entry_id").over(w))
    pairs = seq.filter(F.col("prev_scan_id").isNotNull())
    # score each version pair by signature agreement; texts are signed once per entry
    texts = ver.select("entry_id", "text").dropDuplicates(["entry_id"])
    sigs = docs.with_signature(docs.canonicalize(docs.spread(texts, "entry_id"), "text")).select("entry_id", "signature")
    scored = sim.score_given_pairs(
        pairs.select("root", "rel_path", "scan_id", "prev_scan_id", "_digest", "_prev_digest",
                     F.col("entry_id").alias("_cur"), "_prev_entry"),
        sigs, "_cur", "_prev_entry", "entry_id",
    )
    return scored.select(
        "root", "rel_path", "scan_id", "prev_scan_id",
        (F.col("_digest") != F.col("_prev_digest")).alias("changed"), "similarity",
    )


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: crawls that loaded it, distinct versions, first and last seen, failed reads."""
    scans = _scans(spark, data_dir).select("scan_id", "started_at")
    ver = _scan_versions(spark, data_dir).join(scans, "scan_id")
    hist = ver.groupBy("root", "rel_path").agg(
        F.count(F.lit(1)).alias("scans_loaded"),
        F.count_distinct("_digest").cast("long").alias("versions"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    failures = load_errors(spark, data_dir).groupBy("root", "rel_path").agg(F.count(F.lit(1)).alias("failed_reads"))
    return hist.join(failures, ["root", "rel_path"], "left").fillna(0, ["failed_reads"]).select(
        "root", "rel_path", "scans_loaded", "versions", "first_seen", "last_seen",
        F.col("failed_reads").cast("long"),
    )


def _copy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entry_id, component`` of current files linked by near duplicates; a component is named by its smallest id."""
    sigs = _current_signed(spark, data_dir).filter("has_shingles").select("entry_id", "signature")
    copies, edges = sim.near_duplicate_graph(sigs, "entry_id", NEAR_DUPLICATE_THRESHOLD, NUM_HASHES)
    comps = connected_components(edges, "_rep_a", "_rep_b").withColumnRenamed("node", "_rep")
    return (
        copies.join(comps, "_rep", "left")
        .filter((F.col("_copies") >= 2) | F.col("component").isNotNull())
        .select("entry_id", F.coalesce("component", "_rep").alias("component"))
    )


def cross_root_copy_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per near-duplicate cluster found in several roots: the member modified first, where the text entered."""
    files = _files(spark, data_dir)
    placed = crawl.current_entries(files, _scans(spark, data_dir)).select("entry_id", "root", "rel_path")
    members = _copy_clusters(spark, data_dir).join(placed, "entry_id").join(files.select("entry_id", "modified_at"), "entry_id")
    clusters = members.groupBy("component").agg(
        F.min(F.struct("modified_at", "entry_id", "root", "rel_path")).alias("_first"),
        F.count(F.lit(1)).alias("files"), F.count_distinct("root").alias("roots"))
    return clusters.filter("roots >= 2").select(
        F.col("component").alias("cluster_id"), F.col("_first.root").alias("origin_root"), F.col("_first.rel_path").alias("origin_path"),
        F.col("_first.entry_id").alias("origin_id"), F.col("_first.modified_at").alias("first_modified"), "files", "roots")


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root: how many crawled files the change feed had reported rightly, wrongly or not at all.

    Each loaded file of a crawl is compared with the last event of its path up to
    the time it was listed.
    """
    files = _files(spark, data_dir)
    bytes_of = files.select("entry_id", "listed_at", F.sha2("content", 256).alias("digest"))
    listed = crawl.kept_entries(files).join(bytes_of, "entry_id").select(
        "root", "rel_path", F.col("listed_at").alias("at"), "digest", F.lit(None).alias("event"))
    events = read_table(spark, data_dir, "file_events").dropDuplicates(["event_id"]).join(
        bytes_of.drop("listed_at"), "entry_id", "left")
    told = events.select(
        crawl.normalized_root("root").alias("root"), "rel_path", F.col("occurred_at").alias("at"), F.lit(None).alias("digest"),
        F.struct("event_id", F.lower("action").alias("action"), F.col("digest").alias("holds")).alias("event"))
    # at equal times events come first, the larger id last
    before = Window.partitionBy("root", "rel_path").orderBy("at", F.col("event").isNull(), "event.event_id")
    last = listed.unionByName(told).withColumn(
        "last", F.last("event", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    state = (
        F.when(F.col("last").isNull(), "unreported").when(F.col("last.action") == "deleted", "deleted")
        .when(F.col("last.holds") == F.col("digest"), "current").otherwise("outdated")
    )
    return last.filter("event IS NULL").withColumn("state", state).groupBy("root").agg(
        F.count(F.lit(1)).alias("listings"),
        *(F.count_if(F.col("state") == name).alias(name) for name in ("current", "outdated", "deleted", "unreported")))


def original_of_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current file in a near-duplicate cluster, the earliest-modified member."""
    clustered = _copy_clusters(spark, data_dir)
    modified = _files(spark, data_dir).select("entry_id", "modified_at")
    members = clustered.join(modified, "entry_id")
    first = members.groupBy("component").agg(
        F.min(F.struct("modified_at", "entry_id")).alias("_first"), F.count(F.lit(1)).alias("cluster_size")
    )
    out = members.join(first, "component")
    return out.select(
        "entry_id", F.col("_first.entry_id").alias("original_id"), "cluster_size",
        (F.col("entry_id") == F.col("_first.entry_id")).alias("is_original"),
    )


def reuse_signatures(texts: DataFrame, store: VersionedTable) -> DataFrame:
    """``_digest, signature`` of all stored texts, after signing those of ``texts`` that are new.

    Each call adds one version to ``store`` with the new texts alone, so a text
    seen in an earlier crawl is never hashed again.
    """
    stored = [store.read(version) for version in store.versions()]
    if stored:
        texts = texts.join(reduce(DataFrame.unionByName, stored).select("_digest"), "_digest", "left_anti")
    fresh = docs.with_signature(docs.canonicalize(docs.spread(texts, "_digest"), "text")).select("_digest", "signature")
    latest = store.latest_version()
    store.commit(fresh, 0 if latest is None else latest + 1)
    return reduce(DataFrame.unionByName, [*stored, store.read()])


def incremental_scan_matches(spark: SparkSession, data_dir: str, threshold: float = NEAR_DUPLICATE_THRESHOLD,
                             signatures: VersionedTable | None = None) -> DataFrame:
    """For each crawl, near duplicates of its new or changed files in the root's corpus as it stood.

    Fresh files of a crawl are the keys it loaded that the previous crawl of
    the root (one with at least one listing) did not have, or had with other
    bytes. The reference set is the root's merged corpus after that crawl:
    each key's version is valid from the crawl that loaded it until a later
    crawl loads different bytes. Every distinct text is signed once and
    reused by all crawls; pass the same ``signatures`` table to later runs and
    they sign only texts that came since. Distinct signatures of a root meet only
    through shared LSH band buckets (lossless for the threshold), each pair once
    whichever side is fresh, and are verified exactly; the verified
    signature pairs are then expanded to files and the crawl's validity
    window is checked, so a group of copies is compared once, not per band.
    """
    m = min_matches(threshold, NUM_HASHES)
    order = _ordered_scans(spark, data_dir).select("scan_id", "prev_scan_id", F.struct("started_at", "scan_id").alias("_t"))
    # stored once: fresh keys, versions and texts all start from it
    ver = cut_lineage(_scan_versions(spark, data_dir).join(order, "scan_id"), "crawl-versions")
    # fresh keys: not in the previous crawl of the root, or with other bytes there
    prev = ver.select(F.col("scan_id").alias("prev_scan_id"), "rel_path", F.col("_digest").alias("_prev_digest"))
    fresh = ver.join(prev, ["prev_scan_id", "rel_path"], "left").filter(
        F.col("_prev_digest").isNull() | (F.col("_prev_digest") != F.col("_digest"))
    ).select("scan_id", "root", "rel_path", "_digest", "_t")
    # versions: a new one starts whenever a key's bytes change between its loads
    w = Window.partitionBy("root", "rel_path").orderBy("_t")
    starts = ver.withColumn("_before", F.lag("_digest").over(w)).filter(
        F.col("_before").isNull() | (F.col("_before") != F.col("_digest"))
    )
    versions = starts.withColumn("_until", F.lead("_t").over(w)).select(
        "root", F.col("rel_path").alias("other_path"), "_digest", F.col("_t").alias("_from"), "_until",
    )
    texts = ver.select("_digest", "text").dropDuplicates(["_digest"])
    store = signatures or VersionedTable(spark, scratch_path(spark, "version-signatures"))
    # texts with equal signatures (copies, shingle-less files) share one signature id
    sigs = reuse_signatures(texts, store).withColumn("_sid", F.sha2(F.array_join("signature", ","), 256))
    sid_of = sigs.select("_digest", "_sid")
    fresh = fresh.join(sid_of, "_digest")
    versions = versions.join(sid_of, "_digest").withColumnRenamed("_sid", "_osid")
    # signature pairs per root: distinct signatures meet through shared band
    # buckets once, and each pair is kept by its first agreeing band only
    nb = NUM_HASHES - m + 1
    bounds = sim.band_bounds(NUM_HASHES, nb)
    held = ver.select("root", "_digest").distinct().join(sigs, "_digest").select("root", "_sid", "signature")
    held = held.dropDuplicates(["root", "_sid"])
    banded = held.select("root", "_sid", F.posexplode(sim.band_buckets(bounds)).alias("band", "_bucket"))
    met = banded.join(banded.withColumnRenamed("_sid", "_osid"), ["root", "band", "_bucket"]).filter("_sid < _osid")
    unequal = (
        met.join(held.withColumnRenamed("signature", "_sa"), ["root", "_sid"])
        .join(held.withColumnsRenamed({"_sid": "_osid", "signature": "_sb"}), ["root", "_osid"])
        .withColumn("_first", F.array_position(sim._band_agreement("_sa", "_sb", bounds), True) - 1)
        .withColumn("matches", sim.slot_matches("_sa", "_sb"))
        .filter((F.col("_first") == F.col("band")) & (F.col("matches") >= m))
    )
    # either side of a pair can be the fresh one, and a signature equals itself without a search
    sides = [F.struct(F.col(a).alias("_sid"), F.col(b).alias("_osid")) for a, b in (("_sid", "_osid"), ("_osid", "_sid"))]
    equal = held.select("root", "_sid", F.col("_sid").alias("_osid"), F.lit(NUM_HASHES).cast("long").alias("matches"))
    sig_pairs = unequal.select("root", F.explode(F.array(*sides)).alias("_p"), "matches").select("root", "_p.*", "matches")
    checked = (
        fresh.join(sig_pairs.unionByName(equal), ["root", "_sid"])
        .join(versions, ["root", "_osid"])
        .filter(
            (F.col("rel_path") != F.col("other_path"))
            & (F.col("_from") <= F.col("_t"))
            & (F.col("_until").isNull() | (F.col("_t") < F.col("_until")))
        )
    )
    return checked.select(
        "scan_id", "rel_path", "other_path", (F.col("matches") / F.lit(float(NUM_HASHES))).alias("similarity")
    )
