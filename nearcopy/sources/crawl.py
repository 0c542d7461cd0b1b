"""Crawl listings as a corpus source.

Crawlers walk shared folders ("roots") and store one ``text_files`` row per
listed entry, with the file's bytes. This module selects the ``.txt`` regular
files, decodes them strictly as UTF-8, reports the ones that cannot be read,
and merges many crawls into one current corpus.

Selection rules: the entry is a ``file`` and its full path (root without
trailing ``/``, then ``/``, then the relative path; the root alone when the
relative path is empty) ends in ``.txt``, case-sensitively. Names starting
with ``_`` or ``.``, folders named like ``x.txt/``, spaces and ``%`` are
ordinary characters here. A key (root, relative path) listed twice in one
crawl keeps the later listing (then the larger entry id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID_UTF8 = "invalid utf-8"


def normalized_root(root: Column | str = "root") -> Column:
    """Root with trailing ``/`` removed: roots differing only by it are one root."""
    col = F.col(root) if isinstance(root, str) else root
    return F.regexp_replace(col, "/+$", "")


def full_path(root: Column | str = "root", rel_path: Column | str = "rel_path") -> Column:
    r = normalized_root(root)
    rel = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return F.when(rel == "", r).otherwise(F.concat(r, F.lit("/"), rel))


def is_txt_path(root: str = "root", rel_path: str = "rel_path") -> Column:
    """Full path ends in ``.txt``; written on ``rel_path`` so Parquet can push it down."""
    rel = F.col(rel_path)
    return ((rel != "") & rel.endswith(".txt")) | ((rel == "") & normalized_root(root).endswith(".txt"))


def is_selected() -> Column:
    return (F.col("entry_kind") == "file") & is_txt_path()


def decoded_text(content: Column | str = "content") -> Column:
    """Strict UTF-8 decode of a binary column; null when absent or invalid.

    The BOM and line breaks are kept as they are.
    """
    col = F.col(content) if isinstance(content, str) else content
    as_string = col.cast("string")
    return F.when(col.isNotNull() & F.is_valid_utf8(as_string), as_string)


def selected_entries(text_files: DataFrame) -> DataFrame:
    """Selected rows with ``root`` normalised, ``text`` decoded (or null) and ``loads``."""
    sel = text_files.filter(is_selected())
    return sel.select(
        "entry_id",
        "scan_id",
        normalized_root("root").alias("root"),
        "rel_path",
        "listed_at",
        "read_error",
        decoded_text("content").alias("text"),
    ).withColumn("loads", F.col("text").isNotNull())


def kept_entries(text_files: DataFrame) -> DataFrame:
    """``scan_id, root, rel_path, entry_id`` per (crawl, key) whose kept listing loads.

    The same-key rule is a grouped ``max`` over ``(listed_at, entry_id)``, which
    Spark pre-aggregates before the shuffle. Texts take no part in it.
    """
    kept = selected_entries(text_files).groupBy("scan_id", "root", "rel_path").agg(
        F.max(F.struct("listed_at", "entry_id", "loads")).alias("_k")
    )
    return kept.filter("_k.loads").select("scan_id", "root", "rel_path", F.col("_k.entry_id").alias("entry_id"))


def with_texts(entries: DataFrame, text_files: DataFrame) -> DataFrame:
    """Fetch the ``text`` of entries that are known to load.

    The entries, not the texts, are kept in memory for the join, so texts are
    moved once and never sorted.
    """
    texts = text_files.filter(is_selected()).select("entry_id", decoded_text("content").alias("text"))
    return texts.join(entries.hint("shuffle_hash"), "entry_id").select(*entries.columns, "text")


def load_texts(text_files: DataFrame) -> DataFrame:
    """One row per (crawl, key) whose kept listing loads: ``scan_id, root, rel_path, entry_id, text``."""
    return with_texts(kept_entries(text_files), text_files)


def load_errors(text_files: DataFrame) -> DataFrame:
    """Selected entries that could not be loaded, with the reason."""
    sel = selected_entries(text_files).filter(~F.col("loads"))
    return sel.select(
        "entry_id", "scan_id", "root", "rel_path",
        F.coalesce(F.col("read_error"), F.lit(INVALID_UTF8)).alias("error"),
    )


def current_entries(text_files: DataFrame, scans: DataFrame) -> DataFrame:
    """Per key, the entry from the latest crawl that loaded it: ``root, rel_path, scan_id, entry_id``.

    Crawls are ordered by ``started_at`` then ``scan_id``, whatever their status;
    failed reads never replace a version because only entries that loaded count.
    """
    timed = kept_entries(text_files).join(scans.select("scan_id", "started_at"), "scan_id")
    best = timed.groupBy("root", "rel_path").agg(F.max(F.struct("started_at", "scan_id", "entry_id")).alias("_v"))
    return best.select("root", "rel_path", F.col("_v.scan_id").alias("scan_id"), F.col("_v.entry_id").alias("entry_id"))


def merge_corpora(text_files: DataFrame, scans: DataFrame) -> DataFrame:
    """Current corpus over all crawls in ``text_files``: ``root, rel_path, scan_id, entry_id, text``."""
    return with_texts(current_entries(text_files, scans), text_files)
