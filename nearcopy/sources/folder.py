"""Loading a folder tree of ``.txt`` files as a corpus.

Every regular file below the root whose name ends in ``.txt`` (case-sensitive,
any depth) becomes one document keyed by its path relative to the root, with
subfolders and extension kept and no percent-encoding. Bytes are decoded
strictly as UTF-8 with the BOM and line breaks kept; files that are not valid
UTF-8 are reported in a separate table instead of failing the job.

Spark's file sources skip names starting with ``_`` or ``.`` (even when
named directly) and drop zero-byte files, both of which are ordinary
documents here. So folders are listed and files are read through ``pyarrow.fs``,
both on the executors: no list of paths passes through the driver. A folder that
is a symbolic link is followed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearcopy.session import cut_lineage, default_parallelism
from nearcopy.sources.crawl import INVALID_UTF8, decoded_text

#: Entries that one task lists below a folder before it hands on the subfolders that are left.
ENTRIES = 10_000
#: Bytes of files that one task holds before it passes them on.
BATCH_BYTES = 16 << 20


def _walk(folder: str, filesystem: pafs.FileSystem, entries: int) -> Iterator[tuple]:
    """``(folder, path, size, error)``: ``.txt`` files below ``folder``, and the subfolders left when ``entries`` are seen."""
    left, seen = [folder], 0
    while left:
        if seen >= entries:
            yield from ((name, None, None, None) for name in left)
            return
        inside = left.pop()
        try:
            listed = filesystem.get_file_info(pafs.FileSelector(inside))
        except OSError as error:
            yield None, inside, None, _reason(error)
            continue
        seen += max(1, len(listed))
        for entry in listed:
            if entry.type == pafs.FileType.Directory:
                left.append(entry.path)
            elif entry.type == pafs.FileType.File and entry.base_name.endswith(".txt"):
                yield None, entry.path, entry.size, None


def _reason(error: OSError) -> str:
    return f"unreadable: {error.strerror or type(error).__name__}"


def list_txt_files(spark: SparkSession, root_uri: str, entries: int = ENTRIES) -> DataFrame:
    """``path, size, error`` of every ``.txt`` file below a folder, and of folders that can't be listed.

    Every task walks down from its folders until it has seen enough entries; the
    subfolders that are left are dealt out anew, so one large branch of the tree
    does not stay with one task.
    """
    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = pafs.FileSystem.from_uri(root_uri)[0]
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                if found := list(_walk(folder, filesystem, entries)):
                    columns = zip(zip(*found), (pa.string(), pa.string(), pa.int64(), pa.string()))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["folder", "path", "size", "error"])

    tasks, rounds = 2 * default_parallelism(spark), []
    folders = spark.createDataFrame([(pafs.FileSystem.from_uri(root_uri)[1],)], "folder string")
    while not rounds or not folders.isEmpty():
        walked = folders.repartition(tasks, "folder").mapInArrow(walk, "folder string, path string, size long, error string")
        walked = cut_lineage(walked, "folder-listing")
        rounds.append(walked.filter("folder IS NULL").drop("folder"))
        folders = walked.filter("folder IS NOT NULL").select("folder")
    return reduce(DataFrame.unionByName, rounds)


def _read(spark: SparkSession, root: str, load_no: int, entries: int) -> DataFrame:
    """``doc_id, content, error, load_no`` of every selected file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)  # fails where nothing is there
    root_uri = status.getPath().toUri().toString()
    base = pafs.FileSystem.from_uri(root_uri)[1]
    if status.isFile():
        rows = [(base, status.getLen(), None)] if base.endswith(".txt") else []
        listing = spark.createDataFrame(rows, "path string, size long, error string")
    else:
        listing = list_txt_files(spark, root_uri, entries)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, held, rows = pafs.FileSystem.from_uri(root_uri)[0], 0, []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.string()))],
                                              ["doc_id", "content", "error"])

        for incoming in batches:
            for name, error in zip(incoming.column("path").to_pylist(), incoming.column("error").to_pylist()):
                content = None
                try:
                    if error is None:
                        with filesystem.open_input_stream(name) as handle:
                            content = handle.read()
                except OSError as failed:
                    error = _reason(failed)
                rows.append((name[len(base):].lstrip("/"), content, error))
                held += len(content or b"")
                if held > BATCH_BYTES or len(rows) >= ENTRIES:
                    yield batch()
                    held, rows = 0, []
        if rows:
            yield batch()

    # spread the reads over the cluster; each task opens only its own files
    dealt = listing.select("path", "error").repartition(2 * default_parallelism(spark), "path")
    return dealt.mapInArrow(read, "doc_id string, content binary, error string").withColumn("load_no", F.lit(load_no))


def load_folder(spark: SparkSession, root: str, load_no: int = 0, entries: int = ENTRIES) -> tuple[DataFrame, DataFrame]:
    """``(texts, errors)`` of one folder tree.

    ``texts``: ``doc_id`` (relative path), ``text``, ``load_no``. ``errors``:
    ``doc_id, error`` for files that could not be read as UTF-8, and for
    subfolders that could not be listed.
    """
    raw = _read(spark, root, load_no, entries).withColumn("text", decoded_text("content"))
    texts = raw.filter(F.col("text").isNotNull()).select("doc_id", "text", "load_no")
    errors = raw.filter(F.col("text").isNull()).select(
        "doc_id", F.coalesce("error", F.lit(INVALID_UTF8)).alias("error")
    )
    return texts, errors


def load_folders(spark: SparkSession, roots: list[str]) -> tuple[DataFrame, DataFrame]:
    """Load several trees in order; a later tree's readable file replaces an earlier one with the same key."""
    loads = [load_folder(spark, r, i) for i, r in enumerate(roots)]
    texts = reduce(DataFrame.unionByName, [t for t, _ in loads])
    errors = reduce(DataFrame.unionByName, [e for _, e in loads])
    merged = texts.groupBy("doc_id").agg(F.max(F.struct("load_no", "text")).alias("_v")).select(
        "doc_id", F.col("_v.text").alias("text")
    )
    return merged, errors
