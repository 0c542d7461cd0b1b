"""The current corpus followed listing by listing, with state for each path.

The state of a path holds the latest listing of each crawl, as ids and times
without texts. A batch reads and writes the state of the paths it lists and no
other, however large the corpus has grown. Whenever another entry becomes the
current one, a numbered change is appended to a Parquet table; the last change of
each path makes up the current corpus, and texts are fetched for those entries only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nearcopy.session import scratch_path
from nearcopy.sources import crawl
from nearcopy.sources.tables import stream_table

CHANGE = "root string, rel_path string, revision long, scan_id long, entry_id long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _order(*values) -> tuple:
    """Sort key in which nulls come first, as in Spark."""
    return tuple((value is not None, value) for value in values)


class CurrentEntry(StatefulProcessor):
    """Per path: the entry of the latest crawl whose last listing of the path could be read."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.crawls = handle.getMapState("crawls", "scan_id long", "started long, listed long, entry_id long, loads boolean")
        self.shown = handle.getValueState("shown", "revision long, scan_id long, entry_id long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        fresh: dict[int, Row] = {}
        for row in rows:
            known = fresh.get(row.scan_id)
            if known is None or _order(row.listed, row.entry_id) > _order(known.listed, known.entry_id):
                fresh[row.scan_id] = row
        listed = {scan[0]: tuple(value) for scan, value in self.crawls.iterator()}
        for scan, row in fresh.items():
            known = listed.get(scan)
            if known is None or _order(row.listed, row.entry_id) > _order(*known[1:3]):
                listed[scan] = (row.started, row.listed, row.entry_id, row.loads)
                self.crawls.updateValue((scan,), listed[scan])
        readable = [(_order(started, scan), scan, entry) for scan, (started, _, entry, loads) in listed.items() if loads]
        current = max(readable)[1:] if readable else (None, None)
        revision, *before = self.shown.get() if self.shown.exists() else (0, None, None)
        if current != tuple(before):
            self.shown.update((revision + 1, *current))
            yield Row(root=key[0], rel_path=key[1], revision=revision + 1, scan_id=current[0], entry_id=current[1])

    def close(self) -> None:
        pass


@contextmanager
def _state_per_key(spark: SparkSession):
    """Keyed state needs the RocksDB store; a stream takes over the setting when it starts."""
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def follow_current_corpus(spark: SparkSession, files_path: str, scans: DataFrame, table_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Apply the listings that arrived since the last run; returns all changes so far.

    ``root, rel_path, revision, scan_id, entry_id``; a change without an entry means
    that no readable version is left. ``scans`` must already hold the crawl of every
    listing that arrives; listings of unknown crawls are passed over. A stopped run
    goes on from its checkpoint below ``table_dir``, without loss or repetition.
    """
    entries = crawl.selected_entries(stream_table(spark, files_path, files_per_batch))
    crawls = scans.select("scan_id", F.unix_micros("started_at").alias("started"))
    listed = entries.join(crawls, "scan_id").select(
        "root", "rel_path", "scan_id", "started", F.unix_micros("listed_at").alias("listed"), "entry_id", "loads")
    changes = listed.groupBy("root", "rel_path").transformWithState(CurrentEntry(), CHANGE, "append", "none")
    with _state_per_key(spark):
        query = (
            changes.writeStream.format("parquet").option("path", f"{table_dir}/changes")
            .option("checkpointLocation", f"{table_dir}/_checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return spark.read.schema(CHANGE).parquet(f"{table_dir}/changes")


def current_corpus(changes: DataFrame, text_files: DataFrame) -> DataFrame:
    """``root, rel_path, scan_id, entry_id, text`` of the entries that the last changes name."""
    last = changes.groupBy("root", "rel_path").agg(F.max(F.struct("revision", "scan_id", "entry_id")).alias("last"))
    entries = last.filter("last.entry_id is not null").select("root", "rel_path", "last.scan_id", "last.entry_id")
    return crawl.with_texts(entries, text_files)


def current_corpus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current corpus over all crawls, kept up to date from the listings as they stream in."""
    files = f"{data_dir.rstrip('/')}/text_files.parquet"
    scans = spark.read.parquet(f"{data_dir.rstrip('/')}/scans.parquet")
    changes = follow_current_corpus(spark, files, scans, scratch_path(spark, "current-corpus"))
    return current_corpus(changes, spark.read.parquet(files))
