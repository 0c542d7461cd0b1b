"""Session helpers: building a session for command-line runs and finding the
shared checkpoint folder that iterative and incremental jobs cut lineage in."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "nearcopy", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``).

    Jobs that must survive executor loss write intermediate tables and stream
    checkpoints below it. There is deliberately no local fallback: on a cluster
    a machine-local folder would not be visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # a single-machine session has no other executors; a private folder is shared enough
        root = tempfile.mkdtemp(prefix="nearcopy-checkpoints-")
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/nearcopy-{name}-{uuid.uuid4().hex[:12]}"


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Remove the shuffle files of each action inside the block as soon as it has ended.

    Otherwise they stay on the executors' disks until the driver happens to
    collect its garbage, so a job of many steps holds the files of all of them.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def cut_lineage(df: DataFrame, name: str = "stage", keep: bool = False) -> DataFrame:
    """Write ``df`` once as a Parquet table below the shared checkpoint folder and read it back.

    Later stages start from the stored table, so a lost executor costs a
    re-read rather than a recomputation of everything before it. The plan runs
    exactly once: an eager ``checkpoint()`` of an unpersisted DataFrame runs it
    twice (one job to count, another to write the files). With ``keep`` the table
    outlives an enclosing ``temporary_tables``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    made = _temporary.get()
    if made is not None and not keep:
        made.append(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the tables that ``cut_lineage`` stores inside the block when it ends.

    What the block hands on must be stored with ``keep``: a DataFrame that still
    reads a removed table fails.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for table in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)
