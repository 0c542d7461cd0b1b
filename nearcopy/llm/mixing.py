"""Interleave sources so that every prefix keeps their target shares.

Each source is cut into blocks of documents. With a share of w, block k of a
source is released at slot k/w and due by (k+1)/w; giving each slot to the
released block that is due first keeps every source within one block of its
exact share at every slot, however long the table is. Shares are exact
fractions, so nothing is rounded but releases and deadlines, to whole slots.

Which block comes first depends on all slots before, so the schedule is worked
out in one pass over blocks, not documents, that holds one block of each source
at a time. It is stored in parts; each document finds its slot from its rank in
its source.

No document is dropped or repeated. Once a source is used up its slots stay
empty, or are taken by blocks that are released by then, and the others go on in
the same proportion to one another.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from nearcopy.session import scratch_path

BLOCK_DOCS = 16
BIN_DOCS = 4096
#: Blocks of a source whose slots are stored in one row, and rows stored at once.
RUN_BLOCKS, PART_RUNS = 256, 8192


def block_slots(weights: list, blocks: list[int]) -> Iterator[tuple[int, int]]:
    """Source and slot of every block, by slot; sources are numbered as in ``weights``, their blocks come in order."""
    if not all(w > 0 for w in weights):
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    whole = lcm(*(w.denominator for w in exact))
    shares = [int(w * whole) for w in exact]
    total, placed, slot = sum(shares), [0] * len(shares), 0
    coming, due = [(0, n) for n, count in enumerate(blocks) if count], []
    while coming or due:
        if not due:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            n = heapq.heappop(coming)[1]
            heapq.heappush(due, (-(-(placed[n] + 1) * total // shares[n]), n))
        n = heapq.heappop(due)[1]
        yield n, slot
        slot += 1
        placed[n] += 1
        if placed[n] < blocks[n]:
            heapq.heappush(coming, (placed[n] * total // shares[n], n))


def stored_schedule(spark: SparkSession, weights: list, blocks: list[int]) -> DataFrame:
    """``of, run, slots``: the slots of each run of ``RUN_BLOCKS`` blocks of a source."""
    path, open_runs, runs, done = scratch_path(spark, "schedule"), [[] for _ in blocks], [], [0] * len(blocks)
    schema = pa.schema({"of": pa.int32(), "run": pa.int64(), "slots": pa.list_(pa.int64())})

    def store() -> None:
        columns = [pa.array(c, t) for c, t in zip(zip(*runs), schema.types)]
        spark.createDataFrame(pa.Table.from_arrays(columns, schema=schema)).write.mode("append").parquet(path)
        runs.clear()

    for n, slot in block_slots(weights, blocks):
        open_runs[n].append(slot)
        if len(open_runs[n]) == RUN_BLOCKS or done[n] * RUN_BLOCKS + len(open_runs[n]) == blocks[n]:
            runs.append((n, done[n], open_runs[n]))
            open_runs[n], done[n] = [], done[n] + 1
            if len(runs) == PART_RUNS:
                store()
    if runs:
        store()
    return spark.read.parquet(path)


def mix_sources(docs: DataFrame, weights: dict | None = None, id_col: str = "doc_id", source_col: str = "source",
                temper: float = 0.5, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``row`` (all columns of a document), its ``block`` in its source, ``slot`` and ``place`` in the block.

    Sorting by slot and place gives the mixture. Without ``weights`` a source
    weighs its number of documents to the power ``temper``; given weights must
    name every source. A null source is a source of its own. Documents of a
    source come in the order of a hash of their id; repeated rows stay, next to
    one another.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       F.xxhash64(F.col(id_col)).alias("order"))
    found = docs.groupBy(F.col(source_col).alias("source")).count().collect()
    sizes = {r["source"]: r["count"] for r in found}
    weights = weights or {s: n**temper for s, n in sizes.items()}
    if missing := [s for s in sizes if s not in weights]:
        raise ValueError(f"no weight for sources {missing[:5]}")
    if not sizes:
        return rows.select("row", *(F.lit(0).cast("long").alias(c) for c in ("block", "slot", "place")))

    schedule = stored_schedule(spark, [weights[s] for s in sizes], [-(-n // block_docs) for n in sizes.values()])
    plan = spark.createDataFrame(
        [(n, s, -(-sizes[s] // BIN_DOCS)) for n, s in enumerate(sizes)],
        StructType([StructField("of", IntegerType()), StructField("planned", docs.schema[source_col].dataType),
                    StructField("bins", LongType())]))
    # one row per source
    binned = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned"))).select(
        "row", "order", "of", F.pmod("order", "bins").alias("bin"))
    # ranks: documents before the bin, counted over bins, and the rank inside the bin; window and
    # join share their keys, so whole documents are shuffled once for both
    bins = binned.groupBy("of", "bin").count()
    before = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    run_of = lambda rank: F.floor(rank / (block_docs * RUN_BLOCKS))
    bins = bins.withColumn("first", run_of(F.col("before"))).withColumn(
        "run", F.explode(F.sequence("first", run_of(F.col("before") + F.col("count") - 1))))
    bins = bins.join(schedule, ["of", "run"]).groupBy("of", "bin", "before", "first").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("run", "slots"))), lambda r: r["slots"])).alias("slots"))
    inside = Window.partitionBy("of", "bin").orderBy("order", F.xxhash64("row"))
    ranked = binned.withColumn("inside", F.row_number().over(inside) - 1).join(bins, ["of", "bin"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside")).withColumn("block", F.floor(F.col("rank") / block_docs))
    return ranked.select(
        "row", "block", F.get("slots", (F.col("block") - F.col("first") * RUN_BLOCKS).cast("int")).alias("slot"),
        (F.col("rank") % block_docs).alias("place"))


def mixture_order(docs: DataFrame, position_col: str | None = None, block_docs: int = BLOCK_DOCS, **options) -> DataFrame:
    """The columns of ``docs``, with rows in the order of the mixture.

    Stored tables are read back in any order of their files; a column named
    ``position_col`` holds a number to sort by that gives the mixture again; it
    replaces a column of that name.
    """
    mixed = mix_sources(docs, block_docs=block_docs, **options).orderBy("slot", "place")
    position = [] if position_col is None else [(F.col("slot") * block_docs + F.col("place")).alias(position_col)]
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != position_col), *position)
