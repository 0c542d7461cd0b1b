"""Approximate nearest neighbours by largest inner product, through forests of hash prefixes.

Rows are dealt into shards and queries into blocks, and every block meets every
shard in a task of bounded size. The task builds a forest over its shard: each
tree keeps the rows sorted by a 64-bit string of random hyperplane signs. A
query descends to the longest prefix that any row shares with it, which is a run
of the sorted array, and then ascends one bit at a time in all trees together
until the runs hold enough rows. Those rows are scored in double precision.

How many rows are enough depends on the data: close neighbours share long
prefixes, while in evenly spread data a large part of the shard must be looked
at. Each task finds it out from up to ``SAMPLE`` of its queries, which it also
compares with the whole shard: the number with which these would find the share
``recall`` of their true neighbours. A run is taken whole, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcopy.session import cut_lineage, default_parallelism

SHARD_ROWS = 8_192
QUERY_ROWS = 1_024
TREES = 32
BITS = 64
SAMPLE = 128


def _shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of leading bits in which two arrays of strings agree."""
    differ = left ^ right
    high, low = (differ >> np.uint64(32)).astype(np.float64), (differ & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return BITS - np.where(high > 0, 32 + np.frexp(high)[1], np.frexp(low)[1])


class Forest:
    """Sorted arrays of hash strings over the rows of one shard."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        norms = np.linalg.norm(vectors, axis=1)
        longest = norms.max()
        # one more coordinate gives all rows the same length, so that the largest product is the smallest angle
        filled = np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - norms ** 2, 0))])
        self.planes = np.random.default_rng(seed).normal(size=(trees, filled.shape[1], BITS))
        strings = self._strings(filled)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(vectors @ planes > 0, axis=1).view(">u8")[:, 0].astype(np.uint64)
                         for planes in self.planes])

    def ask(self, queries: np.ndarray) -> np.ndarray:
        """The hash strings of queries, a row for each tree."""
        return self._strings(np.column_stack([queries, np.zeros(len(queries))]))

    def longest_match(self, asked: np.ndarray) -> np.ndarray:
        """Per query, the most leading bits that a row shares with it in any tree."""
        best = np.zeros(asked.shape[1], dtype=np.int64)
        for strings, wanted in zip(self.strings, asked):
            at = np.searchsorted(strings, wanted)
            for beside in (np.maximum(at - 1, 0), np.minimum(at, len(strings) - 1)):
                best = np.maximum(best, _shared_bits(strings[beside], wanted))
        return best

    def runs(self, asked: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows that share ``level`` leading bits with each query begin and end, by tree."""
        free = np.where(level > 0, (np.uint64(1) << (BITS - np.maximum(level, 1)).astype(np.uint64)) - np.uint64(1),
                        np.uint64(2 ** BITS - 1))
        begins = [np.searchsorted(s, w & ~free) for s, w in zip(self.strings, asked)]
        ends = [np.searchsorted(s, w | free, side="right") for s, w in zip(self.strings, asked)]
        return np.stack(begins), np.stack(ends)

    def ascend(self, asked: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs of each query at the deepest level where they hold ``enough`` rows in all."""
        level = self.longest_match(asked)
        begins, ends = self.runs(asked, level)
        while True:
            short = np.flatnonzero(((ends - begins).sum(axis=0) < enough) & (level > 0))
            if not len(short):
                return begins, ends
            level[short] -= 1
            begins[:, short], ends[:, short] = self.runs(asked[:, short], level[short])

    def rows_needed(self, asked: np.ndarray, neighbours: np.ndarray, recall: float) -> int:
        """How many rows the runs must hold for the share ``recall`` of the given neighbours to be among them."""
        place = np.argsort(self.order, axis=1)
        met = np.max([_shared_bits(strings[at[neighbours]], wanted[:, None])
                      for strings, at, wanted in zip(self.strings, place, asked)], axis=0)
        # the level below the one where a neighbour turns up must still hold too few rows
        held = np.zeros(met.shape, dtype=np.int64)
        for column, level in enumerate(met.T):
            begins, ends = self.runs(asked, np.minimum(level + 1, BITS))
            held[:, column] = np.where(level < BITS, (ends - begins).sum(axis=0), 0)
        return int(np.quantile(held, recall, method="higher")) + 1


def nearest_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                     recall: float, trees: int = TREES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of the query, position of the row and score of up to ``k`` rows per query."""
    forest = Forest(vectors, trees)
    asked = forest.ask(queries)
    sample = np.linspace(0, len(queries) - 1, min(SAMPLE, len(queries))).astype(int)
    scores = np.where(query_ids[sample, None] == ids, -np.inf, queries[sample] @ vectors.T)
    near = min(k, len(ids))
    neighbours = np.argpartition(-scores, near - 1, axis=1)[:, :near]
    begins, ends = forest.ascend(asked, max(forest.rows_needed(asked[:, sample], neighbours, recall), k + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, query in enumerate(queries):
        met = np.zeros(len(ids), dtype=bool)
        for order, lo, hi in zip(forest.order, begins[:, q], ends[:, q]):
            met[order[lo:hi]] = True
        rows = np.flatnonzero(met)
        rows = rows[ids[rows] != query_ids[q]]
        if len(rows) > k:
            rough = vectors[rows] @ query
            least = np.partition(rough, len(rough) - k)[len(rough) - k]
            rows = rows[rough >= least - 1e-9 * (1 + abs(least))]
        # summed row by row in one order, so equal vectors have equal scores in every task
        exact = (vectors[rows] * query).sum(axis=1)
        best = np.lexsort((ids[rows], -exact))[:k]
        found.append((np.full(len(best), q), rows[best], exact[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _search(k: int, recall: float, trees: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table["asks"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(asks), -1)
        names = table["id"].combine_chunks()
        # ids as numbers in their own order, whatever their type
        ids = np.unique(names.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        items, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        if len(items) and len(queries):
            query, row, score = nearest_in_shard(ids[items], vectors[items], ids[queries], vectors[queries],
                                                 k, recall, trees)
        else:
            query = row = np.zeros(0, dtype=np.int64)
            score = np.zeros(0)
        return pa.table({"query_id": names.take(pa.array(queries[query])), "id": names.take(pa.array(items[row])),
                         "score": score})

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = TREES) -> DataFrame:
    """``query_id, rank, id_col, score``: up to ``k`` rows with the largest inner product for each query.

    ``is_query`` is a condition on ``vectors`` that says which rows are queries;
    all rows are searched, except those with the query's own id. Equal scores
    rank by id. Null, empty and zero vectors, vectors with null or non-finite
    components and rows without an id take no part; vectors of different length
    do not meet. Repeated rows count once; of an id with several vectors only the
    smallest counts. Other columns are ignored. An empty table gives an empty
    result. ``recall`` is the share of true neighbours to aim for in each shard.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, recall above 0 and at most 1")
    spark, value = vectors.sparkSession, F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("asks"))
        .filter(F.col("id").isNotNull() & finite & F.exists(value, lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("dims", F.size("vector"))
    )
    rows = cut_lineage(rows, "vectors")
    sizes = rows.groupBy("dims").agg(
        F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"),
        F.ceil(F.sum(F.col("asks").cast("long")) / QUERY_ROWS).cast("int").alias("blocks"),
    ).filter("blocks > 0")
    sized = rows.join(sizes, "dims").withColumn("spread", F.xxhash64("id"))

    def dealt(df: DataFrame, asks: bool, own: str, others: str, own_count: str, other_count: str) -> DataFrame:
        return df.select("dims", "id", "vector", F.lit(asks).alias("asks"),
                         F.pmod("spread", own_count).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.col(other_count) - 1)).alias(others))

    items = dealt(sized, False, "shard", "block", "shards", "blocks")
    queries = dealt(sized.filter("asks"), True, "block", "shard", "blocks", "shards")
    id_type = vectors.schema[id_col].dataType.simpleString()
    # a given number of partitions, since adaptive execution merges small inputs however long their tasks run
    tasks = max(2 * default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiles = items.unionByName(queries).repartition(tasks, "dims", "shard", "block")
    found = tiles.groupBy("dims", "shard", "block").applyInArrow(
        _search(k, recall, trees), f"query_id {id_type}, id {id_type}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
