"""Prefix trie of conversations: which first turns they share, and what sharing them would save.

A node stands for a distinct sequence of first turns. Each turn is reduced to a
digest, and the distinct conversations are sorted by their strings of digests,
so that those which share a prefix stand next to each other. Sorted blocks of
``BLOCK`` conversations are worked through one by one: a sparse table over the
shared lengths of neighbours answers range minima, and with it each prefix
searches the first and last conversation that have it, independently of all
others. Counts, sums and smallest ids of a node are those of its interval.

A block also sees the conversation before its first and after its last one. The
few nodes that reach beyond a block, such as the root, are added up over blocks
at the end; all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearcopy.session import cut_lineage

BLOCK = 16_384
#: Members of a sequence are first joined within ranges of so many ids.
ID_RANGE = 1 << 16
DIGEST = 32
NOTHING = hashlib.sha256(b"").hexdigest()

SORTED = "part int, block int, key string, sizes array<long>, members long, first_id long, ends string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, node string, parent_node string")


def _conversations(turns: DataFrame, also: DataFrame | None, id_col: str, turn_col: str, role_col: str,
                   text_col: str) -> DataFrame:
    """``id, key, sizes``: the digests of a conversation's turns in order, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, DIGEST)
    turn = F.struct(F.col(turn_col).isNotNull().alias("numbered"), F.col(turn_col).alias("turn"),
                    digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
    if also is not None:
        rows = rows.unionByName(also.select(F.col(id_col).cast("long").alias("id"), F.lit(None).alias("turn")))
    told = rows.filter("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return told.select("id", F.array_join("turns.digest", "").alias("key"), F.col("turns.size").alias("sizes"))


def _merge_members(batches: Iterable[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """One row per distinct sequence from its sorted ranges of members, numbered by block."""
    part, made = TaskContext.get().partitionId(), 0
    columns = ["part", "block", "key", "sizes", "members", "first_id", "ends"]
    current: list | None = None

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    for incoming in batches:
        done = []
        for key, sizes, members, first_id, ids in zip(*(incoming.column(c).to_pylist() for c in
                                                        ("key", "sizes", "members", "first_id", "ids"))):
            if current is not None and current[0] == key:
                current[2] += members
                current[4].update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((part, made // block, *current[:4], current[4].hexdigest()))
                made += 1
            current = [key, sizes, members, first_id, hashlib.sha256(ids.encode())]
        if done:
            yield batch(done)
    if current is not None:
        yield batch([(part, made // block, *current[:4], current[4].hexdigest())])


def shared_lengths(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each conversation shares with the one before; -1 at both ends."""
    shared = np.zeros(len(lengths) + 1, dtype=np.int64)
    shared[[0, -1]] = -1
    both = np.minimum(lengths[1:], lengths[:-1])
    alike, depth = np.flatnonzero(both > 0) + 1, 0
    while len(alike):
        alike = alike[turns[starts[alike] + depth] == turns[starts[alike - 1] + depth]]
        depth += 1
        shared[alike] = depth
        alike = alike[both[alike - 1] > depth]
    return shared


class RangeMinimum:
    """Sparse table: the minimum of every run whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Minimum of ``values[lo:hi + 1]``."""
        level = np.frexp((hi - lo + 1).astype(np.float64))[1] - 1
        found = np.empty(len(lo), dtype=self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            found[of] = np.minimum(self.levels[k][lo[of]], self.levels[k][hi[of] + 1 - (1 << int(k))])
        return found

    def extent(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last conversation that share ``least`` turns with conversation ``at``."""
        left, right = at.copy(), at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            minima, step = self.levels[k], 1 << k
            on = np.flatnonzero(right + 1 < len(minima))
            right[on[minima[right[on] + 1] >= least[on]]] += step
            on = np.flatnonzero(left + 1 - step >= 0)
            left[on[minima[left[on] + 1 - step] >= least[on]]] -= step
        return left, right


def _prefix_names(key: str, depth: int) -> list[str]:
    """A name for each prefix of up to ``depth`` turns, the same in every block."""
    running, names = hashlib.sha256(), [NOTHING]
    for d in range(depth):
        running.update(key[d * DIGEST:(d + 1) * DIGEST].encode())
        names.append(running.copy().hexdigest())
    return names


def _block_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one sorted block; those that reach beyond it carry a name in ``node``."""
    table = table.sort_by("key").combine_chunks()
    keys, members = table["key"].to_pylist(), table["members"].to_numpy()
    own = np.flatnonzero(members)
    first, last = own[0], own[-1]  # the rows beside them belong to the neighbouring blocks
    lengths = np.fromiter(map(len, keys), np.int64, len(keys)) // DIGEST
    starts = np.cumsum(lengths) - lengths
    shared = shared_lengths(np.frombuffer("".join(keys).encode(), dtype=f"S{DIGEST}"), starts, lengths)
    minimum = RangeMinimum(shared)

    def running(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    sized = np.where(members > 0, lengths, 0)
    sizes, begins = running(table["sizes"].combine_chunks().flatten().to_numpy()), np.cumsum(sized) - sized

    def size_of(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Bytes in the first ``depth`` turns of an own row."""
        return sizes[begins[row] + np.clip(depth, 0, sized[row])] - sizes[begins[row]]

    # every prefix at the first own row that has it
    known = np.where(np.arange(len(keys)) == first, -1, shared[:-1])
    opened = np.where(members > 0, lengths - known, 0)
    row = np.repeat(np.arange(len(keys)), opened)
    base = np.cumsum(opened) - opened
    depth = np.arange(len(row)) - base[row] + known[row] + 1
    left, right = minimum.extent(row, depth)
    beyond = (left < first) | (right > last)
    left, right = np.maximum(left, first), np.minimum(right, last)

    # the parent of a row's shortest new prefix begins further left
    parent = np.arange(len(row)) - 1
    joins = np.flatnonzero((depth == known[row] + 1) & (depth > 0))
    above = np.maximum(minimum.extent(row[joins], depth[joins] - 1)[0], first)
    parent[joins] = base[above] + depth[joins] - 1 - (known[above] + 1)
    new = depth > shared[row]  # no earlier block has it
    children = np.bincount(parent[new & (depth > 0)], minlength=len(row))

    rows = np.arange(len(keys))
    total = size_of(rows, lengths)
    convs, volume = running(members), running(members * total)
    leaves = running((members > 0) & (shared[1:] < lengths))
    stored = running(np.where(members > 0, total - size_of(rows, shared[:-1]), 0))
    count = convs[right + 1] - convs[left]
    told = volume[right + 1] - volume[left] - count * size_of(row, depth - 1)
    kept = stored[right + 1] - stored[left + 1] + total[left] - size_of(left, np.maximum(depth - 1, shared[left]))
    conv = RangeMinimum(table["first_id"].to_numpy()).between(left, right)

    names = np.full(len(row), None, dtype=object)
    for beside, inner, reach in ((first - 1, first, shared[first]), (last + 1, last, shared[last + 1])):
        if 0 <= beside < len(keys):
            named = np.array(_prefix_names(keys[inner], reach), dtype=object)
            of = np.flatnonzero(beyond & (depth <= reach) & (left <= inner) & (inner <= right))
            names[of] = named[depth[of]]
    ends = np.full(len(row), NOTHING, dtype=object)
    whole = depth == lengths[row]
    ends[whole] = np.array(table["ends"].to_pylist(), dtype=object)[row[whole]]
    root = depth == 0
    return pa.table({
        "conv_id": conv, "depth": depth, "parent_conv_id": pa.array(conv[parent], mask=root), "n_convs": count,
        "n_children": children, "n_leaves": leaves[right + 1] - leaves[left], "saved_tokens": told - kept,
        "ends_sha256": pa.array(ends, pa.string()), "node": pa.array(names, pa.string()),
        "parent_node": pa.array(np.where(root, None, names[parent]), pa.string()),
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per node, that is per distinct sequence of first turns, from the root without turns.

    ``conv_id`` is the smallest id of the conversations that begin with the
    sequence (its members) and names the node together with ``depth``;
    ``parent_conv_id`` does so for the sequence without its last turn.
    ``n_convs`` counts members, ``n_children`` the sequences one turn longer,
    ``n_leaves`` the childless nodes below or at the node. ``saved_tokens`` is
    what the members repeat: over all nodes from this one down, the members
    after the first times the bytes of the last turn's text. ``ends_sha256``
    hashes the ids of members without a further turn, in order, joined by commas.

    Turns are ordered by ``turn_col``, null first, and equal ones by their
    digest; a null role or text is an empty one. Repeated rows are turns of their
    own. ``conversations`` lists ids that count even without turns. Ids are whole
    numbers; rows without one are left out. Other columns are ignored. Without
    conversations the result is empty. Of a conversation, only digests (about 50
    bytes a turn) come together in one task, never its texts.
    """
    told = _conversations(turns, conversations, id_col, turn_col, role_col, text_col)
    ranges = told.groupBy("key", F.expr(f"id div {ID_RANGE}").alias("range")).agg(
        F.first("sizes").alias("sizes"), F.count("*").alias("members"), F.min("id").alias("first_id"),
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))
    ordered = ranges.repartitionByRange("key").sortWithinPartitions("key", "range")
    blocks = cut_lineage(ordered.drop("range").mapInArrow(partial(_merge_members, block=block), SORTED), "conversations")

    # one row per block, each given the neighbouring conversation on either side
    edges = blocks.groupBy("part", "block").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    order = Window.orderBy("part", "block")
    edges = edges.select("part", "block", F.array(F.lag("high").over(order), F.lead("low").over(order)).alias("beside"))
    beside = edges.select("part", "block", F.explode("beside").alias("key")).filter("key is not null")
    beside = beside.select("part", "block", "key", F.array_repeat(F.lit(0).cast("long"), 0).alias("sizes"),
                           F.lit(0).cast("long").alias("members"), F.lit(0).cast("long").alias("first_id"),
                           F.lit("").alias("ends"))
    nodes = blocks.unionByName(beside).groupBy("part", "block").applyInArrow(_block_nodes, NODES)
    nodes = cut_lineage(nodes, "trie-nodes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    wide = nodes.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(c).alias(c) for c in counts),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256"),
        F.first("parent_node").alias("parent_node"))
    wide = cut_lineage(wide, "wide-nodes")
    parents = wide.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("wide_parent"))
    return (
        nodes.filter("node is null").unionByName(wide).join(parents, "parent_node", "left")
        .select("conv_id", "depth", F.coalesce("wide_parent", "parent_conv_id").alias("parent_conv_id"),
                *counts, "ends_sha256")
    )
