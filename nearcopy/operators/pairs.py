"""Pair scoring over tiles of bounded size.

Scoring every pair of documents (or every pair inside each crawl, root, or LSH
bucket) is quadratic by definition. Doing it as a theta self-join puts the
whole comparison into nested-loop joins; doing it by grouping on a key and
emitting all pairs of each group lets one hot key overwhelm one task. Here,
instead, each group is cut into at most ``GRID`` blocks (a hash of the member
key picks the block), every member is sent to the tiles ``(min(b, j), max(b, j))``
it takes part in, and each tile is one Arrow group. So a member crosses the
shuffle ``GRID`` times at most, however large the table is; only blocks that
would outgrow a task's memory are cut further. A tile compares its two blocks
with NumPy, about ``tile_rows`` by ``tile_rows`` members at a time, and hands on
only what the caller asks for: every pair, the pairs at or above a match count,
a histogram of match counts, or each member's best partners.

Each unordered pair is produced by exactly one tile, with ``key_a < key_b``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearcopy.session import cut_lineage, temporary_tables

TILE_ROWS = 1024
#: Blocks of a large group, and so the copies of a row that cross the shuffle; their tiles (55) should outnumber the cores.
GRID = 10
#: Steps in which best partners are searched: a row is sent to two tiles in each.
STEPS = 5
#: Members in a block at most, which bounds the memory of a tile (signatures of 100 slots: 50 MB a block).
MOST_ROWS = 128 * TILE_ROWS
#: Members in a block of a group whose pairs are found by a join.
BLOCK_ROWS = 256
_GROUP = "_pair_group"


def _signature_matrix(col: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if width == 0:
        return np.zeros((len(col), 0), dtype=np.int32)
    values = col.flatten().to_numpy(zero_copy_only=False).astype(np.int32, copy=False)
    if len(values) != len(col) * width:
        raise ValueError("all signatures of one pair scan must have the same length")
    return values.reshape(len(col), width)


def _dense_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    m = np.zeros((len(a), len(b)), dtype=np.int16)
    for s in range(a.shape[1]):
        m += a[:, s, None] == b[None, :, s]
    return m


# Above this share of equal (pair, slot) cells a tile is compared slot by slot.
_DENSE_SHARE = 1 / 32


def _sorted_slots(sigs: np.ndarray, row_bits: int) -> np.ndarray:
    """``slot, value, row`` of every slot packed into one integer each, in order."""
    slot = np.arange(sigs.shape[1], dtype=np.int64) << (32 + row_bits)
    rows = np.arange(len(sigs), dtype=np.int64)[:, None]
    return np.sort((((sigs.astype(np.int64) & 0xFFFFFFFF) << row_bits) | slot | rows).ravel())


def matches_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``m[i, j]`` = number of slots where signature ``a[i]`` equals ``b[j]``.

    Equal slots are rare between unrelated documents, so each ``(slot, value)``
    of ``a`` is looked up among the sorted ``(slot, value)`` keys of ``b``: the
    work grows with the number of equal slots rather than with every slot of
    every pair. A tile full of copies, where that number approaches the full
    matrix, is compared slot by slot instead, which bounds memory.
    """
    ma, mb, n = len(a), len(b), a.shape[1]
    if ma == 0 or mb == 0 or n == 0:
        return np.zeros((ma, mb), dtype=np.int16)
    row_bits = max(ma, mb).bit_length()
    sorted_a, sorted_b = _sorted_slots(a, row_bits), _sorted_slots(b, row_bits)
    ka, kb = sorted_a >> row_bits, sorted_b >> row_bits
    lo = np.searchsorted(kb, ka, "left")
    cnt = np.searchsorted(kb, ka, "right") - lo
    total = int(cnt.sum())
    if total > _DENSE_SHARE * ma * mb * n:
        return _dense_matches(a, b)
    hit = np.flatnonzero(cnt)
    c = cnt[hit]
    row = (1 << row_bits) - 1
    rows = np.repeat(sorted_a[hit] & row, c)
    pos = np.repeat(lo[hit] - (np.cumsum(c) - c), c) + np.arange(total, dtype=np.int64)
    cols = sorted_b[pos] & row
    return np.bincount(rows * mb + cols, minlength=ma * mb).astype(np.int16).reshape(ma, mb)


def _ranks(keys: pa.Array) -> np.ndarray:
    order = pc.sort_indices(keys).to_numpy()
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    return ranks


class _Tile:
    """Two sides of members to compare, with key ranks for ``a < b`` ordering."""

    def __init__(self, block: _Blocks, ia: np.ndarray, ib: np.ndarray, diagonal: bool):
        self.diagonal = diagonal
        self.rows_a, self.rows_b = ia, ib
        self.keys_a = block.keys.take(pa.array(ia))
        self.keys_b = block.keys.take(pa.array(ib))
        # integer keys (document and entry ids) are ordered with NumPy, others with Arrow
        self.numeric = pa.types.is_integer(block.keys.type) and block.keys.null_count == 0
        if self.numeric:
            self.np_a = self.keys_a.to_numpy()
            self.np_b = self.keys_b.to_numpy()
        self.rank_a = block.ranks[ia]
        self.rank_b = block.ranks[ib]
        if block.sigs is not None:
            self.sig_a = block.sigs[ia]
            self.sig_b = block.sigs[ib]

    def pair_mask(self) -> np.ndarray:
        if self.diagonal:
            return self.rank_a[:, None] < self.rank_b[None, :]
        return np.ones((len(self.rank_a), len(self.rank_b)), dtype=bool)

    def ordered(self, i: np.ndarray, j: np.ndarray):
        """Keys of pairs ``(i, j)`` as ``(smaller, larger)`` arrays."""
        swap = self.rank_a[i] > self.rank_b[j]
        if self.numeric:
            ka, kb = self.np_a[i], self.np_b[j]
            return pa.array(np.where(swap, kb, ka)), pa.array(np.where(swap, ka, kb))
        ka = self.keys_a.take(pa.array(i))
        kb = self.keys_b.take(pa.array(j))
        sw = pa.array(swap)
        return pc.if_else(sw, kb, ka), pc.if_else(sw, ka, kb)


class _Blocks:
    """The two blocks of one Arrow group, compared a bounded number of members at a time."""

    def __init__(self, batches: Iterator[pa.RecordBatch], key: str, sig: str | None, width: int, tile_rows: int):
        self.table = pa.Table.from_batches(list(batches))
        self.keys = self.table.column(key).combine_chunks()
        self.ranks = _ranks(self.keys)
        self.sigs = None if sig is None else _signature_matrix(self.table.column(sig), width)
        self.tile_rows = tile_rows

    def _runs(self, block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(self.table.column("_blk").to_numpy() == block)
        return np.array_split(rows, max(1, -(-len(rows) // self.tile_rows)))

    def tiles(self) -> Iterator[_Tile]:
        lo, hi = self.table.column("_lo")[0].as_py(), self.table.column("_hi")[0].as_py()
        left = self._runs(lo)
        right = left if lo == hi else self._runs(hi)
        for i, ia in enumerate(left):
            for j, ib in enumerate(right):
                if lo != hi or i <= j:
                    yield _Tile(self, ia, ib, lo == hi and i == j)


def _group_values(table: pa.Table, group_cols: list[str], length: int) -> dict:
    return {c: pa.repeat(table.column(c)[0], length) for c in group_cols}


def _in_blocks(df: DataFrame, group_cols: list[str], key: str, tile_rows: int) -> DataFrame:
    """Add each row's block ``_blk`` and the number of blocks of its group, ``_nb``."""
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    small, large = F.ceil(F.col("_n") / F.lit(tile_rows)), F.ceil(F.col("_n") / F.lit(max(MOST_ROWS, tile_rows)))
    blocks = F.greatest(F.least(small, F.lit(GRID)), large).cast("int")
    sized = df.join(sizes.select(*group_cols, blocks.alias("_nb")), group_cols)
    return sized.withColumn("_blk", F.pmod(F.xxhash64(F.col(key)), F.col("_nb")).cast("int"))


def _assign_tiles(blocks: DataFrame) -> DataFrame:
    return (
        blocks.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
        .withColumn("_lo", F.least("_blk", "_other"))
        .withColumn("_hi", F.greatest("_blk", "_other"))
        .drop("_other", "_nb")
    )


def _prepare(df: DataFrame, group_cols, key: str, payload: list[str], tile_rows: int):
    """Store the scan input once, then deal its rows into blocks.

    The input is read twice (group sizes, then rows), and it is usually the
    output of the signature UDFs; storing keys and signatures (a few hundred
    bytes per row) below the checkpoint folder keeps them from being computed
    twice and lets a lost executor resume from the stored table.
    """
    group_cols = list(group_cols or [])
    cols = [*group_cols, key, *payload]
    base = cut_lineage(df.select(*cols), "pair-scan-input")
    if not group_cols:
        base = base.withColumn(_GROUP, F.lit(0))
        group_cols = [_GROUP]
    return _in_blocks(base, group_cols, key, tile_rows), group_cols


def _by_tile(tiled: DataFrame, group_cols: list[str]) -> DataFrame:
    """Hash-partition tile rows by tile into a fixed number of partitions.

    Tiles are CPU-heavy but small in bytes, so adaptive execution would merge
    their shuffle partitions into a few tasks; a repartition by number keeps
    at least two tasks per core (or ``spark.sql.shuffle.partitions``, if
    larger) and already satisfies the grouping that follows.
    """
    spark = tiled.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return tiled.repartition(n, *group_cols, "_lo", "_hi")


def _strip_group(out: DataFrame, group_cols: list[str]) -> DataFrame:
    return out.drop(_GROUP) if _GROUP in group_cols else out


def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def scan_pairs(
    df: DataFrame,
    key: str,
    signature: str,
    width: int,
    group_cols=None,
    min_matches: int = 0,
    tile_rows: int | None = None,
    key_a: str = "key_a",
    key_b: str = "key_b",
) -> DataFrame:
    """Every pair (within each group) with at least ``min_matches`` equal slots.

    Returns the group columns, ``key_a < key_b`` and ``matches`` (bigint).
    ``min_matches = 0`` returns every pair, zero scores included.
    """
    tile_rows = tile_rows or TILE_ROWS
    blocks, groups = _prepare(df, group_cols, key, [signature], tile_rows)
    tiled = _assign_tiles(blocks)
    key_type = _field(df, key).dataType
    schema = T.StructType(
        [_field(tiled, c) for c in groups]
        + [T.StructField(key_a, key_type), T.StructField(key_b, key_type), T.StructField("matches", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(batches, key, signature, width, tile_rows)
        for tile in blocks.tiles():
            m = matches_matrix(tile.sig_a, tile.sig_b)
            mask = tile.pair_mask()
            if min_matches > 0:
                mask &= m >= min_matches
            i, j = np.nonzero(mask)
            a, b = tile.ordered(i, j)
            cols = _group_values(blocks.table, groups, len(i))
            yield _batch(cols | {key_a: a, key_b: b, "matches": pa.array(m[i, j].astype(np.int64))}, schema)

    out = _by_tile(tiled, groups).groupBy(*groups, "_lo", "_hi").applyInArrow(run, schema)
    return _strip_group(out, groups)


def list_pairs(df: DataFrame, key: str, group_cols=None, tile_rows: int | None = None,
               key_a: str = "key_a", key_b: str = "key_b") -> DataFrame:
    """Every unordered pair of distinct keys (within each group), no scores.

    Blocks travel as one array each, and pairs are spelled out where two blocks
    meet: a pair never passes through Python or a shuffle.
    """
    blocks, groups = _prepare(df, group_cols, key, [], tile_rows or TILE_ROWS)
    packed = blocks.groupBy(*groups, "_nb", "_blk").agg(F.collect_list(F.struct(F.col(key).alias("key"))).alias("_keys"))
    left = packed.select(*groups, F.col("_blk").alias("_lo"), F.explode(F.sequence("_blk", F.col("_nb") - 1)).alias("_hi"),
                         F.col("_keys").alias("_left"))
    right = packed.select(*groups, F.explode(F.sequence(F.lit(0), "_blk")).alias("_lo"), F.col("_blk").alias("_hi"),
                          F.col("_keys").alias("_right"))
    met = _by_tile(left, groups).join(_by_tile(right, groups), [*groups, "_lo", "_hi"])
    same = (F.col("_lo") == F.col("_hi")).alias("_same")
    listed = met.select(*groups, same, "_right", F.posexplode("_left").alias("_i", "_x"))
    listed = listed.select(*groups, "_same", "_i", "_x", F.posexplode("_right").alias("_j", "_y")).filter("NOT _same OR _i < _j")
    x, y = F.col("_x.key"), F.col("_y.key")
    swap = F.coalesce(x > y, x.isNull())  # null comes last
    out = listed.select(*groups, F.when(swap, y).otherwise(x).alias(key_a), F.when(swap, x).otherwise(y).alias(key_b))
    return _strip_group(out, groups)


def slot_bits(signature: str, n: int):
    """Two bits of each slot of a signature, 32 slots to an integer."""
    return F.array(*[
        F.aggregate(F.slice(signature, start + 1, 32), F.lit(0).cast("long"),
                    lambda bits, slot: F.shiftleft(bits, 2).bitwiseOR(slot.bitwiseAND(3).cast("long")))
        for start in range(0, n, 32)])


def _unequal_slots(a: str, b: str, n: int):
    """At how many slots two ``slot_bits`` differ: never more than the signatures do."""
    differ = [F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))) for i in range(-(-n // 32))]
    return sum((F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x5555555555555555))) for x in differ), F.lit(0))


def member_pairs(members: DataFrame, key: str, group_cols: list[str], key_a: str, key_b: str,
                 n: int = 0, min_match: int = 0) -> DataFrame:
    """Pairs ``key_a < key_b`` of the members of each group, for groups that are mostly small.

    ``members`` has one row per group and member, with the group's size in
    ``_size``. A hash of the key deals each group's members into blocks of about
    ``BLOCK_ROWS``, and members meet by an equi-join on the group and two
    blocks: a large group spreads over many join keys, a small one has one.
    With ``min_match``, members carry the ``slot_bits`` of their ``n`` slots in
    ``_bits``, and pairs that can't agree in so many slots end inside the join.
    """
    blocks = F.ceil(F.col("_size") / F.lit(BLOCK_ROWS)).cast("int")
    bits = ["_bits"] if min_match else []
    dealt = members.select(
        *group_cols, key, *bits, F.pmod(F.xxhash64(key), blocks).cast("int").alias("_block"), (blocks - 1).alias("_last"))
    left = dealt.select(*group_cols, F.col(key).alias("_x"), *[F.col(c).alias("_bits_x") for c in bits],
                        F.col("_block").alias("_lo"), F.explode(F.sequence("_block", "_last")).alias("_hi"))
    right = dealt.select(*group_cols, F.col(key).alias("_y"), *[F.col(c).alias("_bits_y") for c in bits],
                         F.explode(F.sequence(F.lit(0), "_block")).alias("_lo"), F.col("_block").alias("_hi"))
    met = left.join(right, [*group_cols, "_lo", "_hi"]).filter("_lo < _hi OR _x < _y")
    if min_match:
        met = met.filter(_unequal_slots("_bits_x", "_bits_y", n) <= n - min_match)
    return met.select(*group_cols, F.least("_x", "_y").alias(key_a), F.greatest("_x", "_y").alias(key_b))


def match_histogram(df: DataFrame, key: str, signature: str, width: int, group_cols=None,
                    tile_rows: int | None = None) -> DataFrame:
    """Number of pairs per match count ``0..width`` (within each group).

    Each tile reduces its pairs to ``width + 1`` counts, so nothing quadratic
    leaves the tile; the final sum is a small aggregation.
    """
    tile_rows = tile_rows or TILE_ROWS
    blocks, groups = _prepare(df, group_cols, key, [signature], tile_rows)
    tiled = _assign_tiles(blocks)
    schema = T.StructType(
        [_field(tiled, c) for c in groups]
        + [T.StructField("matches", T.LongType()), T.StructField("pairs", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks(batches, key, signature, width, tile_rows)
        counts = np.zeros(width + 1, dtype=np.int64)
        for tile in blocks.tiles():
            m = matches_matrix(tile.sig_a, tile.sig_b)
            counts += np.bincount(m[tile.pair_mask()] if tile.diagonal else m.ravel(), minlength=width + 1)
        cols = _group_values(blocks.table, groups, width + 1)
        yield _batch(cols | {"matches": pa.array(np.arange(width + 1, dtype=np.int64)), "pairs": pa.array(counts)}, schema)

    out = _by_tile(tiled, groups).groupBy(*groups, "_lo", "_hi").applyInArrow(run, schema)
    out = out.groupBy(*groups, "matches").agg(F.sum("pairs").alias("pairs"))
    return _strip_group(out, groups)


def best_partners(df: DataFrame, key: str, signature: str, width: int, k: int, group_cols=None,
                  tile_rows: int | None = None) -> DataFrame:
    """Per key, its ``k`` partners with the most equal slots (above 0).

    Ties go to the smaller partner key. Each tile keeps at most ``k`` partners
    per member and direction. Tiles are compared in ``STEPS`` steps, and each
    stores the best ``k`` so far, so disk holds the rows sent to the tiles of one
    step only. Returns ``key, rank, other, matches``.
    """
    from pyspark.sql import Window

    tile_rows = tile_rows or TILE_ROWS
    with temporary_tables(df.sparkSession):
        blocks, groups = _prepare(df, group_cols, key, [signature], tile_rows)
        tiled = _assign_tiles(blocks)
        key_type = _field(df, key).dataType
        schema = T.StructType(
            [_field(tiled, c) for c in groups]
            + [T.StructField("key", key_type), T.StructField("other", key_type), T.StructField("matches", T.LongType())]
        )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = _Blocks(batches, key, signature, width, tile_rows)
            count = len(blocks.ranks)
            # matches and partner in one number: more matches first, then the smaller partner
            best = np.zeros((count, k), dtype=np.int64)

            def offer(rows: np.ndarray, m: np.ndarray, other_rank: np.ndarray) -> None:
                # only rows with a partner here that matches as well as their last one so far
                able = np.flatnonzero(m.max(axis=1, initial=0) >= np.maximum(best[rows].min(axis=1) // count, 1))
                rows, m = rows[able], m[able]
                score = m.astype(np.int64) * count + (count - 1 - other_rank)[None, :]
                take = min(k, score.shape[1])
                if take:
                    top = np.partition(score, score.shape[1] - take, axis=1)[:, -take:]
                    best[rows] = np.partition(np.concatenate([best[rows], top], axis=1), take, axis=1)[:, -k:]

            for tile in blocks.tiles():
                m = matches_matrix(tile.sig_a, tile.sig_b)
                if tile.diagonal:
                    np.fill_diagonal(m, 0)
                offer(tile.rows_a, m, tile.rank_b)
                if not tile.diagonal:
                    offer(tile.rows_b, m.T, tile.rank_a)
            rows, place = np.nonzero(best >= count)
            score, by_rank = best[rows, place], np.argsort(blocks.ranks)
            cols = _group_values(blocks.table, groups, len(rows))
            yield _batch(cols | {"key": blocks.keys.take(pa.array(rows)),
                                 "other": blocks.keys.take(pa.array(by_rank[count - 1 - score % count])),
                                 "matches": pa.array(score // count)}, schema)

        w = Window.partitionBy(*groups, "key").orderBy(F.col("matches").desc(), F.col("other").asc())
        steps = min(STEPS, blocks.agg(F.max("_nb")).first()[0] or 1)
        found = None
        for step in range(steps):
            some = _by_tile(tiled.filter((F.col("_lo") + F.col("_hi")) % steps == step), groups)
            offered = some.groupBy(*groups, "_lo", "_hi").applyInArrow(run, schema)
            if found is not None:
                offered = offered.unionByName(found.drop("rank"))
            ranked = offered.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            found = cut_lineage(ranked, "best-partners", keep=step == steps - 1)
    return _strip_group(found.select(*groups, "key", "rank", "other", "matches"), groups)


def _batch(cols: dict, schema: T.StructType) -> pa.RecordBatch:
    fields = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema])
    return pa.RecordBatch.from_arrays([_array(cols[f.name]).cast(f.type) for f in fields], schema=fields)


def _array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.StringType: pa.string(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
        T.ShortType: pa.int16(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
    }
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    raise TypeError(f"unsupported column type for pair scans: {dt}")
