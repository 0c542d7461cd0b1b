"""Near-duplicate documents by BagMinHash over word shingles.

A text is the multiset of its five-word shingles. Each shingle owns a Poisson
process over time and weight: points of a weight level reach every text that has
the shingle often enough, and a point also picks one slot of the signature. The
first point in time to reach a slot is its value, so two texts agree in a slot
with the probability of their weighted Jaccard similarity. Levels double in
width (1, 1, 2, 4, ...), so a frequent shingle costs few processes, and points
are only drawn up to the time by which all slots are filled.

Slots are banded into buckets. Within a bucket each text is held against one
leader; only where different groups still meet in a bucket are its texts
compared among themselves, in tiles of bounded size. Similarity is always checked on the full multisets.
Equal texts are collapsed first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from nearcopy.llm.batches import text_slices
from nearcopy.llm.embeddings import group_roots
from nearcopy.operators.components import connected_components
from nearcopy.session import cut_lineage, temporary_tables

SHINGLE_WORDS = 5
BANDS, BAND_SLOTS = 32, 5
SLOTS = BANDS * BAND_SLOTS
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD_RUN = r"[^\p{L}\p{N}]+"
#: Texts in a block of a large bucket, texts per task, and shingles multiplied at a time.
BLOCK_ROWS, TASK_ROWS, COLUMNS = 512, 1024, 2048
#: Bytes of text from which on a block, or a task, holds fewer texts.
BLOCK_BYTES, TASK_BYTES = 8 << 20, 16 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of texts with single spaces between words, and where each text ends.

    A text of fewer than five words has one shingle of all its words; an empty
    text has none.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    bounds = offsets - offsets[0]
    # words begin after a space or where a text begins; a prefix sum over weighted bytes gives each word's hash
    space = raw == 32
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[1:] = space
    begins[bounds[:-1]] = True
    begins = np.flatnonzero(begins[:len(raw)] & ~space)
    word_of_text = np.searchsorted(begins, bounds)
    ends = np.append(begins[1:], len(raw))
    ends -= space[ends - 1] & (ends > begins + 1) if len(begins) else 0
    place = np.arange(len(raw), dtype=np.int64)
    word = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(raw)))) if len(begins) else place
    inside = place[begins[0]:] - begins[word] if len(begins) else place
    powers = np.cumprod(np.full(inside.max(initial=0) + 1, GOLDEN))
    letters = (raw[len(raw) - len(inside):] + np.uint64(1)) * powers[inside]
    letters[space[len(raw) - len(inside):]] = 0
    words = mixed(np.add.reduceat(letters, begins - begins[0])) if len(begins) else np.zeros(0, np.uint64)

    count = np.diff(word_of_text)
    number = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    limits = np.concatenate([[0], np.cumsum(number)])
    first = np.arange(limits[-1]) + np.repeat(word_of_text[:-1] - limits[:-1], number)
    width = np.repeat(np.minimum(count, SHINGLE_WORDS), number)
    result = np.zeros(len(first), dtype=np.uint64)
    for n in range(SHINGLE_WORDS):
        of = width > n
        result[of] = mixed(result[of] * GOLDEN + words[first[of] + n])
    return result, limits


def weighted(hashes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with text number and multiplicity, sorted by text and hash."""
    text = np.repeat(np.arange(len(limits) - 1), np.diff(limits))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(hashes)))


def signatures(hashes: np.ndarray, limits: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """BagMinHash signatures as times of arrival, one row per text; infinite for empty texts."""
    element, text, weight = weighted(hashes, limits)
    texts, total = len(limits) - 1, np.maximum(np.diff(limits), 1)
    # one process per shingle and level that its weight reaches: weights (0, 1], (1, 2], (2, 4], (4, 8], ...
    levels = np.where(weight > 1, np.ceil(np.log2(weight)).astype(np.int64) + 1, 1)
    owner = np.repeat(np.arange(len(element)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    rate = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    floor = np.where(level > 0, rate, 0.0)
    seed = mixed(element[owner] + level.astype(np.uint64) * GOLDEN)
    of, need, time = text[owner], weight[owner], np.zeros(len(owner))
    step = np.zeros(len(owner), dtype=np.uint64)

    found = np.full((texts, slots), np.inf)
    flat = found.ravel()
    limit = slots / total * (np.log(slots) + 2)
    open_texts = np.diff(limits) > 0
    waiting = None
    active = np.arange(len(owner))
    while open_texts.any():
        # draw the next point of each process until it lies beyond the text's time limit
        late = []
        while len(active):
            if waiting is None:
                step[active] += np.uint64(1)
                draw = mixed(seed[active] + step[active] * GOLDEN)
                time[active] -= np.log(((draw >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53) / rate[active]
            waiting = None
            inside = time[active] <= limit[of[active]]
            late.append(active[~inside])
            active = active[inside]
            other = mixed(seed[active] ^ (step[active] * GOLDEN))
            slot = (other % np.uint64(slots)).astype(np.int64)
            reached = floor[active] + (other >> np.uint64(32)).astype(np.float64) * 2.0**-32 * rate[active] < need[active]
            np.minimum.at(flat, of[active[reached]] * slots + slot[reached], time[active[reached]])
        open_texts &= np.isinf(found).any(axis=1)
        limit = limit * 2
        late = np.concatenate(late)
        active, waiting = late[open_texts[of[late]]], True
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """One bucket number per band."""
    values = mixed(found.view(np.uint64)).reshape(len(found), BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
    for n in range(BAND_SLOTS):
        keys = mixed(keys * GOLDEN + values[:, :, n])
    return keys.view(np.int64)


def similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of two arrays, pair by pair."""
    left, right = (shingles(side) for side in (a, b))
    size = np.diff(left[1]) + np.diff(right[1])
    both = np.zeros(len(a))
    (x, i, m), (y, j, n) = weighted(*left), weighted(*right)
    hashes, text, weight = np.concatenate([x, y]), np.concatenate([i, j]), np.concatenate([m, n])
    order = np.lexsort((hashes, text))
    hashes, text, weight = hashes[order], text[order], weight[order]
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    np.add.at(both, text[same], np.minimum(weight[same], weight[same + 1]))
    return np.divide(both, size - both, out=np.zeros(len(a)), where=size > 0)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The rows ``a, b`` of ``pairs`` whose texts reach the threshold."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "right"):
                near = similarity(part.column("left"), part.column("right")) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(near))

    both = (
        pairs.join(texts.select(F.col("number").alias("b"), F.col("text").alias("right")), "b")
        .join(texts.select(F.col("number").alias("a"), F.col("text").alias("left")), "a")
    )
    near = both.select("a", "b", plain_words("left").alias("left"), plain_words("right").alias("right"))
    return cut_lineage(near.mapInArrow(check, "a long, b long"), "near-pairs")


def plain_words(text: str) -> Column:
    """Words of letters and digits in lower case with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), WORD_RUN, " "))


def _signed(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...]) -> DataFrame:
    """Stored rows: ``number``, ``id``, ``text``, ``kept`` columns, digest of the words, and bucket numbers."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.struct(F.lit(True).alias("row"), *([F.struct(*keep).alias("columns")] if keep else [])).alias("kept"), plain_words(text_col).alias("words"))
    schema = StructType([*rows.schema.fields[:4], StructField("digest", StringType()),
                         StructField("bands", ArrayType(LongType()))])
    rows = rows.select("number", "id", "text", "kept", F.sha2("words", 256).alias("digest"), "words")

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "words"):
                keys = band_keys(signatures(*shingles(part.column("words"))))
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns[:5], bands], [*part.schema.names[:5], "bands"])

    return cut_lineage(rows.mapInArrow(sign, schema), "signed-texts")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``group_id`` and ``kept``.

    A group holds the texts that can be reached from one another through pairs of
    at least ``threshold`` weighted Jaccard similarity; ``group_id`` is its
    smallest id, and that row is kept. Texts are compared in lower case by their
    letters and digits. Texts without words, and rows without an id, are alone
    and kept. Of repeated rows one is kept.
    """
    return _grouped(docs, id_col, text_col, threshold, ()).select(F.col("id").alias(id_col), "group_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    others = tuple(c for c in docs.columns if c != text_col)
    kept = _grouped(docs, id_col, text_col, threshold, others).filter("kept")
    return kept.select(*(F.col("text" if c == text_col else f"row.columns.`{c}`").alias(c) for c in docs.columns))


def _grouped(docs: DataFrame, id_col: str, text_col: str, threshold: float, keep: tuple[str, ...]) -> DataFrame:
    """``id``, ``text``, ``row`` (the ``keep`` columns), ``group_id`` and ``kept`` of every row."""
    if not 0.6 <= threshold <= 1:
        raise ValueError("bands are set for thresholds from 0.6 to 1")
    signed = _signed(docs, id_col, text_col, keep)
    usable = F.col("id").isNotNull() & (F.col("digest") != F.sha2(F.lit(""), 256))
    with temporary_tables(docs.sparkSession):
        heads = cut_lineage(_heads(signed, usable, threshold), "group-heads", keep=True)
    return (
        signed.select("number", "id", "text", "kept", F.when(usable, F.col("digest")).alias("digest")).join(heads, "digest", "left")
        .select("id", "text", F.coalesce("head.id", "id").alias("group_id"),
                F.coalesce(F.col("head.number") == F.col("number"), F.lit(True)).alias("kept"), F.col("kept").alias("row"))
    )


def _heads(signed: DataFrame, usable: Column, threshold: float) -> DataFrame:
    """``digest`` of every distinct text and ``head``, the ``id`` and ``number`` of its group's first row."""
    distinct = cut_lineage(
        signed.filter(usable).groupBy("digest").agg(F.min("number").alias("number"), F.min(F.struct("id", "number")).alias("first")),
        "distinct-texts")

    members = signed.select("number", F.explode("bands").alias("band")).join(distinct.select("number"), "number")
    shared = members.groupBy("band").agg(F.min("number").alias("leader"), F.count("*").alias("size")).filter("size > 1")
    members = cut_lineage(members.join(shared.drop("size"), "band"), "shared-buckets")

    # only these texts are read again, so the others are not shuffled for each comparison
    texts = cut_lineage(signed.select("number", "text", F.octet_length("text").alias("bytes")).join(members.select("number").distinct(), "number", "left_semi"),
                        "shared-texts")

    # first each text against the leader it shares most buckets with, then against its other leaders
    led = members.filter("number != leader").groupBy(F.col("leader").alias("a"), F.col("number").alias("b")).count()
    led = cut_lineage(led, "leaders")
    most = led.groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")).select("a", "b")
    near = _verified(most, texts, threshold)
    others = _apart(led.join(most, ["a", "b"], "left_anti").select("a", "b"), connected_components(near, "a", "b"))
    near = near.union(_verified(others, texts, threshold))

    # where a bucket still holds several groups besides its leader, its texts are compared among themselves
    grouped = connected_components(near, "a", "b").select(F.col("node").alias("number"), F.col("component").alias("group"))
    rest = members.filter("number != leader").join(grouped, "number", "left").join(texts.select("number", "bytes"), "number").select(
        "band", "number", F.coalesce("group", "number").alias("group"), "bytes")
    near = near.union(_among_themselves(cut_lineage(rest, "grouped-buckets"), texts, threshold))

    groups = distinct.join(connected_components(near, "a", "b").withColumnRenamed("node", "number"), "number", "left")
    groups = groups.withColumn("component", F.coalesce("component", "number"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("head"))
    return groups.join(firsts, "component").select("digest", "head")


def _among_themselves(rest: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between different groups of each ``band``, enough to join the groups they connect.

    ``rest`` has ``band, number, group, bytes``. Buckets with the same members are
    compared once. Buckets of many or long texts are cut into blocks, every two of
    which meet; tasks get many small buckets or few large ones, about ``TASK_ROWS``
    texts or ``TASK_BYTES``, whichever is less.
    """
    buckets = rest.groupBy("band").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("bytes"), F.min("group").alias("low"), F.max("group").alias("high"),
        F.bit_xor(F.xxhash64("number")).alias("members"), F.sum(F.hash("number").cast("long")).alias("check"))
    buckets = buckets.filter("low < high").groupBy("size", "bytes", "members", "check").agg(F.min("band").alias("band"))
    blocks = F.least("size", F.ceil(F.greatest(F.col("size") / BLOCK_ROWS, F.col("bytes") / BLOCK_BYTES))).cast("int")
    cells = (
        rest.join(buckets.select("band", blocks.alias("blocks")), "band")
        .withColumn("block", F.pmod(F.xxhash64("number"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("number", "group", "bytes", "block", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )
    cells = cut_lineage(cells, "bucket-cells")
    n_texts, n_bytes = cells.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(1, n_texts // TASK_ROWS, n_bytes // TASK_BYTES)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("cell")
        hashes, text, weight = weighted(*shingles(table["words"].combine_chunks()))
        # the n-th occurrence of a shingle is an element of its own, so multisets become sets
        nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        elements = mixed(np.repeat(hashes, weight) + nth.astype(np.uint64) * GOLDEN)
        sizes = np.bincount(text, weight, minlength=len(table)).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        cell, number, group, block = (table[c].to_numpy() for c in ("cell", "number", "group", "block"))
        starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1 if cell[0] > 0 else cell[0] + 1))
        a, b = [], []
        for lo, hi in zip(starts, [*starts[1:], len(cell)]):
            apart = group[lo:hi, None] != group[lo:hi]
            if block[lo:hi].min() != block[lo:hi].max():
                apart &= block[lo:hi, None] != block[lo:hi]
            if not apart.any():
                continue
            shared = _shared(elements[ends[lo]:ends[hi]], np.repeat(np.arange(hi - lo), sizes[lo:hi]), hi - lo)
            linked = apart & (shared >= threshold * (sizes[lo:hi, None] + sizes[lo:hi] - shared))
            root = group_roots(linked)
            found = np.flatnonzero(root != np.arange(hi - lo))
            a.append(number[lo + root[found]])
            b.append(number[lo + found])
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *x]) for c, x in (("a", a), ("b", b))})

    rows = cells.join(texts.select("number", "text"), "number").select(
        "number", "group", "block", "cell", plain_words("text").alias("words"), F.pmod(F.hash("cell"), F.lit(tasks)).alias("task"))
    return cut_lineage(rows.groupBy("task").applyInArrow(compare, "a long, b long"), "near-pairs")


def _shared(elements: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """Number of elements that each two owners have in common."""
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    of = common[column]
    column, owner = place[column[of]], owner[of]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((owners, owners), dtype=np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((owners, min(COLUMNS, int(common.sum()) - first)), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - first] = 1
        shared += part @ part.T
    return shared.astype(np.float64)


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose two sides are not yet in one group."""
    side = lambda column: groups.select(F.col("node").alias(column), F.col("component").alias(f"{column}_group"))
    joined = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    return joined.filter(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")
