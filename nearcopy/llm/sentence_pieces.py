"""SentencePiece encoding and decoding of whole texts by batched Viterbi search.

Texts are cut at spaces and each distinct word is encoded once. Words of equal
length advance together: the hashes of all their substrings are looked up among
the sorted piece hashes, then for each end position the best last piece is
chosen for all words at once and kept as a back pointer. The segmentation has
the highest sum of piece scores; of equal ones, that with the longest last
piece. Characters that no piece covers are written as byte pieces, so decoding
returns every text exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from nearcopy.llm.batches import text_slices
from nearcopy.llm.pieces import BASE, LONG, OUTSIDE, WORD, PieceTable, code_points, load_pieces, segment_long

CELLS = 1 << 18
#: Words whose pieces a worker remembers.
KNOWN_WORDS = 700_000


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts - (ends - sizes), sizes)]


def _viterbi(codes: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of equally long words, word by word, and their number per word.

    ``codes`` has a row for each position and a column for each word. A
    character that no piece covers appears as -1 less its code point.
    """
    size, words = codes.shape
    pieces, hashes = [], np.zeros((size + 1, words), dtype=np.uint64)
    for length in range(1, min(size, table.longest) + 1):
        hashes = (hashes[:size - length + 1] + codes[length - 1:]) * BASE
        pieces.append(table.find(hashes))
    best = np.zeros((size + 1, words))
    back = np.ones((size + 1, words), dtype=np.int32)
    last = np.empty((size + 1, words), dtype=np.int64)
    for end in range(1, size + 1):
        single = pieces[0][end - 1]
        known = single >= 0
        best[end] = best[end - 1] + np.where(known, table.scores[single], table.unknown_score)
        last[end] = np.where(known, table.ids[single], -1 - codes[end - 1].astype(np.int64))
        for length in range(2, min(end, len(pieces)) + 1):
            found = pieces[length - 1][end - length]
            of = np.flatnonzero(found >= 0)
            score = best[end - length, of] + table.scores[found[of]]
            better = score >= best[end, of]  # of equal scores the longest last piece
            of, found = of[better], found[of[better]]
            best[end, of], back[end, of], last[end, of] = score[better], length, table.ids[found]

    chosen = np.zeros((words, size), dtype=bool)
    at, word = np.full(words, size), np.arange(words)
    while len(word):
        chosen[word, at - 1] = True
        at = at - back[at, word]
        word, at = word[at > 0], at[at > 0]
    return last[1:].T[chosen], chosen.sum(axis=1)


def encode_words(words: list[str], table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and the number of ids of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes, begins = code_points(words), np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    parts, counts, lo = [], np.zeros(len(words), dtype=np.int64), 0
    while lo < len(order):
        size = sizes[order[lo]]
        same = np.searchsorted(sizes[order], size, side="right")
        hi = len(order) if size > LONG else min(same, lo + max(1, CELLS // size))
        rows = order[lo:hi]
        if size > LONG:
            ids, counts[rows] = segment_long([words[i] for i in rows], table)
        else:
            ids, counts[rows] = _viterbi(codes[begins[rows] + np.arange(size)[:, None]], table)
        parts.append(ids)
        lo = hi
    ids = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    # back from the order by length to the given one
    by_length = counts[order]
    starts = np.empty(len(words), dtype=np.int64)
    starts[order] = np.cumsum(by_length) - by_length
    ids = gather(ids, starts, counts)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        spelled = [(OUTSIDE.get(-1 - ids[i]) or chr(-1 - ids[i])).encode("utf-8", "surrogatepass") for i in unknown]
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[unknown] = list(map(len, spelled))
        ends = np.cumsum(sizes)
        ids = np.repeat(ids, sizes)
        for i, characters in zip(unknown, spelled):
            ids[ends[i] - len(characters):ends[i]] = table.byte_ids[list(characters)]
        counts = np.diff(np.concatenate([[0], ends])[np.cumsum([0, *counts])])
    return ids.astype(np.int32), counts


class Encoder:
    """Encodes texts and remembers the words it has met, up to a bound."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text ends in them."""
        cut = [WORD.findall(" " + text) if text else [] for text in texts]
        words = [word for found in cut for word in found]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if new := list(set(words).difference(self.known)):
            ids, counts = encode_words(new, self.table)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        starts = np.cumsum(self.counts) - self.counts
        index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.counts[index]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, cut)])]
        return gather(self.ids, starts[index], sizes), ends


class Decoder:
    """Turns ids back into texts."""

    def __init__(self, table: PieceTable):
        self.sizes = np.fromiter(map(len, table.texts), np.int64, len(table.texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(table.texts), dtype=np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts whose ids lie between each two ``ends``; bytes that are not UTF-8 become U+FFFD."""
        sizes = self.sizes[ids]
        content = gather(self.bytes, self.starts[ids], sizes).tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[ends]
        return [content[lo:hi].decode("utf-8", "replace").removeprefix(" ") for lo, hi in zip(at, at[1:])]


def encode_documents(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                     model: str | None = None) -> DataFrame:
    """The ``keep`` columns, ``token_ids``, and ``exact``: decoding gives the text back.

    Null and empty texts have no tokens. Repeated rows are encoded each.
    """
    table = load_pieces(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([rows.schema["kept"], StructField("token_ids", ArrayType(IntegerType())),
                         StructField("exact", BooleanType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(table), Decoder(table)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                ids, ends = encoder.encode(texts)
                same = [a == b for a, b in zip(texts, decoder.decode(ids, ends))]
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("kept"), tokens, pa.array(same)],
                                                 ["kept", "token_ids", "exact"])

    return rows.mapInArrow(encode, schema).select("kept.*", "token_ids", "exact")


def decode_documents(encoded: DataFrame, ids_col: str = "token_ids", keep: tuple[str, ...] = ("doc_id",),
                     model: str | None = None) -> DataFrame:
    """The ``keep`` columns and the ``text`` that the ids stand for; null ids give an empty text."""
    table = load_pieces(model)
    empty = F.array().cast("array<int>")
    rows = encoded.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(ids_col), empty).alias("ids"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(table)
        for batch in batches:
            ids = batch.column("ids")
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            texts = decoder.decode(ids.flatten().to_numpy(), ends)
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(texts, pa.string())], ["kept", "text"])

    return rows.mapInArrow(decode, StructType([rows.schema["kept"], StructField("text", StringType())])).select("kept.*", "text")
