"""Token counts of whole texts under a unigram vocabulary, without tokenising.

The distinct words of a batch form a trie. Going down one character at a time,
the best score of each prefix and its number of pieces are worked out once for
all words that share it; a word's count is that of the node where it ends. A
text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nearcopy.llm.batches import text_slices
from nearcopy.llm.pieces import BASE, LONG, WORD, PieceTable, code_points, load_pieces, segment_long, utf8_sizes

CELLS = 1 << 20
SHORT = 32
KNOWN_WORDS = 1_000_000


def _trie_counts(codes: np.ndarray, sizes: np.ndarray, table: PieceTable) -> np.ndarray:
    """Pieces per word for sorted words, given as rows of characters filled up with zeros."""
    differs = np.ones(codes.shape, dtype=bool)
    differs[1:] = codes[1:] != codes[:-1]
    new_from = np.where(differs.any(axis=1), differs.argmax(axis=1), codes.shape[1])  # characters shared with the word before
    counts = np.zeros(len(codes), dtype=np.int64)
    powers = np.cumprod(np.full(table.longest, BASE))
    columns = np.ascontiguousarray(codes.T)
    node = np.zeros(len(codes), dtype=np.int64)
    # per depth, the last ones only: each node's parent, prefix hash, best score and number of pieces
    levels = [(node[:1], np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64))]
    for depth in range(1, codes.shape[1] + 1):
        # a word opens a node at this depth unless it shares that many characters with the word before
        opens = new_from < depth
        first = np.flatnonzero(opens)
        last, parent = columns[depth - 1, first], node[first]
        prefix = (levels[-1][1][parent] + last) * BASE
        single = table.find(last * BASE)
        known = single >= 0
        best = levels[-1][2][parent] + np.where(known, table.scores[single], table.unknown_score)
        pieces = levels[-1][3][parent] + np.where(known, 1, utf8_sizes(last))
        above = parent
        for length in range(2, len(levels) + 1):
            above = levels[1 - length][0][above]
            _, hashes, score, number = levels[-length]
            found = table.find(prefix - hashes[above] * powers[length - 1])
            of = np.flatnonzero(found >= 0)
            option = score[above[of]] + table.scores[found[of]]
            better = option >= best[of]  # of equal scores the longest last piece
            of, option = of[better], option[better]
            best[of], pieces[of] = option, number[above[of]] + 1
        levels = [*levels, (parent, prefix, best, pieces)][-table.longest:]
        node = np.cumsum(opens) - 1
        ends = sizes == depth
        counts[ends] = pieces[node[ends]]
    return counts


def count_pieces(words: list[str], table: PieceTable) -> dict[str, int]:
    """Number of pieces of each distinct word."""
    counted: dict[str, int] = {}
    # longer words apart, so that few of them do not widen the rows of all
    for above, width in ((0, SHORT), (SHORT, LONG)):
        group = sorted(w for w in words if above < len(w) <= width)
        for lo in range(0, len(group), CELLS // width):
            part = group[lo:lo + CELLS // width]
            sizes = np.fromiter(map(len, part), np.int64, len(part))
            codes = np.zeros((len(part), sizes.max()), dtype=np.uint64)
            codes[np.arange(codes.shape[1]) < sizes[:, None]] = code_points(part)
            counted.update(zip(part, _trie_counts(codes, sizes, table).tolist()))
    # very long words share no prefix worth keeping
    if long := [w for w in words if len(w) > LONG]:
        ids, counts = segment_long(long, table)
        pieces = np.where(ids < 0, utf8_sizes((-1 - ids).astype(np.uint64)), 1)
        counted.update(zip(long, np.diff(np.concatenate([[0], np.cumsum(pieces)])[np.cumsum([0, *counts])]).tolist()))
    return counted


def count_tokens(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 model: str | None = None) -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``n_tokens`` of every text.

    Words are parted by spaces. Null and empty texts have none. Repeated rows
    are counted each.
    """
    table = load_pieces(model)
    rows = docs.select(F.struct(*keep).alias("kept"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType([rows.schema["kept"], StructField("n_words", LongType()), StructField("n_tokens", LongType())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                cut = [WORD.findall(" " + text) if text else [] for text in part.column("text").to_pylist()]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                known.update(count_pieces(list({w for words in cut for w in words}.difference(known)), table))
                yield pa.RecordBatch.from_arrays(
                    [part.column("kept"), pa.array(list(map(len, cut)), pa.int64()),
                     pa.array([sum(map(known.__getitem__, words)) for words in cut], pa.int64())],
                    ["kept", "n_words", "n_tokens"])

    return rows.mapInArrow(count, schema).select("kept.*", "n_words", "n_tokens")
