"""Arrow UDFs that hash shingles and build MinHash signatures.

A shingle of a canonical text is a contiguous byte range of it (words are
separated by exactly one space), so signatures are computed straight from the
canonical text's Arrow buffer: word boundaries and shingle ranges are found
with NumPy for the whole batch, and every range is hashed under all seeds by
``murmur.min_hash_ranges``. No per-shingle Python object is created.

Slot ``i`` of a signature is the least signed MurmurHash3 x86_32 value, with
seed ``i``, over the document's shingles; a document without shingles keeps
``2147483647`` in every slot.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from nearcopy.functions.murmur import INT_MAX, hash_ranges, min_hash_ranges

SIGNATURE_TYPE = ArrayType(IntegerType())

# Texts are cut into windows of this size, which bounds memory per Python worker.
WINDOW_BYTES = 1 << 20
WINDOW_WORDS = 1 << 17


def _string_buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Absolute offsets (length + 1) and the byte buffer of a string array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_string(arr.type) or pa.types.is_binary(arr.type):
        off_type = np.int32
    else:
        off_type = np.int64
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def shingle_ranges(data: np.ndarray, offsets: np.ndarray, k: int):
    """Byte ranges of the ``k``-word shingles of canonical texts.

    ``offsets`` delimits each text inside ``data``. Returns ``(starts, lengths,
    owner)`` where ``owner`` is the text index of each shingle, non-decreasing.
    Repeated shingles are returned repeatedly; MinHash is unaffected.
    """
    n_docs = len(offsets) - 1
    lo, hi = int(offsets[0]), int(offsets[-1])
    spaces = np.flatnonzero(data[lo:hi] == 0x20).astype(np.int64) + lo
    doc_of_space = np.searchsorted(offsets, spaces, side="right") - 1
    nwords = np.bincount(doc_of_space, minlength=n_docs).astype(np.int64) + 1
    total = int(nwords.sum())
    first = np.cumsum(nwords) - nwords
    last = first + nwords - 1
    word_start = np.empty(total, dtype=np.int64)
    word_end = np.empty(total, dtype=np.int64)
    is_first = np.zeros(total, dtype=bool)
    is_first[first] = True
    is_last = np.zeros(total, dtype=bool)
    is_last[last] = True
    word_start[first] = offsets[:-1]
    word_start[~is_first] = spaces + 1
    word_end[last] = offsets[1:]
    word_end[~is_last] = spaces
    owner_of_word = np.repeat(np.arange(n_docs, dtype=np.int64), nwords)
    local = np.arange(total, dtype=np.int64) - np.repeat(first, nwords)
    valid = np.flatnonzero(local <= np.repeat(nwords - k, nwords))
    starts = word_start[valid]
    lengths = word_end[valid + (k - 1)] - starts
    return starts, lengths, owner_of_word[valid]


def _list_of_ints(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    offsets = pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1), type=pa.int32()))


def text_windows(data: np.ndarray, offsets: np.ndarray, k: int):
    """Cut a batch of texts into windows of bounded size.

    Yields ``(first, window)``: ``window`` holds the offsets of consecutive texts
    starting with text ``first``. A text longer than a window comes alone, in
    several windows that overlap by ``k - 1`` words, so no shingle is lost.
    """
    first, n_docs = 0, len(offsets) - 1
    while first < n_docs:
        stop = int(np.searchsorted(offsets, offsets[first] + WINDOW_BYTES, side="right")) - 1
        if stop > first:
            yield first, offsets[first : stop + 1]
            first = stop
            continue
        lo, hi = int(offsets[first]), int(offsets[first + 1])
        spaces = np.flatnonzero(data[lo:hi] == 0x20) + lo
        for word in range(0, max(1, len(spaces) + 2 - k), WINDOW_WORDS):
            last = word + WINDOW_WORDS + k - 2
            yield first, np.array([
                lo if word == 0 else spaces[word - 1] + 1,
                hi if last >= len(spaces) else spaces[last],
            ])
        first += 1


def signature_matrix_from_texts(texts: pa.Array, k: int, n: int) -> np.ndarray:
    """``(len(texts), n)`` MinHash matrix of canonical texts (null counts as ``''``)."""
    offsets, data = _string_buffers(texts)
    out = np.full((len(offsets) - 1, n), INT_MAX, dtype=np.int32)
    for first, window in text_windows(data, offsets, k):
        starts, lengths, owner = shingle_ranges(data, window, k)
        rows = out[first : first + len(window) - 1]
        np.minimum(rows, min_hash_ranges(data, starts, lengths, owner, len(rows), n), out=rows)
    return out


@lru_cache(maxsize=None)
def _text_signature_udf(k: int, n: int):
    @F.arrow_udf(SIGNATURE_TYPE)
    def text_signature(texts: pa.Array) -> pa.Array:
        return _list_of_ints(signature_matrix_from_texts(texts, k, n))

    return text_signature


@lru_cache(maxsize=None)
def _set_signature_udf(n: int):
    @F.arrow_udf(SIGNATURE_TYPE)
    def set_signature(sets: pa.Array) -> pa.Array:
        if isinstance(sets, pa.ChunkedArray):
            sets = sets.combine_chunks()
        counts = pc.fill_null(pc.list_value_length(sets), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = sets.flatten()
        offsets, data = _string_buffers(flat)
        owner = np.repeat(np.arange(len(sets), dtype=np.int64), counts)
        mins = min_hash_ranges(data, offsets[:-1], np.diff(offsets), owner, len(sets), n)
        return _list_of_ints(mins)

    return set_signature


@lru_cache(maxsize=None)
def _hashes_udf(n: int):
    @F.arrow_udf(SIGNATURE_TYPE)
    def shingle_hashes(values: pa.Array) -> pa.Array:
        offsets, data = _string_buffers(values)
        return _list_of_ints(hash_ranges(data, offsets[:-1], np.diff(offsets), n))

    return shingle_hashes


def text_signature(canonical: Column | str, k: int, n: int) -> Column:
    """MinHash signature (``n`` ints) of a canonical-text column with ``k``-word shingles."""
    col = F.col(canonical) if isinstance(canonical, str) else canonical
    return _text_signature_udf(int(k), int(n))(col)


def set_signature(shingles: Column | str, n: int) -> Column:
    """MinHash signature of an ``array<string>`` column of shingles (any strings)."""
    col = F.col(shingles) if isinstance(shingles, str) else shingles
    return _set_signature_udf(int(n))(col)


def shingle_hashes(shingle: Column | str, n: int) -> Column:
    """The ``n`` seeded hashes (seed ``i`` at index ``i``) of a string column."""
    col = F.col(shingle) if isinstance(shingle, str) else shingle
    return _hashes_udf(int(n))(col)
