"""Vectorised MurmurHash3 (x86, 32-bit) over byte ranges, for many seeds at once.

MinHash needs, for every shingle, one hash per signature slot, where slot ``i``
is MurmurHash3 x86_32 of the shingle's UTF-8 bytes with seed ``i``. This module
computes those hashes with NumPy inside Spark tasks: the shingles of a whole
Arrow batch are described as ``(start, length)`` ranges into one byte buffer,
grouped by their number of 4-byte blocks, and hashed for all seeds in one
broadcasted pass per block. The per-block premix does not depend on the seed,
so it is done once per shingle rather than once per seed, and a string that
occurs many times in a batch is hashed only once.

Results are bit-identical to the standard algorithm (Austin Appleby's
``MurmurHash3_x86_32``) and are returned as signed 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants of MurmurHash3 x86_32: block multipliers, the per-block add, and
# the two finalizer multipliers.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_M5 = np.uint32(5)
_N1 = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)

INT_MAX = np.int32(2147483647)

# Bound on rows x seeds held in one intermediate matrix (256 kB of uint32): the
# hash runs a dozen passes over it, which is fastest while it stays in cache.
_CELLS_PER_CHUNK = 1 << 16

# Bound on the scratch memory of one run of ranges in ``min_hash_ranges``.
_RUN_BYTES = 1 << 25


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _premix(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def _gather_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, nwords: int) -> np.ndarray:
    """Copy each range into a zero-padded row of ``nwords`` little-endian uint32 words."""
    m = len(starts)
    width = 4 * nwords
    mat = np.zeros((m, width), dtype=np.uint8)
    total = int(lengths.sum())
    if total:
        rows = np.repeat(np.arange(m, dtype=np.int64), lengths)
        first = np.cumsum(lengths) - lengths
        cols = np.arange(total, dtype=np.int64) - np.repeat(first, lengths)
        src = np.repeat(starts, lengths) + cols
        mat[rows, cols] = data[src]
    return mat.view("<u4").reshape(m, nwords)


def _hash_block_group(words: np.ndarray, lengths: np.ndarray, nblocks: int, seeds: np.ndarray) -> np.ndarray:
    """Hash rows that all have ``nblocks`` full blocks; ``words`` holds the tail as its last word.

    The seed matrix is updated in place with one scratch matrix, so each step
    is a single pass over memory that fits the CPU cache (see ``_CELLS_PER_CHUNK``).
    """
    k = _premix(words)  # premix(0) == 0, so an empty tail leaves h unchanged
    h = np.empty((len(words), len(seeds)), dtype=np.uint32)
    h[:] = seeds[None, :]
    t = np.empty_like(h)
    for j in range(nblocks):
        h ^= k[:, j, None]
        np.right_shift(h, np.uint32(19), out=t)
        h <<= np.uint32(13)
        h |= t
        h *= _M5
        h += _N1
    h ^= k[:, nblocks, None]
    h ^= lengths.astype(np.uint32)[:, None]
    for shift, mult in ((16, _F1), (13, _F2)):
        np.right_shift(h, np.uint32(shift), out=t)
        h ^= t
        h *= mult
    np.right_shift(h, np.uint32(16), out=t)
    h ^= t
    return h


def _iter_groups(lengths: np.ndarray, nseeds: int):
    """Yield index arrays of ranges sharing a block count, in chunks of bounded size."""
    nblocks = lengths // 4
    order = np.argsort(nblocks, kind="stable")
    sorted_blocks = nblocks[order]
    bounds = np.flatnonzero(np.diff(sorted_blocks)) + 1
    step = max(1, _CELLS_PER_CHUNK // max(1, nseeds))
    for part in np.split(order, bounds):
        if len(part) == 0:
            continue
        b = int(nblocks[part[0]])
        for lo in range(0, len(part), step):
            yield b, part[lo : lo + step]


def hash_ranges(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, num_seeds: int) -> np.ndarray:
    """MurmurHash3 x86_32 of every byte range under seeds ``0..num_seeds-1``.

    Returns an ``(len(starts), num_seeds)`` int32 matrix.
    """
    starts = np.asarray(starts, dtype=np.int64)
    lengths = np.asarray(lengths, dtype=np.int64)
    seeds = np.arange(num_seeds, dtype=np.uint32)
    out = np.empty((len(starts), num_seeds), dtype=np.int32)
    for b, idx in _iter_groups(lengths, num_seeds):
        words = _gather_words(data, starts[idx], lengths[idx], b + 1)
        out[idx] = _hash_block_group(words, lengths[idx], b, seeds).view(np.int32)
    return out


def _distinct_ranges(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Distinct byte strings among the ranges: ``(bytes, offsets, index_of_each_range)``.

    Natural text repeats many shingles ("of the", boilerplate, copied
    passages), so each distinct string is hashed once per batch; Arrow's
    dictionary encoding finds them without Python objects.
    """
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    flat = data[np.repeat(starts - first, lengths) + np.arange(total, dtype=np.int64)]
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    ranges = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
    )
    encoded = pc.dictionary_encode(ranges)
    uniq = encoded.dictionary
    u_offsets = np.frombuffer(uniq.buffers()[1], dtype=np.int64)[uniq.offset : uniq.offset + len(uniq) + 1]
    u_data = np.frombuffer(uniq.buffers()[2], dtype=np.uint8) if uniq.buffers()[2] is not None else flat[:0]
    return u_data, u_offsets, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def min_hash_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    owner: np.ndarray,
    num_owners: int,
    num_seeds: int,
) -> np.ndarray:
    """Slot-wise signed minimum of the range hashes per owner.

    ``owner[i]`` names the row (document) that range ``i`` belongs to; it must
    be non-decreasing. Owners without ranges keep ``2147483647`` in every slot,
    the value MinHash starts from. Ranges are hashed and reduced in runs of
    bounded size, so memory does not grow with their number; a string repeated
    within a run is hashed once.
    """
    starts = np.asarray(starts, dtype=np.int64)
    lengths = np.asarray(lengths, dtype=np.int64)
    owner = np.asarray(owner, dtype=np.int64)
    out = np.full((num_owners, num_seeds), INT_MAX, dtype=np.int32)
    for lo, hi in _bounded_runs(lengths, num_seeds):
        u_data, u_offsets, which = _distinct_ranges(data, starts[lo:hi], lengths[lo:hi])
        hashes = hash_ranges(u_data, u_offsets[:-1], np.diff(u_offsets), num_seeds)
        _lower_to(out, hashes, which, owner[lo:hi])
    return out


def _lower_to(out: np.ndarray, hashes: np.ndarray, which: np.ndarray, owner: np.ndarray) -> None:
    """Lower each owner's row of ``out`` to the least of its rows ``hashes[which]``.

    The rows are fetched into one small buffer, a part at a time: fetching all of
    them at once takes several times as long as comparing them.
    """
    step = max(1, _CELLS_PER_CHUNK // max(1, hashes.shape[1]))
    buffer = np.empty((min(step, len(which)), hashes.shape[1]), dtype=np.int32)
    for lo in range(0, len(which), step):
        part, own = which[lo : lo + step], owner[lo : lo + step]
        rows = np.take(hashes, part, axis=0, out=buffer[: len(part)], mode="clip")
        first = np.concatenate(([0], np.flatnonzero(np.diff(own)) + 1))
        who = own[first]
        out[who] = np.minimum(out[who], np.minimum.reduceat(rows, first, axis=0))


def _bounded_runs(lengths: np.ndarray, num_seeds: int):
    """Cut ranges into runs ``(lo, hi)`` whose scratch arrays fit ``_RUN_BYTES``.

    A range needs its hashes plus about 24 bytes of index per byte of text. A
    range that exceeds the bound alone forms its own run.
    """
    needed = np.cumsum(24 * lengths + 4 * num_seeds)
    lo = 0
    while lo < len(lengths):
        before = needed[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(needed, before + _RUN_BYTES, side="right")))
        yield lo, hi
        lo = hi


def murmur3_32(value: bytes | str, seed: int = 0) -> int:
    """Signed MurmurHash3 x86_32 of one value; a convenience for small inputs."""
    raw = value.encode("utf-8") if isinstance(value, str) else bytes(value)
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, dtype=np.uint8)
    return int(hash_ranges(data, np.array([0]), np.array([len(raw)]), seed + 1)[0, seed])
