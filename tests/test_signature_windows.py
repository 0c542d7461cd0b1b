"""Signatures do not depend on how texts are cut into windows, and memory stays bounded."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nearcopy.functions import murmur, signature


def _expected(text: str, k: int, n: int) -> list[int]:
    words = text.split(" ")
    shingles = {" ".join(words[i : i + k]) for i in range(len(words) - k + 1)}
    return [min((murmur.murmur3_32(s, seed) for s in shingles), default=2147483647) for seed in range(n)]


@pytest.mark.parametrize("k", [1, 2, 5])
def test_window_edges_lose_no_shingle(monkeypatch, k):
    monkeypatch.setattr(signature, "WINDOW_BYTES", 12)
    monkeypatch.setattr(signature, "WINDOW_WORDS", 3)
    monkeypatch.setattr(murmur, "_RUN_BYTES", 900)
    long = " ".join(f"w{i}" for i in range(23))
    texts = ["", "a", "a b", long, "", "x" * 40, "one two three", long + " end", "a b c d e f", ""]
    got = signature.signature_matrix_from_texts(pa.array(texts), k, 4)
    assert got.tolist() == [_expected(t, k, 4) for t in texts]


def _peak(texts: list[str]) -> int:
    column = pa.array(texts)
    tracemalloc.start()
    signature.signature_matrix_from_texts(column, 2, 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_does_not_grow_with_the_batch():
    rng = np.random.default_rng(5)
    text = " ".join(f"w{i}" for i in rng.integers(0, 10**6, 400))
    texts = [f"t{i} {text[i % 50 * 8:]}" for i in range(2400)]
    small = _peak(texts[:600])
    assert _peak(texts) < 1.3 * small
    assert _peak([" ".join(texts)]) < 2 * small
