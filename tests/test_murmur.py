import numpy as np
from hypothesis import given, settings, strategies as st

from nearcopy.functions.murmur import hash_ranges, min_hash_ranges, murmur3_32

# Published MurmurHash3 x86_32 values (signed) for inputs covering every tail length.
VECTORS = {
    "": (0, 1364076727, 142593372, -1672646182),
    "a": (1009084850, 1485495528, -1293573533, 951550249),
    "ab": (-1681926305, -1207461050, -684913081, -960912813),
    "abc": (-1277324294, -1435112961, 1313807976, 1978833830),
    "abcd": (1139631978, -1678424686, -396302900, 1652092058),
    "hello": (613153351, -1152729939, -488910111, -1270552321),
    "abcdefgh": (1239272644, 889817786, -804741815, 1099013779),
    "привет мир": (361315707, -905634745, 1726359951, 580460337),
}


def test_known_vectors():
    for text, expected in VECTORS.items():
        got = tuple(murmur3_32(text, seed) for seed in (0, 1, 42, 99))
        assert got == expected, text


def test_matches_jvm_library(spark):
    jvm_hash = spark.sparkContext._jvm.org.apache.commons.codec.digest.MurmurHash3.hash32x86
    for text in ["", "x", "shingle pair", "ünïcödé wörds", "a" * 37]:
        raw = text.encode("utf-8")
        for seed in (0, 7, 99):
            assert murmur3_32(text, seed) == jvm_hash(bytearray(raw), 0, len(raw), seed)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=12))
def test_batch_equals_single(values):
    data = np.frombuffer(b"".join(values), dtype=np.uint8) if any(values) else np.zeros(0, np.uint8)
    lengths = np.array([len(v) for v in values])
    starts = np.cumsum(lengths) - lengths
    batch = hash_ranges(data, starts, lengths, 5)
    for i, v in enumerate(values):
        assert [murmur3_32(v, s) for s in range(5)] == list(batch[i])


def test_min_per_owner_and_empty_owner():
    values = [b"ab", b"cd", b"ef"]
    data = np.frombuffer(b"".join(values), dtype=np.uint8)
    starts, lengths = np.array([0, 2, 4]), np.array([2, 2, 2])
    owner = np.array([0, 0, 2])
    mins = min_hash_ranges(data, starts, lengths, owner, 3, 4)
    full = hash_ranges(data, starts, lengths, 4)
    assert list(mins[0]) == list(np.minimum(full[0], full[1]))
    assert list(mins[1]) == [2147483647] * 4
    assert list(mins[2]) == list(full[2])
