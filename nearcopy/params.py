"""Default parameters and the argument checks done before any job starts."""

from __future__ import annotations

from decimal import Decimal

# Words per shingle and signature slots used by default.
SHINGLE_SIZE = 2
NUM_HASHES = 100
# Similarity at or above which a pair counts as a near duplicate.
NEAR_DUPLICATE_THRESHOLD = 0.8


def check_shingle_size(k) -> int:
    if k is None:
        raise ValueError("shingle size is missing")
    if int(k) != k or k < 1:
        raise ValueError(f"shingle size must be a positive integer, got {k!r}")
    return int(k)


def check_num_hashes(n) -> int:
    if n is None or int(n) != n or n < 1:
        raise ValueError(f"number of hashes must be a positive integer, got {n!r}")
    return int(n)


def check_threshold(t):
    if t is None:
        return None
    if not 0.0 <= float(t) <= 1.0:
        raise ValueError(f"threshold must lie in [0, 1], got {t!r}")
    return float(t)


def min_matches(threshold, n: int) -> int:
    """Smallest integer ``m`` with ``m / n >= threshold``, computed in decimals.

    ``ceil(threshold * n)`` in binary floating point is wrong for values such as
    ``0.55 * 100``; the decimal form of the threshold is what users mean.
    """
    if threshold is None:
        return 0
    t = Decimal(repr(float(threshold)))
    m = int((t * n).to_integral_value(rounding="ROUND_CEILING"))
    return max(0, min(m, n + 1))
