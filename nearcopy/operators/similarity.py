"""Scoring document pairs by MinHash signature agreement.

The score of a pair is the share of signature slots holding equal values,
compared position by position. Three ways to get pairs are offered:

* ``all_pair_scores``: every pair, zero scores included (quadratic output).
* ``near_duplicates``: only pairs at or above a threshold, found by lossless
  banding so that the work grows with the number of candidates, not pairs.
* ``score_given_pairs``: scores for a list of pairs someone asked about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.operators import pairs as pr
from nearcopy.operators.rarest import rarest_elements, signature_slots
from nearcopy.params import NUM_HASHES, min_matches
from nearcopy.session import cut_lineage


def slot_matches(sig_a, sig_b):
    """Equal slots of two signature columns, compared by position (bigint)."""
    a = F.col(sig_a) if isinstance(sig_a, str) else sig_a
    b = F.col(sig_b) if isinstance(sig_b, str) else sig_b
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e)).cast("long")


def with_similarity(df: DataFrame, n: int, matches: str = "matches", out: str = "similarity") -> DataFrame:
    return df.withColumn(out, F.col(matches).cast("double") / F.lit(float(n)))


def all_pair_scores(sigs: DataFrame, key: str = "doc_id", n: int = NUM_HASHES, group_cols=None,
                    key_a: str = "doc_a", key_b: str = "doc_b", min_match: int = 0) -> DataFrame:
    """Every unordered pair ``key_a < key_b`` (within each group) with its matches."""
    out = pr.scan_pairs(sigs, key, "signature", n, group_cols=group_cols, min_matches=min_match,
                        key_a=key_a, key_b=key_b)
    return with_similarity(out, n)


def band_bounds(n: int, bands: int) -> list[tuple[int, int]]:
    """``bands`` contiguous slot ranges covering ``0..n-1``, sizes differing by at most one."""
    base, extra = divmod(n, bands)
    bounds, start = [], 0
    for b in range(bands):
        size = base + (1 if b < extra else 0)
        bounds.append((start, start + size))
        start += size
    return bounds


def collapse_identical(sigs: DataFrame, key: str, group_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Representatives of identical signatures and the members behind them.

    Copies score 1.0 with each other whatever else happens, so the expensive
    search runs over distinct signatures only. Returns ``reps`` (group, ``_rep``,
    signature, ``_copies``) and ``members`` (group, key, ``_rep``). The grouping is
    a partial (map-side) aggregation, so a hot group of copies is pre-reduced.

    Signatures are computed once and written to the shared checkpoint folder:
    the search reads them several times, and recomputing them (or losing an
    executor) would otherwise repeat the hashing work. ``reps`` and ``members``
    are cheap aggregations over that stored table and are not stored again.
    """
    hashed = cut_lineage(sigs.withColumn("_sh", F.xxhash64("signature")), "signatures")
    gkeys = [*group_cols, "_sh", "signature"]
    reps = hashed.groupBy(*gkeys).agg(F.min(key).alias("_rep"), F.count(F.lit(1)).alias("_copies"))
    members = hashed.join(reps.select(*gkeys, "_rep"), gkeys).select(*group_cols, key, "_rep")
    return reps.drop("_sh"), members


def _bands_select(n: int, bands: int) -> bool:
    """Do bands have three slots or more, so that sharing one says something?

    Most pairs of texts agree in some single slot, and many in two neighbours:
    bands that narrow would list most pairs, and several times. This depends on
    the threshold alone.
    """
    return bands <= n // 3


def _band_agreement(a: str, b: str, bounds) -> "F.Column":
    """Array of booleans: is band ``i`` of the two signatures identical?"""
    return F.array(*[F.slice(a, s + 1, e - s) == F.slice(b, s + 1, e - s) for s, e in bounds])


def band_buckets(bounds) -> "F.Column":
    """One hash per band of the column ``signature``."""
    return F.array(*[F.xxhash64(F.slice("signature", s + 1, e - s)) for s, e in bounds])


def _verified(met: DataFrame, bounds, min_match: int) -> DataFrame:
    """Rows of signatures ``_sa``, ``_sb`` that met in their first agreeing ``band``, with enough equal slots.

    Adds ``matches`` and ``bands``, the number of agreeing bands.
    """
    return (
        met.withColumn("_agree", _band_agreement("_sa", "_sb", bounds))
        .withColumn("matches", slot_matches("_sa", "_sb"))
        .filter((F.array_position("_agree", True) - 1 == F.col("band")) & (F.col("matches") >= min_match))
        .withColumn("bands", F.size(F.filter("_agree", lambda x: x)).cast("int"))
    )


def _banded_rep_pairs(reps: DataFrame, group_cols: list[str], n: int, bounds, min_match: int) -> DataFrame:
    """Verified pairs of distinct signatures that agree on at least one band.

    Each representative is bucketed once per band by a hash of its band slice.
    Members of a bucket meet by an equi-join that spreads large buckets, and are
    verified with JVM array expressions. A pair is kept only by the bucket of its
    first agreeing band (exact slot equality), so every pair comes out once.
    """
    bits = [pr.slot_bits("signature", n).alias("_bits")] if min_match else []
    banded = reps.select(*group_cols, "_rep", *bits, F.posexplode(band_buckets(bounds)).alias("band", "_bucket"))
    bucket = [*group_cols, "band", "_bucket"]
    sizes = banded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") >= 2)
    # stored once: both sides of the join read it
    shared = cut_lineage(banded.join(sizes, bucket), "band-buckets")
    cand = pr.member_pairs(shared, "_rep", bucket, "_rep_a", "_rep_b", n, min_match)
    sa = reps.select(*group_cols, F.col("_rep").alias("_rep_a"), F.col("signature").alias("_sa"))
    sb = reps.select(*group_cols, F.col("_rep").alias("_rep_b"), F.col("signature").alias("_sb"))
    met = cand.join(sa, [*group_cols, "_rep_a"]).join(sb, [*group_cols, "_rep_b"])
    return _verified(met, bounds, min_match).select(*group_cols, "_rep_a", "_rep_b", "matches", "bands")


def _rare_slot_rep_pairs(reps: DataFrame, group_cols: list[str], n: int, min_match: int) -> DataFrame:
    """Verified pairs of distinct signatures with at least ``min_match`` (1 or more) equal slots.

    For low thresholds: signatures meet by their rarest slot values only.
    """
    reps = reps.select(*group_cols, "_rep", "signature")
    slots, element = signature_slots(reps, [*group_cols, "_rep"]), [*group_cols, "_slot", "_value"]
    shared = slots.groupBy(*element).agg(F.count(F.lit(1)).alias("_size")).filter("_size >= 2")
    index = rarest_elements(slots.join(shared, element), [*group_cols, "_rep"], ["_slot", "_value"], "_size", F.lit(min_match))
    bits = reps.select(*group_cols, "_rep", pr.slot_bits("signature", n).alias("_bits"))
    index = cut_lineage(index.join(bits, [*group_cols, "_rep"]), "rare-slots")  # stored once: both sides of the join read it
    met = pr.member_pairs(index, "_rep", element, "_rep_a", "_rep_b", n, min_match).select(*group_cols, "_rep_a", "_rep_b").distinct()
    for side in ("a", "b"):
        met = met.join(reps.withColumnsRenamed({"_rep": f"_rep_{side}", "signature": f"_s{side}"}), [*group_cols, f"_rep_{side}"])
    return (
        met.withColumn("matches", slot_matches("_sa", "_sb")).filter(F.col("matches") >= min_match)
        .select(*group_cols, "_rep_a", "_rep_b", "matches")
    )


def _rep_pairs(reps: DataFrame, group_cols: list[str], n: int, min_match: int) -> DataFrame:
    """Pairs of distinct signatures with at least ``min_match`` equal slots: ``_rep_a, _rep_b, matches``."""
    if min_match == 0:
        return pr.scan_pairs(reps, "_rep", "signature", n, group_cols=group_cols or None, key_a="_rep_a", key_b="_rep_b")
    bands = n - min_match + 1
    if _bands_select(n, bands):
        return _banded_rep_pairs(reps, group_cols, n, band_bounds(n, bands), min_match).drop("bands")
    return _rare_slot_rep_pairs(reps, group_cols, n, min_match)


def _expand(rep_pairs: DataFrame, members: DataFrame, reps: DataFrame, key: str, group_cols: list[str],
            n: int, key_a: str, key_b: str, bands_total: int | None) -> DataFrame:
    """Turn pairs of representatives into pairs of member keys, plus copy pairs."""
    left = members.withColumnRenamed("_rep", "_rep_a").withColumnRenamed(key, "_x")
    right = members.withColumnRenamed("_rep", "_rep_b").withColumnRenamed(key, "_y")
    cross = (
        left.join(rep_pairs, [*group_cols, "_rep_a"])
        .join(right, [*group_cols, "_rep_b"])
        .select(
            *group_cols,
            F.least("_x", "_y").alias(key_a),
            F.greatest("_x", "_y").alias(key_b),
            "matches",
            "bands",
        )
    )
    sized = members.join(reps.filter(F.col("_copies") >= 2).select(*group_cols, "_rep", F.col("_copies").alias("_size")),
                         [*group_cols, "_rep"])
    copy_pairs = pr.member_pairs(sized, key, [*group_cols, "_rep"], key_a, key_b)
    copy_pairs = copy_pairs.select(
        *group_cols, key_a, key_b, F.lit(n).cast("long").alias("matches"),
        F.lit(bands_total).cast("int").alias("bands"),
    )
    return cross.unionByName(copy_pairs)


def near_duplicates(sigs: DataFrame, key: str = "doc_id", threshold: float = 0.8, n: int = NUM_HASHES,
                    group_cols=None, key_a: str = "doc_a", key_b: str = "doc_b") -> DataFrame:
    """Pairs ``key_a < key_b`` (within each group) with similarity ``>= threshold``.

    Lossless banding: a pair with at least ``m`` equal slots differs in at most
    ``n - m``, so among ``n - m + 1`` disjoint bands one is identical. Only
    members of shared band buckets are compared, exactly, and each qualifying
    pair is emitted once by its first agreeing band. Low thresholds leave bands
    too narrow to select anything; there, signatures meet by their rarest slot
    values (``operators.rarest``). Identical signatures are collapsed first and
    expanded at the end. The result equals ``all_pair_scores`` filtered by score;
    only a threshold of 0 lists all pairs.
    """
    group_cols = list(group_cols or [])
    m = min_matches(threshold, n)
    if m > n:
        return all_pair_scores(sigs, key, n, group_cols, key_a, key_b).filter(F.lit(False))
    if m == 0:
        return all_pair_scores(sigs, key, n, group_cols, key_a, key_b)
    reps, members = collapse_identical(sigs.select(*group_cols, key, "signature"), key, group_cols)
    rep_pairs = _rep_pairs(reps, group_cols, n, m).withColumn("bands", F.lit(None).cast("int"))
    out = _expand(rep_pairs, members, reps, key, group_cols, n, key_a, key_b, None)
    return with_similarity(out.drop("bands"), n)


def near_pairs_between(left: DataFrame, right: DataFrame, left_key: str, right_key: str, threshold: float,
                       n: int = NUM_HASHES) -> DataFrame:
    """Pairs of a row of ``left`` and a row of ``right`` with similarity ``>= threshold`` (above 0, at most 1).

    The same lossless bands as in ``near_duplicates``: only signatures that share
    a band are compared. Repeated rows count once. Returns both keys, ``matches``
    and ``similarity``.
    """
    m = min_matches(threshold, n)
    if not 1 <= m <= n:
        raise ValueError("threshold must be above 0 and at most 1")
    left = cut_lineage(left.select(left_key, "signature").distinct(), "left-signatures")
    right = cut_lineage(right.select(right_key, "signature").distinct(), "right-signatures")
    if _bands_select(n, n - m + 1):
        bounds = band_bounds(n, n - m + 1)
        banded = lambda df, key: df.select(key, F.posexplode(band_buckets(bounds)).alias("band", "_bucket"))
        met = banded(left, left_key).join(banded(right, right_key), ["band", "_bucket"])
    else:
        met = _rare_slots_met(left, right, left_key, right_key, m)
    met = (
        met.join(left.withColumnRenamed("signature", "_sa"), left_key)
        .join(right.withColumnRenamed("signature", "_sb"), right_key)
    )
    if "band" in met.columns:
        return with_similarity(_verified(met, bounds, m).select(left_key, right_key, "matches"), n)
    met = met.withColumn("matches", slot_matches("_sa", "_sb")).filter(F.col("matches") >= m)
    return with_similarity(met.select(left_key, right_key, "matches").distinct(), n)


def _rare_slots_met(left: DataFrame, right: DataFrame, left_key: str, right_key: str, min_match: int) -> DataFrame:
    """Keys of ``left`` and ``right`` that share one of the rarest slot values of both."""
    element = ["_slot", "_value"]
    slots = [signature_slots(side.select(F.xxhash64(key, "signature").alias("_row"), key, "signature"), ["_row", key])
             for side, key in ((left, left_key), (right, right_key))]
    counts = [side.groupBy(*element).agg(F.count(F.lit(1)).alias(f"_n{i}")) for i, side in enumerate(slots)]
    shared = cut_lineage(counts[0].join(counts[1], element).select(*element, (F.col("_n0") + F.col("_n1")).alias("_size")),
                         "shared-slots")
    index = [rarest_elements(side.join(shared, element), ["_row", key], element, "_size", F.lit(min_match)).drop("_row", "_size")
             for side, key in zip(slots, (left_key, right_key))]
    return index[0].join(index[1], element).select(left_key, right_key).distinct()


def band_candidates(sigs: DataFrame, key: str = "doc_id", n: int = NUM_HASHES, band_size: int = 5,
                    group_cols=None, key_a: str = "doc_a", key_b: str = "doc_b") -> DataFrame:
    """Pairs equal on all slots of at least one band of ``band_size`` slots.

    Bands are the disjoint runs ``[b * band_size, (b + 1) * band_size)``. Returns
    ``key_a, key_b, bands`` where ``bands`` counts the equal bands.
    """
    group_cols = list(group_cols or [])
    if n % band_size:
        raise ValueError("band size must divide the signature length")
    nb = n // band_size
    bounds = [(b * band_size, (b + 1) * band_size) for b in range(nb)]
    reps, members = collapse_identical(sigs.select(*group_cols, key, "signature"), key, group_cols)
    rep_pairs = _banded_rep_pairs(reps, group_cols, n, bounds, 0)
    out = _expand(rep_pairs, members, reps, key, group_cols, n, key_a, key_b, nb)
    return out.select(*group_cols, key_a, key_b, "bands")


def score_given_pairs(pairs: DataFrame, sigs: DataFrame, key_a: str, key_b: str, key: str,
                      n: int = NUM_HASHES) -> DataFrame:
    """Add ``matches`` and ``similarity`` to a table of pairs by fetching both signatures.

    Pairs whose signature is missing on either side get nulls.
    """
    sa = sigs.select(F.col(key).alias(key_a), F.col("signature").alias("_sig_a"))
    sb = sigs.select(F.col(key).alias(key_b), F.col("signature").alias("_sig_b"))
    joined = pairs.join(sa, key_a, "left").join(sb, key_b, "left")
    scored = joined.withColumn(
        "matches",
        F.when(F.col("_sig_a").isNotNull() & F.col("_sig_b").isNotNull(), slot_matches("_sig_a", "_sig_b")),
    )
    return with_similarity(scored.drop("_sig_a", "_sig_b"), n)


def report_line(a, b, similarity) -> "F.Column":
    """``Similarity between "A" and "B": P%`` with two decimals and a dot."""
    pct = F.format_string("%.2f", F.col(similarity) * F.lit(100.0))
    return F.concat(
        F.lit('Similarity between "'), F.col(a).cast("string"), F.lit('" and "'),
        F.col(b).cast("string"), F.lit('": '), pct, F.lit("%"),
    )


def near_duplicate_graph(sigs: DataFrame, key: str = "doc_id", threshold: float = 0.8, n: int = NUM_HASHES,
                         group_cols=None):
    """The near-duplicate graph in compact form, without listing copy pairs.

    Returns ``(members, edges)``: ``members`` maps each key to ``_rep`` (the
    smallest key with an identical signature; all members of one ``_rep`` are
    pairwise at 1.0) plus ``_copies``, and ``edges`` holds ``_rep_a, _rep_b,
    matches`` for distinct signatures at or above the threshold. Cluster and
    rate jobs work on this graph, whose size is linear in the input, instead of
    on the pair list, which is quadratic inside a large group of copies.
    """
    group_cols = list(group_cols or [])
    m = min_matches(threshold, n)
    reps, members = collapse_identical(sigs.select(*group_cols, key, "signature"), key, group_cols)
    edges = _rep_pairs(reps, group_cols, n, m)
    counted = members.join(reps.select(*group_cols, "_rep", "_copies"), [*group_cols, "_rep"])
    return counted, edges
