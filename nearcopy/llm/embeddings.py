"""Near-duplicate vectors by cosine similarity, through int8 tile products.

Vectors of one label are dealt into hash blocks of about ``TILE_ROWS`` and every
two blocks meet in one task. There the vectors are quantised to int8 and
multiplied as whole tiles. Each vector keeps the exact length of its
quantisation error, which bounds how far a product can be off, so a pair is
accepted or rejected at once unless the threshold lies inside its bound; only
those pairs are computed again in double precision. The result is that of a
full double-precision comparison.

A tile returns one row per linked vector (its number of links, and one vector
of its group in the tile), never the pairs, so groups of near copies cost no
more output than other rows. Equal vectors are collapsed before the tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.operators.components import connected_components
from nearcopy.session import cut_lineage

TILE_ROWS = 2048
STRIP_ROWS = 256
RECHECK_PAIRS = 20_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 steps of unit vectors, their scale, the length of the quantised vector and of its error."""
    scale = np.abs(unit).max(axis=1) / 127.0
    steps = np.rint(unit / scale[:, None]).astype(np.int8)
    restored = steps * scale[:, None]
    return steps, scale, np.linalg.norm(restored, axis=1), np.linalg.norm(unit - restored, axis=1)


def links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs whose double-precision cosine reaches ``threshold``.

    With u = q + e for each side, u.v = q.r + q.f + e.v, so the product of the
    quantised vectors is off by at most |q||f| + |e||v|.
    """
    norms = [np.linalg.norm(side, axis=1) for side in (left, right)]
    a, b = (quantise(side / norm[:, None]) for side, norm in zip((left, right), norms))
    # float32 holds products of int8 steps exactly up to 1,040 dimensions; longer vectors take float64
    exact = np.float32 if left.shape[1] * 127 * 127 < 1 << 24 else np.float64
    right_steps = b[0].astype(exact).T
    found = np.empty((len(left), len(right)), dtype=bool)
    for lo in range(0, len(left), STRIP_ROWS):
        rows = slice(lo, lo + STRIP_ROWS)
        product = (a[0][rows].astype(exact) @ right_steps) * a[1][rows, None] * b[1]
        bound = a[2][rows, None] * b[3] + a[3][rows, None] + 1e-6
        found[rows] = product - bound >= threshold
        i, j = np.nonzero((product + bound >= threshold) & ~found[rows])
        for at in range(0, len(i), RECHECK_PAIRS):
            p, q = i[at:at + RECHECK_PAIRS] + lo, j[at:at + RECHECK_PAIRS]
            cosine = np.einsum("ij,ij->i", left[p], right[q]) / (norms[0][p] * norms[1][q])
            found[p, q] = cosine >= threshold
    return found


def group_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row of its connected group."""
    root = np.arange(len(linked))
    while True:
        lowest = np.where(linked, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, lowest)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _tile(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        low = table["block"].to_numpy() == table["lo"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        vectors = vectors.reshape(len(low), -1)
        copies = table["copies"].to_numpy()
        if low.all() and table["hi"][0] == table["lo"][0]:
            linked = links(vectors, vectors, threshold)
            linked |= linked.T
            np.fill_diagonal(linked, False)
        else:
            linked = np.zeros((len(low), len(low)), dtype=bool)
            if low.any() and not low.all():
                across = links(vectors[low], vectors[~low], threshold)
                linked[np.ix_(low, ~low)] = across
                linked[np.ix_(~low, low)] = across.T
        rows = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(rows, rows)]
        rep, version = table["rep"].to_numpy()[rows], table["version"].to_numpy()[rows]
        roots = group_roots(linked)
        return pa.table({
            "rep": rep,
            "version": version,
            "links": (linked @ copies[rows].astype(np.float64)).astype(np.int64),
            "root": rep[roots],
            "root_version": version[roots],
        })

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """Per vector: ``id_col, n_links, component_id, kept``.

    Two vectors are compared when they have the same label and length. Null,
    empty and zero vectors, vectors with null or non-finite components, and rows
    without a label or id link with nothing and are kept. A row that occurs
    several times is one vector; an id that carries several different vectors
    has a row for each. Other columns are ignored. An empty table gives an empty
    result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    ).distinct()
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    rows = cut_lineage(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")

    distinct = rows.filter("usable").groupBy("label", "vector").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct.withColumn("version", F.xxhash64("label", "vector")), "distinct-vectors")
    sized = distinct.withColumn("dims", F.size("vector"))
    blocks = sized.groupBy("label", "dims").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"))
    tiles = (
        sized.join(blocks, ["label", "dims"])
        .withColumn("block", F.pmod("version", "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
        .groupBy("label", "dims", "lo", "hi")
    )
    id_type = vectors.schema[id_col].dataType.simpleString()
    found = tiles.applyInArrow(_tile(threshold), f"rep {id_type}, version long, links long, root {id_type}, root_version long")
    found = cut_lineage(found, "vector-links")
    # an id may carry several vectors, which do not link each other
    ends = found.select(F.struct("rep", "version").alias("node"),
                        F.struct(F.col("root").alias("rep"), F.col("root_version").alias("version")).alias("root"))
    groups = connected_components(ends, "node", "root").select("node.*", F.col("component.rep").alias("component"))
    counts = found.groupBy("rep", "version").agg(F.sum("links").alias("links"))
    result = (
        distinct.join(counts, ["rep", "version"], "left")
        .join(groups, ["rep", "version"], "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "rep").alias("component_id"))
    )
    return (
        rows.join(result.withColumn("usable", F.lit(True)), ["label", "vector", "usable"], "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
