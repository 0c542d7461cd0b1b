"""Connected components of a pair graph, by merging neighbours round by round.

In each round every node joins the lowest node among itself and its neighbours,
in an order by hash, and the links between what remains form the next, smaller
graph. An order by hash keeps long chains short: about half of the nodes of a
chain go in each round. When no link is left, the merges are followed back from
the last round to the first, and every group is named by its smallest node.

Nodes that hold many of the links are spread over several join keys, so neither
a hub nor a component of most nodes meets in one task. Each round is stored, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.session import cut_lineage

#: A node with more than one in ``SHARES`` rows is spread over ``PARTS`` join keys; fewer than ``SHARES`` such nodes can exist.
SHARES, PARTS = 200, 50


def _ranked(node: Column, order: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(order)).alias("rank"), node.alias("node"))


def _replace(rows: DataFrame, column: str, other: str, merges: DataFrame, frequent: DataFrame) -> DataFrame:
    """``rows`` (``column, other``) with each ``column`` replaced by the ``into`` of its ``node`` in ``merges``, if any."""
    frequent = F.broadcast(frequent.select("node", F.lit(True).alias("hot")))
    parts = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    merges = merges.join(frequent, "node", "left").select("node", F.col("into").alias("merged"), F.explode(parts).alias("part"))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64("other"), F.lit(PARTS))).otherwise(0).cast("int")
    keyed = rows.select(F.col(column).alias("node"), F.col(other).alias("other")).join(frequent, "node", "left")
    return keyed.select("node", "other", part.alias("part")).join(merges, ["node", "part"], "left").select(
        F.coalesce("merged", "node").alias(column), F.col("other").alias(other))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component`` for every node that ``edges`` link to another one.

    ``component`` is the smallest node reachable from the node. Rounds run until
    no link is left; each removes at least one node of every group, so there is
    no round limit that could stop the search early with wrong groups.
    """
    def stored(pairs: DataFrame) -> DataFrame:
        apart = pairs.filter(F.col("a") != F.col("b"))
        return cut_lineage(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component-links")

    links = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")))
    rounds: list[tuple[DataFrame, DataFrame]] = []
    while n_links := links.count():
        order = len(rounds) // 2  # kept for two rounds, which is what a star needs
        ends = links.union(links.select("b", "a")).toDF("node", "neighbour")
        lowest = ends.groupBy("node").agg(F.min(_ranked(F.col("neighbour"), order)).alias("lowest"), F.count("*").alias("links"))
        merges = cut_lineage(lowest.select(
            "node", F.least("lowest", _ranked(F.col("node"), order))["node"].alias("into"), "links"), "component-merges")
        frequent = merges.filter(F.col("links") > 2 * n_links / SHARES)
        rounds.append((merges, frequent))
        links = stored(_replace(_replace(links, "a", "b", merges, frequent), "b", "a", merges, frequent))
    if not rounds:
        return links.toDF("node", "component")

    found = rounds.pop()[0].select("node", "into")
    for merges, frequent in reversed(rounds):
        # no more nodes merge into one than it has links, so the same nodes are frequent here
        found = cut_lineage(_replace(merges, "into", "node", found, frequent), "component-members")
    groups = cut_lineage(found.groupBy("into").agg(F.min("node").alias("first"), F.count("*").alias("size")), "component-groups")
    frequent = groups.filter(F.col("size") > found.count() / SHARES).select(F.col("into").alias("node"))
    named = _replace(found, "into", "node", groups.select(F.col("into").alias("node"), F.col("first").alias("into")), frequent)
    return named.select("node", F.col("into").alias("component"))
