"""Overlap search through an index of each set's rarest elements.

Two sets that share at least ``m`` elements also share one of the first
``size - m + 1`` elements of either, if both list their elements in the same
order. With the rarest elements first, the index holds few sets per element:
frequent elements, which nearly every set has, are hardly ever looked up. No
pair is missed, whatever the required overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rarest_elements(rows: DataFrame, key: list[str], element: list[str], frequency: str, needed: Column) -> DataFrame:
    """The elements of each set that an index needs to find all sets sharing ``needed`` of them.

    ``rows`` has one row per set and element, with the number of sets that hold
    the element in ``frequency``. Elements that no other set has may be left out:
    they can't be shared, so as many fewer need indexing. ``needed`` may use the
    key columns. Returns ``key``, ``element`` and ``frequency``.
    """
    listed = rows.groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct(frequency, F.xxhash64(*element).alias("_order"), *element))).alias("_elements"))
    spare = F.size("_elements") - needed.cast("int")
    first = listed.filter(spare >= 0).select(*key, F.explode(F.slice("_elements", F.lit(1), spare + 1)).alias("_e"))
    return first.select(*key, *(F.col("_e")[c].alias(c) for c in [*element, frequency]))


def signature_slots(sigs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per signature and slot: the elements by which two signatures agree."""
    return sigs.select(*keep, F.posexplode("signature").alias("_slot", "_value"))
