"""Judge page addresses by host rules, and by a tree of path templates elsewhere.

Rules name a host and the beginning of a path; the longest that fits decides.
Pages that a rule decides also teach the others. Per host, paths are followed
segment by segment: segments with digits, and segments of a place with many
different values, become wildcards, and a branch is merged with its siblings
when its share of blocked pages does not differ from theirs by more than chance.
The templates that result are judged by the share of blocked pages among their
labelled ones, drawn towards the share that the same template has on all hosts,
and towards that of all labelled pages where there are few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.session import cut_lineage

#: Different values from which on a place in a path is a wildcard, and the pages per value that speak against it.
MANY_VALUES, PAGES_PER_VALUE = 20, 10
#: Standard errors by which a branch must differ from its siblings to stay apart.
DIFFERENCE = 2.0
#: Labelled pages that the wider share weighs as much as.
PRIOR_PAGES = 5.0


def url_host(url: Column) -> Column:
    """Host in lower case: from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(_after_scheme(url), r"(?s)^([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and beginning of a path, to verdict) that fits; else null."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        best = F.when(fits, F.lit(rule)).otherwise(best)
    return best


def path_templates(pages: DataFrame) -> DataFrame:
    """Template of each distinct ``host, path``, given with counts of labelled and blocked pages.

    ``host, path, template``; paths are first counted per host, so pages that
    share a path cost one row.
    """
    pieces = F.split(F.regexp_replace("path", "^/", ""), "/")
    digits = F.transform(pieces, lambda s: F.when(s.rlike("[0-9]"), F.regexp_replace(s, "[0-9]+", "{n}")).otherwise(s))
    level = cut_lineage(pages.withColumn("segments", digits).withColumn("template", F.lit("")), "paths")
    ended = []
    for depth in range(level.agg(F.max(F.size("segments"))).first()[0] or 0):
        # paths that end here keep their template and are not written again
        ended.append(level.filter(F.size("segments") <= depth))
        here = level.filter(F.size("segments") > depth).withColumn("segment", F.get("segments", F.lit(depth)))
        branches = here.groupBy("host", "template", "segment").agg(
            *(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
        place = branches.groupBy("host", "template").agg(
            F.count("*").alias("values"), *(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")))
        judged = branches.join(place, ["host", "template"])
        many = (F.col("values") >= MANY_VALUES) & (F.col("all_pages") < PAGES_PER_VALUE * F.col("values"))
        share, others = (F.col("blocked") + 0.5) / (F.col("labelled") + 1), (F.col("all_blocked") + 0.5) / (F.col("all_labelled") + 1)
        error = F.sqrt(others * (1 - others) / F.greatest("labelled", F.lit(1)))
        alike = (F.col("all_labelled") > 0) & (F.abs(share - others) <= DIFFERENCE * error)
        step = judged.select("host", "template", "segment", F.when(many | alike, "*").otherwise(F.col("segment")).alias("step"))
        level = cut_lineage(
            here.join(step, ["host", "template", "segment"])
            .withColumn("template", F.concat("template", F.lit("/"), "step"))
            .drop("segment", "step"), "templates")
    return reduce(DataFrame.unionByName, ended, level).drop("segments")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: ``id_col, host, path, rule, verdict`` and its ``template``.

    ``rules`` map a host with the beginning of a path to ``allow`` or ``block``.
    A null address, or one without ``://``, has an empty host and path. Without
    any page that a rule decides, all others are allowed.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    rows = cut_lineage(rows.withColumn("ruled", ruled), "addresses")

    counted = rows.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    paths = path_templates(counted)
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    by_host = paths.groupBy("host", "template").agg(*sums)
    everywhere = by_host.groupBy("template").agg(F.sum("labelled").alias("wide_labelled"), F.sum("blocked").alias("wide_blocked"))
    total = by_host.agg(*sums).first()
    overall = (total["blocked"] or 0) / max(total["labelled"] or 0, 1)
    wide = (F.col("wide_blocked") + PRIOR_PAGES * overall) / (F.col("wide_labelled") + PRIOR_PAGES)
    blocked_share = (F.col("blocked") + PRIOR_PAGES * wide) / (F.col("labelled") + PRIOR_PAGES)
    verdicts = by_host.join(everywhere, "template").select(
        "host", "template", F.when(blocked_share > 0.5, "block").otherwise("allow").alias("learned"))
    known = paths.select("host", "path", "template").join(verdicts, ["host", "template"])
    return rows.join(known, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", "learned", F.lit("allow")).alias("verdict"), "template")
