"""Quality rules whose cutoffs come with a guarantee for good documents.

Each rule rejects a document when a share such as symbols per character is above
a cutoff. The cutoffs of all rules move together along one path that is fixed
beforehand, from the loosest, which rejects nothing, to the strictest. For every
stratum and step of the path, the labelled good documents that the rules would
reject together are counted, and the exact binomial probability of seeing so few
is computed as if the true rate were the allowed one. The path is followed until
that probability first exceeds the allowed error. As the steps are tested in a
fixed order (fixed-sequence testing), the error is divided among strata only.

All work is done by DataFrame functions; each text is read once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearcopy.functions.text import pinned
from nearcopy.session import cut_lineage

SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: Steps of the path of cutoffs.
STEPS = 50


def text_measures(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns as struct ``kept`` and the counts that rules are built from.

    ``n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines,
    n_repeat_words``. Words are parted by white space; a null text has none.
    Lines count when they hold a word. A word is repeated when it lies in a
    window of ``WINDOW`` words that the text has at least twice.

    Windows are first compared by hash: hash and position share one number, with
    as many low bits for the position as the text needs, so a plain sort brings
    equal windows together. Only windows that meet there are compared as text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*keep).alias("kept"), text.alias("text"))
    rows = pinned(rows, F.array_remove(F.split("text", SPACE_RUN), ""), "words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = pinned(rows, lines, "lines")
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    rows = rows.select(
        "kept", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"), without(r"\p{Lu}").cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))

    no_longs, no_ints = F.array().cast("array<bigint>"), F.array().cast("array<int>")
    rows = pinned(rows, F.transform("words", lambda w: F.xxhash64(w)), "hashes")
    bits = F.length(F.bin("n_words"))
    keys = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.call_function(
        "shiftleft", F.xxhash64(*(F.get("hashes", i + n) for n in range(WINDOW))), bits) + i)
    rows = pinned(rows, F.when(F.size("words") > WINDOW, F.sort_array(keys)).otherwise(no_longs), "keys").drop("hashes")
    high = lambda key: F.call_function("shiftright", key, bits)
    meets = F.filter("keys", lambda key, i: F.coalesce(high(key) == high(F.get("keys", i + 1)), F.lit(False))
                     | F.coalesce(high(key) == high(F.get("keys", i - 1)), F.lit(False)))
    rows = pinned(rows, meets, "meets").drop("keys")

    windows = F.array_sort(F.transform("meets", lambda key: F.struct(
        F.slice("words", (key - F.call_function("shiftleft", high(key), bits)).cast("int") + 1, WINDOW).alias("window"),
        (key - F.call_function("shiftleft", high(key), bits)).cast("int").alias("at"))))
    rows = pinned(rows, F.when(F.size("meets") > 0, windows), "windows").drop("meets", "words")
    equal = F.filter("windows", lambda w, i: F.coalesce(w["window"] == F.get("windows", i + 1)["window"], F.lit(False))
                     | F.coalesce(w["window"] == F.get("windows", i - 1)["window"], F.lit(False)))
    places = F.sort_array(F.transform(equal, lambda w: w["at"]))
    rows = pinned(rows, F.coalesce(places, no_ints), "places").drop("windows")
    # a window covers up to the next one that is repeated, or all its words
    covered = F.transform("places", lambda at, i: F.coalesce(F.least(F.get("places", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda s, n: s + n)).drop("places")


def log_factorial(x: Column) -> Column:
    """ln x! for a whole number, exact up to 20 and by Stirling's series beyond (to about 1e-13)."""
    far = F.greatest(x, F.lit(20)).cast("double")
    series = (far * F.ln(far) - far + 0.5 * F.ln(2 * math.pi * far) + 1 / (12 * far)
              - 1 / (360 * F.pow(far, 3)) + 1 / (1260 * F.pow(far, 5)))
    return F.when(x <= 20, F.ln(F.factorial(F.least(x, F.lit(20)).cast("int")))).otherwise(series)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), or 1 where k is not below the mean.

    Terms are summed from k downwards, where they only fall, until ten standard
    deviations further down nothing is left of them.
    """
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p * (1 - p))) + 20)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def step(state: Column, down: Column) -> Column:
        i = k - down + 1
        term = state["term"] * i / (n - i + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    below = F.when(terms > 0, F.sequence(F.lit(1).cast("long"), terms)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k < n * p, top * F.aggregate(below, start, step, lambda s: s["sum"])).otherwise(1.0)


def fixed_rule_fails() -> Column:
    """Fewer than 10 words, or more than a fifth of them repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def strictest_pass() -> Column:
    """The last step, from ``STEPS`` down to 0, at which no rule rejects the document.

    At step s capitals, repeated lines and repeated words may have a share of
    s / STEPS each, and symbols, which are rarer in any text, the square of it.
    """
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    highest = F.greatest(F.sqrt(per("n_symbols", "word_chars")), per("n_capitals", "word_chars"),
                         per("n_dup_lines", "n_lines"), per("n_repeat_words", "n_words"))
    return F.least(F.ceil(highest * STEPS), F.lit(STEPS))


def safe_cutoffs(good: DataFrame, false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum, cutoff``: the strictest step that holds for good documents, where one does.

    ``good`` has a row for each labelled good document, with its ``stratum`` and
    the ``step`` down to which it passes. With probability 1 - ``error`` no
    stratum loses more than ``false_rejection`` of its good documents to all
    rules together. With four strata this takes about 220 good labels in each.
    """
    counts = cut_lineage(good.groupBy("stratum", "step").count(), "rule-counts")
    strata = counts.select("stratum").distinct().count()
    cells = counts.withColumn("cutoff", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))).groupBy("stratum", "cutoff").agg(
        F.sum("count").alias("n"), F.sum(F.when(F.col("step") > F.col("cutoff"), F.col("count")).otherwise(0)).alias("lost"))
    chance = binomial_at_most(F.col("lost"), F.col("n"), false_rejection)
    # stricter steps never lose fewer, so the strictest that holds is the last before the first failure
    return cells.filter(chance <= error / max(strata, 1)).groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", quality_col: str = "quality", false_rejection: float = 0.02,
                  error: float = 0.05) -> DataFrame:
    """Per row of ``docs``: its id, counts, ``base_failed`` and ``kept``.

    A document fails at once with fewer than 10 words or more than a fifth of
    its words repeated. Others are kept unless a rule rejects them in their
    stratum; only these count as lost when cutoffs are tested. A document is good
    when all its labels say 1. A null stratum is one of its own. In strata with
    too few good labels for any cutoff only the fixed rule applies.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), F.col(text_col).alias("text"))
    measured = cut_lineage(text_measures(rows, "text", ("id", "stratum")).select("kept.*", "*").drop("kept"), "text-measures")
    measured = measured.withColumn("failed", fixed_rule_fails()).withColumn("step", strictest_pass())
    good = labels.groupBy(F.col(id_col).alias("id")).agg(F.min(F.coalesce(F.col(quality_col), F.lit(0))).alias("q"))
    reached = measured.withColumn("step", F.when(F.col("failed"), 0).otherwise(F.col("step")))
    # a repeated document is one example, whatever the number of its rows
    examples = reached.join(good.filter("q = 1"), "id", "left_semi").groupBy("id").agg(F.max(F.struct("step", "stratum")).alias("e"))
    cutoffs = safe_cutoffs(examples.select("e.*"), false_rejection, error)
    judged = measured.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    rejected = F.coalesce(F.col("step") > F.col("cutoff"), F.lit(False))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("failed").alias("base_failed"), (~F.col("failed") & ~rejected).alias("kept"))
