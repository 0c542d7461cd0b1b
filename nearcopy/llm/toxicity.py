"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only toxic examples are confirmed, so the classifier is trained by
non-negative positive-unlabelled learning: the loss on unlabelled text stands
for the loss on clean text once the share that toxic text has in it (the class
prior) is taken off, and that corrected loss is never let below zero, which
would reward fitting noise.

A text is described by its distinct words: each word counts for itself and for
its first letters, so inflected and compounded forms share evidence. The model
is linear; it is fitted with NumPy on the driver from a bounded sample and
applied to whole texts in tasks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
PREFIXES = (3, 4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
#: Words whose weight a worker remembers.
KNOWN_WORDS = 300_000


def word_buckets(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    parts = [word + "$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts]


def distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class LinearModel:
    """Weight by bucket (only those that count) and bias."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        """A function from text to score that remembers the weights of words it has seen."""
        known: dict[str, float] = {}

        def score(text: str | None) -> float:
            if len(known) > KNOWN_WORDS:
                known.clear()
            total = self.bias
            for word in distinct_words(text):
                weight = known.get(word)
                if weight is None:
                    weight = known[word] = sum(self.weights.get(b, 0.0) for b in word_buckets(word))
                total += weight
            return float(1.0 / (1.0 + np.exp(-np.clip(total, -500, 500))))

        return score


def fit_non_negative_pu(documents: list[np.ndarray], positive: np.ndarray, prior: float, features: int = 4096,
                        steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> LinearModel:
    """Fit a linear model from bucket lists of positive and unlabelled documents.

    Buckets count when most texts that have them are toxic by the same
    correction, up to ``features`` of the most frequent ones. Without positives or unlabelled documents the
    model scores every text with the prior.
    """
    flat = LinearModel({}, float(np.log(prior / (1 - prior))))
    if not positive.any() or positive.all():
        return flat
    n_pos, n_un = int(positive.sum()), int((~positive).sum())
    in_pos, in_un = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for found, known in zip(documents, positive):
        (in_pos if known else in_un)[np.unique(found)] += 1
    # share of toxic text among texts with a bucket: prior * P(bucket | toxic) / P(bucket), drawn towards zero
    toxic_share = prior * (in_pos / n_pos) / ((in_un + 2) / n_un)
    typical = np.where((in_pos > 2) & (toxic_share > 0.5), in_pos, 0)
    chosen = np.argsort(-typical, kind="stable")[:features]
    chosen = chosen[typical[chosen] > 0]
    if not len(chosen):
        return flat
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    columns = [found[found >= 0] for found in (column[document] for document in documents)]
    row, column = np.repeat(np.arange(len(columns)), list(map(len, columns))), np.concatenate(columns)

    weights, bias = np.zeros(len(chosen)), flat.bias
    moments, squares = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    share = np.where(positive, 1 / n_pos, 1 / n_un)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weights[column], minlength=len(documents)) + bias
        toxic = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        as_clean = np.logaddexp(0, margin) * share
        clean_risk = as_clean[~positive].sum() - prior * as_clean[positive].sum()
        clean_slope = np.where(positive, -prior, 1) * share * toxic
        if clean_risk < 0:
            slope = -clean_slope
        else:
            slope = clean_slope + np.where(positive, prior * share * (toxic - 1), 0)
        gradient = np.append(np.bincount(column, slope[row], minlength=len(chosen)) + decay * weights, slope.sum())
        moments = 0.9 * moments + 0.1 * gradient
        squares = 0.999 * squares + 0.001 * gradient**2
        change = rate * (moments / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return LinearModel({int(b): float(w) for b, w in zip(chosen, weights)}, float(bias))


def held_out(id_col: str) -> Column:
    """The fifth of the ids that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic", sample: int = 4000) -> LinearModel:
    """Fit on at most ``sample`` confirmed toxic and ``sample`` unlabelled documents.

    Both are those with the lowest hash of their id, outside ``held_out``. The
    class prior is the share of toxic rows among all labels outside it, drawn
    towards a tenth and at most 0.4, so that no labels mean no toxic documents.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(toxic_col).alias("toxic"))
    known = known.filter(F.col("id").isNotNull() & F.col("toxic").isNotNull() & ~held_out("id"))
    toxic, total = known.agg(F.coalesce(F.sum((F.col("toxic") == 1).cast("int")), F.lit(0)), F.count("*")).first()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fold = rows.filter(F.col("id").isNotNull() & ~held_out("id")).select("id").distinct()
    first = F.xxhash64("id")
    positives = known.filter("toxic = 1").select("id").distinct().join(fold, "id", "left_semi")
    positives = positives.orderBy(first, "id").limit(sample).withColumn("positive", F.lit(True))
    unlabelled = fold.orderBy(first, "id").limit(sample).withColumn("positive", F.lit(False))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [[b for w in distinct_words(t.as_py()) for b in word_buckets(w)] for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({
                "positive": batch.column(1), "buckets": pa.array(buckets, pa.list_(pa.int32()))})

    # at most twice ``sample`` rows, whatever the size of the corpus
    chosen = F.broadcast(positives.union(unlabelled))
    fitted = (
        rows.join(chosen, "id").select("text", "positive").mapInArrow(describe, "positive boolean, buckets array<int>")
        .toArrow().combine_chunks()
    )
    documents = [x.values.to_numpy() for x in fitted["buckets"]] if fitted.num_rows else []
    positive = np.array(fitted["positive"].to_pylist(), dtype=bool)
    return fit_non_negative_pu(documents, positive, prior=min(0.4, (toxic + 1) / (total + 10)))


def toxicity(text: Column | str, model: LinearModel) -> Column:
    """Score of each whole text, 0 to 1; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(text) for text in texts], dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    toxic_col: str = "toxic") -> DataFrame:
    """Per row of ``docs``: ``id_col, held_out, score, predicted``.

    Repeated rows are scored each; a row without an id is scored, never learned
    from. Without toxic labels every text gets the same low score.
    """
    model = train(docs, labels, id_col, text_col, toxic_col)
    return docs.select(F.col(id_col), held_out(id_col).alias("held_out"), toxicity(text_col, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def remove_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    return docs.filter(toxicity(text_col, train(docs, labels, id_col, text_col, toxic_col)) < 0.5)
