"""Jobs over reviewer judgements ``pair_verdicts`` and the files they judge.

Verdicts are checked, reduced to one label per unordered file pair, and used
to measure and tune the similarity score: precision and recall per
threshold, the best threshold, per-reviewer agreement, and a small
classifier trained on similarity and size features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearcopy.operators import documents as docs
from nearcopy.operators import similarity as sim
from nearcopy.params import NUM_HASHES, SHINGLE_SIZE, min_matches
from nearcopy.sources import crawl
from nearcopy.sources.tables import read_table

# Reference SQL (DuckDB, tables registered as views under their names) for some jobs below.
VERDICT_VALIDATION_SQL = r"""
WITH known AS (SELECT DISTINCT entry_id FROM text_files),
txt AS (SELECT DISTINCT entry_id FROM text_files
        WHERE entry_kind = 'file' AND content IS NOT NULL AND try(decode(content)) IS NOT NULL)
SELECT verdict_id, problem, problem IS NULL AS usable FROM (
SELECT v.verdict_id,
       CASE WHEN v.entry_a = v.entry_b THEN 'self pair'
            WHEN v.entry_a NOT IN (SELECT entry_id FROM known) OR v.entry_b NOT IN (SELECT entry_id FROM known) THEN 'unknown entry'
            WHEN v.is_duplicate IS NULL THEN 'no verdict'
            WHEN v.entry_a NOT IN (SELECT entry_id FROM txt) OR v.entry_b NOT IN (SELECT entry_id FROM txt) THEN 'no text'
       END AS problem
FROM pair_verdicts v
)
"""

VERDICT_CONSENSUS_SQL = r"""
WITH ok AS (
  SELECT v.* FROM pair_verdicts v JOIN (""" + VERDICT_VALIDATION_SQL + r""") c USING (verdict_id)
  WHERE c.problem IS NULL
),
latest AS (
  SELECT least(entry_a, entry_b) AS entry_lo, greatest(entry_a, entry_b) AS entry_hi,
         lower(trim(reviewer)) AS reviewer,
         arg_max(is_duplicate, (judged_at, verdict_id)) AS is_duplicate
  FROM ok GROUP BY 1, 2, 3
)
SELECT entry_lo, entry_hi, CAST(sum(CASE WHEN is_duplicate THEN 1 ELSE 0 END) AS BIGINT) AS yes,
       CAST(sum(CASE WHEN is_duplicate THEN 0 ELSE 1 END) AS BIGINT) AS no,
       CASE WHEN sum(CASE WHEN is_duplicate THEN 1 ELSE -1 END) > 0 THEN true
            WHEN sum(CASE WHEN is_duplicate THEN 1 ELSE -1 END) < 0 THEN false END AS label
FROM latest GROUP BY 1, 2
"""



def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_verdicts")


def entry_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entry_id, text`` for file entries whose bytes are valid UTF-8 (suffix not checked)."""
    files = read_table(spark, data_dir, "text_files").filter(F.col("entry_kind") == "file")
    return files.select("entry_id", crawl.decoded_text("content").alias("text")).filter(F.col("text").isNotNull())


def entry_signatures(spark: SparkSession, data_dir: str, entries: DataFrame | None = None) -> DataFrame:
    """Signatures of entry texts; restricted to ``entries`` (``entry_id``) when given."""
    texts = entry_texts(spark, data_dir)
    if entries is not None:
        texts = texts.join(entries.select("entry_id").distinct(), "entry_id", "left_semi")
    canon = docs.canonicalize(docs.spread(texts, "entry_id"), "text")
    return docs.with_signature(canon, SHINGLE_SIZE, NUM_HASHES).select("entry_id", "signature")


def _pair_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("entry_lo", F.least("entry_a", "entry_b")).withColumn(
        "entry_hi", F.greatest("entry_a", "entry_b")
    )


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash scores of every distinct judged pair; null when either entry has no text."""
    pairs = _pair_keys(_verdicts(spark, data_dir)).select("entry_lo", "entry_hi").distinct()
    ids = pairs.select(F.col("entry_lo").alias("entry_id")).unionByName(pairs.select(F.col("entry_hi").alias("entry_id")))
    sigs = entry_signatures(spark, data_dir, ids)
    return sim.score_given_pairs(pairs, sigs, "entry_lo", "entry_hi", "entry_id", NUM_HASHES).select(
        "entry_lo", "entry_hi", "matches", "similarity"
    )


def verdict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verdict's first problem (or null) and whether it is usable."""
    verdicts = _verdicts(spark, data_dir)
    known = read_table(spark, data_dir, "text_files").select("entry_id").distinct().withColumn("_known", F.lit(True))
    texts = entry_texts(spark, data_dir).select("entry_id").withColumn("_text", F.lit(True))
    ka = known.withColumnRenamed("entry_id", "entry_a").withColumnRenamed("_known", "_ka")
    kb = known.withColumnRenamed("entry_id", "entry_b").withColumnRenamed("_known", "_kb")
    ta = texts.withColumnRenamed("entry_id", "entry_a").withColumnRenamed("_text", "_ta")
    tb = texts.withColumnRenamed("entry_id", "entry_b").withColumnRenamed("_text", "_tb")
    joined = verdicts.join(ka, "entry_a", "left").join(kb, "entry_b", "left").join(ta, "entry_a", "left").join(
        tb, "entry_b", "left"
    )
    problem = (
        F.when(F.col("entry_a") == F.col("entry_b"), "self pair")
        .when(F.col("_ka").isNull() | F.col("_kb").isNull(), "unknown entry")
        .when(F.col("is_duplicate").isNull(), "no verdict")
        .when(F.col("_ta").isNull() | F.col("_tb").isNull(), "no text")
    )
    return joined.select("verdict_id", problem.alias("problem")).withColumn("usable", F.col("problem").isNull())


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write unusable verdicts, with their problem, to a quarantine table."""
    checked = verdict_validation(spark, data_dir).filter(~F.col("usable"))
    _verdicts(spark, data_dir).join(checked.select("verdict_id", "problem"), "verdict_id").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")


def _counted_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable verdicts, latest per (pair, normalised reviewer)."""
    usable = verdict_validation(spark, data_dir).filter("usable").select("verdict_id")
    v = _pair_keys(_verdicts(spark, data_dir).join(usable, "verdict_id", "left_semi")).withColumn(
        "reviewer", F.lower(F.trim("reviewer"))
    )
    latest = v.groupBy("entry_lo", "entry_hi", "reviewer").agg(
        F.max(F.struct("judged_at", "verdict_id", "is_duplicate")).alias("_v")
    )
    return latest.select("entry_lo", "entry_hi", "reviewer", F.col("_v.is_duplicate").alias("is_duplicate"))


def verdict_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per judged pair: majority of reviewers, null on a tie."""
    counted = _counted_verdicts(spark, data_dir)
    agg = counted.groupBy("entry_lo", "entry_hi").agg(
        F.sum(F.col("is_duplicate").cast("long")).alias("yes"),
        F.sum((~F.col("is_duplicate")).cast("long")).alias("no"),
    )
    label = F.when(F.col("yes") > F.col("no"), True).when(F.col("no") > F.col("yes"), False)
    return agg.withColumn("label", label)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: counted verdicts and how often they agree with the pair label."""
    counted = _counted_verdicts(spark, data_dir)
    labels = verdict_consensus(spark, data_dir).select("entry_lo", "entry_hi", "label")
    joined = counted.join(labels, ["entry_lo", "entry_hi"])
    out = joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count("label").alias("on_labeled"),
        F.sum((F.col("label").isNotNull() & (F.col("label") == F.col("is_duplicate"))).cast("long")).alias("agree"),
    )
    return out.select(
        "reviewer", "verdicts", "on_labeled", "agree",
        F.when(F.col("on_labeled") > 0, F.col("agree") / F.col("on_labeled")).alias("agreement"),
    )


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = verdict_consensus(spark, data_dir).filter(F.col("label").isNotNull())
    scores = score_pairs(spark, data_dir)
    return labels.join(scores, ["entry_lo", "entry_hi"], "left").select("entry_lo", "entry_hi", "label", "matches")


def _quality(labelled: DataFrame, thresholds: list[float], n: int = NUM_HASHES) -> DataFrame:
    """tp/fp/fn, precision, recall and f1 of ``matches >= m(t)`` for each threshold."""
    spark = labelled.sparkSession
    cuts = [(float(t), min_matches(t, n)) for t in thresholds]
    # every labelled pair is judged at every threshold of the (short, fixed) list
    grid = F.explode(F.array(*[F.struct(F.lit(t).alias("threshold"), F.lit(m).alias("_m")) for t, m in cuts]))
    graded = labelled.select("*", grid.alias("_cut")).select("*", "_cut.threshold", "_cut._m").withColumn(
        "_pred", F.coalesce(F.col("matches") >= F.col("_m"), F.lit(False))
    )
    counts = graded.groupBy("threshold").agg(
        F.sum((F.col("_pred") & F.col("label")).cast("long")).alias("tp"),
        F.sum((F.col("_pred") & ~F.col("label")).cast("long")).alias("fp"),
        F.sum((~F.col("_pred") & F.col("label")).cast("long")).alias("fn"),
    )
    every = spark.createDataFrame([(t,) for t, _ in cuts], "threshold double")
    counts = every.join(counts, "threshold", "left").fillna(0, ["tp", "fp", "fn"])
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = counts.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1).select("threshold", "tp", "fp", "fn", "precision", "recall", "f1")


def threshold_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the score against reviewer labels at 0.50, 0.55, ..., 1.00."""
    thresholds = [round(0.5 + 0.05 * i, 2) for i in range(11)]
    return _quality(_labelled_scores(spark, data_dir), thresholds)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold ``m / 100`` with the best f1 (ties: smaller threshold)."""
    thresholds = [m / 100 for m in range(101)]
    q = _quality(_labelled_scores(spark, data_dir), thresholds)
    w = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").asc())
    return q.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def duplicate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on labelled pairs from similarity and size features.

    Features: MinHash similarity, both texts' lengths and their ratio. Pairs
    are split by a hash of the pair into training (80 %) and held-out rows;
    the output lists each held-out pair with its label, predicted probability
    and prediction, so accuracy can be read from it.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    labelled = _labelled_scores(spark, data_dir)
    sizes = entry_texts(spark, data_dir).select("entry_id", F.length("text").cast("double").alias("_len"))
    feats = (
        labelled.join(sizes.withColumnRenamed("entry_id", "entry_lo").withColumnRenamed("_len", "len_lo"), "entry_lo", "left")
        .join(sizes.withColumnRenamed("entry_id", "entry_hi").withColumnRenamed("_len", "len_hi"), "entry_hi", "left")
        .fillna(0.0, ["len_lo", "len_hi"])
        .withColumn("similarity", F.coalesce(F.col("matches") / F.lit(float(NUM_HASHES)), F.lit(0.0)))
        .withColumn("log_len_lo", F.log1p("len_lo"))
        .withColumn("log_len_hi", F.log1p("len_hi"))
        .withColumn("len_ratio", F.when(F.greatest("len_lo", "len_hi") > 0,
                                        F.least("len_lo", "len_hi") / F.greatest("len_lo", "len_hi")).otherwise(1.0))
        .withColumn("y", F.col("label").cast("double"))
        .withColumn("_holdout", F.pmod(F.xxhash64("entry_lo", "entry_hi"), F.lit(5)) == 0)
    )
    assembler = VectorAssembler(inputCols=["similarity", "log_len_lo", "log_len_hi", "len_ratio"], outputCol="features")
    data = assembler.transform(feats)
    model = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50).fit(data.filter(~F.col("_holdout")))
    scored = model.transform(data.filter("_holdout"))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "entry_lo", "entry_hi", "label", "similarity",
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )
