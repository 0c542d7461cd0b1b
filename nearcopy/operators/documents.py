"""Document stages as DataFrame operators: canonical text, words, shingles,
shingle hashes and MinHash signatures.

Each operator takes a DataFrame with an id column and a text column and adds
or returns columns; nothing is collected to the driver. Signature computation
is narrow (no shuffle): it runs per row in Arrow batches, so a hot group of
copies costs nothing extra and is spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearcopy.functions import text as tx
from nearcopy.functions.signature import set_signature, shingle_hashes, text_signature
from nearcopy.params import NUM_HASHES, SHINGLE_SIZE, check_num_hashes, check_shingle_size
from nearcopy.session import default_parallelism

CANONICAL = "canonical_text"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ``key`` before a CPU-heavy stage.

    Hashing a text costs far more than moving it, and a table stored as one large
    row group would otherwise be hashed by one task. There are as many tasks as
    ``spark.sql.shuffle.partitions`` says, and at least two per core, so one long
    document does not hold up a stage. ``key`` should be nearly unique.
    """
    spark = df.sparkSession
    tasks = max(2 * default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, key)


def canonicalize(df: DataFrame, text_col: str = "text", out: str = CANONICAL) -> DataFrame:
    """Add the canonical matching text of ``text_col`` as ``out``.

    The value is pinned (``functions.text.pinned``): a filter on something
    derived from it, such as "has at least k words", would otherwise be pushed
    below the repartition and re-run the NFD UDF and both regexes.
    """
    return tx.pinned(df, tx.canonical_text(text_col), out)


def tokenize(df: DataFrame, id_col: str = "doc_id", canonical_col: str = CANONICAL) -> DataFrame:
    """One row per document and word position: ``id, pos, token``."""
    return df.select(id_col, F.posexplode(tx.words(canonical_col)).alias("pos", "token"))


def with_shingles(df: DataFrame, k: int = SHINGLE_SIZE, canonical_col: str = CANONICAL,
                  out: str = "shingles", raw: bool = False) -> DataFrame:
    """Add the distinct ``k``-word shingle set of each text as an array column.

    With ``raw=True`` the column is split like unprocessed text (see
    ``functions.text.raw_words``) instead of canonical text.
    """
    k = check_shingle_size(k)
    words = tx.raw_words(canonical_col) if raw else tx.words(canonical_col)
    with_words = tx.with_word_barrier(df, words, "_words")
    return with_words.withColumn(out, tx.shingles_of_words("_words", k)).drop("_words")


def shingle_rows(df: DataFrame, id_col: str = "doc_id", k: int = SHINGLE_SIZE,
                 canonical_col: str = CANONICAL, raw: bool = False) -> DataFrame:
    """One row per (document, distinct shingle).

    ``explode`` would add a filter on the set's size below it, which builds every
    set a second time; the outer form does not.
    """
    shingled = with_shingles(df.select(id_col, canonical_col), k, canonical_col, raw=raw)
    return shingled.select(id_col, F.explode_outer("shingles").alias("shingle")).filter(F.col("shingle").isNotNull())


def with_signature(df: DataFrame, k: int = SHINGLE_SIZE, n: int = NUM_HASHES,
                   canonical_col: str = CANONICAL, out: str = "signature") -> DataFrame:
    """Add the ``n``-slot MinHash signature of each canonical text."""
    k = check_shingle_size(k)
    n = check_num_hashes(n)
    return df.withColumn(out, text_signature(canonical_col, k, n))


def with_set_signature(df: DataFrame, shingles_col: str = "shingles", n: int = NUM_HASHES,
                       out: str = "signature") -> DataFrame:
    """Add the MinHash signature of an existing shingle-set column."""
    return df.withColumn(out, set_signature(shingles_col, check_num_hashes(n)))


def with_shingle_count(df: DataFrame, k: int = SHINGLE_SIZE, canonical_col: str = CANONICAL,
                       out: str = "shingle_count") -> DataFrame:
    """Add the number of distinct shingles of each canonical text."""
    shingled = with_shingles(df, k, canonical_col, out="_shingle_set")
    return shingled.withColumn(out, F.size("_shingle_set").cast("long")).drop("_shingle_set")


def hash_rows(df: DataFrame, id_col: str = "doc_id", k: int = SHINGLE_SIZE, n: int = NUM_HASHES,
              canonical_col: str = CANONICAL) -> DataFrame:
    """One row per (document, shingle, seed) with the seeded shingle hash."""
    n = check_num_hashes(n)
    rows = shingle_rows(df, id_col, k, canonical_col)
    hashed = rows.withColumn("_h", shingle_hashes("shingle", n))
    return hashed.select(id_col, "shingle", F.posexplode("_h").alias("seed", "hash"))


def signatures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = SHINGLE_SIZE,
               n: int = NUM_HASHES, keep=()) -> DataFrame:
    """From raw documents to ``id, signature`` (plus ``keep`` columns)."""
    base = spread(df.select(id_col, text_col, *keep), id_col)
    canon = canonicalize(base, text_col)
    return with_signature(canon, k, n).select(id_col, *keep, "signature")


def signatures_with_sizes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          k: int = SHINGLE_SIZE, n: int = NUM_HASHES, keep=()) -> DataFrame:
    """Like ``signatures`` plus ``has_shingles``: at least ``k`` words after canonicalization."""
    base = spread(df.select(id_col, text_col, *keep), id_col)
    canon = canonicalize(base, text_col)
    nwords = F.size(tx.words(CANONICAL))
    return (
        with_signature(canon, k, n)
        .withColumn("has_shingles", nwords >= F.lit(check_shingle_size(k)))
        .select(id_col, *keep, "signature", "has_shingles")
    )
