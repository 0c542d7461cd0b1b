"""Column expressions that turn raw text into what documents are compared by.

The canonical form is what makes two texts "the same" for matching: it is
lowercased, decomposed to Unicode NFD, stripped of combining marks, and every
run of characters that are neither letters nor numbers becomes one space.
Everything is a JVM expression: Java regex classes ``\\p{L}``, ``\\p{N}``,
``\\p{M}`` for the character rules, and for NFD, which has no Spark built-in,
the static ``Normalizer.decompose`` of ICU4J (a library Spark itself ships for
string collations), called through ``reflect``. No Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Canonicalization patterns: a combining mark, and a run of anything that is
# neither a letter nor a number.
MARK_PATTERN = r"\p{M}"
NON_WORD_RUN_PATTERN = r"[^\p{L}\p{N}]+"

# ICU4J class whose static ``decompose(String, boolean compat)`` gives NFD.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfd(col: Column) -> Column:
    """Unicode canonical decomposition (NFD, not NFKD) of a non-null string column."""
    return F.reflect(F.lit(ICU_NORMALIZER), F.lit("decompose"), col, F.lit(False))


def canonical_text(text: Column | str) -> Column:
    """Canonical matching form of a text column; null becomes ``''``."""
    col = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.coalesce(col, F.lit("")))
    unmarked = F.regexp_replace(nfd(lowered), MARK_PATTERN, "")
    return F.trim(F.regexp_replace(unmarked, NON_WORD_RUN_PATTERN, " "))


def words(canonical: Column | str) -> Column:
    """Words of a canonical text: split on single spaces; ``''`` gives ``['']``."""
    col = F.col(canonical) if isinstance(canonical, str) else canonical
    return F.split(col, " ")


def raw_words(text: Column | str) -> Column:
    """Words of unprocessed text, split on each single space.

    Leading and inner empty words are kept and trailing ones dropped; ``''``
    gives one empty word and a text of spaces only gives none.
    """
    col = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    empty_list = F.array().cast(ArrayType(StringType()))
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(F.rtrim(col) == "", empty_list)
        .otherwise(F.split(F.rtrim(col), " "))
    )


def shingles_of_words(word_list: Column | str, k: int) -> Column:
    """Distinct ``k``-word shingles of a word array (words joined by one space).

    The word array must be a plain column reference (see ``with_word_barrier``)
    so that the tokenizing expression is not re-evaluated inside the lambda.
    """
    toks = F.col(word_list) if isinstance(word_list, str) else word_list
    n = F.size(toks)
    empty_list = F.array().cast(ArrayType(StringType()))
    windows = F.transform(
        F.sequence(F.lit(1), n - F.lit(k - 1)),
        lambda i: F.array_join(F.slice(toks, i, k), " "),
    )
    return F.when(n >= k, F.array_distinct(windows)).otherwise(empty_list)


def pinned(df, expr: Column, name: str):
    """Add ``name`` as a materialised value of ``expr``.

    A one-element ``explode`` is an optimizer barrier: later lambdas, filters
    and projections that read ``name`` see a column, not the chain that
    produced it, so the chain runs once per row and is never pushed below a
    repartition or duplicated into a filter.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_word_barrier(df, words_expr: Column, name: str):
    """Add ``name`` as a materialised word array (see ``pinned``)."""
    return pinned(df, words_expr, name)
