"""Document deduplication, normalisation and tokenisation helpers shared by the operators in this package."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName
from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.operators.relational import first_per_key, join_aggregate

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Matches runs of non-alphanumeric ASCII characters.
PUNCTUATION_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because they cannot be ordered or referenced in a result. Among rows with the
    same id, the one with the lexicographically greatest text is kept. Texts are shuffled only if duplicate ids exist.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return docs
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return first_per_key(
        packed, ["doc_id"], [F.desc_nulls_last("text"), F.to_json("row")]
    ).select("row.*")


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, replace null texts with empty strings and apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def find_exact_duplicates(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Find documents whose text has the same SHA-256 digest as a document with a lower id.

    Return ``doc_id``, ``source_id`` (the lowest id with that digest) and ``extra_cols``.
    """
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    digests = checkpoint_and_clean_shuffles(
        docs.select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), *aliased_cols
        )
    )
    sources = digests.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    return checkpoint_and_clean_shuffles(
        join_aggregate(digests, sources, ["digest"], "inner")
        .filter("doc_id > source_id")
        .drop("digest")
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # F.lower is several times faster but also changes non-ASCII letters, so use it only for pure ASCII text.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def words(text: ColumnOrName, separators: str = WHITESPACE_PATTERN) -> Column:
    """Split text into non-empty tokens on the ``separators`` regex. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def window_starts(array_col: Column, width: Column | int) -> Column:
    """Return the zero-based start index of each sliding window of ``width`` elements in an array."""
    last_start = F.size(array_col) - width
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
