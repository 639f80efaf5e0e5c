"""Identify documents even when IDs are null or duplicated, and filter or deduplicate their rows by key."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    struct,
    translate,
    xxhash64,
)

from meterhouse.operators.bloom import mark_possible_matches
from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import materialize

# Composite key of document ID and text hash. Rows that match on both are duplicates.
DOCUMENT_KEY = ("doc_id", "text_key")


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def ascii_lower(text_col: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text_col, string.ascii_uppercase, string.ascii_lowercase)


def select_keyed_text(documents_df: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns and the sanitized, non-null `text`."""
    return documents_df.select(*_key_columns(), sanitize_text("text").alias("text"))


def without(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join the documents with `keys_df` on `DOCUMENT_KEY`, preserving all document columns."""
    unmatched_df, candidates_df = _split_by_possible_match(documents_df, keys_df)
    return unmatched_df.union(
        null_safe_join(candidates_df, keys_df, DOCUMENT_KEY, "left_anti").select(
            "row.*"
        )
    )


def deduplicate_by_verdict(
    documents_df: DataFrame, verdicts_df: DataFrame, keep_col: str
) -> DataFrame:
    """Given one verdict per row, return one full row for each document where any verdict has `keep_col` true."""
    decisions_df = verdicts_df.groupBy(*DOCUMENT_KEY).agg(
        bool_or(keep_col).alias("stays"), count("*").alias("rows")
    )
    affected_df = materialize(decisions_df.where("NOT stays OR rows > 1").drop("rows"))
    unmatched_df, candidates_df = _split_by_possible_match(documents_df, affected_df)
    retained_df = null_safe_join(
        candidates_df, affected_df.where("NOT stays"), DOCUMENT_KEY, "left_anti"
    )
    return unmatched_df.union(
        retained_df.dropDuplicates(list(DOCUMENT_KEY)).select("row.*")
    )


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitize_text("text")).alias("text_key"),
    ]


def _split_by_possible_match(
    documents_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split into documents definitely not in `keys_df`, which need no shuffle, and candidates (key and full `row`)."""
    marked_df = mark_possible_matches(
        documents_df.select(*_key_columns(), struct("*").alias("row")),
        keys_df,
        DOCUMENT_KEY,
    )
    return marked_df.where("NOT may_match").select("row.*"), marked_df.where(
        "may_match"
    )
