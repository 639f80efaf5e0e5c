"""Bloom filter that rules out rows with no matching key in a smaller table, without shuffling the large table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from meterhouse.functions.keys import row_hash

# Maximum number of 64-bit cells, regardless of key count, which caps the broadcast at about 100 MB.
# The false positive rate is 3% at 10 million keys; additional keys only make the filter less selective.
_NUM_FILTER_CELLS = 1 << 21


def mark_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Add `may_match`, which is true for every row whose keys appear in `build_df`, plus a few false positives.

    Key comparison is null-safe. The Bloom filter is stored as a table: each key sets two bits in the cell it hashes to.
    """
    cell_index = expr(f"pmod(_hash, {_NUM_FILTER_CELLS})").alias("_cell")
    mask = expr(
        "shiftleft(1L, int(_hash >> 32 & 63)) | shiftleft(1L, int(_hash >> 40 & 63))"
    )
    bloom_filter = (
        build_df.select(row_hash(keys).alias("_hash"))
        .groupBy(cell_index)
        .agg(bit_or(mask).alias("_bits"))
    )
    joined_df = (
        probe_df.withColumn("_hash", row_hash(keys))
        .select("*", cell_index)
        .join(broadcast(bloom_filter), "_cell", "left")
    )
    return joined_df.select(
        *probe_df.columns,
        col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias("may_match"),
    )


def filter_possible_matches(
    probe_df: DataFrame, build_df: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Keep the rows flagged by `mark_possible_matches`. Use before a join to avoid shuffling the other rows."""
    return (
        mark_possible_matches(probe_df, build_df, keys)
        .where("may_match")
        .drop("may_match")
    )
