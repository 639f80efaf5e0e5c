"""Compare two versions of a table as multisets: row order is ignored, but duplicates count."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from meterhouse.functions.keys import row_hash


def content_digest(columns: Collection[str]) -> Column:
    """Return an aggregate checksum that is equal for groups containing the same multiset of rows.

    Sums two independent 64-bit hashes of each row, so the rows need no shuffle. As with any 128-bit digest,
    collisions are possible, but the chance of an accidental one is negligible.
    """
    return array(
        *(F.sum(row_hash(columns, seed).cast("decimal(28, 0)")) for seed in (1, 2))
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Return each combination of column values whose `old_copies` and `new_copies` differ, treating nulls as equal."""
    combined = old_df.select(*columns, lit(True).alias("is_old")).union(
        new_df.select(*columns, lit(False))
    )
    counts = combined.groupBy(*columns).agg(
        count_if("is_old").alias("old_copies"),
        count_if(~col("is_old")).alias("new_copies"),
    )
    return counts.where("old_copies != new_copies")
