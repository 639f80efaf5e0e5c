"""Join helpers that preserve rows with null or unmatched keys.

None of them forces a broadcast. Spark broadcasts a side whose measured size is below
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null


def join_dimension(
    rows: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    key: str,
    /,
    **column_mapping: str,
) -> DataFrame:
    """Left-join columns from a dimension with a unique `key`. Unmatched rows get nulls.

    `column_mapping` maps output names to dimension columns, which supports role-playing dimensions.
    """
    lookup_df = dimension.select(key, *column_mapping.values()).toDF(
        "_key", *column_mapping
    )
    return rows.join(lookup_df, col(foreign_key) == col("_key"), "left").drop("_key")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Collection[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, so nulls match as they do in `groupBy`."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        equal_null(key, right_key) for key, right_key in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def full_outer_join_all(keys: Collection[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join the DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name not in keys)
    )
