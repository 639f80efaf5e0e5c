"""Value counts for multiple columns in a single scan."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, get, lit, posexplode


def count_values(
    df: DataFrame,
    columns: Mapping[str, Column] | Collection[str],
    by: Collection[str] = (),
) -> DataFrame:
    """Count the `occurrences` of each `value` per group and `column_name`, treating null as a distinct value.

    The columns, given as names or named expressions, must have a common type. The aggregation groups by column
    position, which is about twice as fast in Spark as grouping by the names that `unpivot` would produce.
    """
    value_cols = columns.values() if isinstance(columns, Mapping) else columns
    return (
        df.select(*by, posexplode(array(*value_cols)).alias("position", "value"))
        .groupBy(*by, "position", "value")
        .agg(count("*").alias("occurrences"))
        .select(
            *by,
            get(lit(list(columns)), "position").alias("column_name"),
            "value",
            "occurrences"
        )
    )
