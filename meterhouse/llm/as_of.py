"""A skew-resistant as-of join that distributes hot keys across many tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, spark_partition_id, struct, when

from meterhouse.sources.scratch import IntermediateTables, materialize


def as_of_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Match each left row to the latest strictly earlier right row with the same key, dropping unmatched rows.

    Both inputs have three columns: a key, a time and a non-null value. The result contains the left value as
    `question` and the right value as `fact`. Ties on time go to the greatest right value. Rows with a null key or
    time are ignored.

    All rows are range-partitioned by key and time. A left row matches an earlier right row in its own partition, or
    falls back to the last one from preceding partitions, forward-filled via a table with one row per key and partition.
    """
    combined_df = left_df.toDF("key", "time", "question").unionByName(
        right_df.toDF("key", "time", "fact"), True
    )
    # On equal times, left rows sort first because their `fact` is null.
    sort_cols = ("time", "fact", "question")
    partitioned_df = combined_df.dropna(subset=["key", "time"]).repartitionByRange(
        "key", *sort_cols
    )
    with IntermediateTables() as intermediates:
        # Materialize the partition IDs before use so that task retries can't change them.
        events_df = intermediates.store(
            "events", partitioned_df.withColumn("range", spark_partition_id())
        )
        timestamped_value = when(col("fact").isNotNull(), struct("time", "fact"))
        latest_df = events_df.groupBy("key", "range").agg(
            F.max(timestamped_value)["fact"].alias("last")
        )
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = latest_df.select(
            "key",
            "range",
            last("last", ignorenulls=True).over(preceding_window).alias("fact"),
        )

        # Carried-over rows have a null time, so they sort first in their partition.
        fill_window = (
            Window.partitionBy("key", "range")
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        filled_df = events_df.unionByName(carryover_df.dropna(), True).select(
            "question", last("fact", ignorenulls=True).over(fill_window).alias("fact")
        )
        return materialize(filled_df.dropna())
