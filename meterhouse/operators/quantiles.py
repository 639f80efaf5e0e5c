"""Exact per-group quantiles, computed by sorting only the distinct values in a few narrow bands."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from meterhouse.functions.columns import signed_log
from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Count the `occurrences` of each distinct non-null `value` per group, and materialize the result for reuse."""
    values = df.select(*keys, col(value_column).cast("double").alias("value")).where(
        "value IS NOT NULL"
    )
    return materialize(
        values.groupBy(*keys, "value").agg(count("*").alias("occurrences"))
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    band_width: float = 0.001,
) -> DataFrame:
    """Compute each group's `value_count` and named quantiles from rows of non-null `value` and `occurrences`.

    Quantile p of n sorted values is linearly interpolated at position p * (n - 1). The first pass counts values
    in log-scale bands of relative width `band_width` to find the bands that contain the target positions.
    The second pass sorts only the distinct values in those bands.
    """
    positions = {
        name: (col("value_count") - 1) * float(p) for name, p in quantiles.items()
    }
    banded = counts.withColumn("band", floor(signed_log("value") / band_width))

    bands = banded.groupBy(*keys, "band").agg(F.sum("occurrences").alias("band_size"))
    group_window = Window.partitionBy(*keys)
    start = col("band_start")
    size = col("band_size")
    bands = bands.withColumns(
        {
            "band_start": F.sum(size).over(group_window.orderBy("band")) - size,
            "value_count": F.sum(size).over(group_window),
        }
    )
    is_target_band = reduce(
        or_, ((start <= ceil(pos)) & (pos < start + size) for pos in positions.values())
    )
    target_bands = materialize(bands.where(is_target_band).drop("band_size"))

    values = (
        null_safe_join(banded, target_bands, [*keys, "band"])
        .groupBy(*target_bands.columns, "value")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    cumulative_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    ranked = values.withColumn(
        "first_position", start + cumulative_count - col("occurrences")
    )
    return ranked.groupBy(*keys, "value_count").agg(
        *(_interpolate_at(pos).alias(name) for name, pos in positions.items())
    )


def _interpolate_at(position: Column) -> Column:
    lower = F.max(when(col("first_position") <= floor(position), col("value")))
    upper = F.max(when(col("first_position") <= ceil(position), col("value")))
    return lower + (upper - lower) * (position - floor(position))
