"""Sigma clipping: iteratively remove outliers far from their group's mean until convergence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, sqrt, when

from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import IntermediateTables

# Prevents rounding errors from clipping a value exactly on the boundary.
CLIP_TOLERANCE = 1e-6

# Variance loses too much precision when computed around a point more than this many standard deviations from the mean.
_MAX_CENTRE_OFFSET = 1000


def sigma_clip(
    value_counts: DataFrame, keys: Sequence[str], num_stddevs: float = 3.0
) -> DataFrame:
    """Sigma-clip a `histogram`, returning per-group statistics and the number of `rounds` that removed values.

    Each pass removes values more than `num_stddevs` population standard deviations from the mean of the remaining
    values. These always form an interval, so only its bounds are carried between passes, and each pass is a single
    aggregation of the histogram.
    """
    if num_stddevs < 1:
        raise ValueError("Clipping at less than one deviation can discard every value")
    initial_intervals = value_counts.groupBy(*keys).agg(
        F.sum("occurrences").alias("value_count"),
        lit(0).alias("rounds"),
        expr("sum(value * occurrences) / sum(occurrences)").alias("kept_mean"),
        F.min("value").alias("kept_min"),
        F.max("value").alias("kept_max"),
    )
    with IntermediateTables() as intermediates:
        intervals = intermediates.store("intervals", initial_intervals)
        while True:
            intervals = intermediates.store(
                "intervals",
                _run_clipping_pass(value_counts, intervals, keys, num_stddevs),
            )
            if intervals.where("NOT settled").isEmpty():
                intermediates.keep("intervals")
                return intervals.drop("settled")


def _run_clipping_pass(
    value_counts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    num_stddevs: float,
) -> DataFrame:
    """Run one pass using moments around the previous mean. If that loses too much precision, only update the mean."""
    retained_counts = null_safe_join(value_counts, intervals, keys).where(
        "value BETWEEN kept_min AND kept_max"
    )
    moments = retained_counts.groupBy(*keys, "value_count", "rounds", "kept_mean").agg(
        F.sum("occurrences").alias("kept_count"),
        expr("sum((value - kept_mean) * occurrences) / sum(occurrences)").alias(
            "shift"
        ),
        expr("sum(pow(value - kept_mean, 2) * occurrences) / sum(occurrences)").alias(
            "square"
        ),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    mean_shift = col("shift")
    mean = col("kept_mean") + mean_shift
    stddev = sqrt(greatest(col("square") - mean_shift * mean_shift, lit(0.0)))
    is_precise = F.abs(mean_shift) <= stddev * _MAX_CENTRE_OFFSET + CLIP_TOLERANCE
    max_deviation = when(is_precise, stddev * num_stddevs + CLIP_TOLERANCE)
    lower_bound = greatest("lowest", mean - max_deviation)
    upper_bound = least("highest", mean + max_deviation)
    has_outliers = (lower_bound > col("lowest")) | (upper_bound < col("highest"))
    return moments.select(
        *keys,
        "value_count",
        (col("rounds") + has_outliers.cast("int")).alias("rounds"),
        "kept_count",
        mean.alias("kept_mean"),
        lower_bound.alias("kept_min"),
        upper_bound.alias("kept_max"),
        (is_precise & ~has_outliers).alias("settled"),
    )
