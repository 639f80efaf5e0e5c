"""Count concurrent wall-clock intervals without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    floor,
    struct,
    when,
)

from meterhouse.functions.times import time_bucket
from meterhouse.sources.scratch import materialize

_MINUTES_PER_DAY = 24 * 60


def daily_peak_overlap(df: DataFrame, start: str, end: str) -> DataFrame:
    """For each `day` with an interval start, return the `peak` concurrency at any start and when it first occurs.

    Intervals are half-open: [start, end). The first pass counts starts and ends per minute to prune the minutes
    that can't contain the daily peak. The second pass runs a sweep line over the remaining minutes.
    Window partitions are bounded by the minutes in a day, the distinct timestamps in a minute, or one row per day.
    """
    events = (
        df.where(col(end) > col(start))
        .unpivot([], [start, end], "kind", "instant")
        .withColumns(
            {
                "step": when(col("kind") == start, 1).otherwise(-1),
                "minute": time_bucket("instant", 60),
            }
        )
    )
    candidate_minutes = materialize(_find_candidate_minutes(events))

    deltas = (
        events.join(candidate_minutes, "minute")
        .groupBy("day", "day_gain", "gain_before", "instant")
        .agg(
            F.max("minute").alias("minute"),
            F.sum("step").alias("step"),
            (F.max("step") > 0).alias("is_start"),
        )
    )
    cumulative_delta = col("gain_before") + F.sum("step").over(
        Window.partitionBy("minute").orderBy("instant")
    )
    peak_sort_key = struct(-col("gain"), "instant", "gain")
    daily_peaks = (
        deltas.withColumn("gain", cumulative_delta)
        .groupBy("day", "day_gain")
        .agg(F.min(when(col("is_start"), peak_sort_key)).alias("best"))
    )
    open_at_midnight = F.sum("day_gain").over(Window.orderBy("day")) - col("day_gain")
    peak = open_at_midnight + col("best.gain")
    peak_at = col("best.instant")
    return daily_peaks.select(
        "day", peak.alias("peak"), peak_at.alias("peak_at")
    ).where("peak IS NOT NULL")


def _find_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return the minutes that may contain the daily peak, with the net change since midnight and over the whole day.

    Within a minute, concurrency rises by at most the number of starts, and at the last start it is at least the
    end-of-minute value. Days without a start are not pruned, since their net change carries over to the next day.
    """
    minute_counts = events.groupBy("minute").agg(
        F.sum("step").alias("net"), count_if(col("step") > 0).alias("starts")
    )
    day_window = Window.partitionBy("day")
    return (
        minute_counts.withColumn(
            "day",
            date_from_unix_date(floor(col("minute") / _MINUTES_PER_DAY).cast("int")),
        )
        .withColumn("gain_after", F.sum("net").over(day_window.orderBy("minute")))
        .withColumns(
            {
                "gain_before": col("gain_after") - col("net"),
                "day_gain": F.sum("net").over(day_window),
                "surely_reached": F.max(
                    when(col("starts") > 0, col("gain_after"))
                ).over(day_window),
            }
        )
        .where(
            "surely_reached IS NULL OR (starts > 0 AND gain_before + starts >= surely_reached)"
        )
        .select("day", "day_gain", "minute", "gain_before")
    )
