"""Outlier detection for distance, fare and duration using data-driven bounds instead of fixed thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from meterhouse.cleaning.trips import SUSPICIOUS_THRESHOLDS, filter_timed_trips
from meterhouse.operators.clipping import sigma_clip
from meterhouse.operators.frequencies import count_values
from meterhouse.operators.quantiles import exact_quantiles, histogram
from meterhouse.schemas import BATCH_SCHEMA, PICKUP, ROUTE_KEY
from meterhouse.sources.scratch import materialize


def outlier_fences(trips: DataFrame) -> DataFrame:
    """Compute Tukey's fences for distance and fare per batch, and count outliers by fence and by fixed threshold."""

    def sum_occurrences_if(condition: Column) -> Column:
        return F.sum(when(condition, col("occurrences")).otherwise(0))

    group_keys = [*BATCH_SCHEMA, "column_name"]
    value_counts = materialize(
        count_values(trips, list(SUSPICIOUS_THRESHOLDS), by=BATCH_SCHEMA).dropna()
    )
    fences = exact_quantiles(
        value_counts, group_keys, {"q1": 0.25, "q3": 0.75}
    ).selectExpr(
        "*",
        "round(q1 - 1.5D * (q3 - q1), 6) AS lower_fence",
        "round(q3 + 1.5D * (q3 - q1), 6) AS upper_fence",
    )
    value = col("value")
    threshold = coalesce(
        *(
            when(col("column_name") == name, limit)
            for name, limit in SUSPICIOUS_THRESHOLDS.items()
        )
    )
    # Safe to broadcast: `fences` has two rows per calendar month regardless of trip volume.
    return (
        value_counts.join(broadcast(fences), group_keys)
        .groupBy(*fences.columns)
        .agg(
            sum_occurrences_if(value < col("lower_fence")).alias("below_fence"),
            sum_occurrences_if(value > col("upper_fence")).alias("above_fence"),
            sum_occurrences_if(value > threshold).alias("above_threshold"),
        )
    )


def clipped_fare_bounds(trips: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute fare bounds per rate code by sigma clipping until no outliers remain."""
    return sigma_clip(
        histogram(trips, ["ratecodeid"], "fare_amount"), ["ratecodeid"], num_stddevs
    )


def compute_route_medians(timed_trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute `route_trips` and the exact `route_median_seconds` for routes with at least `min_trips` trips.

    Expects the output of `filter_timed_trips`. Durations are whole seconds, so even a wide bucket has few distinct
    values, and a large `band_width` keeps the bucket table small despite the high route cardinality.
    """
    durations = timed_trips.selectExpr(
        *ROUTE_KEY, "double(duration_seconds) AS value", "1 AS occurrences"
    )
    medians = exact_quantiles(
        durations, ROUTE_KEY, {"route_median_seconds": 0.5}, band_width=0.25
    )
    return medians.withColumnRenamed("value_count", "route_trips").where(
        col("route_trips") >= min_trips
    )


def route_duration_outliers(
    trips: DataFrame, factor: float = 3, min_trips: int = 10
) -> DataFrame:
    """Return trips exceeding `factor` times the route's median duration, for routes with at least `min_trips` trips."""
    timed_trips = filter_timed_trips(trips)
    return (
        timed_trips.join(
            materialize(compute_route_medians(timed_trips, min_trips)), list(ROUTE_KEY)
        )
        .where(col("duration_seconds") > col("route_median_seconds") * factor)
        .select(
            "vendorid",
            PICKUP,
            *ROUTE_KEY,
            "duration_seconds",
            "route_median_seconds",
            "route_trips"
        )
    )
