"""Shared business measure definitions. Sums and means ignore nulls and are null if there are no non-null values.

A measure can be computed from trips or from *totals*: counts and sums pre-aggregated at a finer grain.
The result is the same, so a report that only uses measures can read a small aggregate table instead of all trips.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

COUNTS = {
    "trips": "count(*)",
    "tipped_trips": "count_if(tip_amount > 0)",
    "trips_with_fare": "count(fare_amount)",
    "trips_with_distance": "count(trip_distance)",
    "trips_with_duration": "count(trip_duration_minutes)",
}
SUMS = {
    "revenue": "sum(total_amount)",
    "fares": "sum(fare_amount)",
    "tips": "sum(tip_amount)",
    "tolls": "sum(tolls_amount)",
    "miles": "sum(trip_distance)",
    "minutes": "sum(trip_duration_minutes)",
}
# Each mean is one of the sums divided by one of the counts.
MEANS = {
    "avg_fare": ("fares", "trips_with_fare"),
    "avg_distance": ("miles", "trips_with_distance"),
    "avg_duration_minutes": ("minutes", "trips_with_duration"),
}


def build_measure_columns(
    df: DataFrame, *measures: str, where: str | None = None
) -> list[Column]:
    """Build aggregate expressions for `measures` over trips or pre-aggregated totals, optionally filtered by `where`."""
    is_preaggregated = "trips" in df.columns
    filter_clause = f" FILTER (WHERE {where})" if where else ""

    def build_aggregate_sql(name: str) -> str:
        if name in MEANS:
            sum_measure, count_measure = MEANS[name]
            return f"try_divide({build_aggregate_sql(sum_measure)}, {build_aggregate_sql(count_measure)})"
        if not is_preaggregated:
            return (COUNTS | SUMS)[name] + filter_clause
        return (
            f"coalesce(sum({name}){filter_clause}, 0)"
            if name in COUNTS
            else f"sum({name}){filter_clause}"
        )

    return [expr(f"{build_aggregate_sql(name)} AS {name}") for name in measures]


def summarise(
    df: DataFrame, group_columns: Iterable[str | Column], *measures: str
) -> DataFrame:
    """Group trips or pre-aggregated totals by `group_columns` and compute `measures`."""
    return df.groupBy(*group_columns).agg(*build_measure_columns(df, *measures))
