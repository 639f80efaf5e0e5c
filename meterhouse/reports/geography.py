"""Origin and destination reports by zone, route and borough."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    equal_null,
    percentile_approx,
    row_number,
    sort_array,
    when,
)

from meterhouse.cleaning.trips import filter_timed_trips
from meterhouse.functions.columns import all_not_null
from meterhouse.operators.joins import join_dimension
from meterhouse.reports.measures import build_measure_columns, summarise
from meterhouse.schemas import ROUTE_KEY


def route_totals(trips: DataFrame, *measures: str) -> DataFrame:
    """Aggregate `measures` per non-null origin-destination pair, including ids missing from the zone dimension."""
    return summarise(trips.where(all_not_null(ROUTE_KEY)), ROUTE_KEY, *measures)


def unpivot_zone_roles(routes: DataFrame) -> DataFrame:
    """Unpivot each row into a pickup row and a dropoff row, each with its `zone_role` and `location_id`."""
    zone_columns = [
        col("pulocationid").alias("pickup"),
        col("dolocationid").alias("dropoff"),
    ]
    return routes.unpivot("*", zone_columns, "zone_role", "location_id")


def zone_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff counts for every zone in `zones`, with revenue and averages of trips starting there."""
    pickups, *pickup_measures = build_measure_columns(
        trips,
        "trips",
        "revenue",
        "avg_fare",
        "avg_distance",
        where="zone_role = 'pickup'",
    )
    [dropoffs] = build_measure_columns(trips, "trips", where="zone_role = 'dropoff'")
    grouped_by_zone = unpivot_zone_roles(trips).groupBy("location_id")
    totals = grouped_by_zone.agg(
        pickups.alias("pickups"), dropoffs.alias("dropoffs"), *pickup_measures
    )
    zone_lookup = zones.selectExpr("location_id", "borough", "zone AS zone_name")
    return zone_lookup.join(totals, "location_id", "left").fillna(
        {"pickups": 0, "dropoffs": 0}
    )


def top_zones(trips: DataFrame, zones: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top pickup and top dropoff zones by trip count. Unknown ids are included; ties go to the lower id."""
    rank_window = Window.partitionBy("zone_role").orderBy(desc("trips"), "location_id")
    ranked = (
        summarise(
            unpivot_zone_roles(trips).where("location_id IS NOT NULL"),
            ["zone_role", "location_id"],
            "trips",
        )
        .withColumn("zone_rank", row_number().over(rank_window))
        .where(col("zone_rank") <= limit)
    )
    ranked = join_dimension(
        ranked, "location_id", zones, "location_id", borough="borough", zone_name="zone"
    )
    return ranked.select(
        "zone_role", "zone_rank", "location_id", "borough", "zone_name", "trips"
    )


def od_pairs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the full origin-destination table with zone names, trip counts, revenue and averages."""
    measures = ("trips", "revenue", "avg_distance", "avg_duration_minutes")
    routes = join_dimension(
        route_totals(trips, *measures),
        "pulocationid",
        zones,
        "location_id",
        pickup_zone_name="zone",
    )
    routes = join_dimension(
        routes, "dolocationid", zones, "location_id", dropoff_zone_name="zone"
    )
    return routes.select(*ROUTE_KEY, "pickup_zone_name", "dropoff_zone_name", *measures)


def top_destinations(trips: DataFrame, limit: int = 3) -> DataFrame:
    """Return the most frequent destinations of each pickup zone, with their share of its trips."""
    origin_window = Window.partitionBy("pulocationid")
    ranked = route_totals(trips, "trips").select(
        "pulocationid",
        row_number()
        .over(origin_window.orderBy(desc("trips"), "dolocationid"))
        .alias("destination_rank"),
        "dolocationid",
        "trips",
        (col("trips") / F.sum("trips").over(origin_window)).alias("origin_share"),
    )
    return ranked.where(col("destination_rank") <= limit)


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count and revenue per borough pair. `net_trips` subtracts the trips in the reverse direction.

    Null and unknown zones are grouped under a null borough, so every trip is counted.
    """
    borough_columns = ("pickup_borough", "dropoff_borough")
    routes = summarise(trips, ROUTE_KEY, "trips", "revenue")
    routes = join_dimension(
        routes, "pulocationid", zones, "location_id", pickup_borough="borough"
    )
    routes = join_dimension(
        routes, "dolocationid", zones, "location_id", dropoff_borough="borough"
    )
    flows = summarise(routes, borough_columns, "trips", "revenue")
    reverse_trips = F.sum("trips").over(
        Window.partitionBy(sort_array(array(*borough_columns)))
    ) - col("trips")
    return flows.withColumn(
        "net_trips",
        when(equal_null(*borough_columns), 0).otherwise(col("trips") - reverse_trips),
    )


def approx_route_durations(trips: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate each route's median and 90th percentile duration in minutes, using bounded, mergeable sketches."""
    estimates = percentile_approx(
        "trip_duration_minutes", [0.5, 0.9], round(1 / rank_error)
    )
    routes = (
        filter_timed_trips(trips)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("trips"), estimates.alias("minutes"))
    )
    return routes.selectExpr(
        *ROUTE_KEY, "trips", "minutes[0] AS p50_minutes", "minutes[1] AS p90_minutes"
    )
