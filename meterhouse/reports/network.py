"""Graph analytics with zones as nodes and the aggregated trips between them as edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from meterhouse.cleaning.outliers import compute_route_medians
from meterhouse.cleaning.trips import filter_timed_trips
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import join_dimension
from meterhouse.operators.pagerank import pagerank
from meterhouse.operators.shortest_paths import shortest_paths
from meterhouse.reports.geography import unpivot_zone_roles, route_totals
from meterhouse.schemas import ROUTE_KEY
from meterhouse.sources.scratch import materialize

INTER_ZONE_FILTER = "pulocationid != dolocationid"


def zone_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, a measure of its direct and indirect inbound traffic."""
    edges = materialize(route_totals(trips, "trips"))
    scores = pagerank(edges.toDF("source", "target", "weight")).toDF(
        "location_id", "flow_score"
    )
    trip_counts = (
        unpivot_zone_roles(edges)
        .groupBy("location_id")
        .pivot("zone_role", ["pickup", "dropoff"])
        .sum("trips")
    )
    return scores.join(
        trip_counts.toDF("location_id", "trips_out", "trips_in").fillna(0),
        "location_id",
    )


def zone_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into catchments: connected components of the graph linking each zone to its most frequent destination.

    A catchment's id is its lowest zone id.
    """
    route_endpoints = unpivot_zone_roles(
        route_totals(trips.where(INTER_ZONE_FILTER), "trips")
    )
    top_destination = F.min(
        when(col("zone_role") == "pickup", struct(-col("trips"), "dolocationid"))
    )
    zones = materialize(
        route_endpoints.groupBy("location_id").agg(
            top_destination["dolocationid"].alias("main_destination")
        )
    )
    edges = zones.select(
        "location_id", coalesce("main_destination", "location_id")
    ).toDF("source", "target")
    zone_components = join_dimension(
        zones,
        "location_id",
        connected_components(edges),
        "node",
        catchment_id="component",
    )
    return zone_components.withColumn(
        "catchment_zones", count("*").over(Window.partitionBy("catchment_id"))
    )


def fastest_zone_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest-path and direct travel times between zones, in minutes.

    Each edge is a route with at least `min_trips` timed trips, weighted by their median duration.
    """
    medians = compute_route_medians(
        filter_timed_trips(trips.where(INTER_ZONE_FILTER)), min_trips
    )
    edges = materialize(
        medians.select(*ROUTE_KEY, "route_median_seconds").toDF(
            "source", "target", "cost"
        )
    )
    paths = shortest_paths(edges).join(
        edges.withColumnRenamed("cost", "direct"), ["source", "target"], "left"
    )
    return paths.selectExpr(
        "source AS from_zone",
        "target AS to_zone",
        "cost / 60 AS fastest_minutes",
        "direct / 60 AS direct_minutes",
    )
