"""Dashboard report queries over a directory of input tables. Marts are written to a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.reports import demand, geography, network, revenue
from meterhouse.sources.lakehouse import create_scratch_lakehouse
from meterhouse.warehouse.queries import read_zones


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs, with and without suspicious trips."""
    return revenue.kpi_overview(read_valid_trips(spark, data_dir))


def revenue_by_zone_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by pickup zone and payment type."""
    return revenue.revenue_by_zone_payment(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and its components at city, borough and zone level."""
    return revenue.revenue_drilldown(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def revenue_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into volume and price effects."""
    return revenue.revenue_change_split(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip rate by payment type."""
    return revenue.tip_rate(read_valid_trips(spark, data_dir))


def daily_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily mart used by trend charts."""
    mart = demand.daily_trip_metrics(read_valid_trips(spark, data_dir))
    return create_scratch_lakehouse(spark).publish_mart("daily_trip_metrics", mart)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip and revenue trends with date gaps filled."""
    return demand.daily_trend(read_valid_trips(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of demand by hour of day."""
    mart = demand.hourly_demand(read_valid_trips(spark, data_dir))
    return create_scratch_lakehouse(spark).publish_mart("hourly_demand", mart)


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and revenue by day of the week."""
    return demand.weekday_demand(read_valid_trips(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, revenue and growth by calendar month."""
    return demand.monthly_demand(read_valid_trips(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pivot table of pickup counts by weekday and hour."""
    return demand.weekday_hour_heatmap(read_valid_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, a proxy for the required fleet size."""
    return demand.peak_concurrent_trips(read_valid_trips(spark, data_dir))


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone mart of pickups, dropoffs, revenue and averages."""
    mart = geography.zone_metrics(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return create_scratch_lakehouse(spark).publish_mart("zone_metrics", mart)


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup zones and top ten dropoff zones by trip count."""
    return geography.top_zones(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full origin-destination table."""
    return geography.od_pairs(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations of each pickup zone."""
    return geography.top_destinations(read_valid_trips(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, revenue and net flow per borough pair."""
    return geography.borough_flows(
        read_valid_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def approx_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and 90th percentile duration."""
    return geography.approx_route_durations(read_valid_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by inbound traffic using trip-weighted PageRank."""
    return network.zone_flow_rank(read_valid_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into connected components by linking each to its most frequent destination."""
    return network.zone_catchments(read_valid_trips(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shortest-path travel times between zones, including pairs with few or no direct trips."""
    return network.fastest_zone_paths(read_valid_trips(spark, data_dir))
