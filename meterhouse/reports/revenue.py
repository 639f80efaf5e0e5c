"""Executive KPIs and revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    grouping,
    inline,
    isnotnull,
    lit,
    make_date,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from meterhouse.operators.joins import join_dimension, full_outer_join_all
from meterhouse.reports.measures import build_measure_columns, summarise
from meterhouse.schemas import PICKUP
from meterhouse.sources.scratch import materialize
from meterhouse.warehouse.models import dim_payment

KPIS = ("trips", "revenue", "avg_fare", "avg_distance", "avg_duration_minutes")
KPI_SCOPES = {"all": None, "not_suspicious": "NOT is_suspicious"}


def kpi_overview(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue and average fare, distance and duration, with and without suspicious trips."""
    scopes = [
        struct(
            lit(scope).alias("trip_scope"),
            *build_measure_columns(trips, *KPIS, where=condition)
        )
        for scope, condition in KPI_SCOPES.items()
    ]
    return trips.agg(array(*scopes).alias("scopes")).select(inline("scopes"))


def revenue_by_zone_payment(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the trip count, revenue and tips per pickup zone and payment type, including null and unknown codes."""
    measures = ("trips", "revenue", "tips")
    totals = summarise(trips, ["pulocationid", "payment_type"], *measures)
    totals = join_dimension(
        totals, "pulocationid", zones, "location_id", zone_name="zone"
    )
    payment_types = dim_payment(trips.sparkSession)
    totals = join_dimension(
        totals,
        "payment_type",
        payment_types,
        "payment_type_id",
        payment_type_name="payment_type_name",
    )
    return totals.select(
        "pulocationid", "payment_type", "zone_name", "payment_type_name", *measures
    )


def revenue_drilldown(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up revenue and its main components by pickup `zone`, `borough` and `total`; each level sums to the total."""
    measures = ("trips", "revenue", "fares", "tips", "tolls")
    zone_totals = summarise(trips, ["pulocationid"], *measures)
    level = when(grouping("borough") == 1, "total").when(
        grouping("pulocationid") == 1, "borough"
    )
    return (
        join_dimension(
            zone_totals, "pulocationid", zones, "location_id", borough="borough"
        )
        .rollup("borough", "pulocationid")
        .agg(
            level.otherwise("zone").alias("drill_level"),
            *build_measure_columns(zone_totals, *measures)
        )
        .select("drill_level", "borough", "pulocationid", *measures)
    )


def tip_rate(trips: DataFrame) -> DataFrame:
    """Return total tips divided by total fares, split by payment type because cash tips are not recorded."""
    totals = summarise(
        trips, ["payment_type"], "trips", "tipped_trips", "tips", "fares"
    )
    return totals.withColumn("tip_rate", try_divide("tips", "fares"))


def revenue_change_split(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Decompose each pickup borough's month-over-month revenue change into volume and price effects.

    `volume_effect` is the change in trip count times the previous month's revenue per trip, and `price_effect`
    is the remainder. A borough with no trips in one of the two months is zero-filled for that month, so the changes
    sum to the citywide change. The change and both effects are null if the whole city had no trips in the previous month.
    """
    dated_trips = trips.where(isnotnull(PICKUP)).withColumn(
        "pickup_year", year("pickup_date")
    )
    zone_totals = summarise(
        dated_trips, ["pickup_year", "pickup_month", "pulocationid"], "trips", "revenue"
    )
    with_borough = join_dimension(
        zone_totals, "pulocationid", zones, "location_id", borough="borough"
    )
    borough_totals = summarise(
        with_borough, ["pickup_year", "pickup_month", "borough"], "trips", "revenue"
    )
    monthly_totals = materialize(borough_totals.fillna({"revenue": 0}))
    month = make_date("pickup_year", "pickup_month", lit(1))
    previous_totals = monthly_totals.select(
        add_months(month, 1), "borough", "trips", "revenue"
    )
    joined = full_outer_join_all(
        ["month", "borough"],
        monthly_totals.select(month.alias("month"), "borough", "trips", "revenue"),
        previous_totals.toDF("month", "borough", "old_trips", "old_revenue"),
    )
    month_window = Window.partitionBy("month")
    zero_filled = joined.withColumns(
        {
            name: when(count(name).over(month_window) > 0, zeroifnull(name))
            for name in joined.columns[2:]
        }
    )
    change = col("revenue") - col("old_revenue")
    old_trips = col("old_trips")
    volume_effect = coalesce(
        try_divide((col("trips") - old_trips) * col("old_revenue"), old_trips), change
    )
    return zero_filled.where("trips IS NOT NULL").select(
        year("month").alias("pickup_year"),
        F.month("month").alias("pickup_month"),
        "borough",
        "trips",
        "revenue",
        change.alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        (change - volume_effect).alias("price_effect"),
    )
