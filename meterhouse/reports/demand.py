"""Demand over time. Trips are counted by pickup date, regardless of batch; trips with a null pickup are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_format,
    datediff,
    dayofweek,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
    year,
    zeroifnull,
)

from meterhouse.functions.times import date_key, is_weekend, month_key
from meterhouse.operators.overlap import daily_peak_overlap
from meterhouse.reports.measures import build_measure_columns, summarise
from meterhouse.schemas import DROPOFF, PICKUP
from meterhouse.sources.tables import literal_table

HOURS = range(24)
WEEKDAYS = range(1, 8)


def _aggregate_by_day(trips: DataFrame, *measures: str) -> DataFrame:
    return summarise(trips.where("pickup_date IS NOT NULL"), ["pickup_date"], *measures)


def daily_trip_metrics(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue, tips and averages for each day with a pickup."""
    measures = (
        "trips",
        "revenue",
        "tips",
        "avg_fare",
        "avg_distance",
        "avg_duration_minutes",
    )
    return _aggregate_by_day(trips, *measures).select(
        date_key("pickup_date").alias("date_key"),
        "pickup_date",
        is_weekend("pickup_date").alias("is_weekend"),
        *measures,
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Return each calendar day's 7-day moving average and week-over-week change in trips, and month-to-date revenue.

    The windows process one row per day, regardless of trip volume.
    """
    day = col("pickup_date")
    date_window = Window.orderBy("pickup_date")
    # Fill date gaps by generating a row for each missing day after a day with trips.
    gap_days = zeroifnull(datediff(lead(day).over(date_window), day) - 1)
    is_gap_day = col("days_later") > 0
    daily_totals = (
        _aggregate_by_day(trips, "trips", "revenue")
        .withColumn("idle_days", gap_days)
        .withColumn("days_later", explode(sequence(lit(0), "idle_days")))
        .select(
            date_add(day, "days_later").alias("pickup_date"),
            when(is_gap_day, 0).otherwise(col("trips")).alias("trips"),
            when(is_gap_day, 0.0).otherwise(zeroifnull("revenue")).alias("revenue"),
        )
    )
    return daily_totals.withColumns(
        {
            "avg_trips_7d": avg("trips").over(date_window.rowsBetween(-6, 0)),
            "change_vs_week_before": col("trips") - lag("trips", 7).over(date_window),
            "revenue_month_to_date": F.sum("revenue").over(
                date_window.partitionBy(month_key("pickup_date"))
            ),
        }
    )


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue and averages for each of the 24 hours of the day."""
    hours = literal_table(trips.sparkSession, zip(HOURS), {"pickup_hour": "int"})
    demand = summarise(
        trips, ["pickup_hour"], "trips", "revenue", "avg_fare", "avg_duration_minutes"
    )
    return hours.join(demand, "pickup_hour", "left").fillna({"trips": 0})


def weekday_demand(trips: DataFrame) -> DataFrame:
    """Return the trip count, revenue and average trips per active day for each day of the week (Sunday is 1)."""
    daily_totals = _aggregate_by_day(trips, "trips", "revenue")
    weekday = dayofweek("pickup_date").alias("pickup_weekday")
    day_name = date_format("pickup_date", "EEEE").alias("day_name")
    return daily_totals.groupBy(weekday, day_name).agg(
        *build_measure_columns(daily_totals, "trips", "revenue"),
        count("*").alias("active_days"),
        avg("trips").alias("trips_per_day"),
    )


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Return each calendar month's trips, revenue and month-over-month growth (null if the previous month had no trips)."""
    previous_month_window = Window.orderBy(
        col("pickup_year") * 12 + col("pickup_month")
    ).rangeBetween(-1, -1)
    month_columns = [year("pickup_date").alias("pickup_year"), "pickup_month"]
    return (
        summarise(
            trips.where("pickup_date IS NOT NULL"), month_columns, "trips", "revenue"
        )
        .withColumn("previous_trips", F.max("trips").over(previous_month_window))
        .withColumn(
            "trip_growth",
            (col("trips") - col("previous_trips")) / col("previous_trips"),
        )
    )


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Pivot pickup counts into seven weekday rows (Sunday is 1) and the hour columns `h00` to `h23`."""
    weekdays = literal_table(
        trips.sparkSession, zip(WEEKDAYS), {"pickup_weekday": "int"}
    )
    pivoted = (
        trips.groupBy("pickup_weekday")
        .pivot("pickup_hour", list(HOURS))
        .agg(*build_measure_columns(trips, "trips"))
    )
    heatmap = weekdays.join(pivoted, "pickup_weekday", "left").fillna(0)
    return heatmap.toDF("pickup_weekday", *(f"h{hour:02d}" for hour in HOURS))


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the earliest pickup time at which it was reached."""
    return daily_peak_overlap(trips, PICKUP, DROPOFF).toDF(
        "pickup_date", "peak_trips", "peak_at"
    )
