"""Forecasting a week of hourly pickups for every zone."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    least,
    lit,
    make_dt_interval,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

HOURS_PER_WEEK = 168
RECENT_WEEKS = 4

# Pseudocounts, in trips, that weight the prior against the observed data: one for a zone's recent volume
# and one for its hour-of-day seasonality.
_VOLUME_PRIOR_TRIPS = 100
_SEASONALITY_PRIOR_TRIPS = 8

# Maximum number of weeks for which a spike, such as a festival or a month loaded repeatedly, is capped as an outlier:
# over the full history, and over the recent weeks, where a longer spike is treated as a level shift.
_FLOOD_WEEKS, _RECENT_FLOOD_WEEKS = 5, 1


def forecast_week(trips: DataFrame, start_date: date) -> DataFrame:
    """Return predicted and actual pickups per zone for the 168 hours from `start_date`, fitted only on earlier data.

    A prediction is the product of the zone's recent weekly volume, the citywide share of that hour of the week, and
    the zone's hour-of-day seasonality. Low-volume zones shrink towards their historical share and the city pattern.
    """
    # Every slot has one row per zone, so summing over a slot gives the citywide total.
    slot_window = Window.partitionBy("slot")

    def sum_citywide(column: str) -> Column:
        return F.sum(column).over(slot_window)

    recent_weeks = least(F.max("weeks_seen").over(slot_window), lit(RECENT_WEEKS))
    zone_share = col("zone_past") / sum_citywide("zone_past")
    expected_volume = sum_citywide("zone_recent") * zone_share
    weekly_volume = (
        expected_volume
        * _smoothed_ratio(col("zone_recent"), expected_volume, _VOLUME_PRIOR_TRIPS)
        / recent_weeks
    )
    slot_share = sum_citywide("past") / sum_citywide("zone_past")
    seasonality = _smoothed_ratio(
        col("zone_at_hour"),
        sum_citywide("zone_at_hour") * zone_share,
        _SEASONALITY_PRIOR_TRIPS,
    )

    zone_hour_window = Window.partitionBy("pulocationid", col("slot") % 24)
    grid = _build_weekly_grid(trips, start_date).withColumn(
        "zone_at_hour", F.sum("past").over(zone_hour_window)
    )
    return grid.select(
        "pulocationid",
        (lit(start_date).cast("timestamp_ntz") + make_dt_interval(hours="slot")).alias(
            "hour_start"
        ),
        "actual_trips",
        (weekly_volume * slot_share * seasonality).alias("predicted_trips"),
    )


def _smoothed_ratio(observed: Column, expected: Column, prior_trips: int) -> Column:
    """Return `observed / expected` with additive smoothing, which shrinks it towards 1 when both are small."""
    return (observed + prior_trips) / (expected + prior_trips)


def _winsorized_sum(weekly_counts: str, max_outlier_weeks: int) -> Column:
    """Sum the weekly counts, capping the highest few at about twice the next highest."""
    outlier_weeks = least(col("weeks_seen") / 2, lit(max_outlier_weeks)).cast("int")
    cap = zeroifnull(get(sort_array(weekly_counts, asc=False), outlier_weeks)) * 2 + 3
    return aggregate(
        weekly_counts, lit(0).cast("bigint"), lambda acc, count: acc + least(count, cap)
    )


def _build_weekly_grid(trips: DataFrame, start_date: date) -> DataFrame:
    """Return historical and actual pickups per zone and `slot` (hour of the week), for zones with history."""
    day_offset = datediff("pickup_date", lit(start_date))
    weeks_back = col("weeks_back")
    count = col("count")
    counts = (
        trips.where(isnotnull("pulocationid") & (day_offset < 7))
        .withColumns(
            {
                "slot": pmod(day_offset, 7) * 24 + col("pickup_hour"),
                "weeks_back": -floor(day_offset / 7),
            }
        )
        .groupBy("pulocationid", "slot", weeks_back)
        .count()
        .groupBy("pulocationid", "slot")
        .agg(
            collect_list(when(weeks_back > 0, count)).alias("past_weeks"),
            collect_list(when(weeks_back.between(1, RECENT_WEEKS), count)).alias(
                "recent_weeks"
            ),
            F.sum(when(weeks_back == 0, count)).alias("actual"),
            F.max(weeks_back).alias("weeks_back"),
        )
        .withColumn("weeks_seen", F.max(weeks_back).over(Window.partitionBy("slot")))
        .withColumn("past", _winsorized_sum("past_weeks", _FLOOD_WEEKS))
        .withColumn("recent", _winsorized_sum("recent_weeks", _RECENT_FLOOD_WEEKS))
    )
    zone_stats = counts.groupBy("pulocationid").agg(
        map_from_entries(collect_list(struct("slot", struct("past", "actual")))).alias(
            "by_slot"
        ),
        F.sum("past").alias("zone_past"),
        F.sum("recent").alias("zone_recent"),
        F.max("weeks_seen").alias("weeks_seen"),
    )
    slot_counts = try_element_at("by_slot", "slot")
    return (
        zone_stats.where("zone_past > 0")
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumns(
            {
                "past": zeroifnull(slot_counts["past"]),
                "actual_trips": zeroifnull(slot_counts["actual"]),
            }
        )
        .drop("by_slot")
    )
