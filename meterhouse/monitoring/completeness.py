"""Completeness checks for missing trips. Row-level rules miss these, since every row of a truncated file is valid."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    isnotnull,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_date,
    when,
)

from meterhouse.functions.columns import all_not_null
from meterhouse.functions.times import hour_start
from meterhouse.months import batch_start_date
from meterhouse.schemas import BATCH_SCHEMA, PICKUP, REJECTED_ISSUES_SCHEMA
from meterhouse.sources.scratch import materialize

# A day counts as missing if its pickup count is below this fraction of the month's daily average.
LOW_VOLUME_DAY_THRESHOLD = Fraction(1, 5)
# An issue is rejected if any day is below this fraction of its rows per calendar day, counting out-of-month rows.
MISSING_DAY_REJECTION_THRESHOLD = Fraction(1, 10)
# With this many trips expected, the probability of a vendor having none by chance is about one in three million.
OUTAGE_MIN_EXPECTED_TRIPS = 15


def compute_month_coverage(raw_trips: DataFrame) -> DataFrame:
    """Report the days of the month with missing pickups for each batch and `issue_no` of raw trips.

    The `verdict` is `wrong_month` if fewer than half of the pickups fall in the batch month, otherwise `has_gaps`
    or `complete`.
    """
    verdict = (
        when(col("rows_in_month") * 2 < col("row_count"), "wrong_month")
        .when(col("missing_days") != "", "has_gaps")
        .otherwise("complete")
    )
    return _find_missing_days(
        raw_trips, LOW_VOLUME_DAY_THRESHOLD, "rows_in_month"
    ).withColumn("verdict", verdict)


def find_incomplete_issues(raw_trips: DataFrame) -> DataFrame:
    """Return truncated or mislabelled issues that must not overwrite their month, with their `missing_days`."""
    return (
        _find_missing_days(raw_trips, MISSING_DAY_REJECTION_THRESHOLD, "row_count")
        .where("missing_days != ''")
        .select(*REJECTED_ISSUES_SCHEMA)
    )


def _find_missing_days(
    raw_trips: DataFrame, threshold: Fraction, baseline_col: str
) -> DataFrame:
    """Return each issue's `row_count`, `rows_in_month` and days below `threshold` times the daily mean of `baseline_col`."""
    issue_keys = [*BATCH_SCHEMA, "issue_no"]
    day = datediff(to_date(PICKUP), batch_start_date()) + 1
    days_in_month = dayofmonth(last_day(batch_start_date()))
    in_month_count = when(isnotnull("day"), col("count")).otherwise(0)
    issue_window = Window.partitionBy(*issue_keys)
    is_covered = (
        col("count") * days_in_month * threshold.denominator
        >= col(baseline_col) * threshold.numerator
    )
    missing_days = array_except(
        sequence(lit(1), days_in_month), collect_list(when(is_covered, col("day")))
    )
    return (
        raw_trips.groupBy(
            *issue_keys, when(day.between(1, days_in_month), day).alias("day")
        )
        .count()
        .withColumns(
            {
                "row_count": F.sum("count").over(issue_window),
                "rows_in_month": F.sum(in_month_count).over(issue_window),
            }
        )
        .groupBy(*issue_keys, "row_count", "rows_in_month")
        .agg(array_join(missing_days, ",").alias("missing_days"))
    )


def vendor_feed_gaps(trips: DataFrame) -> DataFrame:
    """Find the largest feed gap (consecutive clock hours without a pickup) for each batch and vendor.

    Gaps are measured by other vendors' trip counts, so a low-traffic night is not a gap. `expected_trips` is that
    count times the vendor's share of the batch. `silent_from` is null for a gap at the start of the batch, and
    `silent_until` is null for a gap at the end.

    A vendor has a row for every batch from its first onward. If it had no gap, `other_trips` is 0. If it sent no
    trips, the gap spans the whole batch and its share is carried forward from its last batch with trips.
    """
    batch_window = Window.partitionBy(*BATCH_SCHEMA)
    vendor_window = Window.partitionBy(*BATCH_SCHEMA, "vendorid")
    cumulative_trips = F.sum("count").over(batch_window.orderBy("hour"))
    hourly_counts = (
        trips.where(all_not_null(["vendorid", PICKUP]))
        .groupBy(*BATCH_SCHEMA, "vendorid", hour_start(PICKUP).alias("hour"))
        .count()
        .withColumns(
            {
                "all_by_start": cumulative_trips
                - F.sum("count").over(Window.partitionBy(*BATCH_SCHEMA, "hour")),
                "all_by_end": cumulative_trips,
                "batch_trips": F.sum("count").over(batch_window),
                "share": F.sum("count").over(vendor_window)
                / F.sum("count").over(batch_window),
            }
        )
    )

    ordered_window = vendor_window.orderBy("hour")
    trips_at_gap_end = coalesce(
        lead("all_by_start").over(ordered_window), "batch_trips"
    )
    next_gap = _gap_struct(
        trips_at_gap_end - col("all_by_end"),
        expr("hour + INTERVAL 1 HOUR"),
        lead("hour").over(ordered_window),
    )
    leading_gap = when(
        row_number().over(ordered_window) == 1,
        _gap_struct(col("all_by_start"), lit(None), col("hour")),
    )
    largest_gap = F.max(when(col("gap.other_trips") > 0, col("gap")))
    vendor_gaps = (
        hourly_counts.withColumn("gap", greatest(next_gap, leading_gap))
        .groupBy(*BATCH_SCHEMA, "vendorid", "share", "batch_trips")
        .agg(
            coalesce(largest_gap, _gap_struct(lit(0), lit(None), lit(None))).alias(
                "gap"
            )
        )
    )
    vendor_gaps = materialize(vendor_gaps.select("*", "gap.*").drop("gap"))
    expected_trips = (col("other_trips") * col("share")).alias("expected_trips")
    return (
        vendor_gaps.unionByName(
            _find_missing_vendors(vendor_gaps), allowMissingColumns=True
        )
        .select(
            *BATCH_SCHEMA,
            "vendorid",
            "silent_from",
            "silent_until",
            "other_trips",
            expected_trips
        )
        .withColumn("is_outage", col("expected_trips") >= OUTAGE_MIN_EXPECTED_TRIPS)
    )


def _find_missing_vendors(vendor_gaps: DataFrame) -> DataFrame:
    """Given one row per batch and vendor, return the later batches missing each vendor, with its last known share."""
    end_exclusive = add_months(F.max(batch_start_date()).over(Window.partitionBy()), 1)
    next_seen = coalesce(
        lead(batch_start_date()).over(
            Window.partitionBy("vendorid").orderBy(*BATCH_SCHEMA)
        ),
        end_exclusive,
    )
    batches = vendor_gaps.select(
        *BATCH_SCHEMA,
        batch_start_date().alias("start"),
        col("batch_trips").alias("other_trips")
    )
    return (
        vendor_gaps.select(
            "vendorid",
            "share",
            batch_start_date().alias("last_seen"),
            next_seen.alias("seen_again"),
        )
        .withColumn(
            "start", explode(expr("sequence(last_seen, seen_again, INTERVAL 1 MONTH)"))
        )
        .where("start > last_seen AND start < seen_again")
        .join(batches.distinct(), "start")
    )


def _gap_struct(other_trips: Column, start: Column, end: Column) -> Column:
    return struct(
        other_trips.alias("other_trips"),
        start.alias("silent_from"),
        end.alias("silent_until"),
    )
