"""Detect duplicate trips, near-duplicates caused by clock drift, and reversals. No records are deleted."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    month,
    when,
    year,
    zeroifnull,
)

from meterhouse.cleaning.trips import DEFAULT_CLEANING_RULES, CleaningRules, is_valid
from meterhouse.functions.columns import all_not_null, varying_columns
from meterhouse.months import batch_start_date, collect_months
from meterhouse.operators.bloom import mark_possible_matches
from meterhouse.operators.copies import prefilter_duplicate_keys, find_duplicate_keys
from meterhouse.operators.key_search import extend_key
from meterhouse.operators.near_matches import cluster_near_intervals
from meterhouse.schemas import (
    BATCH_SCHEMA,
    DROPOFF,
    PICKUP,
    RIDE_KEY,
    ROUTE_KEY,
    TRIP_SCHEMA,
    TRIP_KEY,
)
from meterhouse.sources.scratch import materialize

# Columns most likely to distinguish trips with the same ride key (vendor, times and zones).
DISTINGUISHING_COLUMNS = (
    "fare_amount",
    "trip_distance",
    "payment_type",
    "tip_amount",
    "total_amount",
)

# Lengths of the `TRIP_KEY` prefixes to evaluate as candidate keys.
CANDIDATE_KEY_WIDTHS = [5, 7, 8]


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Return each duplicated trip record with its occurrence count, batches and earliest batch."""
    return find_duplicate_keys(raw, TRIP_SCHEMA, collect_months(raw))


def key_collision_levels(trips: DataFrame) -> DataFrame:
    """Count distinct keys, colliding keys and colliding trips for each candidate key.

    Only trips that collide on the narrowest key can collide on a wider one, so only those are grouped.
    The distinct key count is the total trip count minus n - 1 for each key shared by n trips.
    """
    duplicate_candidates = materialize(
        prefilter_duplicate_keys(trips.select(*TRIP_KEY), RIDE_KEY)
    )
    collisions = [
        duplicate_candidates.groupBy(*TRIP_KEY[:width])
        .count()
        .where("count > 1")
        .select(lit(width), 1 - col("count"), lit(1), "count")
        for width in CANDIDATE_KEY_WIDTHS
    ]
    baseline_counts = trips.agg(count("*").alias("distinct_keys")).select(
        explode(lit(CANDIDATE_KEY_WIDTHS)).alias("key_fields"),
        "distinct_keys",
        lit(0).alias("colliding_keys"),
        lit(0).alias("colliding_trips"),
    )
    partial_counts = reduce(DataFrame.union, collisions, baseline_counts)
    return partial_counts.groupBy("key_fields").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def key_collision_report(trips: DataFrame) -> DataFrame:
    """Return each ride key shared by multiple trips, with the columns in which those trips differ."""
    differing_fields = varying_columns(DISTINGUISHING_COLUMNS).alias("differing_fields")
    return (
        trips.groupBy(*RIDE_KEY)
        .agg(count("*").alias("trips"), differing_fields)
        .where("trips > 1")
    )


def trip_key_search(trips: DataFrame) -> DataFrame:
    """Find the columns that best distinguish trips with the same ride key, to help review `TRIP_KEY`."""
    return extend_key(
        trips, RIDE_KEY, [name for name in TRIP_SCHEMA if name not in RIDE_KEY]
    )


def near_duplicate_groups(trips: DataFrame, seconds: int = 5) -> DataFrame:
    """Cluster trips per vendor and route, transitively linking those with pickups and dropoffs within `seconds`."""
    group_keys = ("vendorid", *ROUTE_KEY)
    clusters = cluster_near_intervals(trips, group_keys, PICKUP, DROPOFF, seconds)
    return clusters.toDF(
        *group_keys, "first_pickup", "first_dropoff", "last_pickup", "trips"
    )


def reversal_matching(raw: DataFrame) -> DataFrame:
    """Count matched and unmatched reversals (negative charges) per batch, and sum the reversed revenue.

    A reversal cancels one row in the same batch with the same ride key and the opposite total. Counting positive
    and negative totals per key gives the number of pairs without a self-join. Reversals are rare, so rows that
    can't match one have their key set to null before the shuffle and are aggregated as one group per batch.
    """
    total = col("total_amount")
    pair_count = col("pairs")
    charge_key = [*RIDE_KEY, "amount"]
    charges = raw.select(*BATCH_SCHEMA, *RIDE_KEY, total, F.abs(total).alias("amount"))
    marked_charges = mark_possible_matches(
        charges, charges.where(total < 0), [*BATCH_SCHEMA, *charge_key]
    )
    by_charge = marked_charges.groupBy(
        *BATCH_SCHEMA,
        *(when(col("may_match"), col(name)).alias(name) for name in charge_key)
    )
    sign_counts = by_charge.agg(
        count_if(total < 0).alias("refunds"), count_if(total > 0).alias("charges")
    )
    return (
        sign_counts.withColumn(
            "pairs",
            when(all_not_null(RIDE_KEY), least("refunds", "charges")).otherwise(0),
        )
        .groupBy(*BATCH_SCHEMA)
        .agg(
            F.sum("refunds").alias("reversals"),
            F.sum(pair_count).alias("matched_reversals"),
            (F.sum("refunds") - F.sum(pair_count)).alias("unmatched_reversals"),
            zeroifnull(F.sum(pair_count * col("amount"))).alias("reversed_amount"),
        )
    )


def net_revenue_bridge(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Reconcile the warehouse's reported revenue to net revenue for each batch.

    Cleaning retains duplicate charges, and quarantines a reversal but retains the charge it cancels.
    Valid rows with the same ride key and total are deduplicated across batches. The charge is attributed to the
    earliest batch, and each duplicate counts as `resent_revenue` in its own batch. The deduplicated charge counts as
    `reversed_revenue` if any batch contains its reversal. Valid rows with a null key column are never deducted.
    """
    total = col("total_amount")
    amount = col("amount")
    valid_total = when(is_valid(rules), total)
    charges = raw.select(
        *RIDE_KEY,
        batch_start_date().alias("start"),
        F.abs(total).alias("amount"),
        valid_total.alias("kept"),
        total
    )
    matchable_total = when(all_not_null(RIDE_KEY), col("kept"))
    charge_key = [*RIDE_KEY, "amount"]
    # Grouping sets compute the per-charge and per-batch aggregates in one scan and one shuffle.
    aggregates = charges.groupingSets(
        [charge_key, ["start"]], *charge_key, "start"
    ).agg(
        F.sum("kept").alias("reported"),
        F.sum(matchable_total).alias("recognised"),
        F.min(when(matchable_total.isNotNull(), col("start"))).alias("first_start"),
        bool_or(total < 0).alias("is_reversed"),
    )
    is_batch_row = isnotnull("start")
    batch_start = coalesce("start", "first_start")
    by_batch = aggregates.where(batch_start.isNotNull()).groupBy(
        year(batch_start).alias("batch_year"), month(batch_start).alias("batch_month")
    )
    revenue_components = by_batch.agg(
        F.sum(when(is_batch_row, col("reported"))).alias("reported_revenue"),
        F.round(
            F.sum(when(is_batch_row, col("recognised")).otherwise(-amount)), 6
        ).alias("resent_revenue"),
        F.sum(when(col("is_reversed"), amount)).alias("reversed_revenue"),
    )
    return revenue_components.fillna(0).selectExpr(
        "*", "reported_revenue - resent_revenue - reversed_revenue AS net_revenue"
    )
