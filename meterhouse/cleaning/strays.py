"""Report on trips delivered in the wrong monthly batch and identify those that can be recovered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, month, to_date, year

from meterhouse.cleaning.trips import (
    OUT_OF_WINDOW,
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    filter_valid_trips,
)
from meterhouse.months import in_months, collect_months
from meterhouse.operators.joins import null_safe_join
from meterhouse.schemas import (
    BATCH_SCHEMA,
    PICKUP,
    SILVER_SCHEMA,
    TRIP_SCHEMA,
    TRIP_KEY,
)
from meterhouse.sources.scratch import materialize

_PICKUP_MONTH_COLUMNS = ["pickup_year", "pickup_month"]


def _get_out_of_window_trips(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    pickup_date = to_date(PICKUP)
    out_of_window_rows = raw.where(rules.invalid.conditions[OUT_OF_WINDOW])
    return out_of_window_rows.withColumns(
        {"pickup_year": year(pickup_date), "pickup_month": month(pickup_date)}
    )


def out_of_window_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count out-of-window trips per batch and actual pickup month.

    Otherwise valid trips from a nearby month with its own batch are late-arriving data; pickups that are
    decades off indicate a faulty clock.
    """
    is_otherwise_valid = ~rules.invalid.without(OUT_OF_WINDOW).any_hit()
    batches = (
        raw.select(*BATCH_SCHEMA)
        .distinct()
        .toDF(*_PICKUP_MONTH_COLUMNS)
        .withColumn("is_batch", lit(True))
    )
    return (
        _get_out_of_window_trips(raw, rules)
        .groupBy(*BATCH_SCHEMA, *_PICKUP_MONTH_COLUMNS)
        .agg(
            count("*").alias("trips"),
            count_if(is_otherwise_valid).alias("otherwise_valid"),
        )
        .join(batches, _PICKUP_MONTH_COLUMNS, "left")
        .selectExpr(
            *BATCH_SCHEMA,
            *_PICKUP_MONTH_COLUMNS,
            "trips",
            "(batch_year - pickup_year) * 12 + batch_month - pickup_month AS months_late",
            "otherwise_valid",
            "is_batch IS NOT NULL AS has_own_batch",
        )
    )


def recoverable_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return trips quarantined only for being out of window, as Silver rows reassigned to their pickup month.

    That month must have a batch, which excludes faulty timestamps. Trips whose key matches an existing valid trip
    are also excluded, so appending the result won't double-count them. Exact duplicates are returned once.
    """
    reassigned_trips = _get_out_of_window_trips(raw, rules).selectExpr(
        *TRIP_SCHEMA, "pickup_year AS batch_year", "pickup_month AS batch_month"
    )
    candidates = materialize(
        filter_valid_trips(
            reassigned_trips.where(in_months(collect_months(raw))), rules
        ).distinct()
    )
    # Prefilter with a semi join to avoid shuffling all valid trips, provided the candidate set is small.
    valid_keys = filter_valid_trips(raw, rules).select(*TRIP_KEY)
    existing_keys = null_safe_join(
        valid_keys, candidates.select(*TRIP_KEY), TRIP_KEY, "left_semi"
    ).distinct()
    return null_safe_join(candidates, existing_keys, TRIP_KEY, "left_anti").selectExpr(
        *SILVER_SCHEMA
    )
