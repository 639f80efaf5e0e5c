"""Trip validation rules and derived time columns.

Invalid trips are impossible and are quarantined. Suspicious trips are unusual but possible, so they are retained
and flagged. A rule that evaluates to null is not violated, and nothing is imputed, trimmed or deduplicated.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from meterhouse.functions.columns import all_not_null
from meterhouse.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds_sql,
    current_timestamp_when,
)
from meterhouse.operators.rules import RuleSet
from meterhouse.schemas import (
    DROPOFF,
    FLEX_FARE_NULL_COLUMNS,
    FLEX_FARE_PAYMENT,
    PICKUP,
    ROUTE_KEY,
    SILVER_SCHEMA,
)
from meterhouse.sources.settings import Settings

# A monthly file may contain pickups up to this many days before or after its month.
WINDOW_MARGIN_DAYS = 3
# Trips above these thresholds (distance in miles, fare in dollars) are flagged as suspicious.
SUSPICIOUS_THRESHOLDS = {"trip_distance": 100, "fare_amount": 500}

_PICKUP_EPOCH_SECONDS = epoch_seconds_sql(PICKUP)
_DURATION_SECONDS = f"({epoch_seconds_sql(DROPOFF)} - {_PICKUP_EPOCH_SECONDS})"

# Nearly every scan checks the window, so compare epoch seconds to avoid converting each pickup to a date.
_BATCH_START_DATE = "make_date(batch_year, batch_month, 1)"
_WINDOW_START = (
    f"(unix_date({_BATCH_START_DATE}) - {WINDOW_MARGIN_DAYS}) * {SECONDS_PER_DAY}L"
)
_WINDOW_END = f"(unix_date(last_day({_BATCH_START_DATE})) + {WINDOW_MARGIN_DAYS + 1}) * {SECONDS_PER_DAY}L"

OUT_OF_WINDOW = "pickup_datetime outside plausible month window"

# Rule order determines the order of the rejection reasons on a quarantined row.
REJECTION_RULES = RuleSet(
    {
        "negative fare_amount": "fare_amount < 0",
        "negative total_amount": "total_amount < 0",
        "dropoff before pickup": f"{DROPOFF} < {PICKUP}",
        OUT_OF_WINDOW: f"{_PICKUP_EPOCH_SECONDS} < {_WINDOW_START} OR {_PICKUP_EPOCH_SECONDS} >= {_WINDOW_END}",
        "negative passenger_count": "passenger_count < 0",
    }
)

SUSPICIOUS_RULES = RuleSet(
    {
        "long_distance": f"trip_distance > {SUSPICIOUS_THRESHOLDS['trip_distance']}",
        "high_fare": f"fare_amount > {SUSPICIOUS_THRESHOLDS['fare_amount']}",
        "zero_passengers": "passenger_count = 0",
    }
)

# Disabled by default; use `SUSPICIOUS_RULES | UNEXPECTED_NULL_RULES` to also flag unexpected nulls.
UNEXPECTED_NULL_RULES = RuleSet(
    {
        name: f"{name} IS NULL AND payment_type != {FLEX_FARE_PAYMENT}"
        for name in FLEX_FARE_NULL_COLUMNS
    }
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for rejecting and flagging trips. `invalid` uses raw columns; `suspicious` may also use time fields."""

    invalid: RuleSet = REJECTION_RULES
    suspicious: RuleSet = SUSPICIOUS_RULES

    @classmethod
    def from_settings(cls, settings: Settings) -> Self:
        return cls(
            REJECTION_RULES | RuleSet(settings.invalid),
            SUSPICIOUS_RULES | RuleSet(settings.suspicious),
        )


DEFAULT_CLEANING_RULES = CleaningRules()


def is_valid(rules: CleaningRules = DEFAULT_CLEANING_RULES) -> Column:
    """Return a non-null boolean column that is true when a raw trip violates no rejection rule."""
    return ~rules.invalid.any_hit()


def with_time_fields(raw: DataFrame) -> DataFrame:
    """Add the duration in minutes and the pickup's date, hour, weekday (Sunday is 1) and month."""
    return raw.selectExpr(
        "*",
        f"{_DURATION_SECONDS} / 60D AS trip_duration_minutes",
        f"date({PICKUP}) AS pickup_date",
        f"hour({PICKUP}) AS pickup_hour",
        f"dayofweek(date({PICKUP})) AS pickup_weekday",
        f"month(date({PICKUP})) AS pickup_month",
    )


def filter_valid_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the raw trips that violate no rejection rule, with the Silver schema."""
    valid_trips = with_time_fields(raw.where(is_valid(rules)))
    return valid_trips.withColumn(
        "is_suspicious", rules.suspicious.any_hit()
    ).selectExpr(*SILVER_SCHEMA)


def classify_trips(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Assign each raw trip a `layer` (silver or quarantine), leaving the other layer's classification columns null.

    Each row is validated against its own batch, so any number of months can be cleaned at once.
    """
    is_invalid = col("is_invalid")
    classification_columns = {
        "layer": when(is_invalid, "quarantine").otherwise("silver"),
        "is_suspicious": when(~is_invalid, rules.suspicious.any_hit()),
        "rejection_reason": when(is_invalid, rules.invalid.hit_names()),
        "pipeline_timestamp": current_timestamp_when(is_invalid),
    }
    evaluated_trips = with_time_fields(
        raw.withColumn("is_invalid", rules.invalid.any_hit())
    )
    return evaluated_trips.withColumns(classification_columns).drop("is_invalid")


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Add `duration_seconds` and return trips with non-null pickup and dropoff zones and a positive duration."""
    trips_with_zones = trips.where(all_not_null(ROUTE_KEY))
    return trips_with_zones.withColumn(
        "duration_seconds", expr(_DURATION_SECONDS)
    ).where("duration_seconds > 0")
