"""Data quality reports on what the cleaning rules detect and miss.

Functions that take `raw` expect uncleaned trips; those that take `trips` expect the Silver schema.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from meterhouse.cleaning.trips import (
    REJECTION_RULES,
    DEFAULT_CLEANING_RULES,
    SUSPICIOUS_RULES,
    UNEXPECTED_NULL_RULES,
    CleaningRules,
    is_valid,
    with_time_fields,
)
from meterhouse.functions.columns import all_not_null
from meterhouse.operators.rules import RuleSet
from meterhouse.schemas import BATCH_SCHEMA, CHARGE_COLUMNS, DROPOFF, PICKUP

# Candidate rules to profile before deciding which should become rejection rules.
CANDIDATE_RULES = RuleSet(
    {
        "negative_fare": "fare_amount < 0",
        "negative_distance": "trip_distance < 0",
        "negative_total": "total_amount < 0",
        "dropoff_before_pickup": f"{DROPOFF} < {PICKUP}",
        "no_passengers": "passenger_count <= 0",
    }
)

# The default rules, extended to cover the gaps found by the audits below.
STRICT_RULES = CleaningRules(
    REJECTION_RULES
    | RuleSet(
        {
            "negative trip_distance": "trip_distance < 0",
            "negative tip_amount": "tip_amount < 0",
        }
    ),
    SUSPICIOUS_RULES
    | UNEXPECTED_NULL_RULES
    | RuleSet(
        {
            "meter_only": "trip_distance = 0 AND fare_amount > 0",
            "zero_duration": "trip_duration_minutes = 0",
        }
    ),
)

# Maps each assertion name to the measure that must be non-negative.
ASSERTED_MEASURES = {
    "positive_revenue": "total_amount",
    "valid_trip_duration": "trip_duration_minutes",
}

_AMOUNT_TOLERANCE = 0.005


def rule_hit_counts(raw: DataFrame, rules: RuleSet = CANDIDATE_RULES) -> DataFrame:
    """Count input rows and violations of each rule per batch. A row may violate several rules."""
    return raw.groupBy(*BATCH_SCHEMA).agg(
        count("*").alias("input_rows"), *rules.hit_counts()
    )


def rejection_reason_counts(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count rejected rows per batch and combination of rejection reasons, with their share of the batch."""
    reason = when(rules.invalid.any_hit(), rules.invalid.hit_names())
    return (
        raw.groupBy(*BATCH_SCHEMA, reason.alias("rejection_reason"))
        .agg(count("*").alias("rejected_rows"))
        .withColumn(
            "batch_share",
            col("rejected_rows")
            / F.sum("rejected_rows").over(Window.partitionBy(*BATCH_SCHEMA)),
        )
        .where("rejection_reason IS NOT NULL")
    )


def compute_rule_change_impact(
    raw: DataFrame, current_rules: CleaningRules, proposed_rules: CleaningRules
) -> DataFrame:
    """Total the trips and revenue per batch that the proposed rules reclassify as `kept`, `flagged` or `rejected`."""

    def classify(rules: CleaningRules) -> Column:
        return (
            when(rules.invalid.any_hit(), "rejected")
            .when(rules.suspicious.any_hit(), "flagged")
            .otherwise("kept")
        )

    return (
        with_time_fields(raw)
        .groupBy(
            *BATCH_SCHEMA,
            classify(current_rules).alias("current_verdict"),
            classify(proposed_rules).alias("proposed_verdict"),
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "batch_share",
            col("trips") / F.sum("trips").over(Window.partitionBy(*BATCH_SCHEMA)),
        )
        .where("current_verdict != proposed_verdict")
    )


def suspicious_trip_summary(
    trips: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Summarize suspicious trips per batch and vendor: counts by rule, total count and revenue."""
    return trips.groupBy(*BATCH_SCHEMA, "vendorid").agg(
        count("*").alias("trips"),
        *rules.suspicious.hit_counts(),
        count_if("is_suspicious").alias("suspicious_trips"),
        F.sum(when(col("is_suspicious"), col("total_amount"))).alias(
            "suspicious_revenue"
        ),
    )


def unexpected_null_trips(trips: DataFrame) -> DataFrame:
    """Return non-flex-fare trips with nulls in columns that should only be null for flex fares."""
    null_columns = UNEXPECTED_NULL_RULES.hit_names(",").alias("null_columns")
    flagged_trips = trips.where(UNEXPECTED_NULL_RULES.any_hit())
    return flagged_trips.select(
        *BATCH_SCHEMA, "vendorid", PICKUP, "pulocationid", "payment_type", null_columns
    )


def zero_length_trips(trips: DataFrame) -> DataFrame:
    """Count meter-only (zero distance, positive fare) and zero-duration trips per vendor and payment type."""
    is_meter_only = (col("trip_distance") == 0) & (col("fare_amount") > 0)
    is_zero_duration = col("trip_duration_minutes") == 0
    return trips.groupBy("vendorid", "payment_type").agg(
        count("*").alias("trips"),
        count_if(is_meter_only).alias("meter_only_trips"),
        count_if(is_zero_duration).alias("zero_duration_trips"),
        count_if(is_meter_only & is_zero_duration).alias("both_trips"),
        F.sum(when(is_meter_only, col("fare_amount"))).alias("meter_only_fares"),
    )


def charge_reconciliation(trips: DataFrame) -> DataFrame:
    """Reconcile trip totals against itemised charges, grouped by batch, vendor and likely cause of any mismatch.

    `gap` is totals minus charges. `finding` is the first match among: `no_total`; `adds_up`;
    `surcharge_not_billed`, when only the congestion surcharge is missing from the total; `charges_not_itemised`,
    when the total is higher and at least one charge is null; otherwise `unexplained`.
    """
    gap = col("gap")
    finding = (
        when(gap.isNull(), "no_total")
        .when(F.abs(gap) < _AMOUNT_TOLERANCE, "adds_up")
        .when(
            F.abs(gap + col("congestion_surcharge")) < _AMOUNT_TOLERANCE,
            "surcharge_not_billed",
        )
        .when((gap > 0) & ~all_not_null(CHARGE_COLUMNS), "charges_not_itemised")
        .otherwise("unexplained")
    )
    return (
        trips.withColumn(
            "gap", col("total_amount") - sum(map(zeroifnull, CHARGE_COLUMNS))
        )
        .groupBy(*BATCH_SCHEMA, "vendorid", finding.alias("finding"))
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.round(F.sum(gap), 2).alias("gap"),
        )
    )


def check_assertions(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Check per batch that revenue and duration are non-negative, both in Bronze and among valid trips.

    Zero values pass and are counted separately.
    """
    layer_filters = {"bronze": lit(True), "fact": col("is_valid")}
    results = [
        struct(
            lit(layer).alias("layer"),
            lit(assertion).alias("assertion"),
            count_if(in_layer).alias("checked_rows"),
            count_if(in_layer & (col(measure) < 0)).alias("failures"),
            count_if(in_layer & (col(measure) == 0)).alias("zero_rows"),
        )
        for layer, in_layer in layer_filters.items()
        for assertion, measure in ASSERTED_MEASURES.items()
    ]
    return (
        with_time_fields(raw)
        .withColumn("is_valid", is_valid(rules))
        .groupBy(*BATCH_SCHEMA)
        .agg(array(*results).alias("results"))
        .select(*BATCH_SCHEMA, inline("results"))
        .withColumn("status", when(col("failures") == 0, "pass").otherwise("fail"))
    )
