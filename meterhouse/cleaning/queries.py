"""Cleaning and audit queries over a directory of input tables. Layers are written to a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning import audits, outliers, repeats, strays
from meterhouse.cleaning.trips import DEFAULT_CLEANING_RULES, filter_valid_trips
from meterhouse.sources.inputs import read_input
from meterhouse.sources.lakehouse import create_scratch_lakehouse


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips in `data_dir` and return the valid ones with the Silver schema."""
    return filter_valid_trips(read_input(spark, data_dir, "raw_trips"))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each candidate business rule in each month's raw rows."""
    return audits.rule_hit_counts(read_input(spark, data_dir, "raw_trips"))


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per month and combination of rejection reasons."""
    return audits.rejection_reason_counts(read_input(spark, data_dir, "raw_trips"))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the trips and revenue that the strict rules would newly flag or reject in each month."""
    return audits.compute_rule_change_impact(
        read_input(spark, data_dir, "raw_trips"),
        DEFAULT_CLEANING_RULES,
        audits.STRICT_RULES,
    )


def out_of_window_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-window trips per batch and actual pickup month."""
    return strays.out_of_window_trips(read_input(spark, data_dir, "raw_trips"))


def recoverable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid out-of-window trips missing from their pickup month, reassigned to that month's batch."""
    return strays.recoverable_trips(read_input(spark, data_dir, "raw_trips"))


def suspicious_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspicious trips and their revenue per month and vendor."""
    return audits.suspicious_trip_summary(read_valid_trips(spark, data_dir))


def unexpected_null_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-flex-fare trips with nulls that only flex fares should have."""
    return audits.unexpected_null_trips(read_valid_trips(spark, data_dir))


def zero_length_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meter-only and zero-duration trips per vendor and payment type."""
    return audits.zero_length_trips(read_valid_trips(spark, data_dir))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals against itemised charges and classify mismatches per month and vendor."""
    return audits.charge_reconciliation(read_valid_trips(spark, data_dir))


def check_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that revenue and duration are non-negative before and after cleaning."""
    return audits.check_assertions(read_input(spark, data_dir, "raw_trips"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw records within or across months."""
    return repeats.duplicate_trips(read_input(spark, data_dir, "raw_trips"))


def key_collision_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count colliding trips for candidate keys of five, seven and eight columns."""
    return repeats.key_collision_levels(read_valid_trips(spark, data_dir))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collisions on the ride key (vendor, times and zones) and the columns that differ."""
    return repeats.key_collision_report(read_valid_trips(spark, data_dir))


def trip_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find which columns to add to the ride key, and in what order, to maximize uniqueness."""
    return repeats.trip_key_search(read_valid_trips(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of near-duplicate records that were probably resent with clock drift."""
    return repeats.near_duplicate_groups(read_valid_trips(spark, data_dir))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match negative charges to the trips they reverse and summarize per month."""
    return repeats.reversal_matching(read_input(spark, data_dir, "raw_trips"))


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue as reported revenue minus duplicate and reversed charges."""
    return repeats.net_revenue_bridge(read_input(spark, data_dir, "raw_trips"))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly IQR bounds for distance and fare, and count outliers by bound and by fixed threshold."""
    return outliers.outlier_fences(read_valid_trips(spark, data_dir))


def clipped_fare_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped fare bounds for each rate code."""
    return outliers.clipped_fare_bounds(read_valid_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that took more than three times their route's median duration."""
    return outliers.route_duration_outliers(read_valid_trips(spark, data_dir))
