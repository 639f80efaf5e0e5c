"""Profiling queries over the raw trips in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.operators.sampling import stratified_sample
from meterhouse.profiling import trips
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.inputs import read_input


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw rows of each month, ordered by pickup time."""
    return trips.preview_trips(read_input(spark, data_dir, "raw_trips"))


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return a deterministic stratified sample of raw rows that covers every month and payment type."""
    return stratified_sample(
        read_input(spark, data_dir, "raw_trips"),
        [*BATCH_SCHEMA, "payment_type"],
        fraction,
        seed,
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of nulls per raw column and month."""
    return trips.profile_nulls(read_input(spark, data_dir, "raw_trips"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric raw column."""
    return trips.profile_numeric(read_input(spark, data_dir, "raw_trips"))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 99th percentile of the distance and monetary columns per month."""
    return trips.approx_numeric_profile(read_input(spark, data_dir, "raw_trips"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables of the payment, rate and vendor codes."""
    return trips.value_counts(read_input(spark, data_dir, "raw_trips"))


def null_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type and vendor distributions of rows with and without a passenger count."""
    return trips.null_cluster_profile(read_input(spark, data_dir, "raw_trips"))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of null columns with its most closely associated payment, rate or vendor code."""
    return trips.null_patterns(read_input(spark, data_dir, "raw_trips"))


def request_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each value of the undocumented `request_source` column, including its batch range and vendor count."""
    return trips.request_source_profile(read_input(spark, data_dir, "raw_trips"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of trip keys and routes, per month and overall."""
    return trips.approx_distinct_counts(read_valid_trips(spark, data_dir))
