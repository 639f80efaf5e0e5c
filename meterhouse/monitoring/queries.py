"""Monitoring queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.monitoring import completeness, drift
from meterhouse.sources.inputs import read_input


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing days per month for the original delivery (null `issue_no`) and each reissue."""
    raw_trips = read_input(spark, data_dir, "raw_trips")
    reissued_trips = read_input(spark, data_dir, "reissued_trips")
    return completeness.compute_month_coverage(
        raw_trips.unionByName(reissued_trips, allowMissingColumns=True)
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's largest feed gap per month and whether it is statistically significant."""
    return completeness.vendor_feed_gaps(read_valid_trips(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in numeric and categorical columns."""
    return drift.distribution_drift(read_valid_trips(spark, data_dir))
