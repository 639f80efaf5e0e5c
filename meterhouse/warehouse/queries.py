"""Warehouse loads, models and tests, run on a directory of input tables and written to a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.months import collect_months
from meterhouse.schemas import STAGING_SCHEMA
from meterhouse.sources.bulk_csv import read_bulk_csv, write_bulk_csv
from meterhouse.sources.inputs import read_input
from meterhouse.sources.lakehouse import create_scratch_lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.warehouse import models, usage, zone_editions


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup from `data_dir` with warehouse column names."""
    return models.stg_zones(read_input(spark, data_dir, "zone_lookup"))


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging rows as bulk-load CSV and read them back."""
    path = f"{create_scratch_folder(spark, 'export')}/stg_taxi_trips"
    write_bulk_csv(read_valid_trips(spark, data_dir), path)
    return read_bulk_csv(spark, path, STAGING_SCHEMA)


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips with warehouse column names and a hashed trip id."""
    return models.stg_trips(read_valid_trips(spark, data_dir))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips joined to their pickup and dropoff zones."""
    return models.enriched_trips(
        stg_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, one row per valid trip, and return it."""
    table = create_scratch_lakehouse(spark).fact_trips
    table.overwrite(models.fact_trips(stg_trips(spark, data_dir)))
    return table.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension for the range of pickup dates and return it."""
    table = create_scratch_lakehouse(spark).dim_date
    table.overwrite(models.dim_date(read_valid_trips(spark, data_dir)))
    return table.read()


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone dimension and return it."""
    table = create_scratch_lakehouse(spark).dim_zone
    table.overwrite(read_zones(spark, data_dir))
    return table.read()


def dim_payment_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment dimension and return the trip count for each code."""
    table = create_scratch_lakehouse(spark).dim_payment
    table.overwrite(models.dim_payment(spark).coalesce(1))
    return usage.payment_usage(table.read(), read_valid_trips(spark, data_dir))


def dim_vendor_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension and return monthly trip counts for each vendor."""
    table = create_scratch_lakehouse(spark).dim_vendor
    table.overwrite(models.dim_vendor(spark).coalesce(1))
    return usage.vendor_usage(table.read(), read_input(spark, data_dir, "raw_trips"))
