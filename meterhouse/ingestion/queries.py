"""Reports on landing files and the attempt log, run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.ingestion import files
from meterhouse.months import Month
from meterhouse.sources.inputs import read_input
from meterhouse.sources.lakehouse import create_scratch_lakehouse
from meterhouse.sources.landing import read_footers
from meterhouse.sources.scratch import create_scratch_folder


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its size, row count and column names, reading only its footer."""
    return files.build_file_inventory(
        read_footers(read_input(spark, data_dir, "landing_files"))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's files differ from the expected column names and types."""
    return files.build_schema_drift_report(
        read_footers(read_input(spark, data_dir, "landing_files"))
    )


def file_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file's most frequent pickup month differs from its labelled month."""
    return files.detect_file_month_mismatch(
        read_input(spark, data_dir, "landing_files")
    )


def read_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trips from all readable files into one schema, including files that would fail schema validation."""
    landing_files = read_input(spark, data_dir, "landing_files")
    return files.decode_into_table(
        landing_files, create_scratch_folder(spark, "decoded")
    ).trips


def read_bronze_month(
    spark: SparkSession, data_dir: str, year: int = 2026, month: int = 6
) -> DataFrame:
    """Write the raw trips to Bronze and read back a single month's partition."""
    target_month = Month(year, month)
    bronze = create_scratch_lakehouse(spark).bronze
    bronze.store(read_input(spark, data_dir, "raw_trips"))
    return bronze.read([target_month])
