"""Input tables, each stored as `<name>.parquet` in a data directory and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse import schemas

INPUT_TABLES = {
    "raw_trips": schemas.RAW_TRIPS_SCHEMA,
    "reissued_trips": schemas.REISSUED_TRIPS_SCHEMA,
    "landing_files": schemas.LANDING_FILES_SCHEMA,
    "ingestion_log": schemas.INGESTION_LOG_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "zone_csv_lines": schemas.ZONE_CSV_LINES_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table stored as either a single file or a directory of files."""
    columns = INPUT_TABLES[table_name]
    return (
        spark.read.schema(schemas.to_ddl(columns))
        .parquet(f"{data_dir}/{table_name}.parquet")
        .selectExpr(*columns)
    )
