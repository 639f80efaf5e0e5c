"""Register tables and marts in the Spark catalog so that dashboards and notebooks can query them."""

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from meterhouse.schemas import to_ddl
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.tables import Table
from meterhouse.warehouse.star_schema import STAGING_SOURCE, TABLES


def publish_to_catalog(lake: Lakehouse, database: str) -> list[str]:
    """Register the staging, quarantine, star schema and mart tables in a database and return their names.

    They are external tables, so dropping one deletes no data. Existing tables keep their definitions and only
    have their partition and file metadata refreshed, so call this after every run.
    """
    spark = lake.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)", {"database": database}
    )

    tables = {STAGING_SOURCE: lake.staging, "quarantine": lake.quarantine}
    tables |= {name: getattr(lake, name) for name in TABLES}
    for name, table in tables.items():
        _register_table(f"{database}.{name}", table)

    marts = Folder(spark, f"{lake.root}/marts")
    published = list(tables)
    for name in sorted(marts.glob("[a-z]*")):
        if _register_mart(spark, f"{database}.{name}", f"{marts.uri}/{name}"):
            published.append(name)

    for name in published:
        _refresh_table_metadata(spark, f"{database}.{name}")
    return published


def _register_table(name: str, table: Table) -> None:
    table.create()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    location = table.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    definition = f"({to_ddl(table.columns)}) USING parquet {partition_clause} LOCATION '{location}'"
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {definition}", {"name": name}
    )


def _register_mart(spark: SparkSession, name: str, path: str) -> bool:
    """Register a mart, inferring its schema. Return False if it has no files, e.g. a stream with no output yet."""
    try:
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path, "parquet")
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return False
    return True


def _refresh_table_metadata(spark: SparkSession, name: str) -> None:
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
