"""Tables and storage paths for each lakehouse layer."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from meterhouse import schemas
from meterhouse.months import Month
from meterhouse.sources.attempt_log import AttemptLog
from meterhouse.sources.bronze import Bronze
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.progress import ProgressTracker
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.settings import SETTINGS_FILE, Settings, read_settings
from meterhouse.sources.tables import MonthlyTable, Table


class Lakehouse:
    """All layers under one root directory. Instantiation writes nothing, and only one job may write at a time.

    If `raw` is given, Bronze inherits that raw trips table and reads it in place.
    """

    def __init__(self, spark: SparkSession, root: str, raw: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.log = AttemptLog(spark, f"{root}/ingestion_log")
        self.progress = ProgressTracker(spark, f"{root}/progress")
        self.bronze = Bronze(spark, f"{root}/bronze", raw)
        self.applied_issues = Table(
            spark, f"{root}/applied_issues", schemas.APPLIED_ISSUES_SCHEMA
        )
        self.refused_issues = Table(
            spark, f"{root}/refused_issues", schemas.REJECTED_ISSUES_SCHEMA
        )

        # Silver and quarantine are partitions of one dataset, so a single pass over Bronze writes both.
        self.cleaned = Table(
            spark, f"{root}/cleaned", schemas.CLEANED, ("layer", *schemas.BATCH_SCHEMA)
        )
        self.silver = MonthlyTable(
            spark, f"{root}/cleaned/layer=silver", schemas.SILVER_SCHEMA
        )
        self.quarantine = MonthlyTable(
            spark, f"{root}/cleaned/layer=quarantine", schemas.QUARANTINE_SCHEMA
        )

        self.staging = MonthlyTable(
            spark, f"{root}/warehouse/stg_taxi_trips", schemas.STAGING_SCHEMA
        )
        self.zone_seed = Table(
            spark, f"{root}/warehouse/zone_seed", schemas.ZONES_SCHEMA
        )
        # Hex trip IDs make up half the fact table. Zstandard halves their size, while Snappy does not compress them.
        self.fact_trips = MonthlyTable(
            spark,
            f"{root}/warehouse/fact_trips",
            schemas.FACT_TRIPS_SCHEMA,
            compression="zstd",
        )
        self.lineage = MonthlyTable(
            spark, f"{root}/warehouse/trip_lineage", schemas.LINEAGE_SCHEMA
        )
        self.pickup_dates = MonthlyTable(
            spark, f"{root}/warehouse/pickup_dates", schemas.PICKUP_DATES_SCHEMA
        )
        self.dim_date = Table(
            spark, f"{root}/warehouse/dim_date", schemas.DIM_DATE_SCHEMA
        )
        self.dim_zone = Table(spark, f"{root}/warehouse/dim_zone", schemas.ZONES_SCHEMA)
        self.dim_payment = Table(
            spark, f"{root}/warehouse/dim_payment", schemas.DIM_PAYMENT_SCHEMA
        )
        self.dim_vendor = Table(
            spark, f"{root}/warehouse/dim_vendor", schemas.DIM_VENDOR_SCHEMA
        )
        self.hourly_totals = MonthlyTable(
            spark, f"{root}/warehouse/hourly_totals", schemas.HOURLY_TOTALS_SCHEMA
        )
        self.route_totals = MonthlyTable(
            spark, f"{root}/warehouse/route_totals", schemas.ROUTE_TOTALS_SCHEMA
        )

        self.backfills = Table(
            spark,
            f"{root}/monitoring/backfills",
            schemas.RUN_SCHEMA | schemas.CLEANING_METRICS_SCHEMA,
        )
        self.monthly_runs = Table(
            spark,
            f"{root}/monitoring/monthly_runs",
            schemas.RUN_SCHEMA | schemas.MONTH_OUTCOMES_SCHEMA,
        )
        self.test_results = Table(
            spark,
            f"{root}/monitoring/test_results",
            schemas.RUN_SCHEMA | schemas.TEST_RESULTS_SCHEMA,
        )
        self.turned_away_files = Table(
            spark,
            f"{root}/monitoring/turned_away",
            schemas.RUN_SCHEMA | schemas.FILE_VALIDATION_SCHEMA,
        )

    @cached_property
    def settings(self) -> Settings:
        """Additional rules and tests from the optional settings file in the root directory."""
        if not Folder(self.spark, self.root).exists(SETTINGS_FILE):
            return Settings()
        return read_settings(self.spark, f"{self.root}/{SETTINGS_FILE}")

    def months(self) -> list[Month]:
        """Return every month that is in Bronze or has reached a downstream stage."""
        return sorted({*self.bronze.months(), *self.progress.stages()})

    def mart(self, name: str, columns: schemas.Columns) -> Table:
        if not name.isidentifier():
            raise ValueError(
                f"A mart's name is made of letters, digits and underscores, unlike {name!r}"
            )
        return Table(self.spark, f"{self.root}/marts/{name}", columns)

    def publish_mart(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dashboard data mart with `df` and return the stored rows."""
        mart = self.mart(name, dict(df.dtypes))
        mart.overwrite(df)
        return mart.read()


def create_scratch_lakehouse(
    spark: SparkSession, raw: DataFrame | None = None
) -> Lakehouse:
    """Create a lakehouse in the shared scratch directory, so jobs can run without affecting a real one."""
    return Lakehouse(spark, create_scratch_folder(spark, "lakehouse"), raw)
