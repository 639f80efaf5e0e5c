"""Multi-layer pipelines that read a directory of input tables and run in a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.monitoring import layers
from meterhouse.months import count_by_month, collect_months
from meterhouse.operators.joins import join_dimension, full_outer_join_all
from meterhouse.plans import reissues
from meterhouse.plans.backfill import backfill
from meterhouse.plans.dashboards import replace_totals
from meterhouse.plans.traced_load import load_with_lineage
from meterhouse.reports.demand import daily_trip_metrics
from meterhouse.schemas import BATCH_SCHEMA, RUN_SCHEMA
from meterhouse.sources.inputs import read_input
from meterhouse.sources.lakehouse import create_scratch_lakehouse
from meterhouse.sources.scratch import materialize


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months in one run and return the recorded input, valid, rejected and flagged row counts."""
    lake = create_scratch_lakehouse(spark, read_input(spark, data_dir, "raw_trips"))
    months = lake.bronze.months()
    metrics = backfill(lake, months[0], months[-1]) if months else lake.backfills.read()
    return metrics.drop(*RUN_SCHEMA)


def detect_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reissued months differ in content from Bronze."""
    raw = read_input(spark, data_dir, "raw_trips")
    reissued = read_input(spark, data_dir, "reissued_trips")
    return reissues.detect_changed_months(raw, reissued)


def reissue_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip records that reissued months added or removed, or whose duplicate count changed."""
    raw = read_input(spark, data_dir, "raw_trips")
    reissued = read_input(spark, data_dir, "reissued_trips")
    return reissues.reissue_row_changes(raw, reissued)


def reissue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rides corrected, added and removed in each reissued month, with the change in amounts."""
    raw = read_input(spark, data_dir, "raw_trips")
    reissued = read_input(spark, data_dir, "reissued_trips")
    return reissues.reissue_corrections(raw, reissued)


def replace_reissued_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid trips, overwrite the reissued months, and return each batch's row counts before and after."""
    raw = read_input(spark, data_dir, "raw_trips")
    staging = create_scratch_lakehouse(spark).staging
    staging.overwrite(filter_valid_trips(raw))
    before = materialize(count_by_month(staging.read(), "rows_before"))
    issues = reissues.stage_latest_issues(
        staging, read_input(spark, data_dir, "reissued_trips")
    )

    after = (
        staging.read()
        .groupBy(*BATCH_SCHEMA)
        .agg(count("*").alias("rows_after"), F.sum("total_amount").alias("revenue"))
    )
    metrics = full_outer_join_all(
        BATCH_SCHEMA,
        raw.select(*BATCH_SCHEMA).distinct(),
        reissues.build_issue_table(spark, issues),
        before,
        after,
    )
    return metrics.fillna(0, ["rows_before", "rows_after"])


def trace_trip_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid landing file through to the fact table, and return each row's recorded source and destination."""
    lake = create_scratch_lakehouse(spark)
    load_with_lineage(lake, read_input(spark, data_dir, "landing_files"))
    return lake.lineage.read().drop("bronze_file")
