"""Lakehouse maintenance jobs: reprocess historical months and compact Silver."""

from functools import partial

from pyspark.sql import DataFrame

from meterhouse.cleaning.clean import clean_months
from meterhouse.ingestion.attempts import ingested_months
from meterhouse.plans.stages import try_stage
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.attempt_log import FAILED, SUCCESS
from meterhouse.sources.compaction import TARGET_FILE_BYTES, compact
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import literal_table
from meterhouse.warehouse.staging import load_months

STEP_OUTCOMES_SCHEMA = BATCH_SCHEMA | dict.fromkeys(
    ("clean_status", "load_status", "clean_error", "load_error"), "string"
)
COMPACTION_SCHEMA = BATCH_SCHEMA | dict.fromkeys(
    ("files_before", "bytes_before", "files_after", "largest_file_bytes"), "bigint"
)


def reprocess_ingested_months(lake: Lakehouse) -> DataFrame:
    """Rerun the clean and load steps for every month logged as ingested, and return both outcomes per month.

    The log may list months whose partitions no longer exist. A step with missing input fails for that month only and
    deletes nothing. Loading runs even if cleaning fails, since Silver may still hold a month missing from Bronze.
    """
    months = sorted(ingested_months(lake.log.read()))
    clean_errors = try_stage(partial(clean_months, lake), months, Stage.CLEANED)
    load_errors = try_stage(partial(load_months, lake), months, Stage.LOADED)
    outcomes = []
    for month in months:
        errors = clean_errors.get(month), load_errors.get(month)
        outcomes.append(
            (*month, *(FAILED if error else SUCCESS for error in errors), *errors)
        )
    return literal_table(lake.spark, outcomes, STEP_OUTCOMES_SCHEMA)


def compact_silver(lake: Lakehouse, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact Silver partitions as needed, and return each month's file statistics before and after; see `compact`."""
    file_stats = [
        (
            year,
            month,
            before.files,
            before.total_bytes,
            after.files,
            after.largest_file_bytes,
        )
        for (_, year, month), (before, after) in compact(
            lake.cleaned, [("silver",)], target_bytes
        ).items()
    ]
    return literal_table(lake.spark, file_stats, COMPACTION_SCHEMA)
