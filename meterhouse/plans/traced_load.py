"""Load delivered files individually, recording each trip's source file and row as lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterhouse.ingestion.gate import OK, judge_contents
from meterhouse.monitoring.runs import Run
from meterhouse.months import Month
from meterhouse.plans.stages import resume
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.attempt_log import SUCCESS, Attempt
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.scratch import materialize


def load_with_lineage(lake: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Overwrite months with their valid files, load them through to the fact table, and return the rejected files.

    Files are validated independently, so an invalid one doesn't block its month. Months with no valid file are left
    unchanged. The others get lineage tracking: any later job that overwrites their fact rows also overwrites their lineage.
    """
    run = Run()
    validation_results = materialize(judge_contents(deliveries))
    rejected_files = validation_results.where(col("verdict") != OK)
    accepted_counts = (
        validation_results.where(col("verdict") == OK)
        .groupBy(*BATCH_SCHEMA)
        .sum("row_count")
        .collect()
    )
    attempts = [
        Attempt(Month(year, month), SUCCESS, row_count)
        for year, month, row_count in sorted(accepted_counts)
    ]

    if months := [attempt.month for attempt in attempts]:
        lake.progress.step_back(months, Stage.RAW)
        lake.lineage.create_partitions(months)
        lake.bronze.promote(
            deliveries.join(
                materialize(rejected_files.select("file_id")), "file_id", "left_anti"
            )
        )
        lake.log.append(attempts)
        resume(lake, months)
    return run.record(lake.turned_away_files, rejected_files)
