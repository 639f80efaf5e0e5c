"""Streaming job that cleans trips as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from meterhouse.cleaning.trips import classify_trips
from meterhouse.months import Month
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import Table
from meterhouse.streaming.job import StreamingJob

MICRO_BATCH_COUNTS_SCHEMA = {
    "portion_id": "bigint",
    "input_rows": "bigint",
    "kept_rows": "bigint",
    "rejected_rows": "bigint",
}


class TripCleaningStream(StreamingJob):
    """Appends each micro-batch to Bronze, routes valid trips to Silver and the rest to quarantine, and logs row counts.

    This replaces batch ingestion and cleaning for the months it writes, and `resume` loads them into the fact table.
    A month that already had uncleaned rows, or whose micro-batch was interrupted, is left for `resume` to clean again.
    """

    name = "clean_trips"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.portion_counts = Table(
            self.spark,
            f"{lake.root}/monitoring/cleaned_portions",
            MICRO_BATCH_COUNTS_SCHEMA,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        workspace = self.workspace(batch_id, "cleaned")
        was_interrupted = Folder(self.spark, workspace).exists()
        staged_trips = self.lake.cleaned.prepare(
            classify_trips(batch_df, self.rules), workspace
        )
        counts_df = staged_trips.read().agg(
            lit(batch_id).cast("bigint").alias("portion_id"),
            count("*").alias("input_rows"),
            count_if(col("layer") == "silver").alias("kept_rows"),
            count_if(col("layer") == "quarantine").alias("rejected_rows"),
        )
        staged_counts = self.portion_counts.prepare(
            counts_df, self.workspace(batch_id, "counts")
        )

        months = {Month(year, month) for _, year, month in staged_trips.partitions()}
        stages = self.lake.progress.stages()
        uncleaned_months = {
            month
            for month in self.lake.bronze.months()
            if stages.get(month, Stage.RAW) == Stage.RAW
        }
        self.lake.progress.step_back(months, Stage.RAW)
        self.lake.bronze.append(batch_df, self.workspace(batch_id, "raw"))
        self.lake.cleaned.commit(staged_trips)
        self.lake.silver.create_partitions(months)
        self.portion_counts.commit(staged_counts)
        if not was_interrupted:
            self.lake.progress.record(months - uncleaned_months, Stage.CLEANED)

    def monthly_totals(self) -> DataFrame:
        """Return current Silver, suspicious and quarantined row counts and Silver revenue for each month."""
        by_month = self.lake.cleaned.read().groupBy(*BATCH_SCHEMA)
        is_silver = col("layer") == "silver"
        return by_month.agg(
            count_if(is_silver).alias("silver_rows"),
            count_if("is_suspicious").alias("suspicious_rows"),
            count_if(~is_silver).alias("quarantined_rows"),
            F.sum(when(is_silver, col("total_amount"))).alias("revenue"),
        )
