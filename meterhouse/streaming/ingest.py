"""Streaming jobs that validate and ingest source files individually as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from meterhouse.ingestion.gate import OK, judge_files
from meterhouse.months import count_by_month, collect_months
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.schemas import BATCH_SCHEMA, LANDING_FILES_SCHEMA
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.landing import (
    FILE_LABEL_SCHEMA,
    label_landed_files,
    list_empty_files,
    read_footers,
)
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import Table
from meterhouse.streaming.job import MAX_FILES_PER_TRIGGER, StreamingJob

NO_MONTH = "no_month"
FILE_LOG_SCHEMA = FILE_LABEL_SCHEMA | {
    "file_name": "string",
    "verdict": "string",
    "reason": "string",
    "row_count": "bigint",
}


class FileIngestStream(StreamingJob):
    """Validates each file that arrives in a landing table, logs the result and adds accepted files to Bronze.

    Unlike the monthly ingest, files are handled independently: an invalid one blocks neither its month nor the stream.
    A month that receives a new file is marked as raw, so `resume` cleans and loads it again.
    """

    name = "ingest_files"
    arriving_columns = LANDING_FILES_SCHEMA

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.file_log = Table(
            self.spark, f"{lake.root}/monitoring/file_log", FILE_LOG_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        has_no_month = isnull("batch_month")
        validation_df = judge_files(read_footers(batch_df)).withColumns(
            {
                "verdict": when(has_no_month, NO_MONTH).otherwise(col("verdict")),
                "reason": when(has_no_month, "belongs to no month").otherwise(
                    col("reason")
                ),
            }
        )
        staged_log = self.file_log.prepare(
            validation_df, self.workspace(batch_id, "verdicts")
        )
        accepted_df = staged_log.read().where(col("verdict") == OK)
        self.lake.bronze.add(batch_df.join(accepted_df, "file_id", "left_semi"))
        self.lake.progress.step_back(collect_months(accepted_df), Stage.RAW)
        self.file_log.commit(staged_log)

    def monthly_totals(self) -> DataFrame:
        """Return cumulative accepted and rejected file counts and the current Bronze row count for each month."""
        by_month = self.file_log.read().groupBy(*BATCH_SCHEMA)
        is_ok = col("verdict") == OK
        counts_df = by_month.agg(
            count_if(is_ok).alias("accepted_files"),
            count_if(~is_ok).alias("rejected_files"),
        )
        totals_df = full_outer_join_all(
            BATCH_SCHEMA,
            counts_df,
            count_by_month(self.lake.bronze.read(), "bronze_rows"),
        )
        return totals_df.fillna(0, ["accepted_files", "rejected_files", "bronze_rows"])


class LandingFolderStream(FileIngestStream):
    """A `FileIngestStream` that reads directly from a landing folder. Only file paths pass through the stream.

    Files whose path contains no month are rejected. A zero-byte file triggers a micro-batch, but Spark omits it from
    that batch, so empty files that are not yet in the file log are listed separately and added.
    """

    name = "ingest_folder"
    arriving_format = "binaryFile"
    arriving_columns = {
        "path": "string",
        "modificationTime": "timestamp",
        "length": "bigint",
        "content": "binary",
    }

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        max_files: int = MAX_FILES_PER_TRIGGER,
    ) -> StreamingQuery:
        self.inbox = source_path
        return super().start(source_path, trigger_interval, max_files)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return label_landed_files(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        empty_files_df = label_landed_files(list_empty_files(self.spark, self.inbox))
        super().store(
            batch_df.union(
                empty_files_df.join(self.file_log.read(), "file_id", "left_anti")
            ),
            batch_id,
        )
