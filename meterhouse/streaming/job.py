"""Base class for streaming jobs with a file source, a checkpoint and idempotent writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.cleaning.trips import CleaningRules
from meterhouse.schemas import RAW_TRIPS_SCHEMA, Columns, to_ddl
from meterhouse.sources.lakehouse import Lakehouse

# Split a large backlog into micro-batches of this many files, so each commit moves a bounded number of files.
MAX_FILES_PER_TRIGGER = 1000


class StreamingJob(ABC):
    """Streams files from a source folder into lakehouse tables.

    The checkpoint records which files belong to each micro-batch. On restart, Spark replays an uncommitted micro-batch
    with the same ID and rows, and every job writes it idempotently so that no row is lost or duplicated.

    No watermarks are used: monthly files arrive weeks late, and late trips must not be dropped.
    """

    name: str
    arriving_format = "parquet"
    arriving_columns: Columns = RAW_TRIPS_SCHEMA
    output_mode = "append"

    def __init__(self, lake: Lakehouse):
        self.lake = lake
        self.spark = lake.spark
        self.rules = CleaningRules.from_settings(lake.settings)
        self.home = f"{lake.root}/streams/{self.name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    def workspace(self, batch_id: int, output_name: str) -> str:
        """Return the folder used to stage one output of a micro-batch."""
        return f"{self.home}/portions/{batch_id}/{output_name}"

    def start(
        self,
        source_path: str,
        trigger_interval: str | None = None,
        max_files: int = MAX_FILES_PER_TRIGGER,
    ) -> StreamingQuery:
        """Poll for new files every `trigger_interval` (e.g. `"1 minute"`). If unset, process available files and stop.

        `max_files` limits the micro-batch size. Files must appear in `source_path` atomically, for example by rename.
        """
        reader = self.spark.readStream.format(self.arriving_format).schema(
            to_ddl(self.arriving_columns)
        )
        # Moved files keep their modification time, and by default Spark skips files a week older than the newest.
        reader = reader.options(
            recursiveFileLookup=True, maxFileAge="36500d", maxFilesPerTrigger=max_files
        )
        writer = self.transform(reader.load(source_path)).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.home}/checkpoint")
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(
        self, source_path: str, max_files: int = MAX_FILES_PER_TRIGGER
    ) -> None:
        """Process all files that have arrived since the last run."""
        self.start(source_path, max_files=max_files).awaitTermination()
