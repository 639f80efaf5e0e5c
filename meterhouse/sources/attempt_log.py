"""Append-only log of monthly ingestion attempts."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, floor, sort_array, struct, to_json

from meterhouse.months import Month
from meterhouse.schemas import INGESTION_LOG_SCHEMA, to_ddl
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.tables import literal_table

SUCCESS, FAILED = "success", "failed"

_ATTEMPTS_PER_FILE = 10_000


@dataclass(frozen=True)
class Attempt:
    """The outcome of one attempt to ingest a month."""

    month: Month
    status: str
    row_count: int | None = None
    error_text: str | None = None

    def __post_init__(self):
        if self.status not in (SUCCESS, FAILED):
            raise ValueError(
                f"An attempt ends as {SUCCESS!r} or {FAILED!r}, not as {self.status!r}"
            )


class AttemptLog:
    """A directory of JSON files, each holding an array of attempts numbered by `attempt_seq`.

    Each append writes a new file, so existing entries are never rewritten. A missing log reads as empty. A
    corrupt log fails the read, because ignoring bad entries could ingest a month twice or skip it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self._folder.exists():
            return literal_table(self.spark, [], INGESTION_LOG_SCHEMA)
        return self.spark.read.json(
            self.path,
            schema=to_ddl(INGESTION_LOG_SCHEMA),
            multiLine=True,
            mode="FAILFAST",
        )

    def start_from(self, history_df: DataFrame) -> None:
        """Initialize a new log from previously recorded attempts.

        Fails if the log already exists or the history contains an attempt that would be invalid for `append`.
        """
        for year, month, status in (
            history_df.select("batch_year", "batch_month", "status")
            .distinct()
            .collect()
        ):
            Attempt(Month(year, month), status)
        records = sort_array(collect_list(struct(*INGESTION_LOG_SCHEMA)))
        grouped_by_file = history_df.groupBy(
            floor(col("attempt_seq") / _ATTEMPTS_PER_FILE)
        )
        json_df = grouped_by_file.agg(
            to_json(records, {"ignoreNullFields": "false"}).alias("value")
        )
        json_df.select("value").write.option("maxRecordsPerFile", 1).text(self.path)

    def append(self, attempts: Sequence[Attempt]) -> range:
        """Append the attempts with the current UTC timestamp and return their sequence numbers."""
        if not attempts:
            return range(0)
        first_seq = (
            self.read().selectExpr("coalesce(max(attempt_seq), 0) + 1").first()[0]
        )
        now = datetime.now(UTC).isoformat(timespec="microseconds")
        rows = [
            (
                seq,
                *attempt.month,
                attempt.status,
                attempt.row_count,
                now,
                attempt.error_text,
            )
            for seq, attempt in enumerate(attempts, first_seq)
        ]
        records = [dict(zip(INGESTION_LOG_SCHEMA, row, strict=True)) for row in rows]
        # Keep the file hidden until fully written. If two writers use the same sequence number, the second fails.
        temp_name = f".{uuid.uuid4().hex}"
        self._folder.write_text(
            temp_name, json.dumps(records, ensure_ascii=False, indent=1)
        )
        self._folder.move(temp_name, f"attempts-{first_seq:012d}.json")
        return range(first_seq, first_seq + len(attempts))


def read_unnumbered_log(spark: SparkSession, path: str) -> DataFrame:
    """Read attempts from a single JSON array of {year, month, status, row_count, ingested_at, error} records.

    The array position becomes `attempt_seq`, so the result can be used to initialize an `AttemptLog`.
    """
    record_schema = "year int, month int, status string, row_count bigint, ingested_at string, error string"
    records_expr = (
        f"from_json(value, 'array<struct<{record_schema}>>', map('mode', 'FAILFAST'))"
    )
    exploded_df = spark.read.text(path, wholetext=True).selectExpr(
        f"posexplode({records_expr}) AS (position, attempt)"
    )
    return exploded_df.selectExpr("position + 1L", "attempt.*").toDF(
        *INGESTION_LOG_SCHEMA
    )
