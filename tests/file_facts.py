"""Expected contents of the landing files, computed one file at a time without Spark."""

import io
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.schemas import SOURCE_TRIP_SCHEMA, TRIP_SCHEMA


@dataclass
class SourceFile:
    file_id: int
    batch: tuple[int, int]
    content: bytes
    table: pa.Table | None

    @property
    def missing(self) -> list[str]:
        return (
            []
            if self.table is None
            else sorted(set(SOURCE_TRIP_SCHEMA) - set(self.table.column_names))
        )

    @property
    def extra(self) -> list[str]:
        return (
            []
            if self.table is None
            else sorted(set(self.table.column_names) - set(SOURCE_TRIP_SCHEMA))
        )

    @property
    def verdict(self) -> str:
        if self.table is None:
            return "unreadable"
        return (
            "missing_columns"
            if self.missing
            else "ok" if self.table.num_rows else "no_rows"
        )

    @property
    def trips(self) -> list[dict]:
        rows = [] if self.table is None else self.table.to_pylist()
        normalised_rows = (
            {name.lower(): value for name, value in row.items()} for row in rows
        )
        return [
            {name: row.get(name) for name in TRIP_SCHEMA} for row in normalised_rows
        ]


def read_source_files(data_dir: str) -> list[SourceFile]:
    files = []
    for row in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        content = row["file_bytes"] or b""
        try:
            table = pq.ParquetFile(io.BytesIO(content)).read()
        except pa.ArrowInvalid:
            table = None
        files.append(
            SourceFile(
                row["file_id"], (row["batch_year"], row["batch_month"]), content, table
            )
        )
    return files


def group_files_by_month(data_dir: str) -> dict[tuple[int, int], list[SourceFile]]:
    files_by_month = defaultdict(list)
    for file in read_source_files(data_dir):
        files_by_month[file.batch].append(file)
    return dict(files_by_month)


def get_ingested_months(data_dir: str) -> set[tuple[int, int]]:
    attempts = (
        pq.read_table(f"{data_dir}/ingestion_log.parquet")
        .sort_by("attempt_seq")
        .to_pylist()
    )
    latest_status = {
        (row["batch_year"], row["batch_month"]): row["status"] for row in attempts
    }
    return {month for month, status in latest_status.items() if status == "success"}
