"""List and decode source files using a *manifest*: a DataFrame with one row per file.

Each row has `file_id`, `file_name`, the batch columns, and either `file_path` (a file in a landing directory) or
`file_bytes` (a file stored in a landing table). All downstream code accepts both forms.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    explode_outer,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    sequence,
    substr,
    substring,
    substring_index,
    try_to_date,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from meterhouse.months import MONTH_FILE_FORMAT, Month
from meterhouse.schemas import BATCH_SCHEMA, TRIP_SCHEMA, Columns, to_ddl
from meterhouse.session import get_shuffle_partitions
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.parquet_files import (
    CORRUPT_FILE_ERRORS,
    LOST_BITS_COLUMN,
    TRAILER_BYTES,
    to_arrow_schema,
    fetch_footer,
    resolve_uri,
    open_source_file,
    read_trip_batches,
    to_sql_type,
)
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table

FILE_LABEL_SCHEMA = {"file_id": "bigint"} | BATCH_SCHEMA
FOOTER_SCHEMA = FILE_LABEL_SCHEMA | {
    "file_name": "string",
    "file_path": "string",
    "size_bytes": "bigint",
    "row_count": "bigint",
    "row_groups": "int",
    "column_names": "array<string>",
    "column_types": "array<string>",
    "read_error": "string",
}
_LISTING_SCHEMA = BATCH_SCHEMA | {
    "file_name": "string",
    "file_path": "string",
    "size_bytes": "bigint",
}

# Extract the month from a source file's subdirectory, falling back to its published file name.
_MONTH_PATH_PATTERNS = (
    r"/(\d{4}-\d{2})/[^/]+$",
    "/" + MONTH_FILE_FORMAT.replace("%04d-%02d", r"(\d{4}-\d{2})") + "$",
)


def list_landing_folder(
    spark: SparkSession, path: str, months: Iterable[Month]
) -> DataFrame:
    """Return a manifest of each month's published file and all files in its `YYYY-MM` subdirectory.

    Executors list the files directly because Spark's file sources skip zero-byte files, which must fail their
    month's ingestion. The listing is materialized so that validation and promotion see the same files.
    """
    root_uri = Folder(spark, path).uri

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_uri(root_uri)
        for month in (row for batch in batches for row in batch.to_pylist()):
            selector = fs.FileSelector(
                f"{base_path}/{month['subfolder']}", allow_not_found=True
            )
            file_infos = [
                filesystem.get_file_info(f"{base_path}/{month['published_name']}"),
                *filesystem.get_file_info(selector),
            ]
            files = [
                dict(
                    month,
                    file_name=f.base_name,
                    file_path=root_uri + f.path[len(base_path) :],
                    size_bytes=f.size,
                )
                for f in file_infos
                if f.is_file and not f.base_name.startswith((".", "_"))
            ]
            yield pa.RecordBatch.from_pylist(files, to_arrow_schema(_LISTING_SCHEMA))

    month_locations = [(*month, str(month), month.file_name) for month in months]
    months_df = literal_table(
        spark,
        month_locations,
        BATCH_SCHEMA | {"subfolder": "string", "published_name": "string"},
    )
    listing_df = materialize(months_df.mapInArrow(list_files, to_ddl(_LISTING_SCHEMA)))
    files_df = listing_df.withColumn("file_id", xxhash64("file_path"))
    return files_df.repartition(
        max(1, min(listing_df.count(), get_shuffle_partitions(spark))), "file_id"
    )


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and `length` of zero-byte files under a directory, which Spark's file sources skip."""
    folder = Folder(spark, path)
    root_uri = folder.uri

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_uri(root_uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            entry = filesystem.get_file_info(f"{base_path}/{name}")
            selector = fs.FileSelector(entry.path, allow_not_found=True, recursive=True)
            file_infos = (
                [entry] if entry.is_file else filesystem.get_file_info(selector)
            )
            empty_paths = [
                file.path[len(base_path) :]
                for file in file_infos
                if file.is_file and file.size == 0
            ]
            visible_paths = [
                root_uri + rel_path
                for rel_path in empty_paths
                if "/." not in rel_path and "/_" not in rel_path
            ]
            yield pa.record_batch({"path": pa.array(visible_paths, pa.string())})

    entries_df = literal_table(spark, zip(folder.glob("*")), {"name": "string"})
    return entries_df.mapInArrow(list_files, "path string").selectExpr(
        "path", "0L AS length"
    )


def label_landed_files(listing_df: DataFrame) -> DataFrame:
    """Build a manifest from landing files' `path` and `length`. Batch columns are null if the path has no month."""
    year_month = coalesce(
        *(
            nullif(regexp_extract("path", pattern, 1), lit(""))
            for pattern in _MONTH_PATH_PATTERNS
        )
    )
    month_start = try_to_date(year_month, "yyyy-MM")
    return listing_df.select(
        xxhash64("path").alias("file_id"),
        year(month_start).alias("batch_year"),
        F.month(month_start).alias("batch_month"),
        substring_index("path", "/", -1).alias("file_name"),
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
    )


def get_content_column(files_df: DataFrame) -> str:
    """Return the name of the manifest column used to access file content."""
    return "file_path" if "file_path" in files_df.columns else "file_bytes"


def read_footers(files_df: DataFrame) -> DataFrame:
    """Return each file's Parquet footer metadata or its `read_error`. No trip data is read or sent to Python."""

    def read_metadata(source_file: dict) -> dict:
        with open_source_file(source_file) as stream:
            footer = fetch_footer(stream)
        try:
            parquet_file = pq.ParquetFile(footer)
            schema = parquet_file.schema_arrow
            return source_file | {
                "row_count": parquet_file.metadata.num_rows,
                "row_groups": parquet_file.num_row_groups,
                "column_names": schema.names,
                "column_types": [
                    to_sql_type(arrow_type) for arrow_type in schema.types
                ],
            }
        except CORRUPT_FILE_ERRORS as error:
            return source_file | {"read_error": str(error)}

    def read_metadata_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(read_metadata, batch.to_pylist())),
                to_arrow_schema(FOOTER_SCHEMA),
            )

    content_col = get_content_column(files_df)
    if content_col == "file_bytes":
        files_df = files_df.withColumns(
            {
                "size_bytes": zeroifnull(length(content_col)),
                content_col: _extract_footer(content_col),
            }
        )
    return files_df.select(
        *FILE_LABEL_SCHEMA, "file_name", "size_bytes", content_col
    ).mapInArrow(read_metadata_batches, to_ddl(FOOTER_SCHEMA))


def _extract_footer(content_col: str) -> Column:
    """Extract the Parquet footer from a binary column. This is the JVM-side equivalent of `fetch_footer`."""
    big_endian_length = concat(
        *(substring(content_col, -offset, 1) for offset in (5, 6, 7, 8))
    )
    footer_length = (
        zeroifnull(conv(F.hex(big_endian_length), 16, 10).try_cast("bigint"))
        + TRAILER_BYTES
    )
    return substr(content_col, -least(footer_length, length(content_col)).cast("int"))


def decode_trips(
    files_df: DataFrame, columns: Columns = TRIP_SCHEMA, strict: bool = False
) -> DataFrame:
    """Decode trips to the given schema, adding `LOST_BITS_COLUMN`, `row_position`, `file_id` and the batch columns.

    A corrupt split yields a single row with a `read_error` and no trips, so each split is fully decoded before
    any of its rows are emitted. With `strict`, splits are streamed and a corrupt split fails the job.
    """
    output_columns = {
        **FILE_LABEL_SCHEMA,
        **columns,
        LOST_BITS_COLUMN: "int",
        "row_position": "bigint",
        "read_error": "string",
    }
    output_schema = to_arrow_schema(output_columns)
    trip_schema = to_arrow_schema(columns)

    def decode_split(split: dict, stream: pa.NativeFile) -> Iterator[pa.RecordBatch]:
        label_values = [
            pa.scalar(split[name], output_schema.field(name).type)
            for name in FILE_LABEL_SCHEMA
        ]
        for trip_batch in read_trip_batches(
            stream, trip_schema, split.get("row_group")
        ):
            label_arrays = [
                pa.repeat(value, trip_batch.num_rows) for value in label_values
            ]
            null_errors = pa.nulls(trip_batch.num_rows, pa.string())
            yield pa.record_batch(
                [*label_arrays, *trip_batch.columns, null_errors], schema=output_schema
            )

    def try_decode_split(split: dict, stream: pa.NativeFile) -> list[pa.RecordBatch]:
        if split.get("read_error"):
            return [pa.RecordBatch.from_pylist([split], output_schema)]
        with suppress(*CORRUPT_FILE_ERRORS):
            return list(decode_split(split, stream))
        # Arrow raises the same errors for storage outages and corruption, so retry from memory before flagging the file.
        buffer_reader = pa.BufferReader(stream.read_at(stream.size(), 0))
        try:
            return list(decode_split(split, buffer_reader))
        except CORRUPT_FILE_ERRORS as error:
            return [
                pa.RecordBatch.from_pylist(
                    [split | {"read_error": str(error)}], output_schema
                )
            ]

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_source_file(split) as stream:
                yield from (
                    decode_split(split, stream)
                    if strict
                    else try_decode_split(split, stream)
                )

    return _pieces(files_df).mapInArrow(decode_partition, to_ddl(output_columns))


def _pieces(files_df: DataFrame) -> DataFrame:
    """Return input splits: one per file in a table, or one per row group for directory files, which can be any size."""
    if get_content_column(files_df) == "file_bytes":
        return files_df.select(*FILE_LABEL_SCHEMA, "file_bytes")
    row_group_indices = when(
        col("row_groups") > 0, sequence(lit(0), col("row_groups") - 1)
    )
    return (
        read_footers(files_df)
        .select(
            *FILE_LABEL_SCHEMA,
            "file_path",
            "read_error",
            explode_outer(row_group_indices).alias("row_group"),
        )
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "row_group"
        )
    )
