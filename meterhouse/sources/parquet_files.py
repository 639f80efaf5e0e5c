"""Executor-side helpers to open a source file, inspect its schema, cast its columns and copy it.

Spark's built-in reader applies one schema to many files and fails on the first corrupt one. Source files may be
corrupt or differ in schema, so Spark distributes them to tasks that open each file individually with Arrow.
"""

import shutil
import uuid
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

from meterhouse.schemas import SOURCE_COLUMN_NAMES, Columns

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Exceptions Arrow raises for corrupt or non-Parquet input.
CORRUPT_FILE_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)

# A Parquet file ends with its footer, the footer's length in four bytes, and four magic bytes.
TRAILER_BYTES = 8

# Bitmask column added alongside the cast columns. Bit i is set if the row's value in column i failed to cast.
LOST_BITS_COLUMN = "lost_bits"

_COPY_BUFFER_BYTES = 8 << 20
_CAST_ERRORS = (pa.ArrowInvalid, pa.ArrowNotImplementedError)

# Regexes matching the strings that can be cast to each type.
_CASTABLE_STRING_PATTERNS = {
    **dict.fromkeys(["int", "bigint"], r"^[+-]?\d{1,20}(\.0{0,17})?$"),
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,2})?$",
    "timestamp_ntz": r"^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$",
}


def to_arrow_schema(columns: Columns) -> pa.Schema:
    return pa.schema(
        [(name, ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def open_source_file(file_record: Mapping[str, Any]) -> pa.NativeFile:
    """Open a source file from either the path or the inline bytes in its record."""
    if "file_path" in file_record:
        filesystem, path = resolve_uri(file_record["file_path"])
        return filesystem.open_input_file(path)
    return pa.BufferReader(file_record["file_bytes"] or b"")


def fetch_footer(source_file: pa.NativeFile) -> pa.BufferReader:
    """Read from the declared start of the Parquet footer to the end of the file.

    Fetching is separate from parsing so that a storage outage fails the task instead of marking the file as corrupt.
    """
    size = source_file.size()
    trailer = source_file.read_at(
        min(size, TRAILER_BYTES), max(size - TRAILER_BYTES, 0)
    )
    length = min(size, int.from_bytes(trailer[:4], "little") + TRAILER_BYTES)
    return pa.BufferReader(source_file.read_at(length, size - length))


def to_sql_type(arrow_type: pa.DataType) -> str:
    """Return the SQL name of an Arrow type, ignoring its encoding and time unit."""
    if pa.types.is_dictionary(arrow_type):
        return to_sql_type(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz else "timestamp_ntz"
    aliases = {
        "int32": "int",
        "int64": "bigint",
        "large_string": "string",
        "string_view": "string",
    }
    return aliases.get(str(arrow_type), str(arrow_type))


def try_cast(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast values to `target_type`, returning null where the cast fails. Timestamps keep their wall-clock time."""
    if values.type == target_type:
        return values
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_timestamp(values.type) and values.type.tz:
        values = pc.local_timestamp(values)
    options = pc.CastOptions(target_type, allow_time_truncate=True)
    with suppress(*_CAST_ERRORS):
        return pc.cast(values, options=options)
    with suppress(*_CAST_ERRORS):
        return pc.cast(_nullify_uncastable(values, target_type), options=options)
    return pa.nulls(len(values), target_type)


def _nullify_uncastable(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Replace uncastable values with null, since one invalid value makes Arrow fail the whole cast."""

    def null_unless(mask: pa.Array) -> pa.Array:
        return pc.if_else(mask, values, None)

    if to_sql_type(values.type) == "string":
        values = pc.utf8_trim_whitespace(values.cast(pa.string()))
        values = null_unless(
            pc.match_substring_regex(
                values, _CASTABLE_STRING_PATTERNS[to_sql_type(target_type)]
            )
        )
        if pa.types.is_timestamp(target_type):
            day = pc.utf8_slice_codeunits(values, 0, len("YYYY-MM-DD"))
            return null_unless(
                pc.equal(
                    pc.strftime(
                        pc.strptime(day, "%Y-%m-%d", "s", error_is_null=True),
                        "%Y-%m-%d",
                    ),
                    day,
                )
            )
        values = values.cast(
            pa.decimal128(38, 0) if pa.types.is_integer(target_type) else target_type
        )
    coerced = values.cast(target_type, safe=False)
    same_value = pc.equal(
        coerced.cast(pa.float64(), safe=False), values.cast(pa.float64(), safe=False)
    )
    return pc.if_else(
        pc.and_(same_value, pc.equal(coerced.cast(values.type, safe=False), values)),
        coerced,
        None,
    )


def read_trip_batches(
    source_file: pa.NativeFile, schema: pa.Schema, row_group: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield batches from a file or row group, cast to `schema`, with `LOST_BITS_COLUMN` and file-level `row_position`.

    Column names are matched case-insensitively, and missing columns are filled with nulls.
    """
    parquet_file = pq.ParquetFile(source_file)
    source_names = parquet_file.schema_arrow.names
    column_mapping = {name.lower(): name for name in reversed(source_names)}
    column_mapping |= {
        name: expected
        for name, expected in SOURCE_COLUMN_NAMES.items()
        if expected in source_names
    }
    columns_to_read = [
        column_mapping[name] for name in schema.names if name in column_mapping
    ]
    row_groups = None if row_group is None else [row_group]
    position = 1 + sum(
        parquet_file.metadata.row_group(i).num_rows for i in range(row_group or 0)
    )
    for batch in parquet_file.iter_batches(
        row_groups=row_groups, columns=columns_to_read, use_threads=False
    ):
        source_columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        null_column = pa.nulls(batch.num_rows)
        columns = []
        cast_failure_mask = np.zeros(batch.num_rows, np.int32)
        for bit, field in enumerate(schema):
            original = source_columns.get(column_mapping.get(field.name), null_column)
            columns.append(try_cast(original, field.type))
            if columns[-1].null_count > original.null_count:
                cast_failure_mask[
                    pc.and_(original.is_valid(), columns[-1].is_null()).to_numpy(False)
                ] |= (1 << bit)
        positions = np.arange(position, position + batch.num_rows, dtype=np.int64)
        position += batch.num_rows
        yield pa.record_batch(
            [*columns, cast_failure_mask, positions],
            [*schema.names, LOST_BITS_COLUMN, "row_position"],
        )


def copy_to(source_file: pa.NativeFile, folder_uri: str, name: str) -> None:
    """Copy a file byte for byte. The copy appears atomically, so the task is safe to retry."""
    filesystem, folder = resolve_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    source_file.seek(0)
    with filesystem.open_output_stream(temp_path, compression=None) as output_stream:
        shutil.copyfileobj(source_file, output_stream, _COPY_BUFFER_BYTES)
    filesystem.move(temp_path, f"{folder}/{name}")
