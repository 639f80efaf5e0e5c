"""Reader and record parser for web archives (WARC, ISO 28500)."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    col,
    decode,
    get,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
)

from meterhouse.llm.batches import CHUNK_BYTES

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,9})\s*$", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary `record` column. Each task holds one file, still compressed."""

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for file_buffer in (
            content.as_buffer() for batch in batches for content in batch["content"]
        ):
            stream = io.BufferedReader(pa.BufferReader(file_buffer))
            for record in split_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            ):
                records.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) > CHUNK_BYTES:
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_files, "record binary")
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records delimited by Content-Length, skipping bytes between them. Raises on a corrupt gzip stream."""
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            header = b"\r\n".join(field.rstrip(b"\r\n") for field in header_lines)
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            yield header + _HEADER_TERMINATOR + stream.read(
                int(length_match[1]) if length_match else 0
            )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary `record` into its WARC fields and HTTP `status`, `headers` and `payload`.

    Headers are an array of (lowercase `name`, `value`) structs, preserving order and duplicates. Missing or malformed
    fields are null. `is_truncated` is true if a record is marked as truncated or is shorter than its declared length.
    """
    header, body = _split_headers_and_body(col("record"))
    record_parts = records.select(header.alias("head"), body.alias("rest"))
    record_parts = record_parts.select("rest", _fields(col("head")).alias("fields"))

    def get_field(name: str) -> Column:
        return get_header(col("fields"), name)

    def get_uri_field(name: str) -> Column:
        return btrim(get_field(name), lit("<>"))

    content_length = get_field("content-length").try_cast("int")
    is_incomplete = (length("rest") < content_length).eqNullSafe(True)
    parsed_records = record_parts.select(
        get_uri_field("warc-record-id").alias("record_id"),
        lower(get_field("warc-type")).alias("record_type"),
        get_uri_field("warc-target-uri").alias("url"),
        try_to_timestamp(get_field("warc-date")).alias("captured_at"),
        get_uri_field("warc-profile").alias("profile"),
        get_field("warc-etag").alias("warc_etag"),
        (get_field("warc-truncated").isNotNull() | is_incomplete).alias("is_truncated"),
        substring("rest", 1, coalesce(content_length, length("rest"))).alias("block"),
    )
    http_head, payload = _split_headers_and_body(
        when(substring("block", 1, 5) == lit(b"HTTP/"), col("block"))
    )
    http_messages = parsed_records.withColumns(
        {"http_head": http_head, "payload": payload}
    )
    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    return http_messages.withColumns(
        {"status": status, "headers": _fields(col("http_head"))}
    ).drop("block", "http_head")


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return get(headers, array_position(headers["name"], name).cast("int") - 1)["value"]


def _split_headers_and_body(message: Column) -> tuple[Column, Column]:
    """Split at the first blank line into header text and body bytes. Without one, the whole message is the header."""
    # Latin-1 maps each byte to one character, so character offsets equal byte offsets.
    terminator_position = instr(
        decode(message, "ISO-8859-1"), _HEADER_TERMINATOR.decode()
    )
    header_length = pmod(terminator_position - 1, length(message) + 1)
    header = make_valid_utf8(substring(message, 1, header_length).cast("string"))
    return header, substr(message, header_length + len(_HEADER_TERMINATOR) + 1)


def _fields(header: Column) -> Column:
    """Parse each header line after the first into a (`name`, `value`) struct, unfolding continuation lines."""
    lines = regexp_extract_all(
        regexp_replace(header, r"\r?\n[ \t]+", " "), lit(r"\n([^\r\n:]+:[^\r\n]*)")
    )

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(trim(name)).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    return transform(lines, parse_line)
