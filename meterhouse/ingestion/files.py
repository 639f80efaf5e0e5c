"""Landing file profiling and decoding: contents, schema drift and mislabelled months."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    bit_get,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    month,
    struct,
    to_date,
    trunc,
    try_element_at,
    year,
)

from meterhouse.ingestion.gate import judge_files
from meterhouse.months import batch_start_date
from meterhouse.schemas import BATCH_SCHEMA, SOURCE_TRIP_SCHEMA, PICKUP, TRIP_SCHEMA
from meterhouse.sources.landing import FILE_LABEL_SCHEMA, decode_trips
from meterhouse.sources.parquet_files import LOST_BITS_COLUMN
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import Table

log = logging.getLogger(__name__)


class DecodedFiles(NamedTuple):
    """Trips from readable files, one `read_error` row per unreadable file, and failed cast counts (`lost_values`)."""

    trips: DataFrame
    unreadable: DataFrame
    lost_values: DataFrame


def build_file_inventory(footers: DataFrame) -> DataFrame:
    """Return each file's size and, if it is readable, its row count and column names."""
    return footers.select(
        *FILE_LABEL_SCHEMA,
        "size_bytes",
        isnull("read_error").alias("is_readable"),
        "row_count",
        array_size("column_names").alias("column_count"),
        array_join("column_names", ",").alias("column_names"),
    )


def build_schema_drift_report(footers: DataFrame) -> DataFrame:
    """Count, per batch and column, the readable files where the column is missing, extra or of an unexpected type."""
    expected_types = map_from_arrays(
        lit(list(SOURCE_TRIP_SCHEMA)), lit(list(SOURCE_TRIP_SCHEMA.values()))
    )
    retyped = F.filter(
        "column_names",
        lambda name, i: try_element_at(expected_types, name) != get("column_types", i),
    )
    schema_variants = (
        judge_files(footers.where("read_error IS NULL"))
        .groupBy(
            *BATCH_SCHEMA, "missing", "extra", array_distinct(retyped).alias("retyped")
        )
        .count()
    )
    return (
        schema_variants.withColumn(
            "readable_files", F.sum("count").over(Window.partitionBy(*BATCH_SCHEMA))
        )
        .unpivot(
            [*BATCH_SCHEMA, "count", "readable_files"],
            ["missing", "extra", "retyped"],
            "drift_kind",
            "names",
        )
        .withColumn("column_name", explode("names"))
        .groupBy(*BATCH_SCHEMA, "column_name", "drift_kind")
        .agg(
            F.sum("count").alias("files"),
            F.max("readable_files").alias("readable_files"),
        )
    )


def detect_file_month_mismatch(landing_files: DataFrame) -> DataFrame:
    """For each file with pickups, return its most frequent pickup month and whether that differs from its label."""
    dominant_month = F.min(
        struct(-col("count"), "first_day", "count")
    )  # Ties go to the earliest month.
    file_stats = (
        decode_trips(landing_files, {PICKUP: TRIP_SCHEMA[PICKUP]})
        .where(isnotnull(PICKUP))
        .groupBy(*FILE_LABEL_SCHEMA, trunc(to_date(PICKUP), "month").alias("first_day"))
        .count()
        .groupBy(*FILE_LABEL_SCHEMA)
        .agg(F.sum("count").alias("dated_rows"), dominant_month.alias("content"))
    )
    return file_stats.select(
        *FILE_LABEL_SCHEMA,
        "dated_rows",
        year("content.first_day").alias("content_year"),
        month("content.first_day").alias("content_month"),
        (col("content.count") / col("dated_rows")).alias("content_share"),
        (col("content.first_day") != batch_start_date()).alias("is_mislabelled"),
    )


def lost_values(decoded: DataFrame) -> DataFrame:
    """Count, per file and column, the values that `decode_trips` could not cast to the column's type."""
    failed_columns = F.filter(
        lit(list(TRIP_SCHEMA)), lambda _, bit: bit_get(LOST_BITS_COLUMN, bit) == 1
    )
    failures = decoded.where(col(LOST_BITS_COLUMN) > 0).select(
        *FILE_LABEL_SCHEMA, explode(failed_columns).alias("column_name")
    )
    return failures.groupBy(*failures.columns).agg(count("*").alias("lost_values"))


def decode_into_table(landing_files: DataFrame, path: str) -> DecodedFiles:
    """Append trips to one table without schema validation, normalizing column names, order and numeric types.

    Unreadable files and failed casts, which become null, don't fail the job. Both are counted in a warning
    and listed in the result.
    """
    table = Table(
        landing_files.sparkSession,
        path,
        FILE_LABEL_SCHEMA
        | TRIP_SCHEMA
        | {LOST_BITS_COLUMN: "int", "read_error": "string"},
    )
    table.append(decode_trips(landing_files))
    decoded = table.read()
    errors_by_file = decoded.where("read_error IS NOT NULL").groupBy(*FILE_LABEL_SCHEMA)
    unreadable = materialize(
        errors_by_file.agg(F.min("read_error").alias("read_error"))
    )
    if unreadable_count := unreadable.count():
        log.warning(
            "%d delivered files could not be read; see read_error in %s",
            unreadable_count,
            path,
        )
    cast_failures = materialize(lost_values(decoded))
    if failure_count := cast_failures.agg(F.sum("lost_values")).first()[0]:
        log.warning(
            "%d delivered values did not convert and are null; see %s in %s",
            failure_count,
            LOST_BITS_COLUMN,
            path,
        )
    return DecodedFiles(
        decoded.drop(LOST_BITS_COLUMN, "read_error").join(
            unreadable, "file_id", "left_anti"
        ),
        unreadable,
        cast_failures,
    )
