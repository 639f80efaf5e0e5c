"""Tests for schema validation and source file reports. The corrupt files used here are synthetic."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import spark_partition_id

from meterhouse.ingestion import files, queries
from meterhouse.months import Month
from meterhouse.schemas import SOURCE_TRIP_SCHEMA, TRIP_SCHEMA
from meterhouse.sources.landing import decode_trips, list_landing_folder, read_footers
from meterhouse.sources.parquet_files import to_arrow_schema, try_cast
from tests.file_facts import read_source_files, group_files_by_month
from tests.support import (
    NOON,
    assert_rows,
    make_source_table,
    make_landing_table,
    parquet_bytes,
    cast_columns,
    make_trip,
)

VALID_TABLE = make_source_table([make_trip()] * 3)


def test_schema_drift_ignores_equivalent_type_encodings(spark):
    encoded = cast_columns(
        VALID_TABLE,
        request_source=pa.large_string(),
        tpep_pickup_datetime=pa.timestamp("ms"),
    )
    widened = cast_columns(VALID_TABLE, PULocationID=pa.int64())
    landing_df = make_landing_table(
        spark, [parquet_bytes(encoded), parquet_bytes(widened), b""]
    )
    assert_rows(
        files.build_schema_drift_report(read_footers(landing_df)),
        [(2026, 6, "PULocationID", "retyped", 1, 2)],
    )


def test_casting_drifted_columns_preserves_values(spark):
    table = make_source_table([make_trip()])
    tz_aware_pickups = pc.assume_timezone(table["tpep_pickup_datetime"], "+09:00")
    variants = [
        table.rename_columns([name.upper() for name in table.column_names]),
        cast_columns(
            table,
            VendorID=pa.float64(),
            passenger_count=pa.int8(),
            fare_amount=pa.decimal128(9, 2),
        ),
        cast_columns(
            table, tpep_dropoff_datetime=pa.timestamp("ns"), trip_distance=pa.float32()
        ),
        table.set_column(1, "tpep_pickup_datetime", tz_aware_pickups),
        table.add_column(0, "airport_fee", pa.array([99.0])),
    ]
    decoded_df = decode_trips(
        make_landing_table(spark, list(map(parquet_bytes, variants)))
    )
    assert_rows(
        decoded_df.select(*TRIP_SCHEMA),
        [[make_trip()[name] for name in TRIP_SCHEMA]] * len(variants),
    )


def test_uncastable_values_decode_to_null(spark):
    content = parquet_bytes(
        pa.table({"VendorID": [1, 2**40, 7], "payment_type": ["1", "card", None]})
    )
    decoded_df = decode_trips(make_landing_table(spark, [content]))
    assert_rows(
        decoded_df.select("vendorid", "payment_type"), [(1, 1), (None, None), (7, None)]
    )


@pytest.mark.parametrize(
    ("values", "target", "converted"),
    [
        (
            ["12,5", " 1.5", "-2e3", "", None],
            pa.float64(),
            [None, 1.5, -2000.0, None, None],
        ),
        (
            ["7", "7.0", "7.5", str(2**40), "9" * 30],
            pa.int32(),
            [7, 7, None, None, None],
        ),
        ([1.0, 1.5, 1e30, float("nan")], pa.int64(), [1, None, None, None]),
        ([2**53 + 1, 2**60, 3], pa.float64(), [None, 2.0**60, 3.0]),
        (pa.array([2**63, 4], pa.uint64()), pa.int64(), [None, 4]),
        (
            ["2026-06-15 12:00:00", "2026-02-30 12:00:00", "noon"],
            pa.timestamp("us"),
            [NOON, None, None],
        ),
    ],
)
def test_try_cast_nulls_only_uncastable_values(values, target, converted):
    assert try_cast(pa.array(values), target).to_pylist() == converted


def test_cast_failures_are_counted_per_file_and_column_in_landing_and_bronze(
    spark, lake, tmp_path, caplog
):
    overflow_table = VALID_TABLE.set_column(
        0, "VendorID", pa.array([2**40, 2**41, None])
    )
    string_table = VALID_TABLE.drop_columns("fare_amount").append_column(
        "fare_amount", pa.array(["12,5", "12.5", None])
    )
    landing_df = make_landing_table(
        spark, list(map(parquet_bytes, [overflow_table, string_table, VALID_TABLE]))
    )
    failures_df = files.decode_into_table(
        landing_df, str(tmp_path / "trips")
    ).lost_values
    assert_rows(
        failures_df, [(1, 2026, 6, "vendorid", 2), (2, 2026, 6, "fare_amount", 1)]
    )
    assert "3 delivered values did not convert" in caplog.text

    bronze_failures_df = files.lost_values(
        decode_trips(lake.bronze.drifted_files(lake.bronze.promote(landing_df)))
    )
    assert_rows(
        bronze_failures_df.select("column_name", "lost_values"),
        [("vendorid", 2), ("fare_amount", 1)],
    )


def test_file_without_trip_columns_decodes_to_null_rows(spark):
    decoded_df = decode_trips(
        make_landing_table(spark, [parquet_bytes(pa.table({"other": [1, 2]}))])
    )
    assert_rows(decoded_df.select(*TRIP_SCHEMA), [[None] * len(TRIP_SCHEMA)] * 2)


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path, caplog):
    valid_bytes = parquet_bytes(VALID_TABLE)
    corrupt_pages = valid_bytes[:4] + b"\xff" * 300 + valid_bytes[304:]
    decoded = files.decode_into_table(
        make_landing_table(spark, [valid_bytes, corrupt_pages, None]),
        str(tmp_path / "trips"),
    )
    assert_rows(decoded.trips.select("file_id"), [(1,)] * 3)
    assert_rows(decoded.unreadable.select("file_id"), [(2,), (3,)])
    assert "2 delivered files could not be read" in caplog.text


def test_landing_folder_file_is_split_across_tasks_and_loaded_atomically(
    spark, tmp_path
):
    fares = [float(fare) for fare in range(40)]
    valid_bytes = parquet_bytes(
        make_source_table([make_trip(fare_amount=fare) for fare in fares]),
        row_group_size=2,
    )
    corrupt_first_row_group = valid_bytes[:4] + b"\xff" * 300 + valid_bytes[304:]
    contents = {
        1: valid_bytes,
        2: corrupt_first_row_group,
        3: valid_bytes[:-9],
        4: b"",
        5: parquet_bytes(VALID_TABLE.slice(0, 0)),
    }
    for month, content in contents.items():
        (tmp_path / Month(2026, month).file_name).write_bytes(content)
    landing_df = list_landing_folder(
        spark, str(tmp_path), [Month(2026, month) for month in contents]
    )

    decoded = files.decode_into_table(landing_df, str(tmp_path / "trips"))
    assert_rows(
        decoded.trips.select("batch_month", "fare_amount"),
        [(1, fare) for fare in fares],
    )
    assert_rows(decoded.unreadable.select("batch_month"), [(2,), (3,), (4,)])
    num_partitions = (
        decode_trips(landing_df)
        .where("batch_month = 1")
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_file_month_mismatch_breaks_ties_by_earliest_month(spark):
    tied_table = make_source_table(
        [make_trip(NOON), make_trip(datetime(2025, 12, 31)), make_trip(None)]
    )
    landing_df = make_landing_table(
        spark,
        [
            parquet_bytes(tied_table),
            parquet_bytes(make_source_table([make_trip(None)])),
        ],
    )
    assert_rows(
        files.detect_file_month_mismatch(landing_df),
        [(1, 2026, 6, 2, 2025, 12, 0.5, True)],
    )


def test_file_inventory_matches_source_files(spark, small_data):
    def get_table_metadata(table):
        if table is None:
            return False, None, None, None
        return True, table.num_rows, table.num_columns, ",".join(table.column_names)

    expected = [
        (f.file_id, *f.batch, len(f.content), *get_table_metadata(f.table))
        for f in read_source_files(small_data)
    ]
    assert_rows(queries.file_inventory(spark, small_data), expected)


def test_schema_drift_report_matches_source_files(spark, small_data):
    expected_schema = to_arrow_schema(SOURCE_TRIP_SCHEMA)
    expected = []
    for batch, batch_files in group_files_by_month(small_data).items():
        readable, drift_counts = [
            file for file in batch_files if file.table is not None
        ], Counter()
        for file in readable:
            known_fields = [
                field
                for field in file.table.schema
                if field.name in expected_schema.names
            ]
            retyped = [
                field.name
                for field in known_fields
                if field.type != expected_schema.field(field.name).type
            ]
            for drift_type, names in {
                "missing": file.missing,
                "extra": file.extra,
                "retyped": retyped,
            }.items():
                drift_counts.update((name, drift_type) for name in names)
        expected += [
            (*batch, *drift, count, len(readable))
            for drift, count in drift_counts.items()
        ]
    assert_rows(queries.schema_drift_report(spark, small_data), expected)


def test_decoded_trips_match_source_files(spark, small_data):
    expected = [
        (f.file_id, *f.batch, *row.values())
        for f in read_source_files(small_data)
        for row in f.trips
    ]
    types = ["bigint", "int", "int", *TRIP_SCHEMA.values()]
    typed_expected = [
        [
            float(v) if sql_type == "double" and v is not None else v
            for sql_type, v in zip(types, row, strict=True)
        ]
        for row in expected
    ]
    assert_rows(
        queries.read_drifted_files(spark, small_data), typed_expected, tolerance=0
    )


def test_file_month_mismatch_flags_mislabeled_source_files(spark, small_data):
    expected = []
    for file in read_source_files(small_data):
        pickups = sorted(
            filter(None, (row["tpep_pickup_datetime"] for row in file.trips))
        )
        for month, count in Counter(
            (time.year, time.month) for time in pickups
        ).most_common(1):
            share = count / len(pickups)
            expected.append(
                (
                    file.file_id,
                    *file.batch,
                    len(pickups),
                    *month,
                    share,
                    month != file.batch,
                )
            )
    assert any(row[-1] for row in expected)
    assert_rows(queries.file_month_mismatch(spark, small_data), expected)
