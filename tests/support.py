"""Test data builders and assertion helpers."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterhouse import schemas
from meterhouse.sources.inputs import INPUT_TABLES
from meterhouse.sources.parquet_files import to_arrow_schema
from meterhouse.sources.tables import literal_table

NOON = datetime(2026, 6, 15, 12)


def make_trip(pickup: datetime | None = NOON, minutes: float = 10, **changes) -> dict:
    """Build a valid card-paid trip in its pickup month's batch, overriding fields with `changes`."""
    return {
        **dict.fromkeys(schemas.TRIP_SCHEMA, 0.0),
        "vendorid": 2,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup and pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.5,
        "total_amount": 12.5,
        "request_source": None,
        "batch_year": (pickup or NOON).year,
        "batch_month": (pickup or NOON).month,
        **changes,
    }


def make_edge_case_trips(count: int, seed: int) -> list[dict]:
    """Generate trips near month boundaries and a DST gap, with many ties, nulls, duplicates and reversals."""
    rng = random.Random(seed)
    anchors = [
        ((2025, 12), datetime(2026, 1, 3, 23, 59, 50)),
        ((2026, 1), datetime(2025, 12, 28, 23, 59, 50)),
        ((2026, 1), datetime(2026, 1, 3, 23, 59, 50)),
        ((2026, 3), datetime(2026, 3, 8, 1, 59, 50)),
    ]
    rows = []
    for _ in range(count):
        (year, month), anchor = rng.choice(anchors)
        row = make_trip(
            anchor
            + timedelta(
                seconds=rng.randrange(60), microseconds=rng.choice([0, 0, 1, 500_000])
            ),
            minutes=rng.choice([-0.005, 0, 0.005, 10, 10, 10.05, 10.1, 45, 3000]),
            batch_year=year,
            batch_month=month,
            vendorid=rng.choice([1, 2, 2, 9]),
            pulocationid=rng.choice([1, 1, 2, 3, 999]),
            dolocationid=rng.choice([1, 2, 2, -4]),
            payment_type=rng.choice([0, 1, 1, 2, 7]),
            passenger_count=rng.choice([-1.0, 0.0, *[1.0] * 9]),
            trip_distance=rng.choice(
                [-2.5, 0.0, 0.0004, 2.0, 2.0, 100.0, 100.01, 12345678.9]
            ),
            fare_amount=rng.choice([-3.0, 0.0, 12.5, 12.5, 12.5, 10.0, 500.0, 500.5]),
            total_amount=rng.choice([-15.0, 0.0, 15.0, 15.0, 15.0, 20.1]),
            tip_amount=rng.choice([-1.0, 0.0, 2.5]),
            request_source=rng.choice(
                [None, "", " ", "\\N", "null", 'a,"b"\r\nc', "é", "🚕", "\\"]
            ),
        )
        row |= {name: None for name in schemas.TRIP_SCHEMA if rng.random() < 0.04}
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: schemas.Columns = schemas.RAW_TRIPS_SCHEMA,
) -> DataFrame:
    return literal_table(
        spark, [[row[name] for name in schema] for row in rows], schema
    )


def make_source_table(trips: Sequence[Mapping]) -> pa.Table:
    """Convert trips to an Arrow table with the source file schema."""
    renamed_rows = [
        {
            source_name: row[name]
            for name, source_name in schemas.SOURCE_COLUMN_NAMES.items()
        }
        for row in trips
    ]
    return pa.Table.from_pylist(
        renamed_rows, to_arrow_schema(schemas.SOURCE_TRIP_SCHEMA)
    )


def cast_columns(table: pa.Table, **types: pa.DataType) -> pa.Table:
    return table.cast(
        pa.schema(
            [(field.name, types.get(field.name, field.type)) for field in table.schema]
        )
    )


def parquet_bytes(table: pa.Table, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def make_landing_table(
    spark: SparkSession, contents: Sequence[bytes | None], month: tuple = (2026, 6)
) -> DataFrame:
    """Build a landing files DataFrame with one row per item in `contents` and IDs starting at 1."""
    rows = [
        (file_id, f"part {file_id}.parquet", *month, content)
        for file_id, content in enumerate(contents, 1)
    ]
    return literal_table(spark, rows, schemas.LANDING_FILES_SCHEMA)


def read_data_files(directory: str | Path) -> dict[str, bytes]:
    """Return the bytes of each non-hidden Parquet file under `directory`, keyed by relative path."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (directory / path).read_bytes() for path in visible_paths}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""

    def sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else (value,) for value in row]),
            floats,
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual_rows = sorted(collect_tuples(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same input tables."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_to_spark_types = {
        "integer": "int",
        "varchar": "string",
        "timestamp": "timestamp_ntz",
    }
    expected_types = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows(actual, expected.fetchall())
