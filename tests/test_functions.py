import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from meterhouse.functions.columns import concat_matching_labels
from meterhouse.functions.keys import format_plain_decimal, row_hash, surrogate_key
from meterhouse.functions.times import epoch_seconds_sql, hour_start, parse_utc
from meterhouse.months import Month, before_month, in_months, month_range
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.tables import literal_table
from tests.support import assert_rows, collect_tuples


def evaluate(spark, expression, sql_type, *rows):
    schema = dict.fromkeys("ab"[: len(rows[0])], sql_type)
    return [
        value
        for (value,) in collect_tuples(
            literal_table(spark, rows, schema).select(expression)
        )
    ]


@pytest.mark.parametrize("month", [0, 13, -1, 6.5, "6", None])
def test_invalid_month_is_rejected(month):
    with pytest.raises(ValueError, match="1 to 12"):
        Month(2026, month)


def test_month_string_and_file_name_are_zero_padded():
    assert (str(Month.parse("2026-6")), Month(2026, 6).file_name) == (
        "2026-06",
        "yellow_tripdata_2026-06.parquet",
    )


def test_month_range_crosses_year_boundary():
    assert month_range(Month(2025, 11), Month(2026, 2)) == [
        (2025, 11),
        (2025, 12),
        (2026, 1),
        (2026, 2),
    ]
    with pytest.raises(ValueError, match="ends before"):
        month_range(Month(2026, 2), Month(2026, 1))


def test_month_filters_compare_year_and_month_together(spark):
    batches_df = literal_table(
        spark, [(2025, 1), (2025, 12), (2026, 1), (2026, 12)], BATCH_SCHEMA
    )
    assert_rows(
        batches_df.where(in_months([Month(2025, 12), Month(2026, 1)])),
        [(2025, 12), (2026, 1)],
    )
    assert_rows(batches_df.where(in_months([])), [])
    assert_rows(
        batches_df.where(before_month(Month(2026, 12))),
        [(2025, 1), (2025, 12), (2026, 1)],
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.decimals(-(10**9), 10**9, places=6).map(float), min_size=40))
def test_numbers_are_formatted_as_shortest_plain_decimal(spark, numbers):
    numbers = [
        *numbers,
        10.0,
        12.5,
        1e7,
        12345678.9,
        0.001,
        0.0004,
        1e-30,
        0.1 + 0.2,
        1e15,
        1e20,
        -0.0,
    ]
    expected = [
        format(Decimal(repr(number + 0.0)).normalize(), "f") for number in numbers
    ]
    assert (
        evaluate(spark, format_plain_decimal("a"), "double", *zip(numbers)) == expected
    )


def test_surrogate_key_skips_nulls_unless_placeholder_is_set(spark):
    fields = {"a": "double", "b": "double"}
    rows = [(1.0, None), (None, 1.0)]
    assert (
        evaluate(spark, surrogate_key(fields), "double", *rows)
        == [hashlib.md5(b"1").hexdigest()] * 2
    )
    assert evaluate(spark, surrogate_key(fields, null_text="?"), "double", *rows) == [
        hashlib.md5(text).hexdigest() for text in (b"1|?", b"?|1")
    ]


def test_row_hash_distinguishes_null_positions_and_ignores_sign_of_zero(spark):
    null_last_hash, null_first_hash, zero_hash, negative_zero_hash = evaluate(
        spark,
        row_hash("ab"),
        "double",
        (1.0, None),
        (None, 1.0),
        (0.0, 1.0),
        (-0.0, 1.0),
    )
    assert null_last_hash != null_first_hash and zero_hash == negative_zero_hash


def test_durations_truncate_both_timestamps_to_seconds(spark):
    expected_durations = {
        (datetime(2026, 6, 1, 8, 0, 0, 999_999), datetime(2026, 6, 1, 8, 0, 1)): 1,
        (
            datetime(2026, 6, 1, 8, 0, 0, 900_000),
            datetime(2026, 6, 1, 8, 0, 0, 100_000),
        ): 0,
        (
            datetime(1969, 12, 31, 23, 59, 58, 500_000),
            datetime(1970, 1, 1, 0, 0, 1, 500_000),
        ): 3,
        (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30)): 7200,
        (datetime(2026, 3, 8, 1, 30), None): None,
    }
    seconds = expr(epoch_seconds_sql("b")) - expr(epoch_seconds_sql("a"))
    assert evaluate(spark, seconds, "timestamp_ntz", *expected_durations) == list(
        expected_durations.values()
    )


def test_hour_start_preserves_wall_clock_time_in_dst_gap(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    assert evaluate(spark, hour_start("a"), "timestamp_ntz", (dst_gap_time,)) == [
        dst_gap_time.replace(minute=0)
    ]


def test_parse_utc_converts_iso_timestamps_and_returns_null_for_invalid_input(spark):
    expected = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-06-01T10:15:30.000123+00:00": datetime(2026, 6, 1, 10, 15, 30, 123),
        "2026-06-01T10:15:30,5Z": datetime(2026, 6, 1, 10, 15, 30, 500_000),
        "2026-06-01T00:15:00+05:30": datetime(2026, 5, 31, 18, 45),
        "2026-06-01T23:45-0030": datetime(2026, 6, 2, 0, 15),
        **dict.fromkeys(
            [
                "",
                "yesterday",
                "2026",
                "10:15:30",
                "2026-02-30T10:00:00",
                "2026-06-01T10:15:30 or so",
            ]
        ),
    }
    df = literal_table(spark, zip(expected), {"text": "string"})
    assert_rows(df.select("text", parse_utc("text")), expected.items())


def test_labels_preserve_quotes_and_backslashes(spark):
    label = "it's a \\N"
    labels = concat_matching_labels({label: col("a") > 0, "b": col("a") > 1})
    assert evaluate(spark, labels, "int", (0,), (2,), (None,)) == ["", f"{label},b", ""]
