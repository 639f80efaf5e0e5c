"""Tests for pipelines that span layers: monthly runs, interruptions and restarts, backfills and republished months."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterhouse.months import Month
from meterhouse.plans import queries
from meterhouse.plans.backfill import backfill
from meterhouse.plans.reissues import detect_changed_months, republish
from meterhouse.schemas import RAW_TRIPS_SCHEMA, REISSUED_TRIPS_SCHEMA, RUN_SCHEMA
from meterhouse.sources.lakehouse import Lakehouse
from tests.support import (
    assert_rows,
    read_data_files,
    make_df,
    make_trip,
    collect_tuples,
)

MAY = Month(2026, 5)
JUNE = Month(2026, 6)
JULY = Month(2026, 7)
IN_MAY = datetime(2026, 5, 5)
TRIPS = [
    make_trip(IN_MAY),
    make_trip(IN_MAY, minutes=-1),
    make_trip(),
    make_trip(minutes=20),
    make_trip(total_amount=-1.0),
]
EXPECTED_LAYER_TOTALS = [(*MAY, 1, 1, 1, 1, 12.5), (*JUNE, 2, 1, 2, 2, 25.0)]


def list_month_files(lake: Lakehouse, month: Month) -> set[str]:
    return {
        name
        for name in read_data_files(lake.root)
        if f"batch_month={month.month}/" in name
    }


def stop(*_):
    raise InterruptedError


@pytest.fixture
def filled(spark, lake) -> Lakehouse:
    lake.bronze.store(make_df(spark, TRIPS))
    return lake


def test_backfill_matches_incremental_monthly_runs(spark, filled, tmp_path):
    incremental_lake = Lakehouse(
        spark, str(tmp_path / "other"), raw=make_df(spark, TRIPS)
    )
    for month in (JUNE, MAY, JUNE):
        backfill(incremental_lake, month, month)
    metrics_df = backfill(filled, Month(2025, 1), JULY)

    assert_rows(filled.staging.read(), collect_tuples(incremental_lake.staging.read()))
    backfill_df, incremental_df = (
        lake.cleaned.read().drop("pipeline_timestamp")
        for lake in (filled, incremental_lake)
    )
    assert_rows(backfill_df, collect_tuples(incremental_df))
    assert_rows(
        metrics_df.selectExpr("batch_month", "input_rows", "run_seconds > 0"),
        [(5, 2, True), (6, 3, True)],
    )
    assert incremental_lake.backfills.read().select("run_id").distinct().count() == 3


def test_bronze_falls_back_to_raw_table_for_missing_months(spark, lake):
    bronze = Lakehouse(spark, lake.root, raw=make_df(spark, TRIPS)).bronze
    bronze.store(make_df(spark, [make_trip(), make_trip(datetime(2026, 7, 7))]))
    assert bronze.months() == [MAY, JUNE, JULY]
    assert_rows(bronze.read().groupBy("batch_month").count(), [(5, 2), (6, 1), (7, 1)])
    assert_rows(
        bronze.read([MAY, JUNE]).groupBy("batch_month").count(), [(5, 2), (6, 1)]
    )


def test_change_detection_compares_values_and_duplicate_counts_but_ignores_row_order(
    spark,
):
    a = make_trip()
    b = make_trip(tip_amount=None, tolls_amount=1.0)
    cases = [
        ("unchanged", [b, a | {"extra": -0.0}, a]),
        ("changed", [a, b, b]),
        ("changed", [a, a, make_trip(tip_amount=1.0, tolls_amount=None)]),
    ]
    for expected_status, rows in cases:
        reissued_df = make_df(
            spark, [row | {"issue_no": 1} for row in rows], REISSUED_TRIPS_SCHEMA
        )
        assert_rows(
            detect_changed_months(make_df(spark, [a, a, b]), reissued_df),
            [(*JUNE, 3, 3, expected_status)],
        )
