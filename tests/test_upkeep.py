"""Tests for small-file compaction, reprocessing a lake with missing folders, and recovery from a failed refresh."""

import math
from datetime import datetime

import pytest
from meterhouse.months import Month
from meterhouse.plans.reissues import store_issues
from meterhouse.plans.renewal import DAILY_MART, TableRefreshError, refresh_warehouse
from meterhouse.plans.upkeep import reprocess_ingested_months
from meterhouse.schemas import BATCH_SCHEMA, REISSUED_TRIPS_SCHEMA, ZONES_SCHEMA
from meterhouse.sources.compaction import compact
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.tables import MonthlyTable, Table, literal_table
from tests.support import (
    assert_rows,
    read_data_files,
    make_df,
    make_trip,
    collect_tuples,
)

MARCH, APRIL, MAY, JUNE = (Month(2026, month) for month in range(3, 7))
TARGET_BYTES = 40_000


def inject_june_swap_failure(table: Table, monkeypatch) -> None:
    original_move = table.folder.move

    def move_or_fail(source: str, target: str) -> None:
        if source.endswith("incoming/batch_year=2026/batch_month=6"):
            raise OSError("the store is gone")
        original_move(source, target)

    monkeypatch.setattr(table.folder, "move", move_or_fail)


@pytest.fixture
def notes(spark, tmp_path) -> MonthlyTable:
    """April is compact, May has one oversized file, and June has many small files. A third of the rows are duplicates."""
    table = MonthlyTable(
        spark, str(tmp_path / "notes"), {"note": "string"} | BATCH_SCHEMA
    )
    for month, num_rows, num_files in [(4, 10, 1), (5, 9000, 1), (6, 6000, 16)]:
        columns = (
            "IF(id % 3 = 0, NULL, md5(string(id))) AS note",
            "2026 AS batch_year",
            f"{month} AS batch_month",
        )
        table.append(
            spark.range(num_rows, numPartitions=num_files).selectExpr(*columns)
        )
    return table


def test_compaction_resizes_files_preserves_rows_and_is_idempotent(notes):
    rows = collect_tuples(notes.read())
    files_before = read_data_files(notes.path)
    file_stats = compact(notes, target_bytes=TARGET_BYTES)

    assert_rows(notes.read(), rows)
    for before, after in (file_stats[MAY], file_stats[JUNE]):
        assert 1 < after.files <= math.ceil(before.total_bytes / TARGET_BYTES)
        assert after.largest_file_bytes <= 2 * TARGET_BYTES
    files_after = read_data_files(notes.path)
    assert files_before.keys() & files_after.keys() == {
        name for name in files_before if "batch_month=4" in name
    }
    compact(notes, target_bytes=TARGET_BYTES)
    assert read_data_files(notes.path) == files_after


def test_compaction_fully_merges_files_dominated_by_overhead(spark, tmp_path):
    table = MonthlyTable(
        spark, str(tmp_path / "numbers"), {"id": "bigint"} | BATCH_SCHEMA
    )
    table.append(
        spark.range(24, numPartitions=24).selectExpr(
            "id", "2026 AS batch_year", "6 AS batch_month"
        )
    )
    assert [stats.files for stats in compact(table, target_bytes=3000)[JUNE]] == [24, 1]
    assert_rows(table.read().select("id"), zip(range(24)))


def test_compaction_is_noop_for_empty_table(lake):
    assert compact(lake.staging) == {}
    lake.staging.create_partitions([JUNE])
    assert compact(lake.staging) == {}


def test_failed_compaction_preserves_existing_files(notes, monkeypatch):
    files_before = read_data_files(notes.path)
    inject_june_swap_failure(notes, monkeypatch)
    with pytest.raises(OSError, match="gone"):
        compact(notes, target_bytes=TARGET_BYTES)
    assert read_data_files(notes.path) == files_before


def test_refresh_reports_failed_table_and_leaves_it_and_later_tables_unchanged(
    spark, lake, monkeypatch
):
    def get_revenue_totals() -> list[float]:
        mart_df = (
            lake.mart(DAILY_MART, {"revenue": "double"}).read().toDF("total_amount")
        )
        dfs = (lake.staging.read(), lake.fact_trips.read(), mart_df)
        return [df.groupBy().sum("total_amount").first()[0] for df in dfs]

    zones = literal_table(spark, [(1, "North", "Harbour", "Core")], ZONES_SCHEMA)
    trips = [make_trip(datetime(2026, 5, 5)), make_trip()]
    lake.bronze.store(make_df(spark, trips))
    refresh_warehouse(lake, zones.limit(0))
    corrected = make_df(
        spark,
        [row | {"total_amount": 20.0, "issue_no": 1} for row in trips],
        REISSUED_TRIPS_SCHEMA,
    )
    store_issues(lake, corrected, {MAY: 1, JUNE: 1})

    inject_june_swap_failure(lake.fact_trips, monkeypatch)
    with pytest.raises(TableRefreshError, match="fact_trips"):
        refresh_warehouse(lake, zones)
    assert get_revenue_totals() == [40.0, 25.0, 25.0] and lake.dim_zone.read().isEmpty()

    refresh_warehouse(Lakehouse(spark, lake.root), zones)
    assert get_revenue_totals() == [40.0] * 3 and lake.dim_zone.read().count() == 1
