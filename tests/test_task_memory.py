"""Tests that no task buffers all its trips in memory. Small tables hide this, so the executed plans are checked."""

from datetime import datetime

import pytest
from meterhouse.cleaning.repeats import duplicate_trips
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.months import Month
from meterhouse.plans.backfill import backfill
from meterhouse.plans.reissues import stage_latest_issues
from meterhouse.plans.renewal import refresh_warehouse
from meterhouse.plans.upkeep import compact_silver, reprocess_ingested_months
from meterhouse.schemas import INGESTION_LOG_SCHEMA, REISSUED_TRIPS_SCHEMA, ZONES_SCHEMA
from meterhouse.sources.open_files import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_SETTING,
    keeping_files_open,
)
from meterhouse.sources.tables import Table, literal_table
from meterhouse.streaming.cleaning import TripCleaningStream
from meterhouse.streaming.distinct import DistinctTripStream
from meterhouse.warehouse.models import fact_trips, stg_trips
from tests.event_log import logged_events, writing_unsorted
from tests.support import assert_rows, make_df, make_trip

MONTHS = [Month(2026, 5), Month(2026, 6)]
# Two valid trips and one invalid trip per month, with the months interleaved.
TRIPS = [
    make_trip(datetime(*month, 15), minutes)
    for minutes in (10, -1, 20)
    for month in MONTHS
]


@pytest.fixture
def raw(spark):
    return make_df(spark, TRIPS).coalesce(1)


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path / "table"), {"id": "bigint", "part": "int"}, ["part"]
    )
    num_partitions = MAX_OPEN_FILES + 3
    table.append(
        spark.range(200, numPartitions=1).selectExpr(
            "id", f"int(id % {num_partitions}) AS part"
        )
    )
    assert_rows(
        table.read(), [(row_id, row_id % num_partitions) for row_id in range(200)]
    )


def test_max_open_files_stays_set_until_last_overlapping_write_ends(spark):
    first_context = keeping_files_open(spark)
    first_context.__enter__()
    with pytest.raises(InterruptedError), keeping_files_open(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
        raise InterruptedError
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_existing_max_open_files_setting_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(MAX_OPEN_FILES_SETTING, 3)
    with keeping_files_open(session):
        assert session.conf.get(MAX_OPEN_FILES_SETTING) == "3"
    assert session.conf.get(MAX_OPEN_FILES_SETTING) == "3"


def test_silver_compaction_does_not_sort_trips(spark, lake, raw):
    with writing_unsorted(spark):
        for _ in range(2):
            lake.silver.append(filter_valid_trips(raw))
        metrics = compact_silver(lake)
    assert_rows(metrics.select("files_before", "files_after"), [(2, 1), (2, 1)])
    assert lake.silver.read().count() == 8


def test_duplicate_detection_shuffles_only_hashes_for_unique_trips(spark):
    long_strings_df = spark.range(2000, numPartitions=2).selectExpr(
        "array_join(transform(sequence(1, 32), n -> md5(concat(id % 1999, '-', n))), '') AS request_source"
    )
    trips = long_strings_df.crossJoin(
        make_df(spark, [make_trip()]).drop("request_source")
    )
    with logged_events(spark) as events:
        assert_rows(
            duplicate_trips(trips).select("copies", "batches", "first_batch"),
            [(2, 1, 202606)],
        )
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    assert (
        0
        < sum(metrics["Shuffle Bytes Written"] for metrics in shuffle_metrics)
        < 2000 * 32
    )


def test_duplicate_detection_handles_signed_zero_nan_and_null(spark):
    extras = [0.0, -0.0, float("nan"), -float("nan"), None, None, 1.0]
    duplicates = duplicate_trips(
        make_df(spark, [make_trip(extra=extra) for extra in extras])
    )
    assert_rows(
        duplicates.selectExpr("string(extra)", "copies"),
        [("0.0", 2), ("NaN", 2), (None, 2)],
    )


def test_staging_reissues_does_not_sort_trips(spark, lake, raw):
    with writing_unsorted(spark):
        lake.staging.overwrite(filter_valid_trips(raw))
        stage_latest_issues(
            lake.staging, make_df(spark, [make_trip(issue_no=1)], REISSUED_TRIPS_SCHEMA)
        )
    assert lake.staging.read().count() == 3


def test_warehouse_refresh_does_not_sort_trips(spark, lake, raw):
    lake.bronze.store(raw)
    with writing_unsorted(spark):
        refresh_warehouse(lake, literal_table(spark, [], ZONES_SCHEMA))
    assert lake.fact_trips.read().count() == 4


def test_cleaning_stream_does_not_sort_trips(spark, lake, raw, tmp_path):
    raw.write.parquet(str(tmp_path / "inbox"))
    with writing_unsorted(spark):
        TripCleaningStream(lake).catch_up(str(tmp_path / "inbox"))
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (4, 2)


def test_deduplication_stream_does_not_sort_keys(spark, lake, raw, tmp_path):
    job = DistinctTripStream(lake)
    with writing_unsorted(spark):
        for _ in range(2):
            raw.write.mode("append").parquet(str(tmp_path / "inbox"))
            job.catch_up(str(tmp_path / "inbox"))
    assert job.read().count() == 4


def test_backfill_does_not_sort_trips(spark, lake, raw):
    lake.bronze.store(raw)
    with writing_unsorted(spark):
        metrics = backfill(lake, *MONTHS)
    assert_rows(metrics.select("input_rows", "valid_rows"), [(3, 2), (3, 2)])


def test_reprocessing_ingested_months_does_not_sort_trips(spark, lake, raw):
    lake.bronze.store(raw)
    attempts = [
        (attempt_id, *month, "success", 3, "2026-07-01T00:00:00", None)
        for attempt_id, month in enumerate(MONTHS, 1)
    ]
    lake.log.start_from(literal_table(spark, attempts, INGESTION_LOG_SCHEMA))
    with writing_unsorted(spark):
        reprocess_ingested_months(lake)
    assert lake.staging.read().count() == 4


def test_fact_table_overwrite_does_not_sort_trips(spark, lake, raw):
    with writing_unsorted(spark):
        lake.fact_trips.overwrite(fact_trips(stg_trips(filter_valid_trips(raw))))
    assert lake.fact_trips.read().count() == 4


def test_bronze_write_does_not_sort_trips(spark, lake, raw):
    with writing_unsorted(spark):
        lake.bronze.store(raw)
    assert_rows(lake.bronze.read(MONTHS[1:]), raw.where("batch_month = 6").collect())
