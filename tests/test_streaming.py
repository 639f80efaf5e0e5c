"""Streaming tests that feed each job micro-batches, restart it for each batch, and inject one pre-commit failure."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from meterhouse.months import Month
from meterhouse.plans.backfill import backfill
from meterhouse.plans.reissues import republish
from meterhouse.schemas import (
    LANDING_FILES_SCHEMA,
    SILVER_SCHEMA,
    TRIP_KEY,
    ZONES_SCHEMA,
)
from meterhouse.sources.progress import Stage
from meterhouse.sources.tables import literal_table
from meterhouse.streaming.cleaning import TripCleaningStream
from meterhouse.streaming.distinct import DistinctTripStream
from meterhouse.streaming.ingest import FileIngestStream
from meterhouse.streaming.reissues import ReissueStream
from meterhouse.streaming.totals import DailyRevenueStream, HourlyZoneDemandStream
from tests.support import (
    NOON,
    assert_rows,
    read_data_files,
    make_source_table,
    make_df,
    parquet_bytes,
    cast_columns,
    make_trip,
    collect_tuples,
)

LAST_YEAR = datetime(2025, 3, 9, 2, 30)


@pytest.fixture
def feed(spark, lake, tmp_path):
    def run_batches(job_class, *batches):
        class FailBeforeCommitStream(job_class):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                raise InterruptedError("stopped before the commit")

        input_path = str(tmp_path / "inbox")
        for batch_index, rows in enumerate(batches):
            make_df(spark, rows, job_class.arriving_columns).coalesce(2).write.mode(
                "append"
            ).parquet(input_path)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    FailBeforeCommitStream(lake).catch_up(input_path)
            job_class(lake).catch_up(input_path)
        return job_class(lake)

    return run_batches


def test_backfill_preserves_streamed_trips_and_cleans_pending_ones(spark, lake, feed):
    june, march = Month(2026, 6), Month(2025, 3)
    lake.bronze.store(make_df(spark, [make_trip(LAST_YEAR)]))
    feed(TripCleaningStream, [make_trip()] * 5 + [make_trip(LAST_YEAR)])
    assert [lake.progress.reached(month) for month in (june, march)] == [
        Stage.CLEANED,
        Stage.RAW,
    ]
    backfill(lake, march, june)
    assert_rows(lake.staging.read().groupBy("batch_month").count(), [(6, 5), (3, 2)])

    lake.bronze.store(make_df(spark, [make_trip()]))
    [superseded_dir] = Path(lake.bronze.path, "_superseded").iterdir()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in superseded_dir.rglob("*.parquet")
        )
        == 5
    )


def test_streamed_files_are_validated_independently_and_ingested_once(lake, feed):
    source_table = make_source_table([make_trip()] * 2)
    valid = parquet_bytes(source_table)
    drifted = parquet_bytes(cast_columns(source_table, VendorID=pa.int64()))
    # Files 2 and 4 are deliberately unreadable: one has null content and the other is truncated.
    landing_files = [
        (1, 6, valid),
        (2, 6, None),
        (3, 6, drifted),
        (4, 5, valid[:50]),
        (5, 6, valid),
    ]
    rows = [
        dict(
            zip(
                LANDING_FILES_SCHEMA,
                (file_id, "../same.parquet", 2026, month, content),
                strict=True,
            )
        )
        for file_id, month, content in landing_files
    ]
    job = feed(FileIngestStream, rows[:2], rows[2:])

    assert_rows(job.monthly_totals(), [(2026, 6, 3, 1, 6), (2026, 5, 0, 1, 0)])
    assert sorted(read_data_files(lake.bronze.path).values()) == sorted(
        [valid, valid, drifted]
    )
    assert_rows(
        job.file_log.read().where("reason LIKE 'not readable%'").select("file_id"),
        [(2,), (4,)],
    )


def test_streaming_and_batch_jobs_agree_on_latest_issue(spark, lake, feed):
    def make_issue(issue_no: int) -> list[dict]:
        return [make_trip(issue_no=issue_no, total_amount=float(issue_no))]

    june = Month(2026, 6)
    lake.bronze.store(make_df(spark, [make_trip()] * 3))
    job = feed(ReissueStream, make_issue(2))
    backfill(lake, june, june)
    assert republish(lake, make_df(spark, make_issue(1), job.arriving_columns)) == []
    assert_rows(lake.staging.read().select("total_amount"), [(2.0,)])

    assert republish(lake, make_df(spark, make_issue(4), job.arriving_columns)) == [
        june
    ]
    feed(ReissueStream, make_issue(3) + make_issue(4))
    assert_rows(job.monthly_totals(), [(*june, 4, 1, 4.0)])


def test_additional_issue_rows_are_appended_once_without_rewriting_files(
    spark, lake, feed, tmp_path
):
    job = feed(
        ReissueStream,
        [make_trip(issue_no=1)],
        [make_trip(issue_no=1), make_trip(issue_no=1, minutes=-1)],
    )
    assert_rows(job.monthly_totals(), [(2026, 6, 1, 2, 25.0)])

    files_before = read_data_files(lake.staging.path).keys()
    make_df(spark, [make_trip(issue_no=1)], job.arriving_columns).write.mode(
        "append"
    ).parquet(str(tmp_path / "inbox"))
    job.catch_up(str(tmp_path / "inbox"))
    assert_rows(job.monthly_totals(), [(2026, 6, 1, 3, 37.5)])
    assert files_before < read_data_files(lake.staging.path).keys()


def test_late_trips_update_daily_totals_without_rewriting_other_months(
    spark, feed, tmp_path
):
    job = feed(
        DailyRevenueStream,
        [
            make_trip(),
            make_trip(payment_type=2),
            make_trip(LAST_YEAR, payment_type=None, total_amount=None, tip_amount=None),
        ],
        [
            make_trip(tip_amount=2.0),
            make_trip(LAST_YEAR, payment_type=None, tip_amount=None),
            make_trip(None),
            make_trip(minutes=-1),
        ],
    )
    day = date(2026, 6, 15)
    last_year_totals = (LAST_YEAR.date(), None, 2, 12.5, None)
    assert_rows(
        job.read(), [(day, 1, 2, 25.0, 2.0), (day, 2, 1, 12.5, 0.0), last_year_totals]
    )

    last_year_files = {
        name for name in read_data_files(job.mart.path) if "202503" in name
    }
    make_df(spark, [make_trip(payment_type=2)]).write.mode("append").parquet(
        str(tmp_path / "inbox")
    )
    job.catch_up(str(tmp_path / "inbox"))
    assert_rows(
        job.read(), [(day, 1, 2, 25.0, 2.0), (day, 2, 2, 25.0, 0.0), last_year_totals]
    )
    assert last_year_files and last_year_files <= read_data_files(job.mart.path).keys()


def test_totals_recover_after_interrupted_partition_overwrite(
    spark, lake, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "inbox")
    job = DailyRevenueStream(lake)
    make_df(spark, [make_trip(), make_trip(payment_type=2)]).write.parquet(input_path)
    job.catch_up(input_path)

    def truncate_and_fail(df):
        job.mart.overwrite(df.limit(0))
        raise InterruptedError("stopped while rewriting")

    monkeypatch.setattr(job.mart, "overwrite_partitions", truncate_and_fail)
    make_df(spark, [make_trip()]).write.mode("append").parquet(input_path)
    with pytest.raises(StreamingQueryException, match="stopped while rewriting"):
        job.catch_up(input_path)
    DailyRevenueStream(lake).catch_up(input_path)
    assert_rows(job.read().select("payment_type", "trips"), [(1, 2), (2, 1)])


def test_file_with_old_modification_time_is_not_skipped(spark, lake, tmp_path):
    job = DistinctTripStream(lake)
    make_df(spark, [make_trip()]).write.parquet(str(tmp_path / "inbox/new"))
    job.catch_up(str(tmp_path / "inbox"))
    make_df(spark, [make_trip(LAST_YEAR)]).write.parquet(str(tmp_path / "inbox/old"))
    for file in (tmp_path / "inbox/old").iterdir():
        os.utime(file, (LAST_YEAR.timestamp(),) * 2)
    job.catch_up(str(tmp_path / "inbox"))
    assert job.read().count() == 2


def test_late_trips_are_aggregated_by_pickup_hour(spark, feed):
    job = feed(
        HourlyZoneDemandStream,
        [
            make_trip(LAST_YEAR),
            make_trip(pulocationid=99),
            make_trip(pulocationid=None),
        ],
        [make_trip(LAST_YEAR.replace(minute=59, second=59, microsecond=999_999))],
        [make_trip(minutes=-1)],
    )
    zones = literal_table(spark, [(1, "North", "Harbour", "Core")], ZONES_SCHEMA)
    assert_rows(
        job.with_boroughs(zones),
        [(datetime(2025, 3, 9, 2), 1, "North", 2, 25.0), (NOON, 99, None, 1, 12.5)],
    )


def test_trip_keys_are_deduplicated_regardless_of_lateness(feed):
    unique_trips = [
        make_trip(trip_distance=0.0),
        make_trip(None),
        make_trip(LAST_YEAR),
        make_trip(pulocationid=None),
        make_trip(dolocationid=None),
    ]
    job = feed(
        DistinctTripStream,
        [
            unique_trips[0],
            unique_trips[0],
            unique_trips[1],
            unique_trips[2] | {"total_amount": -1.0},
            unique_trips[3],
        ],
        [
            make_trip(trip_distance=-0.0, tip_amount=3.0),
            make_trip(None, batch_month=1),
            *unique_trips[2:],
        ],
        unique_trips,
    )
    assert_rows(job.read(), [[row[name] for name in TRIP_KEY] for row in unique_trips])
