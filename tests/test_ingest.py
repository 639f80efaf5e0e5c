"""Tests for the attempt log and ingest job. The corrupt files and error messages used here are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from meterhouse.months import Month
from meterhouse.schemas import RAW_TRIPS_SCHEMA
from meterhouse.sources.attempt_log import Attempt, read_unnumbered_log
from tests.support import assert_rows, make_source_table, make_trip

MAY, JUNE = Month(2026, 5), Month(2026, 6)
VALID_TABLE = make_source_table([make_trip()] * 2)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing zone" / "2026-06").mkdir(parents=True)
    return tmp_path / "landing zone"


def test_attempt_rejects_invalid_status():
    with pytest.raises(ValueError, match="skipped"):
        Attempt(JUNE, "skipped")


def test_append_preserves_existing_attempts_and_timestamps_new_ones_in_utc(lake):
    error = 'said "no"\r\n\ttwice \\ 🚕'
    lake.log.append([Attempt(JUNE, "failed", None, error)])
    existing_files = {
        path: path.read_bytes() for path in Path(lake.log.path).glob("*.json")
    }
    started_at = datetime.now(UTC)
    assert lake.log.append(
        [Attempt(JUNE, "success", 5), Attempt(MAY, "failed", 0, "")]
    ) == range(2, 4)

    assert existing_files == {path: path.read_bytes() for path in existing_files}
    log_df = lake.log.read()
    expected = [
        (1, *JUNE, "failed", None, error),
        (2, *JUNE, "success", 5, None),
        (3, *MAY, "failed", 0, ""),
    ]
    assert_rows(log_df.drop("ingested_at"), expected)
    ingested_at = log_df.where("attempt_seq = 2").first().ingested_at
    assert ingested_at.endswith("+00:00") and started_at <= datetime.fromisoformat(
        ingested_at
    ) <= datetime.now(UTC)


@pytest.mark.parametrize(
    "fault", [{"status": "bogus"}, {"status": None}, {"month": 13}]
)
def test_log_import_rejects_invalid_attempts(spark, lake, tmp_path, fault):
    (tmp_path / "old.json").write_text(
        json.dumps([{"year": 2026, "month": 6, "status": "success"} | fault])
    )
    with pytest.raises(ValueError, match="not"):
        lake.log.start_from(read_unnumbered_log(spark, str(tmp_path / "old.json")))
    assert not Path(lake.log.path).exists()
