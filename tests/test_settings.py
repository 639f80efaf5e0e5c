"""Tests that a lakehouse's custom rules and data tests apply to every job that runs against it."""

from pathlib import Path

import pytest
from meterhouse.schemas import ZONES_SCHEMA
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.settings import SETTINGS_FILE
from meterhouse.streaming.cleaning import TripCleaningStream
from tests.support import assert_rows, make_df, make_trip

CUSTOM_RULES_TOML = """
[invalid]
"negative trip_distance" = "trip_distance < 0"

[suspicious]
long_distance = "trip_distance > 50"
took_no_time = "trip_duration_minutes = 0"
"""
CUSTOM_TESTS_TOML = """
tests = [
    { model = "stg_trips", column = "trip_id", kind = "unique", tolerated = inf },
    { model = "fact_trips", column = "trip_id", kind = "unique", tolerated = 1 },
    { model = "fact_trips", column = "tip_amount", kind = "expression", condition = "tip_amount < 9", tolerated = 1 },
    { model = "int_trip_enriched", column = "pickup_borough", kind = "accepted_values", values = ["North"] },
]
"""
TRIPS = [
    make_trip(),
    make_trip(trip_distance=-1.0, fare_amount=-1.0),
    make_trip(trip_distance=60.0),
    make_trip(minutes=0),
]
EXPECTED_VALIDATION_RESULTS = [
    (False, None),
    (None, "negative fare_amount, negative trip_distance"),
    (True, None),
    (True, None),
]


def write_settings(lake: Lakehouse, text: str) -> None:
    Path(lake.root).mkdir()
    Path(lake.root, SETTINGS_FILE).write_text(text)


def test_cleaning_stream_applies_custom_rules(spark, lake, tmp_path):
    write_settings(lake, CUSTOM_RULES_TOML)
    make_df(spark, TRIPS).write.parquet(str(tmp_path / "inbox"))
    TripCleaningStream(lake).catch_up(str(tmp_path / "inbox"))
    assert_rows(
        lake.cleaned.read().select("is_suspicious", "rejection_reason"),
        EXPECTED_VALIDATION_RESULTS,
    )
