import csv
import hashlib
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.months import Month
from meterhouse.schemas import STAGING_SCHEMA, ZONES_SCHEMA
from meterhouse.sources.tables import literal_table
from meterhouse.warehouse import models, queries
from tests.support import make_df, make_trip, collect_tuples

MAY, JUNE = Month(2026, 5), Month(2026, 6)


@pytest.fixture
def zones(spark):
    return literal_table(
        spark, [(1, "North", "Harbour", "Core"), (2, None, "N/A", "NA")], ZONES_SCHEMA
    )


def test_trip_id_is_md5_of_key_columns(spark):
    row = make_trip(
        datetime(2026, 6, 1, 8, 5),
        tpep_dropoff_datetime=datetime(2026, 6, 1, 8, 15, 0, 250_000),
        vendorid=None,
    )
    hash_input = b"2026-06-01 08:05:00|2026-06-01 08:15:00.25|1|2|12.5|2|1"
    assert (
        models.stg_trips(filter_valid_trips(make_df(spark, [row]))).first().trip_id
        == hashlib.md5(hash_input).hexdigest()
    )


def test_dim_date_pads_date_range_and_uses_iso_weeks(spark):
    days = collect_tuples(
        models.dim_date(
            filter_valid_trips(make_df(spark, [make_trip(datetime(2027, 1, 1))]))
        )
    )
    assert [day[0] for day in days] == [
        20261229,
        20261230,
        20261231,
        20270101,
        20270102,
        20270103,
        20270104,
    ]
    assert days[4] == (
        20270102,
        date(2027, 1, 2),
        2027,
        1,
        1,
        "January",
        53,
        2,
        "Saturday",
        True,
    )
