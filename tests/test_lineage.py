"""Tests for the lineage of fact rows and quarantined trips back to their source file and row."""

from datetime import datetime

import pyarrow as pa
from meterhouse.months import Month
from meterhouse.plans.queries import trace_trip_lineage
from meterhouse.plans.reissues import republish
from meterhouse.plans.traced_load import load_with_lineage
from meterhouse.schemas import BATCH_SCHEMA, RAW_TRIPS_SCHEMA, REISSUED_TRIPS_SCHEMA
from tests.support import (
    assert_rows,
    make_source_table,
    make_df,
    make_landing_table,
    parquet_bytes,
    make_trip,
    collect_tuples,
)


def test_overwriting_month_replaces_its_lineage(spark, lake):
    june_df = make_landing_table(
        spark, [parquet_bytes(make_source_table([make_trip()] * 3))]
    )
    may_df = make_landing_table(
        spark,
        [None, parquet_bytes(make_source_table([make_trip(datetime(2026, 5, 5))]))],
        Month(2026, 5),
    )
    load_with_lineage(lake, june_df.union(may_df.where("file_id = 2")))
    republish(
        lake, make_df(spark, [make_trip(minutes=30, issue_no=1)], REISSUED_TRIPS_SCHEMA)
    )

    lineage_df = lake.lineage.read()
    assert_rows(
        lineage_df.select("batch_month", "file_id", "row_position"),
        [(5, 2, 1), (6, None, 1)],
    )
    assert_rows(
        lineage_df.select("trip_id"),
        collect_tuples(lake.fact_trips.read().select("trip_id")),
    )
