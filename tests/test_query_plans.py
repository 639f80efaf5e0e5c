"""Physical plan checks for performance regressions that only show up on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from meterhouse.cleaning import queries as cleaning
from meterhouse.cleaning.trips import classify_trips
from meterhouse.learning import queries as learning
from meterhouse.plans import queries as plans
from meterhouse.profiling import queries as profiling
from meterhouse.reports import queries as reports
from meterhouse.sources.inputs import read_input
from meterhouse.warehouse import queries as warehouse

# The JVM does not JIT-compile methods larger than this many bytes, and interpreting them is several times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_and_enrichment_avoid_shuffles_and_python_udfs(
    spark, small_data, explain
):
    for df in (
        classify_trips(read_input(spark, small_data, "raw_trips")),
        warehouse.enriched_trips(spark, small_data),
    ):
        assert not re.search(r"\bExchange|Python|Arrow", explain(df))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.duplicate_trips,
        cleaning.key_collision_report,
        cleaning.net_revenue_bridge,
        profiling.profile_nulls,
        profiling.value_counts,
        reports.kpi_overview,
        reports.daily_trend,
        reports.top_zones,
        reports.borough_flows,
        reports.revenue_drilldown,
        learning.forecast_zone_demand,
    ],
)
def test_trips_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_data, explain, query
):
    trip_scan_pattern = r"FileScan parquet \[(?:vendorid|tpep_pickup_datetime)"
    plan_above_scan, *scans = re.split(
        trip_scan_pattern, explain(query(spark, small_data))
    )
    assert len(scans) == 1
    assert "partial_" in plan_above_scan.rpartition("Exchange")[2]


def test_reversal_matching_shuffles_keys_only_for_candidate_trips(
    spark, small_data, explain
):
    plan = explain(cleaning.reversal_matching(spark, small_data), "formatted")
    assert (
        len(re.findall(r"\) Scan parquet", plan)) == 2
        and "LessThan(total_amount,0.0)" in plan
    )
    assert "BroadcastHashJoin" in plan and "THEN tpep_pickup_datetime" in plan


def test_report_scan_prunes_unused_columns(spark, small_data, explain):
    [columns] = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain(reports.tip_rate(spark, small_data), "formatted"),
    )
    assert len(columns.split(",")) == 9 and "request_source" not in columns


def test_cleaning_codegen_is_deterministic(spark, small_data, explain):
    raw = read_input(spark, small_data, "raw_trips")
    first, second = (
        explain(classify_trips(raw), "codegen").partition("Generated code:")[2]
        for _ in range(2)
    )
    assert first and first == second


def test_preview_pushes_down_pickup_time_filter(spark, small_data, explain):
    [filters] = re.findall(
        r"PushedFilters: (.*)",
        explain(profiling.preview_trips(spark, small_data), "formatted"),
    )
    assert "LessThanOrEqual(tpep_pickup_datetime" in filters


def test_month_and_issue_filters_are_pushed_down(spark, small_data, explain):
    original_filters, reissue_filters = re.findall(
        r"PushedFilters: (.*)",
        explain(plans.reissue_row_changes(spark, small_data), "formatted"),
    )
    assert (
        "GreaterThanOrEqual(batch_month" in original_filters
        and "LessThanOrEqual(batch_month" in original_filters
    )
    assert "EqualTo(issue_no" in reissue_filters


@pytest.mark.parametrize(
    "query", [warehouse.enriched_trips, learning.score_trip_anomalies]
)
def test_largest_codegen_stages_stay_within_jit_limit(
    spark, small_data, explain, query
):
    df = query(spark, small_data)
    # Disable AQE because an adaptive plan has no generated code until it has run.
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
