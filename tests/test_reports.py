"""Report tests that compare results on small datasets with hand-calculated values."""

from datetime import date, datetime

import pytest

from meterhouse.cleaning.audits import charge_reconciliation
from meterhouse.cleaning.repeats import reversal_matching
from meterhouse.cleaning.trips import CleaningRules, filter_valid_trips
from meterhouse.operators.rules import RuleSet
from meterhouse.plans.reissues import reissue_corrections, stage_latest_issues
from meterhouse.reports.demand import daily_trend
from meterhouse.reports.geography import borough_flows
from meterhouse.reports.revenue import revenue_change_split
from meterhouse.schemas import REISSUED_TRIPS_SCHEMA, ZONES_SCHEMA
from meterhouse.sources.tables import literal_table
from meterhouse.warehouse.models import dim_vendor
from meterhouse.warehouse.usage import vendor_usage
from meterhouse.warehouse.zone_editions import zone_list_changes
from tests.support import NOON, assert_rows, make_df, make_trip

NORTH = (1, "North", "Pier", "C")
SOUTH = (2, "South", "Hill", "C")
WEST = (3, "West", "Park", "C")


@pytest.fixture
def zones(spark):
    return literal_table(spark, [NORTH, SOUTH, WEST], ZONES_SCHEMA)


def test_revenue_change_includes_boroughs_missing_from_either_month(spark, zones):
    fares = [
        (5, 1, 10.0),
        (5, 1, 30.0),
        (5, 2, 1000.0),
        (6, 1, 25.0),
        (6, 1, 25.0),
        (6, 1, 25.0),
        (6, 3, 7.0),
    ]
    rows = [
        make_trip(NOON.replace(month=month), pulocationid=zone, total_amount=total)
        for month, zone, total in fares
    ]
    assert_rows(
        revenue_change_split(filter_valid_trips(make_df(spark, rows)), zones).drop(
            "pickup_year"
        ),
        [
            (5, "North", 2, 40.0, None, None, None),
            (5, "South", 1, 1000.0, None, None, None),
            (6, "North", 3, 75.0, 35.0, 20.0, 15.0),
            (6, "South", 0, 0.0, -1000.0, -1000.0, 0.0),
            (6, "West", 1, 7.0, 7.0, 7.0, 0.0),
        ],
    )


def test_daily_trend_fills_missing_dates_and_resets_running_total_monthly(spark):
    pickups = [
        datetime(2026, 5, 30),
        datetime(2026, 5, 30),
        datetime(2026, 6, 1),
        *[datetime(2026, 6, 6)] * 3,
    ]
    trend = daily_trend(
        filter_valid_trips(
            make_df(spark, [make_trip(pickup, total_amount=10.0) for pickup in pickups])
        )
    )
    assert_rows(
        trend.where("day(pickup_date) IN (30, 31, 1, 5, 6)"),
        [
            (date(2026, 5, 30), 2, 20.0, 2.0, None, 20.0),
            (date(2026, 5, 31), 0, 0.0, 1.0, None, 20.0),
            (date(2026, 6, 1), 1, 10.0, 1.0, None, 10.0),
            (date(2026, 6, 5), 0, 0.0, 3 / 7, None, 10.0),
            (date(2026, 6, 6), 3, 30.0, 4 / 7, 1, 40.0),
        ],
    )


def test_borough_flows_are_netted_against_reverse_direction(spark, zones):
    routes = [(1, 2), (1, 2), (1, 2), (2, 1), (1, 1), (99, 1)]
    trips = filter_valid_trips(
        make_df(
            spark,
            [make_trip(pulocationid=start, dolocationid=end) for start, end in routes],
        )
    )
    expected = [
        ("North", "South", 3, 37.5, 2),
        ("South", "North", 1, 12.5, -2),
        ("North", "North", 1, 12.5, 0),
    ]
    assert_rows(borough_flows(trips, zones), [*expected, (None, "North", 1, 12.5, 1)])


def test_charge_reconciliation_classifies_discrepancies(spark):
    rows = [
        make_trip(tip_amount=2.0, total_amount=14.5),
        make_trip(total_amount=None),
        make_trip(congestion_surcharge=2.5),
        make_trip(airport_fee=None, total_amount=14.0),
        make_trip(total_amount=12.0),
    ]
    assert_rows(
        charge_reconciliation(filter_valid_trips(make_df(spark, rows))).select(
            "finding", "trips", "gap"
        ),
        [
            ("adds_up", 1, 0.0),
            ("no_total", 1, None),
            ("surcharge_not_billed", 1, -2.5),
            ("charges_not_itemised", 1, 1.5),
            ("unexplained", 1, -0.5),
        ],
    )


def test_reversal_matches_one_charge_in_same_batch(spark):
    totals = [5.0, 5.0, 5.0, -5.0, -5.0, 8.0, -8.0, -8.0, -9.0, 11.0]
    rows = [
        *(make_trip(total_amount=total) for total in totals),
        make_trip(total_amount=9.0, batch_month=5),
    ]
    assert_rows(
        reversal_matching(make_df(spark, rows)),
        [(2026, 6, 5, 3, 2, 18.0), (2026, 5, 0, 0, 0, 0.0)],
    )


def test_reissue_corrections_reports_added_removed_and_corrected_trips(spark):
    raw = make_df(
        spark, [make_trip(minutes=1), make_trip(minutes=2), make_trip(minutes=3)]
    )
    issue_rows = [
        make_trip(minutes=1),
        make_trip(minutes=2, tip_amount=2.0, total_amount=14.5),
        *[make_trip(minutes=4)] * 2,
    ]
    reissued = make_df(
        spark, [row | {"issue_no": 1} for row in issue_rows], REISSUED_TRIPS_SCHEMA
    )
    assert_rows(
        reissue_corrections(raw, reissued).drop("batch_year", "batch_month"),
        [
            ("added", None, 1, 2, 25.0),
            ("removed", None, 1, -1, -12.5),
            ("corrected", "tip_amount,total_amount", 1, 0, 2.0),
        ],
    )


def test_zone_list_changes_are_reported_per_zone(spark, zones):
    new_zones = literal_table(
        spark,
        [(1, "North", "Quay", "C"), WEST, WEST, (4, "East", "Gate", "C")],
        ZONES_SCHEMA,
    )
    trips = filter_valid_trips(make_df(spark, [make_trip(), make_trip(dolocationid=1)]))
    assert_rows(
        zone_list_changes(trips, zones, new_zones),
        [
            (1, "changed", "zone", "Pier", "Quay", 2),
            (2, "dropped", None, "Hill", None, 1),
            (3, "repeated", None, "Park", "Park", 0),
            (4, "added", None, None, "Gate", 0),
        ],
    )


def test_issue_staging_and_vendor_usage_apply_custom_rules(spark, lake):
    rules = CleaningRules(invalid=RuleSet({"no tip": "tip_amount = 0"}))
    reissued = make_df(
        spark,
        [make_trip(issue_no=1), make_trip(issue_no=1, tip_amount=1.0)],
        REISSUED_TRIPS_SCHEMA,
    )
    stage_latest_issues(lake.staging, reissued, rules)
    assert_rows(lake.staging.read().select("tip_amount"), [(1.0,)])
    assert_rows(
        vendor_usage(dim_vendor(spark), reissued, rules)
        .where("trips > 0")
        .select("vendor_id", "trips"),
        [(2, 1)],
    )
