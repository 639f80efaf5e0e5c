"""Dashboards built from stored aggregates must match those built from trips and recompute only changed months."""

import pytest

from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.months import Month
from meterhouse.plans.dashboards import build_dashboard_reports, replace_totals
from meterhouse.plans.reissues import republish
from meterhouse.schemas import REISSUED_TRIPS_SCHEMA, ZONES_SCHEMA
from meterhouse.sources.tables import literal_table
from tests.support import assert_rows, make_edge_case_trips, make_df, collect_tuples

APRIL = Month(2026, 4)
MAY = Month(2026, 5)
JUNE = Month(2026, 6)


@pytest.mark.parametrize("count", [600, 0])
def test_dashboards_from_aggregates_match_dashboards_from_trips(spark, lake, count):
    lake.staging.overwrite(
        filter_valid_trips(
            make_df(spark, make_edge_case_trips(count, seed=4))
        ).coalesce(1)
    )
    replace_totals(lake, lake.staging.read(), lake.staging.months())
    trips = lake.staging.read()
    zones = literal_table(
        spark, [(1, "North", "Pier", "C"), (2, None, "Hill", "C")], ZONES_SCHEMA
    )

    aggregate_reports = build_dashboard_reports(
        lake.hourly_totals.read(), lake.route_totals.read(), zones
    )
    for name, expected_df in build_dashboard_reports(trips, trips, zones).items():
        assert aggregate_reports[name].dtypes == expected_df.dtypes, name
        assert_rows(aggregate_reports[name], collect_tuples(expected_df))
