"""Tests for validating republished months before they overwrite existing data."""

from datetime import datetime

from meterhouse.monitoring.completeness import find_incomplete_issues
from meterhouse.months import Month
from meterhouse.plans.reissues import validate_and_apply_issues
from meterhouse.schemas import REISSUED_TRIPS_SCHEMA
from tests.support import assert_rows, make_df, make_trip

MAY, JUNE = Month(2026, 5), Month(2026, 6)


def make_june_issue(issue_no: int, days: int = 30, **overrides) -> list[dict]:
    """Return one trip for each of the first `days` days of June, with `total_amount` defaulting to `issue_no`."""
    fields = {"issue_no": issue_no, "total_amount": float(issue_no), **overrides}
    return [make_trip(datetime(2026, 6, day), **fields) for day in range(1, days + 1)]


def test_completeness_threshold_is_ten_percent_of_daily_mean_including_invalid_and_undated_rows(
    spark,
):
    def make_issue_with_sparse_last_day(issue_no: int, row_count: int) -> list[dict]:
        dated_trips = make_june_issue(issue_no, fare_amount=-1.0) + make_june_issue(
            issue_no, days=29
        )
        return dated_trips + [make_trip(None, issue_no=issue_no)] * (
            row_count - len(dated_trips)
        )

    rows = make_issue_with_sparse_last_day(1, 300) + make_issue_with_sparse_last_day(
        2, 301
    )
    assert_rows(
        find_incomplete_issues(make_df(spark, rows, REISSUED_TRIPS_SCHEMA)),
        [(*JUNE, 2, 301, "30")],
    )
