import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterhouse.cleaning import queries
from meterhouse.cleaning.repeats import net_revenue_bridge, trip_key_search
from meterhouse.cleaning.strays import recoverable_trips
from meterhouse.cleaning.trips import (
    SUSPICIOUS_RULES,
    UNEXPECTED_NULL_RULES,
    CleaningRules,
    classify_trips,
    filter_valid_trips,
)
from meterhouse.months import Month
from meterhouse.schemas import RIDE_KEY, TRIP_SCHEMA
from tests.support import (
    NOON,
    assert_rows,
    make_edge_case_trips,
    make_df,
    make_trip,
    collect_tuples,
)

MAY, JUNE = Month(2026, 5), Month(2026, 6)
ONE_MICROSECOND = timedelta(microseconds=1)
OUTSIDE_WINDOW_REASON = "pickup_datetime outside plausible month window"


def run_validation(spark, rows, *columns):
    return collect_tuples(classify_trips(make_df(spark, rows)).select(*columns))


@pytest.mark.parametrize(
    ("batch", "opens", "closes"),
    [
        ((2026, 6), datetime(2026, 5, 29), datetime(2026, 7, 4)),
        ((2025, 12), datetime(2025, 11, 28), datetime(2026, 1, 4)),
        ((1969, 11), datetime(1969, 10, 29), datetime(1969, 12, 4)),
        ((2024, 3), datetime(2024, 2, 27), datetime(2024, 4, 4)),
    ],
)
def test_pickup_window_extends_three_days_around_batch_month(
    spark, batch, opens, closes
):
    boundary_times = (opens - ONE_MICROSECOND, opens, closes - ONE_MICROSECOND, closes)
    rows = [
        make_trip(time, batch_year=batch[0], batch_month=batch[1])
        for time in boundary_times
    ]
    assert run_validation(spark, rows, "rejection_reason") == [
        (OUTSIDE_WINDOW_REASON,),
        (None,),
        (None,),
        (OUTSIDE_WINDOW_REASON,),
    ]


def test_valid_invalid_and_null_combinations_route_to_exactly_one_layer(spark):
    amounts = (0.0, -0.01, None)
    pickups = (NOON, datetime(2009, 1, 1), None)
    dropoffs = (NOON, datetime(2008, 1, 1), None)
    rows, expected = [], []
    for fare, total, passengers, pickup, dropoff in itertools.product(
        amounts, amounts, amounts, pickups, dropoffs
    ):
        timestamps = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}
        rows.append(
            make_trip(
                fare_amount=fare,
                total_amount=total,
                passenger_count=passengers,
                **timestamps,
            )
        )
        violations = {
            "negative fare_amount": fare,
            "negative total_amount": total,
            "dropoff before pickup": pickup and dropoff and dropoff < pickup,
            OUTSIDE_WINDOW_REASON: pickup and pickup != NOON,
            "negative passenger_count": passengers,
        }
        reasons = ", ".join(
            reason for reason, is_violated in violations.items() if is_violated
        )
        expected.append(("quarantine", reasons) if reasons else ("silver", None))
    assert run_validation(spark, rows, "layer", "rejection_reason") == expected
    assert filter_valid_trips(make_df(spark, rows)).count() == expected.count(
        ("silver", None)
    )


def test_flags_only_values_beyond_thresholds_as_suspicious(spark):
    suspicious_rows = [
        make_trip(trip_distance=100.01),
        make_trip(fare_amount=500.01),
        make_trip(passenger_count=0.0, fare_amount=None),
    ]
    normal_rows = [
        make_trip(trip_distance=100.0, fare_amount=500.0),
        make_trip(trip_distance=None, passenger_count=None),
    ]
    assert (
        run_validation(spark, suspicious_rows + normal_rows, "is_suspicious")
        == [(True,)] * 3 + [(False,)] * 2
    )


def test_optional_rules_flag_unexpected_nulls_as_suspicious(spark):
    rows = [make_trip(airport_fee=None, payment_type=code) for code in (0, 1, None)]
    classified_df = classify_trips(
        make_df(spark, rows),
        CleaningRules(suspicious=SUSPICIOUS_RULES | UNEXPECTED_NULL_RULES),
    )
    assert collect_tuples(classified_df.select("is_suspicious")) == [
        (False,),
        (True,),
        (False,),
    ]


def test_out_of_window_trip_is_recoverable_only_if_valid_and_missing_from_pickup_month(
    spark,
):
    may_pickup = datetime(2026, 5, 5)
    missing_trip = make_trip(may_pickup, minutes=7, vendorid=None)
    out_of_window_trips = [
        missing_trip,
        missing_trip,
        make_trip(may_pickup, tip_amount=2.0),
        make_trip(may_pickup, minutes=-1),
        make_trip(datetime(2009, 1, 1)),
    ]
    raw_df = make_df(
        spark,
        [
            make_trip(may_pickup),
            *(
                row | {"batch_year": 2026, "batch_month": 6}
                for row in out_of_window_trips
            ),
        ],
    )
    assert_rows(
        recoverable_trips(raw_df),
        collect_tuples(filter_valid_trips(make_df(spark, [missing_trip]))),
    )


def test_net_revenue_excludes_duplicate_and_reversed_charges(spark):
    duplicate_rows = [make_trip(total_amount=1.0)] * 3
    null_key_rows = [make_trip(total_amount=10.0, vendorid=None)] * 2
    reversal_rows = [
        make_trip(total_amount=amount) for amount in (100.0, 100.0, -100.0, -7.0)
    ]
    bridge_df = net_revenue_bridge(
        make_df(spark, [*duplicate_rows, *null_key_rows, *reversal_rows])
    )
    assert_rows(bridge_df, [(*JUNE, 223.0, 102.0, 100.0, 21.0)])


def test_detects_duplicates_and_reversals_across_batches(spark):
    month_end_pickup = datetime(2026, 5, 31, 22)
    may_rows = [
        make_trip(month_end_pickup, total_amount=amount) for amount in (1.0, 10.0)
    ]
    june_rows = [
        make_trip(month_end_pickup, batch_month=6, total_amount=amount)
        for amount in (1.0, -10.0, 100.0)
    ]
    bridge_df = net_revenue_bridge(make_df(spark, june_rows + may_rows))
    assert_rows(
        bridge_df, [(*MAY, 11.0, 0.0, 10.0, 1.0), (*JUNE, 101.0, 1.0, 0.0, 100.0)]
    )


@pytest.mark.parametrize("count", [1500, 0])
def test_trip_key_search_matches_brute_force(spark, count):
    null_pickup_trips = [
        row | {"tpep_pickup_datetime": None}
        for row in make_edge_case_trips(count, seed=5)
    ]
    signed_zeros = [make_trip(extra=0.0), make_trip(extra=-0.0, tip_amount=1.0)][:count]
    trips = filter_valid_trips(make_df(spark, null_pickup_trips + signed_zeros))
    rows = trips.toArrow().to_pylist()

    def count_duplicates(*columns: str) -> int:
        return len(rows) - len({tuple(row[name] for name in columns) for row in rows})

    key = list(RIDE_KEY)
    expected = [(len(RIDE_KEY), None, count_duplicates(*RIDE_KEY))]
    while count_duplicates(*key) > count_duplicates(*TRIP_SCHEMA):
        key.append(min(TRIP_SCHEMA, key=lambda name: count_duplicates(*key, name)))
        expected.append((len(key), key[-1], count_duplicates(*key)))
    assert_rows(trip_key_search(trips), expected)


def test_clipped_fare_bounds_match_numpy_sigma_clipping(spark, medium_data):
    fares_by_code = {}
    for code, fare in collect_tuples(
        queries.read_valid_trips(spark, medium_data).select("ratecodeid", "fare_amount")
    ):
        if fare is not None:
            fares_by_code.setdefault(code, []).append(fare)
    expected = []
    for code, fares in fares_by_code.items():
        inliers, iterations = np.array(fares), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                code,
                len(fares),
                iterations,
                len(inliers),
                float(inliers.mean()),
                float(inliers.min()),
                float(inliers.max()),
            )
        )
    assert_rows(queries.clipped_fare_bounds(spark, medium_data), expected)
