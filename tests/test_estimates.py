"""Tests for queries with no SQL equivalent, checked against exact results computed from the same trips."""

import math
from collections import Counter, defaultdict
from statistics import median

import numpy as np

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.profiling import queries as profiling
from meterhouse.profiling.trips import AMOUNT_COLUMNS, approx_distinct_counts
from meterhouse.reports import queries as reports
from meterhouse.schemas import BATCH_SCHEMA, ROUTE_KEY, TRIP_KEY
from meterhouse.sources.inputs import read_input
from tests import brute_force
from tests.support import assert_rows, make_df, make_trip, collect_tuples


def assert_quantiles(values, estimates, probabilities, rank_error):
    values, n = np.array(values), len(values)
    assert (
        list(estimates) == sorted(estimates)
        and values.min() <= estimates[0]
        and estimates[-1] <= values.max()
    )
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (values < estimate).sum() <= (probability + rank_error) * n + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * n - 1


def get_durations_by_route(spark, data_dir):
    durations_by_route = defaultdict(list)
    for *route, minutes in collect_tuples(
        read_valid_trips(spark, data_dir)
        .select(*ROUTE_KEY, "trip_duration_minutes")
        .dropna()
    ):
        if minutes > 0:
            durations_by_route[tuple(route)].append(minutes)
    return durations_by_route


def test_approx_column_quantiles_are_within_rank_error(spark, large_data):
    raw_pdf = (
        read_input(spark, large_data, "raw_trips")
        .select(*BATCH_SCHEMA, *AMOUNT_COLUMNS)
        .toArrow()
        .to_pandas()
    )
    trips_by_month = dict(list(raw_pdf.groupby(list(BATCH_SCHEMA))))
    profile = collect_tuples(profiling.approx_numeric_profile(spark, large_data))
    assert len(profile) == len(trips_by_month) * len(AMOUNT_COLUMNS)
    for year, month, column, count, *estimates in profile:
        values = trips_by_month[year, month][column].dropna()
        assert count == len(values)
        assert_quantiles(values, estimates, (0.25, 0.5, 0.75, 0.99), 0.001)


def test_approx_route_durations_are_within_rank_error(spark, large_data):
    durations_by_route = get_durations_by_route(spark, large_data)
    for origin, destination, count, *estimates in collect_tuples(
        reports.approx_route_durations(spark, large_data)
    ):
        minutes = durations_by_route.pop((origin, destination))
        assert count == len(minutes)
        assert_quantiles(minutes, estimates, (0.5, 0.9), 0.01)
    assert not durations_by_route


def test_distinct_counts_are_within_five_percent(spark, medium_data):
    keys_by_period = defaultdict(list)
    for year, month, *key in collect_tuples(
        read_valid_trips(spark, medium_data).select(*BATCH_SCHEMA, *TRIP_KEY)
    ):
        for period in (f"{year}-{month:02d}", "all"):
            keys_by_period[period].append(tuple(key))
    for period, count, distinct_keys, distinct_routes in collect_tuples(
        profiling.approx_distinct_counts(spark, medium_data)
    ):
        keys = keys_by_period.pop(period)
        assert count == len(keys)
        assert math.isclose(distinct_keys, len(set(keys)), rel_tol=0.04)
        assert math.isclose(
            distinct_routes,
            len({key[3:5] for key in keys if None not in key[3:5]}),
            rel_tol=0.04,
        )
    assert not keys_by_period


def test_distinct_counts_distinguish_null_positions_and_always_include_total(spark):
    rows = [
        make_trip(pulocationid=None, dolocationid=5),
        make_trip(pulocationid=5, dolocationid=None),
    ] * 2
    assert_rows(
        approx_distinct_counts(filter_valid_trips(make_df(spark, rows))),
        [("2026-06", 4, 2, 0), ("all", 4, 2, 0)],
    )
    assert_rows(
        approx_distinct_counts(filter_valid_trips(make_df(spark, []))),
        [("all", 0, 0, 0)],
    )


def test_trip_sample_is_stratified_by_month_and_payment_type(spark, medium_data):
    raw_df = read_input(spark, medium_data, "raw_trips")
    sample_df = profiling.stratified_trip_sample(spark, medium_data)
    assert sample_df.dtypes == raw_df.dtypes and Counter(
        collect_tuples(sample_df)
    ) <= Counter(collect_tuples(raw_df))
    stratum_sizes = collect_tuples(
        raw_df.groupBy(*BATCH_SCHEMA, "payment_type").count()
    )
    expected_sizes = [
        (*stratum, max(1, (row_count + 50) // 100))
        for *stratum, row_count in stratum_sizes
    ]
    assert_rows(
        sample_df.groupBy(*BATCH_SCHEMA, "payment_type").count(), expected_sizes
    )


def test_zone_flow_rank_matches_exact_pagerank(spark, small_data):
    routes = collect_tuples(
        read_valid_trips(spark, small_data).select(*ROUTE_KEY).dropna()
    )
    outbound_counts, inbound_counts = (
        Counter(zones) for zones in zip(*routes, strict=True)
    )
    scores = brute_force.pagerank(
        [(*route, count) for route, count in Counter(routes).items()]
    )
    expected = [
        (zone, score, outbound_counts[zone], inbound_counts[zone])
        for zone, score in scores.items()
    ]
    assert_rows(reports.zone_flow_rank(spark, small_data), expected)


def test_fastest_paths_use_median_durations_as_edge_weights(spark, medium_data):
    durations_by_route = get_durations_by_route(spark, medium_data)
    weights = {
        route: median(minutes)
        for route, minutes in durations_by_route.items()
        if len(minutes) >= 3 and route[0] != route[1]
    }
    path_durations = brute_force.shortest_paths(
        [(*route, minutes) for route, minutes in weights.items()]
    )
    expected = [
        (*route, minutes, weights.get(route))
        for route, minutes in path_durations.items()
    ]
    assert_rows(reports.fastest_zone_paths(spark, medium_data), expected)
