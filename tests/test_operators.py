"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from meterhouse.months import Month, month_range
from meterhouse.operators.bloom import mark_possible_matches
from meterhouse.operators.clipping import sigma_clip
from meterhouse.operators.components import connected_components
from meterhouse.operators.copies import prefilter_duplicate_keys, find_duplicate_keys
from meterhouse.operators.near_matches import cluster_near_intervals
from meterhouse.operators.overlap import daily_peak_overlap
from meterhouse.operators.pagerank import pagerank
from meterhouse.operators.quantiles import exact_quantiles, histogram
from meterhouse.operators.sampling import stratified_sample
from meterhouse.operators.shortest_paths import shortest_paths
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table
from tests import brute_force
from tests.support import assert_rows, collect_tuples

VALUES_SCHEMA = {"label": "string", "value": "double"}
EDGES_SCHEMA = {"source": "bigint", "target": "bigint"}
INTERVALS_SCHEMA = {"label": "int", "since": "timestamp_ntz", "until": "timestamp_ntz"}


@pytest.mark.parametrize("band_width", [0.001, 0.25])
def test_exact_quantiles_match_numpy_interpolation(spark, band_width):
    rng = random.Random(1)
    groups = {
        "one": [7.0],
        "two": [-1e300, 1e-300],
        None: [0.0, -0.0, 0.0, 5.0],
        "hot": [2.5] * 700 + [rng.uniform(-50, 50) for _ in range(1400)],
        "narrow": [1e9 + rng.random() for _ in range(501)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(998)],
    }
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "third": 1 / 3,
        "middle": 0.5,
        "p99": 0.99,
        "highest": 1.0,
    }
    rows = [
        ("blank", None),
        ("one", None),
        *((label, value) for label, values in groups.items() for value in values),
    ]
    quantiles_df = exact_quantiles(
        histogram(literal_table(spark, rows, VALUES_SCHEMA), ["label"]),
        ["label"],
        probabilities,
        band_width,
    )
    expected = [
        (
            label,
            len(values),
            *np.quantile(values, list(probabilities.values())).tolist(),
        )
        for label, values in groups.items()
    ]
    assert_rows(quantiles_df, expected, tolerance=1e-12)


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    groups = {
        "flat": [0.1] * 30,
        None: [3.0],
        "tailed": [9.0, 10.0, 11.0] * 20 + [40.0, 500.0, 1e5],
    }
    df = literal_table(
        spark,
        [(label, value) for label, values in groups.items() for value in values],
        VALUES_SCHEMA,
    )
    assert_rows(
        sigma_clip(histogram(df, ["label"]), ["label"]),
        [
            ("flat", 30, 0, 30, 0.1, 0.1, 0.1),
            (None, 1, 0, 1, 3.0, 3.0, 3.0),
            ("tailed", 63, 3, 60, 10.0, 9.0, 11.0),
        ],
    )


def test_sigma_clipping_is_numerically_stable_with_extreme_outlier(spark):
    values = [9.0, 10.0, 11.0] * 20 + [13.0, 1e15]
    df = literal_table(spark, [("fares", value) for value in values], VALUES_SCHEMA)
    assert_rows(
        sigma_clip(histogram(df, ["label"]), ["label"]),
        [("fares", 62, 2, 60, 10.0, 9.0, 11.0)],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(150)),
        *itertools.pairwise(rng.sample(range(1000, 1100), 100)),
        *((2500, leaf) for leaf in range(2400, 2600)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)),
        (2**62, 2**62),
    ]
    components_df = connected_components(literal_table(spark, edges, EDGES_SCHEMA))
    assert_rows(components_df, brute_force.components(edges).items())


def test_pagerank_converges_to_fixed_point(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 5),
        (2, 1, 1),
        (2, 2, 1),
        (2, 30, 2),
        (1, 30, 1),
        (-4, 1, 9),
    ]
    scores_df = pagerank(
        literal_table(spark, edges, EDGES_SCHEMA | {"weight": "bigint"})
    )
    assert_rows(scores_df, brute_force.pagerank(edges).items())


def test_shortest_paths_support_any_number_of_hops(spark):
    rng = random.Random(3)
    costs = {
        (rng.randrange(12), rng.randrange(12)): rng.uniform(5, 50) for _ in range(30)
    }
    costs |= dict.fromkeys(itertools.pairwise(range(8, 16)), 0.5) | {(90, 91): 1.0}
    edges = [(*pair, cost) for pair, cost in costs.items()]
    paths_df = shortest_paths(
        literal_table(spark, edges, EDGES_SCHEMA | {"cost": "double"})
    )
    assert_rows(
        paths_df,
        [(*pair, cost) for pair, cost in brute_force.shortest_paths(edges).items()],
    )


def test_graph_operators_accept_empty_graph(spark):
    edges_df = literal_table(
        spark, [], EDGES_SCHEMA | {"weight": "bigint", "cost": "double"}
    )
    assert all(
        operator(edges_df).isEmpty()
        for operator in (connected_components, pagerank, shortest_paths)
    )


@pytest.mark.parametrize(
    ("origin", "step"),
    [(datetime(2026, 6, 1), 1_000_000), (datetime(1969, 12, 31, 23, 59), 250_000)],
)
def test_interval_clustering_matches_pairwise_comparison(spark, origin, step):
    rng = random.Random(step)

    def random_timestamp(max_seconds: int) -> datetime:
        return origin + timedelta(
            microseconds=rng.randrange(0, max_seconds * 1_000_000, step)
        )

    dense = [
        (rng.randrange(2), random_timestamp(130), random_timestamp(130))
        for _ in range(700)
    ]
    sparse = [(2, random_timestamp(4000), random_timestamp(8)) for _ in range(400)]
    intervals = [*dense, *sparse, *[dense[0]] * 300]
    tolerance = timedelta(seconds=5)
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(intervals), 2)
        if left[0] == right[0]
        and abs(left[1] - right[1]) <= tolerance
        and abs(left[2] - right[2]) <= tolerance
    ]
    clusters = defaultdict(list)
    for index, component_id in brute_force.components(edges).items():
        clusters[component_id].append(intervals[index])
    rows_with_nulls = [(None, origin, origin), (0, None, origin), (0, origin, None)] * 2
    clusters_df = cluster_near_intervals(
        literal_table(spark, intervals + rows_with_nulls, INTERVALS_SCHEMA),
        ["label"],
        "since",
        "until",
        5,
    )
    assert_rows(
        clusters_df,
        [
            (*min(cluster), max(cluster)[1], len(cluster))
            for cluster in clusters.values()
        ],
    )


def test_intervals_one_microsecond_beyond_tolerance_are_not_clustered(spark):
    start = datetime(2026, 6, 1, 0, 0, 4, 999_999)
    tolerance = timedelta(seconds=5)
    epsilon = timedelta(microseconds=1)
    candidates = [
        (start + tolerance, start - tolerance),
        (start + tolerance + epsilon, start),
        (start + tolerance, start + tolerance + epsilon),
    ]
    intervals = [
        (label, *times)
        for label, candidate in enumerate(candidates)
        for times in ((start, start), candidate)
    ]
    clusters_df = cluster_near_intervals(
        literal_table(spark, intervals, INTERVALS_SCHEMA),
        ["label"],
        "since",
        "until",
        5,
    )
    assert_rows(clusters_df, [(0, start, start, start + tolerance, 2)])


def test_diagonal_grid_cells_merge_only_when_a_pair_is_within_tolerance(spark):
    def make_timestamp(seconds: float) -> datetime:
        return datetime(2026, 6, 1, 0, 1) + timedelta(seconds=seconds)

    cell_points = [(1.0001, 3), (1.0003, 1)]
    candidates = [
        (6.0001, 8),
        (6.0002, 8),
        (6.0002, 6),
        (6.0002, -4),
        (6.0004, -4),
        (5, 8),
    ]
    intervals = [
        (label, *map(make_timestamp, times))
        for label, candidate in enumerate(candidates)
        for times in (*cell_points, candidate)
    ]
    clusters_df = cluster_near_intervals(
        literal_table(spark, intervals, INTERVALS_SCHEMA),
        ["label"],
        "since",
        "until",
        5,
    )
    assert_rows(clusters_df.select("label", "members"), enumerate([3, 2, 3, 3, 2, 3]))


@pytest.mark.parametrize(
    ("origin", "step"),
    [
        (datetime(2026, 3, 7), timedelta(minutes=20)),
        (datetime(1969, 12, 31, 23, 57), timedelta(seconds=1.5)),
        (datetime(2026, 3, 7), timedelta(hours=17)),
    ],
)
def test_peak_overlap_counts_active_intervals_at_every_start(spark, origin, step):
    rng = random.Random(4)
    starts = [origin + step * rng.randrange(250) for _ in range(300)]
    intervals = [
        (start, start + step * rng.choice([0, 1, 2, 3, 150])) for start in starts
    ]
    peaks = {}
    for timestamp in sorted(start for start, end in intervals if end > start):
        active_count = sum(start <= timestamp < end for start, end in intervals)
        if active_count > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = (active_count, timestamp)
    peaks_df = daily_peak_overlap(
        literal_table(
            spark, [(0, *interval) for interval in intervals], INTERVALS_SCHEMA
        ),
        "since",
        "until",
    )
    assert_rows(peaks_df, [(day, *peak) for day, peak in peaks.items()])


def test_find_duplicate_keys_counts_batches_across_any_number_of_months(spark):
    rng = random.Random(5)
    months = month_range(Month(2009, 1), Month(2026, 6))
    batches_by_key = {
        "everywhere": months,
        None: [months[63]] * 3,
        **{str(n): rng.choices(months, k=n) for n in range(1, 40)},
    }
    rows = [
        (label, *month)
        for label, batches in batches_by_key.items()
        for month in batches
    ]
    expected = [
        (label, len(batches), len(set(batches)), min(batches).key)
        for label, batches in batches_by_key.items()
        if len(batches) > 1
    ]
    assert_rows(
        find_duplicate_keys(
            literal_table(spark, rows, {"label": "string"} | BATCH_SCHEMA),
            ["label"],
            months,
        ),
        expected,
    )


def test_prefilter_keeps_all_duplicates_including_nulls_and_signed_zeros(spark):
    duplicates = [("a", 0.0), ("a", -0.0), *[(None, None)] * 2, *[("b", None)] * 50]
    df = literal_table(
        spark, [*duplicates, ("a", None), (None, 0.0), ("b", 1.0)], VALUES_SCHEMA
    )
    assert_rows(prefilter_duplicate_keys(df, VALUES_SCHEMA), duplicates)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filler_df = spark.range(200_000).selectExpr("'z' AS label", "double(id) AS value")
    matching_rows = [("a", -0.0), (None, None), ("b", None), ("z", 7.0)]
    build_df = literal_table(
        spark, [("a", 0.0), *matching_rows[1:]], VALUES_SCHEMA
    ).union(filler_df.selectExpr("'y'", "value"))
    marked_df = mark_possible_matches(
        literal_table(spark, matching_rows[:3], VALUES_SCHEMA).union(filler_df),
        build_df,
        VALUES_SCHEMA,
    )
    candidates = collect_tuples(marked_df.where("may_match").drop("may_match"))
    assert set(matching_rows) <= set(candidates) and len(candidates) < 100


@pytest.fixture(scope="module")
def population(spark):
    """Return a DataFrame with strata of 60,000, 39,750, 249 and 1 rows. A third of all rows are identical."""
    stratum_sql = "CASE WHEN id < 60000 THEN 1 WHEN id < 99750 THEN 2 WHEN id < 99999 THEN NULL ELSE 3 END"
    return materialize(
        spark.range(100_000).selectExpr(
            f"{stratum_sql} AS stratum", "IF(id < 33000, 0, id) AS value"
        )
    )


def test_stratified_sample_is_uniform_with_exact_stratum_sizes(population):
    sample = collect_tuples(stratified_sample(population, ["stratum"], 0.01, seed=7))
    assert Counter(stratum for stratum, _ in sample) == {1: 600, 2: 398, None: 2, 3: 1}
    value_counts = Counter(value for _, value in sample)
    assert abs(value_counts.pop(0) - 330) < 50 and set(value_counts.values()) == {1}
    assert (
        abs(np.mean([value for stratum, value in sample if stratum == 2]) - 79_875)
        < 2_300
    )


def test_stratified_sample_is_deterministic_per_seed(population):
    samples = (
        stratified_sample(population, ["stratum"], 0.01, seed) for seed in (1, 1, 2)
    )
    first_sample, same_seed_sample, other_seed_sample = (
        Counter(collect_tuples(sample)) for sample in samples
    )
    assert first_sample == same_seed_sample != other_seed_sample
