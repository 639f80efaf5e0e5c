import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from meterhouse.llm import queries
from meterhouse.llm.hamming_join import (
    MultiIndex,
    find_candidate_groups,
    find_shared_buckets,
)
from meterhouse.llm.near_dedup import NearDedupConfig, find_near_duplicates
from meterhouse.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.support import (
    replace_random_words,
    make_random_text,
    read_stored_rows,
    table,
)
from tests.support import assert_rows, collect_tuples


@pytest.mark.parametrize("index", [MultiIndex(3, 4, 1), MultiIndex(2, 7, 2)])
def test_hamming_join_finds_all_pairs_within_radius(spark, index):
    rng = random.Random(index.radius)
    nodes = [
        (
            node,
            bytes(rng.choices([255, 0, 7], [5, 1, 1], k=index.symbols)),
            node,
            0 if node < 30 else node,
        )
        for node in range(70)
    ]
    expected_pairs = {
        (left[0], right[0])
        for left, right in itertools.combinations(nodes, 2)
        if sum(map(int.__ne__, left[1], right[1])) <= index.radius
        and left[3] != right[3]
    }
    df = literal_table(
        spark,
        nodes,
        {"node": "bigint", "signature": "binary", "block": "bigint", "label": "bigint"},
    )
    candidate_groups = defaultdict(set)
    for lower, higher, node in collect_tuples(
        find_candidate_groups(
            find_shared_buckets(df, index), df, index.radius, slice_rows=4
        )
    ):
        candidate_groups[lower, higher].add(node)
    assert (
        candidate_groups == {pair: set(pair) for pair in expected_pairs}
        and 100 < len(expected_pairs) < 1900
    )


def test_default_index_has_low_false_negative_rate_at_default_similarity():
    config = NearDedupConfig()
    length = config.index.symbols
    p_mismatch = 1 - config.similarity
    missed_distances = range(config.index.radius + 1, length + 1)
    assert (
        sum(
            math.comb(length, n) * p_mismatch**n * (1 - p_mismatch) ** (length - n)
            for n in missed_distances
        )
        < 1e-5
    )


def test_components_match_brute_force(spark, medium_data):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.near_copies(read_stored_rows(medium_data, "documents"))
    ]
    assert_rows(queries.near_copies(spark, medium_data), expected)


def test_dense_clusters_chains_and_threshold_boundary_with_small_blocks(
    spark, many_small_tasks
):
    words = make_random_text(600, seed=3).split()
    texts = [
        *(
            replace_random_words(make_random_text(300, 1), 1, seed)
            for seed in range(120)
        ),
        *(
            replace_random_words(make_random_text(150, 2), seed % 6, seed)
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 204]) for start in range(0, 150, 15)),
        # Threshold boundary: the first pair shares 85 of 100 shingles, the second only 84.
        *(
            make_random_text(length, seed)
            for seed, length in ((4, 104), (4, 89), (5, 104), (5, 88))
        ),
    ]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    expected = brute_force.near_copies(rows)
    assert expected[-4][2] == expected[-3][2] and expected[-2][2] != expected[-1][2]
    result = find_near_duplicates(
        table(spark, "documents", rows),
        NearDedupConfig(similarity=Fraction(85, 100), block_rows=8),
    )
    assert_rows(result.select("doc_id", "n_shingles", "component_id"), expected)
    result = find_near_duplicates(
        table(spark, "documents", rows), NearDedupConfig(block_rows=8)
    )
    assert_rows(
        result.select("doc_id", "n_shingles", "component_id"),
        brute_force.near_copies(rows, percent=80),
    )


def test_handles_edge_case_rows(spark, long_text):
    text = make_random_text(204, 1)
    other_text = make_random_text(204, 2)
    expected = {
        (1, None): (0, 1, True),
        (2, ""): (0, 2, True),
        (3, " \n"): (0, 3, True),
        (5, "Two  words"): (1, 4, False),
        (4, "two WORDS"): (1, 4, True),
        (6, "two"): (1, 6, True),
        (None, text): (200, 7, False),
        (7, replace_random_words(text, 1, 1)): (200, 7, True),
        (7, "another text under a used id"): (2, 7, True),
        (None, other_text): (200, None, True),
        (9, long_text): (699_996, 8, False),
        (8, long_text + " end"): (699_997, 8, True),
    }
    rows = [*expected, (4, "two WORDS")]
    result = find_near_duplicates(table(spark, "documents", rows)).drop("text_key")
    assert_rows(result, [(row[0], *expected[row]) for row in rows])


def test_empty_input_returns_no_rows(spark, no_data):
    assert queries.near_copies(spark, no_data).collect() == []
