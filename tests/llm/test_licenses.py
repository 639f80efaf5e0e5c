import random
import re
from fractions import Fraction

import pytest

from meterhouse.llm import queries
from meterhouse.llm.containment import containment_join
from meterhouse.llm.license_notices import LICENSE_PHRASES
from meterhouse.llm.licenses import scan_licenses
from meterhouse.sources.tables import literal_table
from tests.llm.brute_force import ascii_lower
from tests.llm.support import read_stored_rows, table
from tests.support import assert_rows


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def sample_tokens(num_draws: int) -> set[int]:
        return set(
            rng.choices(range(20), [1 / (rank + 1) for rank in range(20)], k=num_draws)
        )

    templates = [
        set(),
        set(range(20)),
        *(sample_tokens(rng.randint(3, 15)) for _ in range(20)),
    ]
    sets = list(enumerate(sample_tokens(rng.randint(0, 60)) for _ in range(300)))
    df = literal_table(
        spark,
        [(set_id, list(tokens)) for set_id, tokens in sets],
        {"id": "int", "tokens": "array<int>"},
    )
    expected = [
        (set_id, index, len(tokens & template) / len(template))
        for set_id, tokens in sets
        for index, template in enumerate(templates)
        if template and len(tokens & template) >= threshold * len(template)
    ]
    assert_rows(containment_join(df, templates, threshold).drop("shared"), expected)


def test_license_mentions_match_brute_force(spark, medium_data):
    expected = []
    for doc_id, text, *_ in read_stored_rows(medium_data, "documents"):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [(label, phrase.split()) for label, phrase in LICENSE_PHRASES]
        matches = [
            (i, label)
            for i in range(len(words))
            for label, ngram in phrases
            if words[i : i + len(ngram)] == ngram
        ]
        positions = [i for i, _ in matches]
        base_labels = {label for _, label in matches}
        notices = {
            "cc-by-nc": "Licensed under CC BY-NC",
            "proprietary": "All rights reserved",
        }
        labels = base_labels | {
            label for label, notice in notices.items() if notice in text
        }
        bounds = (min(positions, default=None), max(positions, default=None))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(base_labels)),
                ",".join(sorted(labels)),
            )
        )
    assert_rows(queries.license_labels(spark, medium_data).drop("score"), expected)


def test_handles_reworded_notices_and_edge_case_rows(spark, long_text):
    wrapped_notice = (
        "# Use and redistribution in source and binary\n# forms, with or without changes, are permitted\n"
        "# provided that the following conditions are met"
    )
    mentions = [{"word": 0, "label": "mit"}, {"word": 3, "label": "gpl"}]
    expected = {
        (1, wrapped_notice): (21, [], ["bsd"], 18 / 19),
        (1, "MIT-License, or General\nPublic_license"): (
            6,
            mentions,
            ["gpl", "mit"],
            0.0,
        ),
        (2, "Licensed under CC BY-NC 4.0."): (7, [], ["cc-by-nc"], 1.0),
        (3, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY."): (
            11,
            [],
            ["cc-by", "cc-by-nc"],
            1.0,
        ),
        (4, "Licensed under CC BY-SA or BY-ND"): (8, [], ["cc-by-nd", "cc-by-sa"], 1.0),
        (5, "That is all.\nRights were reserved.\nSubmit license, émit license"): (
            10,
            [],
            [],
            0.0,
        ),
        (None, long_text + ".\nALL RIGHTS RESERVED"): (
            700_003,
            [],
            ["proprietary"],
            1.0,
        ),
        (6, None): (0, [], [], 0.0),
        (7, ""): (0, [], [], 0.0),
    }
    rows = [*expected, (1, wrapped_notice)]
    assert_rows(
        scan_licenses(table(spark, "documents", rows)),
        [(row[0], *expected[row]) for row in rows],
    )


def test_empty_input_returns_no_rows(spark, no_data):
    assert queries.license_labels(spark, no_data).collect() == []
