"""Brute-force reference implementations of the corpus operators."""

import itertools
import re

from tests.brute_force import components


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_copies(rows: list[tuple], percent: int = 85) -> list[tuple]:
    """Return (id, shingle count, component id) for each (id, text) row. Ids must be unique."""
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text, *_ in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingles_by_id.items(), 2
        )
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)) > 0
        and 100 * len(left & right) >= percent * len(left | right)
    ]
    component_ids = components(edges)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingles_by_id.items()
    ]


def greedy_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_start: int, text_start: int) -> int:
        pairs = zip(pattern[pattern_start:], text[text_start:], strict=False)
        return len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
                )
            )
        )

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))


def common_subsequence_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]
