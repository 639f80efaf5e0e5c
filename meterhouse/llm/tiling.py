"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A run of `length` matching tokens, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of at least `min_match` tokens remains.

    Tiles never overlap in either sequence and may occur in any order. Ties go to the earliest run in the pattern, then
    in the text. The search starts with long windows, which rarely match, and halves the window length on each pass.
    """
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))
    tiles, search_length = [], len(pattern)
    while search_length >= min_match and pattern_marks.count(0) >= min_match:
        starts_by_hash = defaultdict(list)
        for pattern_start, fingerprint in _hash_unmarked_windows(
            pattern, pattern_marks, search_length
        ):
            starts_by_hash[fingerprint].append(pattern_start)
        hash_matches = (
            (pattern_start, text_start)
            for text_start, fingerprint in _hash_unmarked_windows(
                text, text_marks, search_length
            )
            for pattern_start in starts_by_hash.get(fingerprint, ())
        )
        tiles += _mark_tiles(
            _find_maximal_matches(pattern, text, hash_matches),
            pattern_marks,
            text_marks,
            search_length,
        )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _hash_unmarked_windows(
    tokens: Sequence[int], marks: bytearray, length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and rolling hash of every window of `length` unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    fingerprint = run_length = 0
    for end, token in enumerate(tokens):
        if marks[end]:
            fingerprint = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[end - length] * outgoing_weight if run_length > length else 0
        )
        fingerprint = (fingerprint * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if run_length >= length:
            yield end - length + 1, fingerprint


def _find_maximal_matches(
    pattern: Sequence[int], text: Sequence[int], hash_matches: Iterator[tuple[int, int]]
) -> list[Tile]:
    """Verify and extend each hash match by comparing tokens, scanning each common run only once."""
    matches, end_by_diagonal = [], {}
    for pattern_start, text_start in hash_matches:
        if text_start >= end_by_diagonal.get(text_start - pattern_start, 0):
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while (
                length < max_length
                and pattern[pattern_start + length] == text[text_start + length]
            ):
                length += 1
            matches.append(Tile(pattern_start, text_start, length))
            end_by_diagonal[text_start - pattern_start] = text_start + length
    return matches


def _mark_tiles(
    matches: list[Tile],
    pattern_marks: bytearray,
    text_marks: bytearray,
    min_length: int,
) -> list[Tile]:
    """Mark matches of at least `min_length` tokens, longest first, requeuing the unmarked parts of overlapping matches."""
    heap = sorted(
        (-length, pattern_start, text_start)
        for pattern_start, text_start, length in matches
    )
    tiles = []
    while heap and (length := -heap[0][0]) >= min_length:
        _, pattern_start, text_start = heapq.heappop(heap)
        marked = [
            pattern_marks[pattern_start + offset] or text_marks[text_start + offset]
            for offset in range(length)
        ]
        if not any(marked):
            pattern_marks[pattern_start : pattern_start + length] = text_marks[
                text_start : text_start + length
            ] = (b"\1" * length)
            tiles.append(Tile(pattern_start, text_start, length))
            continue
        for is_marked, run in itertools.groupby(range(length), marked.__getitem__):
            if not is_marked:
                offsets = list(run)
                heapq.heappush(
                    heap,
                    (
                        -len(offsets),
                        pattern_start + offsets[0],
                        text_start + offsets[0],
                    ),
                )
    return tiles
