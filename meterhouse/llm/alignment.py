"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975) with bit-parallel rows (Hyyrö, 2004)."""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence of `left` and `right`."""
    shared = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in shared]
    aligned = _align(
        [left[position] for position in positions],
        [item for item in right if item in shared],
    )
    return [positions[index] for index in aligned]


def _align(left: list, right: list) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _hirschberg_align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + index for index in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _hirschberg_align(left: list, right: list) -> list[int]:
    """Align recursively, splitting `left` at its midpoint and `right` where the combined LCS length is greatest."""
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    return _align(left[:mid], right[:split]) + [
        mid + index for index in _align(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`, starting with the empty prefix."""
    first_index, match_masks = {}, defaultdict(int)
    for index, item in enumerate(right):
        match_masks[item] |= 1 << (index - first_index.setdefault(item, index))
    row = full_mask = (1 << len(right)) - 1
    for item in left:
        if item in match_masks:
            matched = row & (match_masks[item] << first_index[item])
            row = ((row + matched) | (row - matched)) & full_mask
    # A cleared bit marks a prefix whose LCS is one item longer than that of the previous prefix.
    increments = np.frombuffer(
        ((row ^ full_mask) << 1).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.unpackbits(increments, count=len(right) + 1, bitorder="little").cumsum()


def _common_prefix_length(left: list, right: list) -> int:
    pairs = enumerate(zip(left, right, strict=False))
    return next(
        (index for index, (left_item, right_item) in pairs if left_item != right_item),
        min(len(left), len(right)),
    )
