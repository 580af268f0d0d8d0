"""Exact longest common subsequence (LCS) in linear space."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from foldwright.llm.batches import lengths_to_offsets

_MAX_CACHED_ITEMS = 256


def lcs_mask(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items in ``source`` that form a longest common subsequence with ``target``.

    Items that occur in only one sequence, and common prefixes and suffixes, are handled first. This fully resolves most
    pages that share a template. The remainder is split recursively along the optimal alignment (Hirschberg 1975).
    """
    in_lcs = np.zeros(len(source), bool)
    common = set(source.tolist()).intersection(target.tolist())
    if not common:
        return in_lcs
    indices = np.flatnonzero([item in common for item in source.tolist()])
    stack = [(indices, target[[item in common for item in target.tolist()]])]
    while stack:
        indices, segment = stack.pop()
        n_prefix = _common_prefix_length(source[indices], segment)
        n_suffix = _common_prefix_length(
            source[indices[n_prefix:]][::-1], segment[n_prefix:][::-1]
        )
        in_lcs[indices[:n_prefix]] = in_lcs[indices[len(indices) - n_suffix :]] = True
        indices = indices[n_prefix : len(indices) - n_suffix]
        segment = segment[n_prefix : len(segment) - n_suffix]
        if len(indices) == 1:
            in_lcs[indices] = source[indices[0]] in segment
        elif len(indices) and len(segment):
            left, right = np.array_split(indices, 2)
            lengths = (
                _lcs_prefix_lengths(source[left], segment)
                + _lcs_prefix_lengths(source[right][::-1], segment[::-1])[::-1]
            )
            split = lengths.argmax()
            stack += [(left, segment[:split]), (right, segment[split:])]
    return in_lcs


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    differs = first[: len(second)] != second[: len(first)]
    return int(differs.argmax()) if differs.any() else len(differs)


def _lcs_prefix_lengths(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``source`` with each prefix of ``target``.

    Uses the bit-parallel algorithm (Hyyrö 2004): each row of the dynamic programming table is stored as one integer,
    with a zero bit wherever the length increases.
    """

    @lru_cache(_MAX_CACHED_ITEMS)
    def match_mask(item: int) -> int:
        return int.from_bytes(
            np.packbits(target == item, bitorder="little").tobytes(), "little"
        )

    row = all_ones = (1 << len(target)) - 1
    for item in source.tolist():
        matched = row & match_mask(item)
        row = (row + matched | row - matched) & all_ones
    packed = np.frombuffer(row.to_bytes(len(target) // 8 + 1, "little"), np.uint8)
    return lengths_to_offsets(
        1 - np.unpackbits(packed, count=len(target), bitorder="little")
    )
