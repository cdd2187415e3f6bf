"""Suffix arrays and longest common prefix (LCP) arrays for sequences that fit in one task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyward.llm.arrays import run_start_mask, stable_sort

_FIRST_KEY_BITS = 42
_MAX_STRIDE = 1024


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols`` by prefix doubling.

    Each pass sorts only the suffixes that are still tied, by the ranks of their two halves.
    """
    size = len(symbols)
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = max(1, _FIRST_KEY_BITS // bits_per_symbol)
    padded = np.concatenate(
        [symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    # Ranks are 1-based; rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    tied = np.arange(size)
    positions = np.arange(1, size + 1)
    while len(tied):
        keys, order = stable_sort(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys)
        ranks[tied] = group_ranks = np.maximum.accumulate(positions * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = group_ranks[still_tied] * (size + 1) + ranks.take(
            tied + prefix_length, mode="clip"
        )
        prefix_length *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks[:size] - 1] = np.arange(size)
    return suffixes


def common_prefix_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in increasing strides."""
    sentinels = -1 - np.arange(_MAX_STRIDE, dtype=np.int16)
    padded = np.concatenate([symbols, sentinels])
    lengths = np.zeros(len(left_starts), np.int64)
    pending = np.arange(len(left_starts))
    stride = 4
    while len(pending):
        windows = sliding_window_view(padded, stride)
        offsets = lengths[pending]
        mismatches = (
            windows[left_starts[pending] + offsets]
            != windows[right_starts[pending] + offsets]
        )
        match_lengths = mismatches.argmax(axis=1)
        match_lengths[(match_lengths == 0) & ~mismatches[:, 0]] = stride
        lengths[pending] += match_lengths
        pending = pending[match_lengths == stride]
        stride = min(2 * stride, _MAX_STRIDE)
    return lengths


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, or 0 for the first.

    Only irreducible pairs, which are preceded by different symbols, are compared. For any other
    pair, the LCP is one less than that of the pair starting one position earlier (Kärkkäinen,
    Manzini and Puglisi, CPM 2009).
    """
    preceding = np.concatenate([[-1], symbols])[suffixes]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1]) + 1
    match_ends = np.arange(len(symbols))
    match_ends[suffixes[irreducible]] += common_prefix_lengths(
        symbols, suffixes[irreducible], suffixes[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
