"""Vectorized, non-cryptographic 64-bit hashing of byte ranges and sliding windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyward.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = first >> 29
    combined ^= first
    combined *= _FIRST_MULTIPLIER
    combined += second
    return combined


def reduce_sliding_windows(
    values: np.ndarray, length: int, merge: Callable = combine, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``length`` positions with ``merge``, in O(log length) passes.

    Each input value already aggregates ``covered`` positions. The two sub-windows merged in the
    final pass may overlap.
    """
    while covered < length:
        step = min(covered, length - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range ``data[start:end]``."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = (np.repeat(ends - starts, chunk_counts) - chunk_offsets).view(
        np.uint64
    )
    chunks = read_uint64_windows(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return segment_sums(
        mix64(mix64(chunks) + remaining_bytes), lengths_to_offsets(chunk_counts)
    )
