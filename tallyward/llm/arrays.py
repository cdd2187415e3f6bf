"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array.

Segment ``i`` occupies ``offsets[i]:offsets[i + 1]``, as in Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPAN_LIST = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class Spans(NamedTuple):
    """Half-open ranges of a flat array, grouped by segment through ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def to_arrow(self, segment_offsets: np.ndarray) -> pa.Array:
        """Return one list of spans per segment, with positions relative to the segment start."""
        segment_starts = segment_offsets[offsets_to_segment_ids(self.offsets)]
        pairs = pa.StructArray.from_arrays(
            [self.starts - segment_starts, self.ends - segment_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(self.offsets, pairs)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0, and booleans are summed as integers."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def iter_batch_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield segment ranges of at most ``max_size`` elements. A larger segment is its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers, returning the sorted keys and their original indices.

    When key and index fit in one 64-bit word, sorting the packed words is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices. Keys must be non-negative integers."""
    keys, order = stable_sort(keys)
    is_first = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return keys[is_first], inverse


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def range_union_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask covering the union of the ranges, which may be overlapping and unsorted."""
    starts, order = stable_sort(starts)
    ends = np.maximum.accumulate(ends[order])
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values within each segment."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & padded[1:])
    return Spans(
        starts,
        np.flatnonzero(is_boundary & padded[:-1]),
        np.searchsorted(starts, offsets),
    )


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every sliding window of ``length`` elements that fits in one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
