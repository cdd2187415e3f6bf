"""Per-tile kernels for blocked multiplication of incidence matrices."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    stable_sort,
)

# Dense matrix multiplication computes about this many products in the time of one scatter-add.
_DENSE_SPEEDUP = 256
_PAIR_BATCH_SIZE = 1 << 20
_PANEL_COLUMNS = 2048


class _CscMatrix(NamedTuple):
    """A binary matrix in compressed sparse column (CSC) format."""

    height: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray, columns: np.ndarray, width: int) -> _CscMatrix:
        counts = np.bincount(columns, minlength=width)
        rows = lists.value_parent_indices().to_numpy()[stable_sort(columns)[1]]
        return cls(len(lists), rows, lengths_to_offsets(counts)[:-1], counts)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return dense


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size of every pair of sets from ``left`` and ``right``.

    Each column adds 1 to every pair of rows that contain it. Columns present in a large fraction of
    the rows are multiplied as dense panels, which is faster and gives the same result.
    """
    left_values = left.flatten().to_numpy()
    right_values = right.flatten().to_numpy()
    values, columns = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    a = _CscMatrix.of(left, columns[: len(left_values)], len(values))
    b = _CscMatrix.of(right, columns[len(left_values) :], len(values))
    overlaps = np.zeros((a.height, b.height), np.int64)

    pair_counts = a.counts * b.counts
    is_dense = pair_counts * _DENSE_SPEEDUP > overlaps.size
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    dense_cols = np.flatnonzero(is_dense)
    for start, stop in iter_batch_ranges(
        lengths_to_offsets(pair_counts[sparse_cols]), _PAIR_BATCH_SIZE
    ):
        batch = sparse_cols[start:stop]
        entry_cols = np.repeat(batch, a.counts[batch])
        flat_indices = np.repeat(
            a.rows_in(batch), b.counts[entry_cols]
        ) * b.height + b.rows_in(entry_cols)
        np.add.at(overlaps.reshape(-1), flat_indices, 1)
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        batch = dense_cols[start : start + _PANEL_COLUMNS]
        overlaps += (a.panel(batch) @ b.panel(batch).T).astype(np.int64)
    return overlaps


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    Node ids are ``range(num_nodes)``, and ``src`` and ``dst`` hold the undirected edges' endpoints.
    """
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
