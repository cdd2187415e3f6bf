"""A text column stored as one contiguous UTF-8 byte array, for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyward.llm.arrays import (
    Spans,
    iter_batch_ranges,
    lengths_to_offsets,
    runs,
    segment_sums,
)
from tallyward.llm.hashing import hash_ranges

# Small enough that a block's temporary arrays fit in the CPU cache.
_BLOCK_BYTES = 128 << 10


class Words(NamedTuple):
    """Word hashes for a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets).between(
            0, len(column)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def between(self, start: int, stop: int) -> Texts:
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self, block_bytes: int = _BLOCK_BYTES) -> Iterator[Texts]:
        """Iterate over blocks of about ``block_bytes`` bytes without splitting any text."""
        return (
            self.between(start, stop)
            for start, stop in iter_batch_ranges(self.offsets, block_bytes)
        )

    def keep(self, mask: np.ndarray) -> Texts:
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(
            self.data[mask], lengths_to_offsets(segment_sums(mask, self.offsets))
        )

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        is_upper = self.data - ord("A") < 26
        return Texts(self.data | is_upper.view(np.uint8) * 0x20, self.offsets)

    def in_word(self) -> np.ndarray:
        """Return a mask of bytes other than ASCII whitespace (space, tab to carriage return)."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > ord("\r") - ord("\t"))

    def word_spans(self) -> Spans:
        return runs(self.in_word(), self.offsets)

    def words(self) -> Words:
        hashes, counts = [], []
        for block in self.blocks():
            spans = block.word_spans()
            hashes.append(hash_ranges(block.data, spans.starts, spans.ends))
            counts.append(np.diff(spans.offsets))
        return Words(np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts)))
