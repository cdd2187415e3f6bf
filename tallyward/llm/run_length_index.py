"""A run-length compressed Burrows-Wheeler transform (BWT), sampled at run boundaries.

Based on Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space" (JACM 2020). Apart from two bits per row, the index size is proportional to
the number of runs, which does not grow with repetition in the texts.
"""

from __future__ import annotations

import numpy as np

from tallyward.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_sort,
)
from tallyward.llm.suffixes import common_prefix_lengths, suffix_array
from tallyward.llm.texts import Texts

# Sentinels for the end of the input and the end of each text. Byte values are offset by 2.
_END, _SEPARATOR = 0, 1


class RunLengthIndex:
    """A run-length BWT index over multiple texts. A row is a suffix's rank in sorted order."""

    def __init__(self, texts: Texts):
        self._offsets = texts.offsets
        symbols = np.insert(
            texts.data.astype(np.int16) + 2, texts.offsets[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.int16(_END))
        suffixes = suffix_array(symbols)
        bwt = symbols[suffixes - 1]

        self._run_starts = run_offsets(bwt)
        is_run_start = np.append(run_start_mask(bwt), np.zeros(-len(bwt) % 64, bool))
        self._marks = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._marks))
        first_rows = self._run_starts[:-1]
        last_rows = self._run_starts[1:] - 1
        # LF mapping (one step back in the text) shifts each run as a block, sorting runs by symbol.
        run_order = stable_sort(bwt[first_rows])[1]
        self._shift = np.empty(self.runs, np.int64)
        self._shift[run_order] = lengths_to_offsets(
            np.diff(self._run_starts)[run_order]
        )[:-1]
        self._shift -= first_rows

        # Only rows at run boundaries get new neighbours under LF mapping. Their suffix array
        # samples (text positions) give the longest common prefix (LCP) with those neighbours.
        first_samples = (suffixes[first_rows[run_order]] - 1) % len(symbols)
        last_samples = (suffixes[last_rows[run_order]] - 1) % len(symbols)
        boundary_lcp = common_prefix_lengths(
            symbols, last_samples[:-1], first_samples[1:]
        )
        self._above, self._below = np.zeros((2, self.runs), np.int32)
        self._above[run_order[1:]] = self._below[run_order[:-1]] = boundary_lcp

        # Suffixes that start with a separator sort immediately after the end sentinel's row.
        self._end_rows = 1 + np.argsort(suffixes[1 : len(texts.offsets)])

    @property
    def runs(self) -> int:
        return len(self._run_starts) - 1

    def matching_statistics(
        self, text_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """For each byte of the selected texts, return the longest match length at another position.

        The texts are traversed backwards through the index in lockstep. A suffix's longest match is
        with the row above or below it. Within a run, both neighbours stay adjacent under LF
        mapping, so both LCPs grow by one; at a run boundary, the LCP resets to the sampled value.
        """
        lengths = np.diff(self._offsets)[text_ids]
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        rows = self._end_rows[text_ids][longest_first]
        ends = offsets[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(offsets[-1], np.int32)
        steps = np.arange(1, lengths.max(initial=0) + 1)
        for step, num_active in zip(
            steps, np.searchsorted(-lengths[longest_first], -steps, "right")
        ):
            rows = rows[:num_active]
            run = self._run_of(rows)
            is_run_start = rows == self._run_starts[run]
            is_run_end = rows + 1 == self._run_starts[run + 1]
            lcp_above = np.where(
                is_run_start, self._above[run], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                is_run_end, self._below[run], lcp_below[:num_active] + 1
            )
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._shift[run]
        remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        return np.minimum(match_lengths, remaining)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's run index, using a rank query on the bit vector of run starts."""
        word_indices = rows >> 6
        bit_shifts = (~rows & 63).view(np.uint64)
        return (
            self._runs_before[word_indices]
            + np.bitwise_count(self._marks[word_indices] << bit_shifts)
            - 1
        )
