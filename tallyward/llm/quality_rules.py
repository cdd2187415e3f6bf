"""Filter out repetitive documents using a suffix array over each document's words.

This is a projection, so it needs no shuffle. Each task holds one block of whole texts at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyward.llm.arrays import (
    SPAN_LIST,
    Spans,
    range_union_mask,
    offsets_to_segment_ids,
    runs,
    segment_sums,
)
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.hashing import combine, hash_ranges
from tallyward.llm.suffixes import lcp_array, suffix_array
from tallyward.llm.texts import Texts

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "repeat_chars": pa.int64(),
        "longest_repeat": pa.int64(),
        "repeats": SPAN_LIST,
    }
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least ``shortest_repeat`` words that occurs more than once in a
    text. The base rule requires at least ``min_words`` words, with at most ``max_word_percent`` of
    them in repeats. In addition, repeats may cover at most ``max_char_percent`` of the characters
    in words, and no repeat may exceed ``longest_repeat`` words.
    """

    shortest_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_char_percent: int = 25
    longest_repeat: int = 200

    def base_failed(self, metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_word_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def kept(self, metrics: Column) -> Column:
        return (
            ~self.base_failed(metrics)
            & (100 * metrics.repeat_chars <= self.max_char_percent * metrics.word_chars)
            & (metrics.longest_repeat <= self.longest_repeat)
        )


def evaluate_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return each row's ``doc_id``, repetition metrics, ``base_failed`` and ``kept``.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``repeats`` (the union of all
    repeats, as word spans), its size as ``n_repeat_words`` and ``repeat_chars``, and
    ``longest_repeat`` in words. Words are split on ASCII whitespace. Null and empty texts have
    all-zero metrics and fail. Rows are evaluated independently, even if they share an id.
    """
    metrics_df = select_id_and_text(documents).select(
        "doc_id", _repetition_metrics(limits).alias("measures")
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        limits.base_failed(metrics_df.measures).alias("base_failed"),
        limits.kept(metrics_df.measures).alias("kept"),
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``evaluate_repetition`` marks as ``kept``, with all input columns."""
    return documents.where(limits.kept(_repetition_metrics(limits)))


def _repetition_metrics(limits: RepetitionLimits) -> Column:
    min_length = limits.shortest_repeat

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(block, min_length) for block in Texts.of(texts).blocks()]
        )

    return measure_repetition(F.col("text").cast("string"))


def _compute_metrics(texts: Texts, min_length: int) -> pa.Array:
    words = texts.word_spans()
    starts, lengths = _find_maximal_repeats(_assign_span_ids(texts, words), min_length)
    is_repeated = range_union_mask(len(words.starts), starts, starts + lengths)
    longest_repeat = np.zeros(len(texts.offsets) - 1, np.int64)
    np.maximum.at(
        longest_repeat, offsets_to_segment_ids(words.offsets)[starts], lengths
    )

    in_word = texts.in_word()
    is_char_start = texts.data & 0xC0 != 0x80
    in_repeat = range_union_mask(
        len(texts.data), words.starts[is_repeated], words.ends[is_repeated]
    )
    metrics = [
        np.diff(words.offsets),
        segment_sums(is_char_start & in_word, texts.offsets),
        segment_sums(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS]),
            texts.offsets,
        ),
        _count_duplicate_lines(texts, words),
        segment_sums(is_repeated, words.offsets),
        segment_sums(is_char_start & in_repeat, texts.offsets),
        longest_repeat,
        runs(is_repeated, words.offsets).to_arrow(words.offsets),
    ]
    return pa.StructArray.from_arrays(metrics, fields=list(_METRICS_TYPE))


def _assign_span_ids(texts: Texts, spans: Spans) -> np.ndarray:
    """Assign the same id to identical spans within a text.

    Ids are not shared between texts, so repeats never cross text boundaries.
    """
    hashes = hash_ranges(texts.data, spans.starts, spans.ends)
    text_ids = offsets_to_segment_ids(spans.offsets).view(np.uint64)
    return np.unique(combine(hashes, text_ids), return_inverse=True)[1]


def _find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer one.

    Suffixes that start with the same repeat form an interval of the suffix array, and the repeat's
    length is the minimum LCP in that interval. The innermost interval around a suffix, which it
    shares with one of its two neighbours, therefore gives the longest repeat at that position.
    """
    suffixes = suffix_array(symbols)
    lcp = np.append(lcp_array(symbols, suffixes), 0)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    extends_left = np.diff(lengths, prepend=0) < 0
    starts = np.flatnonzero((lengths >= min_length) & ~extends_left)
    return starts, lengths[starts]


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = runs(texts.data != ord("\n"), texts.offsets)
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    is_duplicate = end_word > first_word
    is_duplicate[np.unique(_assign_span_ids(texts, lines), return_index=True)[1]] = (
        False
    )
    return segment_sums(is_duplicate, lines.offsets)
