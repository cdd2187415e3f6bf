"""Substring deduplication: remove passages that already appear in an earlier document.

A window can repeat only if both of its halves do, so only the first level counts every window.
Each later level doubles the window length and counts only the windows whose halves both repeat,
until no repeated windows remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    SPAN_LIST,
    range_union_mask,
    find_indices,
    offsets_to_segment_ids,
    runs,
    segment_sums,
    window_starts,
)
from tallyward.llm.census import (
    assign_buckets,
    lookup_counts,
    emit_local_counts,
    aggregate_counts,
)
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.hashing import mix64, reduce_sliding_windows
from tallyward.llm.scratch import ScratchTable
from tallyward.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARD_BYTES,
    RecordCodec,
    Shards,
    apply_per_target,
    get_senders,
)
from tallyward.llm.texts import Texts, Words

_CANDIDATE_RECORDS = RecordCodec(window="u8", doc_id="i8")
_DUPLICATE_RECORDS = RecordCodec(window="u8")

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": SPAN_LIST,
        "text": pa.string(),
    }
)
_REPEAT_LENGTH_SCHEMA = pa.schema({"doc_id": pa.int64(), "repeat_length": pa.int64()})


class _Level(NamedTuple):
    """Windows of one length that occur at least twice, as shuffle blocks for their shards."""

    length: int
    repeated: DataFrame


def remove_duplicate_passages(
    documents: DataFrame,
    window: int = 13,
    first_length: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans in
    words) and ``text`` (the remaining words, joined by single spaces). Words are split on ASCII
    whitespace and compared without normalization. Null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last.

    Doubling stops early at ``window``, because every longer repeat consists of such windows. They
    are compared by 64-bit hash within a bucket chosen by a second hash, so the probability of
    removing a window by mistake stays near 1e-13 at any scale.
    """
    if min(window, first_length) < 1:
        raise ValueError("window lengths must be positive")
    shards = Shards.of(select_id_and_text(documents), shard_bytes)
    for level in _iter_levels(shards, min(first_length, window)):
        if 2 * level.length >= window:
            break
    emit_fn = partial(
        _emit_candidates, length=window, half=level.length, buckets=shards.count
    )
    candidates = shards.apply(emit_fn, SHUFFLE_BLOCK_SCHEMA, level.repeated)
    duplicates = apply_per_target(
        _find_later_duplicates, SHUFFLE_BLOCK_SCHEMA, shards.count, candidates
    )
    return shards.apply(
        partial(_remove_duplicate_windows, length=window), _RESULT_SCHEMA, duplicates
    )


def estimate_repeat_lengths(
    documents: DataFrame, first_length: int = 4, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the longest level with a repeat for each ``doc_id``, to help choose a window size.

    ``repeat_length`` is 0 or ``first_length`` times a power of two. No passage of twice that many
    words is repeated, either in the same document or in another.
    """
    shards = Shards.of(select_id_and_text(documents), shard_bytes)
    level_dfs = []
    for level in _iter_levels(shards, first_length):
        lengths_fn = partial(
            _get_level_repeat_lengths, length=level.length, buckets=shards.count
        )
        lengths = shards.apply(lengths_fn, _REPEAT_LENGTH_SCHEMA, level.repeated)
        level_dfs.append(ScratchTable(lengths, "survivors").rows)
    max_length = F.max("repeat_length").alias("repeat_length")
    return reduce(DataFrame.unionByName, level_dfs).groupBy("doc_id").agg(max_length)


def _iter_levels(shards: Shards, length: int) -> Iterator[_Level]:
    """Yield levels of doubling window length, up to and including the first empty one.

    Advancing the iterator releases the previous level's scratch table.
    """
    count_fn = partial(_count_all_windows, length=length, buckets=shards.count)
    table = ScratchTable(
        aggregate_counts(shards.apply(count_fn, SHUFFLE_BLOCK_SCHEMA), shards.count),
        "repeats",
    )
    yield _Level(length, table.rows)
    while not table.rows.isEmpty():
        count_fn = partial(_count_extended_windows, half=length, buckets=shards.count)
        with table as repeated:
            local_counts = shards.apply(count_fn, SHUFFLE_BLOCK_SCHEMA, repeated)
            table = ScratchTable(
                aggregate_counts(local_counts, shards.count), "repeats"
            )
        length *= 2
        yield _Level(length, table.rows)


def _count_all_windows(
    shard: int, documents: pa.Table, length: int, buckets: int
) -> pa.Table:
    words = Texts.of(documents["text"]).words()
    windows = reduce_sliding_windows(words.hashes, length)[
        window_starts(words.offsets, length)
    ]
    return emit_local_counts(shard, windows, buckets)


def _count_extended_windows(
    shard: int, documents: pa.Table, repeated: pa.Table, half: int, buckets: int
) -> pa.Table:
    words = Texts.of(documents["text"]).words()
    starts = _find_candidate_starts(words, repeated, 2 * half, half, buckets)
    return emit_local_counts(
        shard, reduce_sliding_windows(words.hashes, 2 * half)[starts], buckets
    )


def _find_candidate_starts(
    words: Words, repeated: pa.Table, length: int, half: int, buckets: int
) -> np.ndarray:
    """Return the start positions of windows whose first and last ``half`` words both repeat."""
    is_repeated = (
        lookup_counts(reduce_sliding_windows(words.hashes, half), repeated, buckets) > 1
    )
    starts = window_starts(words.offsets, length)
    return starts[is_repeated[starts] & is_repeated[starts + length - half]]


def _get_level_repeat_lengths(
    _: int, documents: pa.Table, repeated: pa.Table, length: int, buckets: int
) -> dict:
    words = Texts.of(documents["text"]).words()
    starts = _find_candidate_starts(words, repeated, length, length, buckets)
    has_repeat = np.diff(np.searchsorted(starts, words.offsets)) > 0
    return {"doc_id": documents["doc_id"], "repeat_length": length * has_repeat}


def _get_doc_ids_at(
    documents: pa.Table, words: Words, starts: np.ndarray
) -> np.ndarray:
    doc_ids = documents["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return np.repeat(doc_ids, np.diff(words.offsets))[starts]


def _min_doc_id_per_window(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each window occurrence, return the smallest id of any document containing the window."""
    unique_windows, inverse = np.unique(windows, return_inverse=True)
    min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse, doc_ids)
    return min_doc_ids[inverse]


def _emit_candidates(
    shard: int,
    documents: pa.Table,
    repeated: pa.Table,
    length: int,
    half: int,
    buckets: int,
) -> pa.Table:
    """Emit each distinct candidate window with its smallest ``doc_id`` in this shard."""
    words = Texts.of(documents["text"]).words()
    starts = _find_candidate_starts(words, repeated, length, half, buckets)
    windows = reduce_sliding_windows(words.hashes, length)[starts]
    min_doc_ids = _min_doc_id_per_window(
        windows, _get_doc_ids_at(documents, words, starts)
    )
    unique_windows, first_indices = np.unique(windows, return_index=True)
    targets = assign_buckets(
        reduce_sliding_windows(mix64(words.hashes), length)[starts[first_indices]],
        buckets,
    )
    return _CANDIDATE_RECORDS.deal(
        shard, targets, window=unique_windows, doc_id=min_doc_ids[first_indices]
    )


def _find_later_duplicates(bucket: int, parcels: pa.Table) -> pa.Table:
    candidates = _CANDIDATE_RECORDS.read(parcels)
    is_duplicate = candidates["doc_id"] > _min_doc_id_per_window(
        candidates["window"], candidates["doc_id"]
    )
    return _DUPLICATE_RECORDS.deal(
        bucket,
        get_senders(parcels)[is_duplicate],
        window=candidates["window"][is_duplicate],
    )


def _remove_duplicate_windows(
    _: int, documents: pa.Table, refusals: pa.Table, length: int
) -> dict:
    texts = Texts.of(documents["text"])
    words = texts.words()
    starts = window_starts(words.offsets, length)
    windows = reduce_sliding_windows(words.hashes, length)[starts]
    doc_ids = _get_doc_ids_at(documents, words, starts)
    is_cross_shard_duplicate = (
        find_indices(windows, _DUPLICATE_RECORDS.read(refusals)["window"]) >= 0
    )
    starts = starts[
        is_cross_shard_duplicate | (doc_ids > _min_doc_id_per_window(windows, doc_ids))
    ]
    removed_mask = range_union_mask(len(words.hashes), starts, starts + length)
    return {
        "doc_id": documents["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": segment_sums(removed_mask, words.offsets),
        "removed": runs(removed_mask, words.offsets).to_arrow(words.offsets),
        "text": _join_words(texts, ~removed_mask).to_arrow(),
    }


def _join_words(texts: Texts, keep_mask: np.ndarray) -> Texts:
    """Join the selected words of each text with single spaces.

    Every word except a text's last keeps the whitespace byte after it, converted to a space.
    """
    spans = texts.word_spans()
    text_indices = offsets_to_segment_ids(spans.offsets)[keep_mask]
    ends = spans.ends[keep_mask]
    ends[:-1] += text_indices[:-1] == text_indices[1:]
    normalized = Texts(np.where(texts.in_word(), texts.data, ord(" ")), texts.offsets)
    return normalized.keep(
        range_union_mask(len(texts.data), spans.starts[keep_mask], ends)
    )
