"""Remove long repeated byte strings using run-length indexes.

A corpus is too large to index in one task, so it is partitioned such that equal strings always end
up in the same index:

1. The *anchor* (minimizer) of a window is the minimum hash of its fixed-length substrings, so equal
   windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs only once contains no repeat and is dropped. Identical segments are
   deduplicated to at most two copies.
3. All segments with the same anchor go into one index, whose matching statistics mark the repeats.
4. A skewed anchor, with more text than fits in an index, is split by repeating these steps on its
   segments with longer anchors. At the limit, an anchor covers a whole window and its segments are
   all identical.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    SPAN_LIST,
    iter_batch_ranges,
    run_start_mask,
    range_union_mask,
    concat_ranges,
    run_offsets,
    runs,
    segment_sums,
)
from tallyward.llm.census import lookup_counts, emit_local_counts, aggregate_counts
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.hashing import mix64, read_uint64_windows, reduce_sliding_windows
from tallyward.llm.run_length_index import RunLengthIndex
from tallyward.llm.scratch import ScratchTable
from tallyward.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARD_BYTES,
    Shards,
    apply_per_target,
)
from tallyward.llm.texts import Texts
from tallyward.operators.joins import lookup_join
from tallyward.operators.tuning import get_shuffle_partitions

# Small anchor groups are batched into an index of about this size, where sorting is fastest.
_TARGET_INDEX_BYTES = 384 << 10
_HASH_BLOCK_BYTES = 32 << 10

# ``origin`` is the source document shard, and ``position`` is the segment's byte offset within it.
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "origin": pa.int64(),
        "position": pa.int64(),
        "text": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "text_hash": pa.int64(), "spans": SPAN_LIST}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed": SPAN_LIST,
        "kept": pa.binary(),
    }
)


class _SegmentationParams(NamedTuple):
    """Window size in bytes (``length``) and number of candidate anchors per window (``choices``)."""

    length: int
    choices: int
    buckets: int


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 400,
    max_index_bytes: int = 2 << 20,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``
    (maximal spans in bytes) and ``kept``, which is binary because a span may split a multi-byte
    character. Null text is treated as empty. Ids are ignored when matching, so duplicate rows
    count as repeats of each other.

    ``max_index_bytes`` limits the text in one index; building the index takes about 100 times that
    much memory. It does not affect the result.
    """
    if length < 1 or max_index_bytes < 2 * length:
        raise ValueError("the length must be positive, and an index must hold it twice")
    shards = Shards.of(select_id_and_text(documents), shard_bytes)
    pending_shards = shards
    num_candidates = length - length // 4
    span_dfs = []
    while True:
        segments = ScratchTable(
            _find_repeated_segments(pending_shards, length, num_candidates), "segments"
        ).rows
        with ScratchTable(
            _deduplicate_segments(segments), "distinct"
        ) as distinct_segments:
            skewed_anchors = ScratchTable(
                _find_skewed_anchors(distinct_segments, max_index_bytes), "crowded"
            ).rows
            indexable = (
                distinct_segments.join(skewed_anchors, "anchor", "left_anti")
                if num_candidates > 1
                else distinct_segments
            )
            span_dfs.append(
                _find_repeated_spans(segments, indexable, length, shard_bytes)
            )
        if num_candidates == 1 or skewed_anchors.isEmpty():
            break
        pending_shards = Shards.of(
            segments.join(skewed_anchors, "anchor", "left_semi"), shard_bytes
        )
        num_candidates = max(num_candidates // 4, 1)
    return shards.apply(
        _remove_spans, _RESULT_SCHEMA, reduce(DataFrame.unionByName, span_dfs)
    )


def _find_repeated_segments(
    shards: Shards, length: int, num_candidates: int
) -> DataFrame:
    params = _SegmentationParams(length, num_candidates, shards.count)
    anchor_counts = aggregate_counts(
        shards.apply(partial(_count_anchors, cut=params), SHUFFLE_BLOCK_SCHEMA),
        shards.count,
    )
    segments = shards.apply(
        partial(_extract_segments, cut=params), _SEGMENT_SCHEMA, anchor_counts
    )
    return segments.withColumn("text_hash", F.xxhash64("text"))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor", "text_hash", "text")
        .agg(F.least(F.count("*"), F.lit(2)).alias("copies"))
        .withColumn("bytes", F.col("copies") * F.octet_length("text"))
    )


def _find_skewed_anchors(distinct_segments: DataFrame, max_bytes: int) -> DataFrame:
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("bytes").alias("bytes")
    )
    return anchor_sizes.filter(F.col("bytes") > max_bytes).select("anchor")


def _find_repeated_spans(
    segments: DataFrame, distinct_segments: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Index the distinct segments and join their repeated spans back to every occurrence."""
    total_bytes = distinct_segments.agg(F.sum("bytes")).first()[0] or 0
    parallelism = min(
        total_bytes / _TARGET_INDEX_BYTES, get_shuffle_partitions(distinct_segments)
    )
    buckets = math.ceil(max(1, total_bytes / bucket_bytes, parallelism))
    bucketed = distinct_segments.withColumn("target", F.pmod("anchor", F.lit(buckets)))
    segment_matches = apply_per_target(
        partial(_match_segments, length=length), _MATCH_SCHEMA, buckets, bucketed
    )
    with ScratchTable(segment_matches.filter("size(spans) > 0"), "matches") as matches:
        spans = (
            lookup_join(
                segments,
                matches,
                ["anchor", "text_hash"],
                ["origin", "position"],
                "inner",
            )
            .select("origin", "position", F.inline("spans"))
            .selectExpr(
                "origin AS target", "position + start AS start", "position + end AS end"
            )
        )
        return ScratchTable(spans, "spans").rows


def _sort_documents(documents: pa.Table) -> pa.Table:
    """Sort a shard's documents so that byte offsets do not depend on input row order."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_texts_with_positions(
    shard: int, rows: pa.Table
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the texts, origins and positions for a shard of documents or segments."""
    if "origin" in rows.column_names:
        return (
            Texts.of(rows["text"]),
            rows["origin"].to_numpy(),
            rows["position"].to_numpy(),
        )
    texts = Texts.of(_sort_documents(rows)["text"])
    return texts, np.full(len(rows), shard), texts.offsets[:-1]


def _hash_substrings(data: np.ndarray, cut: _SegmentationParams) -> np.ndarray:
    anchor_length = cut.length - cut.choices + 1
    prefix_length = min(anchor_length, 8)
    return reduce_sliding_windows(
        mix64(read_uint64_windows(data) << 8 * (8 - prefix_length)),
        anchor_length,
        covered=prefix_length,
    )


def _split_segments(
    block: Texts, hashes: np.ndarray, cut: _SegmentationParams
) -> tuple[np.ndarray, ...]:
    """Return the start position, window count and minimum hash of each segment.

    Periodic text has the same anchor throughout, so long runs are split to keep segments short.
    """
    min_hashes = reduce_sliding_windows(hashes, cut.choices, np.minimum)
    stops = np.maximum(block.offsets[1:] - cut.length + 1, block.offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(min_hashes)), block.offsets, stops]
        )
    )
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    in_bounds = starts < stops[np.searchsorted(block.offsets, starts, "right") - 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    num_splits = -(-counts // cut.choices)
    split_offsets = concat_ranges(0, num_splits) * cut.choices
    starts = np.repeat(starts, num_splits) + split_offsets
    return (
        starts,
        np.minimum(np.repeat(counts, num_splits) - split_offsets, cut.choices),
        min_hashes[starts],
    )


def _count_anchors(shard: int, rows: pa.Table, cut: _SegmentationParams) -> pa.Table:
    """Count every occurrence of each anchor, since two in one segment can also form a repeat."""
    occurrences = []
    for block in Texts.of(rows["text"]).blocks(_HASH_BLOCK_BYTES):
        hashes = _hash_substrings(block.data, cut)
        min_hashes = _split_segments(block, hashes, cut)[2]
        low_bits_filter = np.zeros(1 << 16, bool)
        low_bits_filter[min_hashes.astype(np.uint16)] = True
        candidates = hashes[low_bits_filter.take(hashes.astype(np.uint16))]
        occurrences.append(candidates[np.isin(candidates, min_hashes)])
    return emit_local_counts(shard, mix64(np.concatenate(occurrences)), cut.buckets)


def _extract_segments(
    shard: int, rows: pa.Table, tallies: pa.Table, cut: _SegmentationParams
) -> dict:
    texts, origins, positions = _get_texts_with_positions(shard, rows)
    block_segments, block_offset = [], 0
    for block in texts.blocks(_HASH_BLOCK_BYTES):
        starts, counts, min_hashes = _split_segments(
            block, _hash_substrings(block.data, cut), cut
        )
        block_segments.append(
            (
                block_offset + starts,
                block_offset + starts + counts + cut.length - 1,
                mix64(min_hashes),
            )
        )
        block_offset += len(block.data)
    starts, ends, anchors = map(np.concatenate, zip(*block_segments))
    is_repeated = lookup_counts(anchors, tallies, cut.buckets) > 1
    starts, ends = starts[is_repeated], ends[is_repeated]
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    data = texts.data.tobytes()
    return {
        "anchor": anchors[is_repeated].view(np.int64),
        "origin": origins[text_indices],
        "position": positions[text_indices] + starts - texts.offsets[text_indices],
        "text": pa.array(
            [data[start:end] for start, end in zip(starts, ends)], pa.binary()
        ),
    }


def _match_segments(_: int, segments: pa.Table, length: int) -> pa.Table:
    """Find the spans of each segment that are covered by matches of at least ``length`` bytes."""
    segments = segments.sort_by("anchor")
    group_offsets = run_offsets(segments["anchor"].to_numpy())
    group_byte_offsets = np.append(0, np.cumsum(segments["bytes"].to_numpy()))[
        group_offsets
    ]
    spans = []
    for start, stop in iter_batch_ranges(group_byte_offsets, _TARGET_INDEX_BYTES):
        batch = segments[group_offsets[start] : group_offsets[stop]]
        row_indices = np.repeat(np.arange(len(batch)), batch["copies"].to_numpy())
        index = RunLengthIndex(Texts.of(batch["text"].take(row_indices)))
        texts = Texts.of(batch["text"])
        long_matches = runs(
            index.matching_statistics(run_start_mask(row_indices)) >= length,
            texts.offsets,
        )
        repeated_mask = range_union_mask(
            len(texts.data), long_matches.starts, long_matches.ends + length - 1
        )
        spans.append(runs(repeated_mask, texts.offsets).to_arrow(texts.offsets))
    return segments.append_column("spans", pa.concat_arrays(spans))


def _remove_spans(_: int, documents: pa.Table, spans: pa.Table) -> dict:
    documents = _sort_documents(documents)
    texts = Texts.of(documents["text"])
    removed_mask = range_union_mask(
        len(texts.data), spans["start"].to_numpy(), spans["end"].to_numpy()
    )
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": np.diff(texts.offsets),
        "n_removed": segment_sums(removed_mask, texts.offsets),
        "removed": runs(removed_mask, texts.offsets).to_arrow(texts.offsets),
        "kept": texts.keep(~removed_mask).to_arrow(),
    }
