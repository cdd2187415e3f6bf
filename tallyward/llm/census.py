"""Find each shard's fingerprints that are duplicated in the corpus, with approximate counts.

Shards pre-aggregate their own counts, so even a hot key sends its bucket only one record per shard.
Only 32 bits of each hash are shuffled, along with the bucket id. There are as many buckets as
shards, so at any scale a few unique fingerprints in ten thousand are false positives, and there are
no false negatives. Use the counts only to generate candidates, not to confirm duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.llm.arrays import find_indices, run_offsets, stable_sort, segment_sums
from tallyward.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    RecordCodec,
    apply_per_target,
    get_senders,
)

_LOCAL_COUNT_RECORDS = RecordCodec(key="u4", count="u1")
_DUPLICATE_COUNT_RECORDS = RecordCodec(key="u4", count="u4")


def emit_local_counts(shard_id: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """Build a shard's shuffle blocks for ``aggregate_counts``, capping each local count at 255."""
    keys, counts = np.unique(_truncate_hashes(hashes, buckets), return_counts=True)
    return _LOCAL_COUNT_RECORDS.deal(
        shard_id, keys >> 32, key=keys, count=np.minimum(counts, 255)
    )


def aggregate_counts(local_counts_df: DataFrame, buckets: int) -> DataFrame:
    """Sum the local counts and return totals above 1 as shuffle blocks for the source shards."""
    return apply_per_target(
        _aggregate_bucket, SHUFFLE_BLOCK_SCHEMA, buckets, local_counts_df
    )


def lookup_counts(
    hashes: np.ndarray, count_blocks: pa.Table, buckets: int
) -> np.ndarray:
    """Look up each fingerprint's count in a shard's ``aggregate_counts`` output, defaulting to 1."""
    duplicates = _DUPLICATE_COUNT_RECORDS.read(count_blocks)
    indices = find_indices(
        _truncate_hashes(hashes, buckets),
        get_senders(count_blocks) << 32 | duplicates["key"],
    )
    return np.append(duplicates["count"], 1)[indices]


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def _truncate_hashes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return assign_buckets(hashes, buckets) << 32 | hashes.astype(np.uint32)


def _aggregate_bucket(bucket: int, parcels: pa.Table) -> pa.Table:
    local_counts = _LOCAL_COUNT_RECORDS.read(parcels)
    keys, order = stable_sort(local_counts["key"])
    offsets = run_offsets(keys)
    totals = np.repeat(
        segment_sums(local_counts["count"][order].astype(np.int64), offsets),
        np.diff(offsets),
    )
    is_duplicate = totals > 1
    source_shards = get_senders(parcels)[order[is_duplicate]]
    return _DUPLICATE_COUNT_RECORDS.deal(
        bucket, source_shards, key=keys[is_duplicate], count=totals[is_duplicate]
    )
