"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

Given an incidence matrix A with documents as rows and shingles as columns, ``A @ A.T`` holds all
pairwise intersection sizes. Bounds derived from the set sizes prune most of that product (Bayardo,
Ma and Srikant, WWW 2007):

1. Rows with too many shingles that occur in no other row cannot reach the threshold and are pruned.
2. Identical rows are deduplicated into one row, weighted by the number of copies.
3. Prefix filtering: with columns sorted by ascending frequency, similar rows must share one of
   their first few columns (the probes). Only row blocks that share a probe are multiplied; see
   ``tiles``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    window_starts,
)
from tallyward.llm.census import lookup_counts, emit_local_counts, aggregate_counts
from tallyward.llm.documents import select_id_and_text, with_row_key
from tallyward.llm.hashing import combine, mix64, reduce_sliding_windows
from tallyward.llm.scratch import ScratchTable
from tallyward.llm.shards import SHUFFLE_BLOCK_SCHEMA, SHARD_BYTES, Shards
from tallyward.llm.texts import Texts
from tallyward.llm.tiles import BlockedProduct, find_linked_components
from tallyward.operators.joins import lookup_join

_MATRIX_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_hash": pa.int64(),
        "set_check": pa.int64(),
        "n_probes": pa.int64(),
        "shared": pa.list_(pa.int64()),
    }
)
_SET_KEY = ["set_hash", "set_check"]


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard similarity join.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent. The block and shard fields control task size and do not affect the
    result: a block holds about ``block_rows`` rows or ``block_entries`` entries, whichever limit
    is reached first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    block_rows: int = 1024
    block_entries: int = 1 << 19
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be in 1..100"
            )


def cluster_similar_documents(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents into the connected components of their Jaccard similarity graph.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.
    ``component_id`` is the smallest id in the row's component, including its own, and ``n_links``
    is the number of other rows directly linked to it. If ``count_links`` is false, ``n_links`` is
    omitted and the cost of a near-duplicate cluster is linear in its size instead of quadratic.

    Text is split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle size
    produces a single shingle. Null text and text with no words are never linked. Duplicate rows
    are linked to each other. Rows with a null id are linked normally, and a component containing
    only such rows has a null id. Shingles are compared by their 64-bit hashes.
    """
    return _assign_components(documents, settings, count_links).drop(
        "text_hash", "group_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Rows with no words are singleton components, but are still deduplicated on id and text.
    """
    min_id_rows = _assign_components(documents, settings, count_links=False).filter(
        "doc_id <=> component_id"
    )
    # Several rows may share a component's smallest id. Rows pruned from the matrix have no group.
    ungrouped_hash = F.when(F.isnull("group_id"), F.col("text_hash"))
    min_row_key = F.min(F.struct("doc_id", "text_hash")).alias("row_key")
    retained_keys = min_id_rows.groupBy("group_id", "doc_id", ungrouped_hash).agg(
        min_row_key
    )
    retained_rows = with_row_key(documents).join(retained_keys, "row_key", "left_semi")
    return retained_rows.dropDuplicates(["row_key"]).select("row.*")


def _assign_components(
    documents: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Assign components, keeping ``text_hash`` and ``group_id`` to disambiguate duplicate ids."""
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))
    shards = Shards.of(texts, settings.shard_bytes)
    count_shingles = partial(
        _count_shingles, words=settings.shingle_words, buckets=shards.count
    )
    frequencies = aggregate_counts(
        shards.apply(count_shingles, SHUFFLE_BLOCK_SCHEMA), shards.count
    )
    build_rows = partial(_build_matrix_rows, settings=settings, buckets=shards.count)
    with (
        ScratchTable(
            shards.apply(build_rows, _MATRIX_ROW_SCHEMA, frequencies), "shingles"
        ) as rows,
        ScratchTable(_deduplicate_rows(rows), "matrix") as matrix,
        _find_components(matrix, settings, count_links) as components,
    ):
        link_columns = (
            [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
        )
        assignments = lookup_join(rows, components, _SET_KEY, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            *link_columns,
            "text_hash",
            "group_id",
        )
        return ScratchTable(assignments, "similar").rows


def _build_shingle_sets(
    documents: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingle hashes as a flat array, plus per-document offsets."""
    shingle_sets, set_sizes = [], []
    for block in Texts.of(documents["text"]).blocks():
        words = block.lower().words()
        word_counts = np.diff(words.offsets)
        pad_lengths = np.where(word_counts > 0, np.maximum(length - word_counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
        offsets = lengths_to_offsets(word_counts + pad_lengths)
        starts = window_starts(offsets, length)
        shingles = reduce_sliding_windows(padded, length)[starts]
        doc_indices = offsets_to_segment_ids(offsets)[starts]
        unique_indices = np.sort(
            np.unique(
                combine(shingles, doc_indices.view(np.uint64)), return_index=True
            )[1]
        )
        shingle_sets.append(shingles[unique_indices])
        set_sizes.append(
            np.bincount(doc_indices[unique_indices], minlength=len(word_counts))
        )
    return np.concatenate(shingle_sets), lengths_to_offsets(np.concatenate(set_sizes))


def _count_shingles(
    shard: int, documents: pa.Table, words: int, buckets: int
) -> pa.Table:
    return emit_local_counts(shard, _build_shingle_sets(documents, words)[0], buckets)


def _build_matrix_rows(
    _: int,
    documents: pa.Table,
    tallies: pa.Table,
    settings: JaccardSettings,
    buckets: int,
) -> dict:
    """Build one sparse matrix row per document.

    ``shared`` lists the shingles that also occur in other documents, by ascending frequency. It is
    empty if the document cannot reach the similarity threshold.
    """
    shingles, offsets = _build_shingle_sets(documents, settings.shingle_words)
    set_sizes = np.diff(offsets)
    doc_indices = offsets_to_segment_ids(offsets)
    frequencies = lookup_counts(shingles, tallies, buckets)
    n_shared = segment_sums(frequencies > 1, offsets)
    min_overlap = np.maximum(-(-settings.min_percent * set_sizes // 100), 1)
    n_probes = np.maximum(n_shared - min_overlap + 1, 0)

    entries = np.flatnonzero((frequencies > 1) & (n_probes > 0)[doc_indices])
    columns = shingles[entries].view(np.int64)
    order = np.lexsort([~columns, frequencies[entries], doc_indices[entries]])
    return {
        "doc_id": documents["doc_id"],
        "text_hash": documents["text_hash"],
        "n_shingles": set_sizes,
        "set_hash": segment_sums(mix64(shingles), offsets).view(np.int64),
        "set_check": segment_sums(mix64(~shingles), offsets).view(np.int64),
        "n_probes": n_probes,
        "shared": pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared * (n_probes > 0)), columns[order]
        ),
    }


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate the candidate rows by shingle set and assign each set a unique ``node`` id.

    ``home`` is the minimum hash among the set's frequent shingles. Similar rows usually have the
    same value, so blocking on it keeps most of the product in the diagonal blocks.
    """
    set_columns = [
        F.first(name).alias(name) for name in ("n_shingles", "n_probes", "shared")
    ]
    return (
        rows.filter("n_probes > 0")
        .groupBy(*_SET_KEY)
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *set_columns,
        )
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("home", F.expr("array_min(slice(shared, n_probes, size(shared)))"))
        .withColumn("probes", F.expr("slice(shared, 1, n_probes)"))
    )


def _find_components(
    matrix: DataFrame, settings: JaccardSettings, count_links: bool
) -> ScratchTable:
    """Compute ``component_id`` for each distinct shingle set, and ``n_links`` if requested."""
    product = BlockedProduct(
        matrix, settings.min_percent, settings.block_rows, settings.block_entries
    )
    nodes = matrix.select("node", *_SET_KEY, "first_id", "copies")
    if not count_links:
        return _add_component_ids(nodes, product.groups())
    with ScratchTable(product.all_links(), "links") as links:
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.expr("coalesce(n_links, 0) + copies - 1")
        nodes_with_degrees = nodes.join(degrees, "node", "left").withColumn(
            "n_links", n_links
        )
        return _add_component_ids(nodes_with_degrees, find_linked_components(links))


def _add_component_ids(nodes: DataFrame, groups: DataFrame) -> ScratchTable:
    """Add ``group_id`` and ``component_id`` (the group's smallest document id) to each node."""
    nodes = nodes.join(groups, "node", "left").withColumn(
        "group_id", F.coalesce("group_id", "node")
    )
    min_ids = nodes.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    with ScratchTable(min_ids, "names") as component_ids:
        return ScratchTable(
            lookup_join(nodes, component_ids, ["group_id"], ["node"]), "components"
        )
