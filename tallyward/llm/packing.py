"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are randomly partitioned into groups, and each group is tokenized and packed
independently. This needs a single shuffle, which also mixes the data sources. Compared with packing
globally, it adds less than one sequence of padding per group.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.shards import Shards
from tallyward.llm.texts import Texts
from tallyward.llm.tokenization import Encoder

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


class TournamentTree:
    """Tracks the free space in each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, and return the bin index and offset within it."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    largest_first = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[largest_first] = [
        tree.place(size) for size in sizes[largest_first].tolist()
    ]
    return placements[:, 0], placements[:, 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    seed: int = 0,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the resulting pieces into sequences.

    A document is split only if it exceeds ``capacity``. Returns one row per piece with ``doc_id``,
    ``start`` (within the document), ``length``, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (within the sequence, where pieces are contiguous). Sequence ids
    are unique but not consecutive. Null text is treated as empty and produces only ``end_id``.
    Rows with null or duplicate ids are included. Ties are broken by id and text, so the output is
    deterministic for the same settings.

    The tokenizer file only needs to be available on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    # Broadcast a plain tuple so it can be unpickled where this package is not installed.
    encoder = documents.sparkSession.sparkContext.broadcast(
        tuple(Encoder.load(tokenizer_path))
    )
    groups = Shards.of(select_id_and_text(documents), group_bytes, seed, finest=8)
    pack_group = partial(_pack_group, encoder=encoder, capacity=capacity, end_id=end_id)
    return groups.apply(pack_group, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has ``ids``, the unpadded ``length`` and ``piece_offsets``. A sequence is padded to
    ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("length") == 1, ids).otherwise(padded).alias("ids"),
        "length",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def _pack_group(
    group: int, documents: pa.Table, encoder: Broadcast, capacity: int, end_id: int
) -> dict:
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    tokens = Encoder(*encoder.value).encode(Texts.of(documents["text"]))
    ids = np.insert(tokens.ids, tokens.offsets[1:], end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    doc_tokens = np.diff(tokens.offsets) + 1

    n_pieces = -(-doc_tokens // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
    starts = capacity * concat_ranges(0, n_pieces)
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    bins, offsets = first_fit_decreasing(lengths, capacity)
    return {
        "doc_id": documents["doc_id"].take(doc_indices),
        "start": starts,
        "length": lengths,
        "ids": Texts(
            ids.view(np.uint8), _TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(lengths)
        ).to_arrow(),
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": group << 32 | bins,
        "offset": offsets,
    }
