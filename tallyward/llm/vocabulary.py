"""Assign an id to every word in a corpus without holding the vocabulary in one task or machine."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.llm.arrays import segment_sums
from tallyward.llm.census import assign_buckets
from tallyward.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    CompressedRecordCodec,
    Shards,
    apply_per_target,
    get_senders,
)
from tallyward.llm.texts import Texts

TOKEN_RECORDS = CompressedRecordCodec(id="i8")
_REQUEST_RECORDS = CompressedRecordCodec(word="u8", count="u4")
_RESPONSE_RECORDS = CompressedRecordCodec(id="i8", count="i8", first_asker="?")

# Sentinel hash for the end-of-text token.
_END_TOKEN = 0

_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
    }
)
_ENCODED_SHARD_SCHEMA = pa.schema(
    [
        *SHUFFLE_BLOCK_SCHEMA,
        ("documents", pa.list_(_DOCUMENT_TYPE)),
        ("train_tokens", pa.int64()),
        ("train_types", pa.int64()),
    ]
)


def encode_shards(shards: Shards) -> DataFrame:
    """Encode each shard of ``doc_id``, ``text`` and ``held_out`` as one row of ``TOKEN_RECORDS``.

    A text's tokens are its ASCII-lowercased words followed by an end token. Ids are nearly dense,
    and frequent words get smaller ids. ``documents`` holds per-document statistics in token order:
    ``n_known`` counts the tokens seen in training, and ``log_counts`` is the sum of
    ``log10(training count + 0.5)`` over the tokens. Summed over all shards, ``train_tokens`` and
    ``train_types`` give the total and distinct numbers of training tokens.
    """
    requests = shards.apply(
        partial(_request_token_ids, buckets=shards.count), SHUFFLE_BLOCK_SCHEMA
    )
    responses = apply_per_target(
        partial(_assign_token_ids, buckets=shards.count),
        SHUFFLE_BLOCK_SCHEMA,
        shards.count,
        requests,
    )
    return shards.apply(
        partial(_encode, buckets=shards.count), _ENCODED_SHARD_SCHEMA, responses
    )


def _build_local_vocabulary(
    documents: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard's sorted vocabulary, each token's index in it, and the document offsets."""
    words = Texts.of(documents["text"]).lower().words()
    encoded = pa.array(
        np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
    ).dictionary_encode()
    vocab, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return (
        vocab,
        inverse[encoded.indices.to_numpy()],
        words.offsets + np.arange(len(words.offsets)),
    )


def _request_token_ids(shard: int, documents: pa.Table, buckets: int) -> pa.Table:
    vocab, tokens, offsets = _build_local_vocabulary(documents)
    held_out = np.repeat(documents["held_out"].to_numpy(), np.diff(offsets))
    counts = np.bincount(tokens[~held_out], minlength=len(vocab))
    return _REQUEST_RECORDS.deal(
        shard, assign_buckets(vocab, buckets), word=vocab, count=counts
    )


def _assign_token_ids(bucket: int, parcels: pa.Table, buckets: int) -> pa.Table:
    parcels = parcels.sort_by("sender")
    requests = _REQUEST_RECORDS.read(parcels)
    _, first_indices, word_indices = np.unique(
        requests["word"], return_index=True, return_inverse=True
    )
    counts = np.bincount(word_indices, requests["count"]).astype(np.int64)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return _RESPONSE_RECORDS.deal(
        bucket,
        get_senders(parcels),
        id=ranks[word_indices] * buckets + bucket,
        count=counts[word_indices],
        first_asker=first_indices[word_indices] == np.arange(len(word_indices)),
    )


def _encode(
    shard: int, documents: pa.Table, parcels: pa.Table, buckets: int
) -> pa.Table:
    vocab, tokens, offsets = _build_local_vocabulary(documents)
    responses = _RESPONSE_RECORDS.read_answers(parcels, assign_buckets(vocab, buckets))
    is_known = responses["count"] > 0
    held_out = documents["held_out"].to_numpy()
    columns = [
        documents["doc_id"].combine_chunks(),
        held_out,
        np.diff(offsets),
        segment_sums(is_known[tokens], offsets),
        segment_sums(np.log10(responses["count"] + 0.5)[tokens], offsets),
    ]
    doc_stats = pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT_TYPE))
    return (
        TOKEN_RECORDS.whole(shard, responses["id"][tokens])
        .append_column(
            "documents", pa.ListArray.from_arrays([0, len(doc_stats)], doc_stats)
        )
        .append_column("train_tokens", [[np.diff(offsets)[~held_out].sum()]])
        .append_column(
            "train_types", [[np.count_nonzero(is_known & responses["first_asker"])]]
        )
    )
