"""Score documents with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

In the Chinese restaurant process representation, each context (the preceding word) is a restaurant
whose customers are the words that follow it. Each table adds a customer to the shared root
restaurant, whose base distribution is uniform over the training vocabulary plus one unknown word.

The model stores every training bigram and is never collected to the driver. The vocabulary is
partitioned into stripes, and bigrams into a square grid of cells keyed by the context's stripe and
the word's stripe. This limits skew: even the most frequent context is spread over a full row of
cells. Each Gibbs sweep resamples the root table counts per stripe, then the bigram table counts per
cell. All bigrams are resampled in parallel, each conditioned on the others' table counts from the
previous sweep (Newman et al., JMLR 2009).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import distinct, lengths_to_offsets, segment_sums
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.scratch import ScratchTable
from tallyward.llm.seating import StirlingRatios, sample_table_counts
from tallyward.llm.shards import (
    SHUFFLE_BLOCK_SCHEMA,
    SHARD_BYTES,
    CompressedRecordCodec,
    Shards,
    stream_per_target,
    apply_per_target,
    get_senders,
)
from tallyward.llm.vocabulary import TOKEN_RECORDS, encode_shards

# ``pair`` packs two within-stripe indices: the context in the high 32 bits, the word in the low 32.
_BIGRAM_RECORDS = CompressedRecordCodec(pair="i8", count="u4")
_BIGRAM_STATE_RECORDS = CompressedRecordCodec(
    pair="i8", customers="i8", tables="i8", probability="f4"
)
_PROBABILITY_RECORDS = CompressedRecordCodec(probability="f4")
# Per-word totals: customer and table counts as a context, and customer count in the root.
_TOTAL_FIELDS = {"customers": "i8", "tables": "i8", "root_customers": "i8"}
_PARTIAL_TOTAL_RECORDS = CompressedRecordCodec(place="u4", **_TOTAL_FIELDS)
_WORD_STATE_RECORDS = CompressedRecordCodec(**_TOTAL_FIELDS, root_tables="i8")

_STRIPE_SCHEMA = pa.schema(
    [*SHUFFLE_BLOCK_SCHEMA, ("root_customers", pa.int64()), ("root_tables", pa.int64())]
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class PitmanYorSettings:
    """Discount and strength hyperparameters for the contexts and root, plus sampler settings.

    Predictions are averaged over ``samples`` Gibbs samples, taken after ``burn_in`` sweeps.
    """

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.6
    root_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.root_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError("strengths and the number of samples must be positive")


class _SweepState(NamedTuple):
    """Global model state passed to each task in a Gibbs sweep."""

    settings: PitmanYorSettings
    stripes: int
    types: int
    number: int = 0
    root_customers: int = 0
    root_tables: int = 0

    def random(self, *task_key: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng([self.settings.seed, self.number, *task_key])

    def new_root_table(self) -> float:
        settings = self.settings
        weight = settings.root_strength + settings.root_discount * self.root_tables
        return weight / (self.types + 1)

    def root_probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        discounted_counts = customers - self.settings.root_discount * np.minimum(
            tables, customers
        )
        total = self.settings.root_strength + self.root_customers
        return (discounted_counts + self.new_root_table()) / total


def score_documents(
    documents: DataFrame,
    held_out: Column,
    settings: PitmanYorSettings = PitmanYorSettings(),
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram baseline with add-0.5
    smoothing), ``score`` (log10 probability under this model) and the corresponding ``perplexity``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null or
    empty text has only the end token. Rows with null or duplicate ids are included. If there are
    no training rows, every token is unknown and both scores are 0.
    """
    texts = select_id_and_text(
        documents, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    shards = Shards.of(texts, settings.shard_bytes)
    stripes = math.ceil(math.sqrt(shards.count))
    with ScratchTable(encode_shards(shards), "tokens") as encoded:
        train_tokens, vocab_size = _sum_columns(encoded, "train_tokens", "train_types")
        bigram_counts = apply_per_target(
            partial(_count_bigrams, stripes=stripes),
            SHUFFLE_BLOCK_SCHEMA,
            shards.count,
            encoded,
        )
        with _train(
            bigram_counts,
            _SweepState(settings, stripes, vocab_size, root_tables=vocab_size),
        ) as model:
            lookup_results = apply_per_target(
                _lookup_probabilities,
                SHUFFLE_BLOCK_SCHEMA,
                stripes**2,
                bigram_counts,
                model,
            )
            probability_table = ScratchTable(lookup_results, "answers")
        with probability_table as probabilities:
            score_shard = partial(_score_shard, stripes=stripes)
            scored = apply_per_target(
                score_shard, _SCORE_SCHEMA, shards.count, encoded, probabilities
            )
            scores = ScratchTable(scored, "scores").rows
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        train_tokens + (vocab_size + 1) / 2
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _train(bigram_counts: DataFrame, sweep: _SweepState) -> ScratchTable:
    """Run the Gibbs sampler and return the final bigram state of each cell.

    Each sweep is materialized to a scratch table that replaces the previous one.
    """
    stripes, n_cells = sweep.stripes, sweep.stripes**2
    state_table = ScratchTable(
        apply_per_target(
            _initialize_seating, SHUFFLE_BLOCK_SCHEMA, n_cells, bigram_counts
        ),
        "dishes",
    )
    for iteration in range(sweep.settings.burn_in + sweep.settings.samples):
        sweep = sweep._replace(number=iteration)
        partial_totals = apply_per_target(
            partial(_emit_partial_totals, stripes=stripes),
            SHUFFLE_BLOCK_SCHEMA,
            n_cells,
            state_table.rows,
        )
        root = stream_per_target(
            partial(_resample_root, sweep=sweep),
            _STRIPE_SCHEMA,
            stripes,
            partial_totals,
        )
        with state_table as bigram_state, ScratchTable(root, "root") as word_state:
            customers, tables = _sum_columns(
                word_state, "root_customers", "root_tables"
            )
            sweep = sweep._replace(root_customers=customers, root_tables=tables)
            replicated = word_state.withColumn(
                "target", F.explode(_stripe_cells(stripes))
            )
            resampled = apply_per_target(
                partial(_resample_cell, sweep=sweep),
                SHUFFLE_BLOCK_SCHEMA,
                n_cells,
                bigram_state,
                replicated,
            )
            state_table = ScratchTable(resampled, "dishes")
    return state_table


def _stripe_cells(stripes: int) -> Column:
    stripe = F.col("sender")
    all_stripes = F.sequence(F.lit(0), F.lit(stripes - 1))
    row_cells = F.transform(all_stripes, lambda other: stripe * stripes + other)
    return F.array_union(
        row_cells, F.transform(all_stripes, lambda other: other * stripes + stripe)
    )


def _get_document_metadata(encoded: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(encoded["documents"][0].values)


def _get_distinct_bigrams(
    encoded: pa.Table, stripes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cells and keys of a shard's distinct bigrams, and each token's bigram index.

    The context of a document's first word is the end token of the preceding document.
    """
    token_ids, words = distinct(TOKEN_RECORDS.read(encoded)["id"])
    bigrams, bigram_indices = distinct(np.roll(words, 1) * len(token_ids) + words)
    (local_indices, stripe_ids), (contexts, words) = np.divmod(
        token_ids, stripes
    ), np.divmod(bigrams, len(token_ids))
    cells = stripe_ids[contexts] * stripes + stripe_ids[words]
    return cells, local_indices[contexts] << 32 | local_indices[words], bigram_indices


def _unpack_bigrams(bigram_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bigram_keys >> 32, bigram_keys & 0xFFFFFFFF


def _count_bigrams(shard: int, encoded: pa.Table, stripes: int) -> pa.Table:
    """Count a shard's training bigrams and partition the counts by cell.

    Bigrams seen only in held-out rows get a count of 0, because they still need a probability.
    """
    cells, bigram_keys, bigram_indices = _get_distinct_bigrams(encoded, stripes)
    documents = _get_document_metadata(encoded)
    held_out = np.repeat(
        documents["held_out"].to_numpy(), documents["n_tokens"].to_numpy()
    )
    counts = np.bincount(bigram_indices[~held_out], minlength=len(bigram_keys))
    return _BIGRAM_RECORDS.deal(shard, cells, pair=bigram_keys, count=counts)


def _initialize_seating(cell: int, parcels: pa.Table) -> pa.Table:
    """Start with one table per training bigram, which corresponds to interpolated Kneser-Ney."""
    partial_counts = _BIGRAM_RECORDS.read(parcels)
    bigram_keys, bigram_indices = distinct(partial_counts["pair"])
    bigrams = np.zeros(len(bigram_keys), _BIGRAM_STATE_RECORDS.dtype)
    bigrams["pair"], bigrams["customers"] = bigram_keys, np.bincount(
        bigram_indices, partial_counts["count"]
    )
    bigrams["tables"] = bigrams["customers"] > 0
    return _BIGRAM_STATE_RECORDS.whole(cell, bigrams)


def _emit_partial_totals(cell: int, parcel: pa.Table, stripes: int) -> pa.Table:
    """Emit a cell's partial totals per context and per word to their respective stripes."""

    def emit_totals(
        stripe: int, local_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.Table:
        totals = {
            name: np.bincount(local_indices, values) for name, values in fields.items()
        }
        nonzero = np.flatnonzero(sum(totals.values()))
        totals = {name: values[nonzero] for name, values in totals.items()}
        return _PARTIAL_TOTAL_RECORDS.deal(
            cell, np.full(len(nonzero), stripe), place=nonzero, **totals
        )

    bigrams = _BIGRAM_STATE_RECORDS.read(parcel)
    (contexts, words), tables = _unpack_bigrams(bigrams["pair"]), bigrams["tables"]
    context_totals = emit_totals(
        cell // stripes, contexts, customers=bigrams["customers"], tables=tables
    )
    return pa.concat_tables(
        [context_totals, emit_totals(cell % stripes, words, root_customers=tables)]
    )


def _resample_root(
    stripe: int, parcels: Iterator[pa.RecordBatch], sweep: _SweepState
) -> pa.Table:
    """Sum a stripe's partial totals and resample its root table counts.

    Returns one record per word, ordered by within-stripe index. The last record is an all-zero
    sentinel for out-of-range indices.
    """
    words = np.zeros(1, _WORD_STATE_RECORDS.dtype)
    for partial_totals in map(_PARTIAL_TOTAL_RECORDS.read, parcels):
        if (n_missing := int(partial_totals["place"][-1]) + 2 - len(words)) > 0:
            words = np.append(words, np.zeros(n_missing, _WORD_STATE_RECORDS.dtype))
        for name in _TOTAL_FIELDS:
            words[name][partial_totals["place"]] += partial_totals[name]
    words["root_tables"] = sample_table_counts(
        words["root_customers"],
        lambda *_: sweep.new_root_table(),
        StirlingRatios(sweep.settings.root_discount),
        sweep.random(0, stripe),
    )
    return (
        _WORD_STATE_RECORDS.whole(stripe, words)
        .append_column("root_customers", [[words["root_customers"].sum()]])
        .append_column("root_tables", [[words["root_tables"].sum()]])
    )


def _get_stripe_records(
    stripes: pa.Table, stripe: int, local_indices: np.ndarray
) -> np.ndarray:
    words = _WORD_STATE_RECORDS.read(
        stripes.filter(stripes["sender"].to_numpy() == stripe)
    )
    return (
        words.take(local_indices, mode="clip")
        if len(words)
        else np.zeros(len(local_indices), words.dtype)
    )


def _resample_cell(
    cell: int, parcel: pa.Table, stripes: pa.Table, sweep: _SweepState
) -> pa.Table:
    """Add the current predictions to the average (after burn-in), then resample table counts."""
    settings = sweep.settings
    bigrams = _BIGRAM_STATE_RECORDS.read(parcel)
    contexts, words = (
        _get_stripe_records(stripes, stripe, local_indices)
        for stripe, local_indices in zip(
            divmod(cell, sweep.stripes), _unpack_bigrams(bigrams["pair"])
        )
    )

    def new_table_weight(indices: np.ndarray | slice, tables: np.ndarray) -> np.ndarray:
        table_delta = tables - bigrams["tables"][indices]
        root_counts = (
            words["root_customers"][indices] + table_delta,
            words["root_tables"][indices],
        )
        backoff_weight = settings.strength + settings.discount * (
            contexts["tables"][indices] + table_delta
        )
        return backoff_weight * sweep.root_probability(*root_counts)

    if sweep.number >= settings.burn_in:
        weight = bigrams["customers"] - settings.discount * bigrams["tables"]
        weight += new_table_weight(slice(None), bigrams["tables"])
        probabilities = weight / (settings.strength + contexts["customers"])
        bigrams["probability"] += probabilities / settings.samples
    if sweep.number + 1 < settings.burn_in + settings.samples:
        ratios = StirlingRatios(settings.discount)
        rng = sweep.random(1, cell)
        bigrams["tables"] = sample_table_counts(
            bigrams["customers"], new_table_weight, ratios, rng
        )
    return _BIGRAM_STATE_RECORDS.whole(cell, bigrams)


def _lookup_probabilities(cell: int, questions: pa.Table, parcel: pa.Table) -> pa.Table:
    bigrams = _BIGRAM_STATE_RECORDS.read(parcel)
    probabilities = bigrams["probability"][
        np.searchsorted(bigrams["pair"], _BIGRAM_RECORDS.read(questions)["pair"])
    ]
    return _PROBABILITY_RECORDS.deal(
        cell, get_senders(questions), probability=probabilities
    )


def _score_shard(
    _: int, encoded: pa.Table, answers: pa.Table, stripes: int
) -> pa.Table:
    cells, _, bigram_indices = _get_distinct_bigrams(encoded, stripes)
    probabilities = _PROBABILITY_RECORDS.read_answers(answers, cells)["probability"]
    log_probs = np.log10(probabilities, dtype=np.float64)
    documents = _get_document_metadata(encoded)
    offsets = lengths_to_offsets(documents["n_tokens"].to_numpy())
    return documents.append_column(
        "score", [segment_sums(np.minimum(log_probs, 0)[bigram_indices], offsets)]
    )
