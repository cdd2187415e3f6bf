"""Train a byte-level convolutional network on quality labels and score a corpus with it.

The network is trained on a bounded sample. Scoring is a projection that reads each text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyward.llm.byte_network import (
    CHUNK,
    ByteNetwork,
    count_chunks,
    extract_chunks,
    fit,
)
from tallyward.llm.documents import select_id_and_text
from tallyward.llm.texts import Texts


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling and training parameters for the quality classifier.

    At most ``max_examples`` labelled rows are sampled by the hash of their ids. Each contributes at
    most ``max_chunks`` chunks of 256 bytes, evenly spaced over its text. With the defaults, the
    sample is under 50 MB. ``steps`` is the number of weight updates.
    """

    max_examples: int = 6000
    max_chunks: int = 16
    steps: int = 700
    seed: int = 0


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: TrainingSettings = TrainingSettings(),
) -> ByteNetwork:
    """Train a network to predict the binary column ``label_col`` of ``labels`` from text alone.

    Labels are joined to documents on ``doc_id``. Null and unmatched labels are ignored, and
    multiple labels for the same id are averaged. With no training examples, every text scores 0.5.
    """
    texts = select_id_and_text(documents)
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    sample = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("label")
        )
        .filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(settings.max_examples)
    )
    sampled_chunks = _sample_chunks(F.col("text"), settings.max_chunks).alias("chunks")
    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", sampled_chunks)
        # Duplicate ids can fan out the join, so apply the limit again in a deterministic order.
        .orderBy(sample_key, "doc_id", "chunks")
        .limit(settings.max_examples)
        .collect()
    )
    chunks = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK) for row in examples
    ]
    targets = np.array([row.label for row in examples], np.float32)
    return fit(chunks, targets, settings.steps, settings.seed)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability of label 1 given the full text. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score_quality(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(Texts.of(texts)))

    return score_quality(text.cast("string"))


def _sample_chunks(text: Column, max_chunks: int) -> Column:
    @F.arrow_udf("binary")
    def sample_evenly(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        chunk_counts = count_chunks(texts)
        sample_sizes = np.minimum(chunk_counts, max_chunks)
        offsets = lengths_to_offsets(sample_sizes)
        text_ids = offsets_to_segment_ids(offsets)
        midpoints = (
            (2 * concat_ranges(0, sample_sizes) + 1)
            * chunk_counts[text_ids]
            // (2 * sample_sizes[text_ids])
        )
        chunks = extract_chunks(texts, text_ids, midpoints)
        packed = Texts(chunks.reshape(-1).view(np.uint8), offsets * chunks.strides[0])
        return packed.to_arrow().cast(pa.binary())

    return sample_evenly(text)
