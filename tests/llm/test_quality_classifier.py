import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.byte_network import CHUNK, ByteNetwork
from tallyward.llm.quality_classifier import (
    TrainingSettings,
    quality_score,
    train_classifier,
)
from tallyward.llm.texts import Texts
from tallyward.sources.tables import create_local_table
from tests.llm.corpus import make_edge_case_rows, make_documents_df, generate_text


def make_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, quality int")


def make_random_network(rng):
    untrained = ByteNetwork.untrained(rng)
    return ByteNetwork(
        *(weights + rng.normal(0, 0.1, weights.shape) for weights in untrained)
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    scored_df = (
        queries.quality_classifier(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    recalls = dict(scored_df.groupBy("quality").agg(F.avg(is_correct)).collect())
    assert recalls[0] >= 0.85 and recalls[1] >= 0.95


def test_handles_edge_case_rows_and_labels(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    label_rows = [
        (1, 0),
        (7, 1),
        (7, 0),
        (10, 1),
        (14, 0),
        (15, None),
        (None, 1),
        (99, 1),
    ]
    network = train_classifier(
        documents_df,
        make_labels_df(spark, label_rows),
        settings=TrainingSettings(steps=20),
    )
    scores = documents_df.select(
        "doc_id", quality_score(F.col("text"), network)
    ).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == pytest.approx(dict(scores)[2], abs=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, "text")]], ids=["no documents", "no labels"])
def test_score_is_one_half_without_training_examples(spark, rows):
    documents_df = make_documents_df(spark, rows)
    network = train_classifier(documents_df, make_labels_df(spark, []))
    assert documents_df.select(quality_score(F.col("text"), network)).collect() == [
        (0.5,)
    ] * len(rows)


@pytest.mark.parametrize("place", [0, 238, 254, 2500, 4996])
def test_edit_at_any_offset_changes_score(place):
    text = generate_text(0, 1000).encode()[:5000]
    edited_text = text[:place] + b"#$%&" + text[place + 4 :]
    network = make_random_network(np.random.default_rng(0))
    before, after = network.probabilities(Texts.of(pa.array([text, edited_text])))
    assert abs(before - after) > 1e-9


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = make_random_network(rng)
    labels = np.array([0.0, 1.0, 1.0])
    chunks = rng.integers(256, size=(3, 1, CHUNK))
    texts = Texts(chunks.astype(np.uint8).ravel(), CHUNK * np.arange(4))

    def compute_loss(name, step):
        perturbed = network._replace(**{name: getattr(network, name) + step})
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)
