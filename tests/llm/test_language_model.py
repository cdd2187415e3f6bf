import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import queries
from tallyward.llm.language_model import PitmanYorSettings, score_documents
from tallyward.llm.seating import StirlingRatios, sample_table_counts
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    lower,
    generate_text,
    read_table_rows,
    split_words,
)

SHORT_CHAIN_SETTINGS = PitmanYorSettings(burn_in=1, samples=2, shard_bytes=100_000)


def tokenize_text(text):
    return [*split_words(lower(text)), None]


def assert_base_scores(scored_rows, rows, held_out_ids):
    counts = Counter(
        token
        for row in rows
        if row[0] not in held_out_ids
        for token in tokenize_text(row[1])
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    expected = []
    for doc_id, text in rows:
        train_counts = [counts[token] for token in tokenize_text(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in train_counts
        )
        expected.append(
            (
                doc_id or 0,
                len(train_counts),
                sum(map(bool, train_counts)),
                counts.total(),
                score,
            )
        )
    actual = sorted((row.doc_id or 0, *row[2:6]) for row in scored_rows)
    assert actual == [
        pytest.approx(row, rel=1e-9, abs=1e-9) for row in sorted(expected)
    ]
    assert all(-math.inf < row.score <= 0 for row in scored_rows)


def compute_log_stirling(num_customers, discount):
    log_stirling = np.zeros(1)
    for num_seated in range(1, num_customers):
        log_existing_table = log_stirling + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_stirling = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
        )
    return log_stirling


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert_base_scores(
        scored_rows, read_table_rows(sample_dir), {row.doc_id for row in held_out_rows}
    )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(7, "only held out")], []],
    ids=["awkward", "untrained", "none"],
)
def test_handles_edge_cases(spark, rows):
    scored_df = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id").isin(1, 7, 17),
        SHORT_CHAIN_SETTINGS,
    )
    assert_base_scores(scored_df.collect(), rows, (1, 7, 17))


def test_deterministic_seating_matches_closed_form_probabilities(spark):
    settings = PitmanYorSettings(0.5, 1, 0.25, 2, burn_in=1, samples=2)
    source_df = make_documents_df(spark, [(1, "a b"), (2, "a new")])
    scored_df = score_documents(source_df, F.col("doc_id") == 2, settings)
    scores = dict(scored_df.select("doc_id", "score").collect())
    p_unseen_word = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_seen_word = (1 - 0.25) / (2 + 3) + p_unseen_word
    p_seen_bigram = (1 - 0.5 + (1 + 0.5) * p_seen_word) / (1 + 1)
    assert 10 ** scores[1] == pytest.approx(p_seen_bigram**3, rel=1e-5)
    assert 10 ** scores[2] == pytest.approx(
        p_seen_bigram * (1.5 * p_unseen_word / 2) * p_seen_word, rel=1e-5
    )


def test_text_probabilities_sum_to_one(spark):
    """Training texts are short, so texts longer than nine words have negligible probability."""
    training_rows = [
        (None, generate_text(seed, seed % 3, vocabulary=2)) for seed in range(900)
    ]
    texts = [
        " ".join(words)
        for length in range(10)
        for words in product("ae?", repeat=length)
    ]
    source_df = make_documents_df(spark, training_rows + list(enumerate(texts)))
    scored_df = score_documents(
        source_df, F.col("doc_id").isNotNull(), SHORT_CHAIN_SETTINGS
    ).filter("held_out")
    assert scored_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=2e-4
    )


@pytest.mark.parametrize("discount", [0.1, 0.5, 0.9])
def test_stirling_ratios_are_accurate_for_large_counts(discount):
    table_counts = np.arange(20, 1980)
    expected = np.diff(compute_log_stirling(2000, discount))[table_counts - 1]
    ratios = StirlingRatios(discount)(np.full(len(table_counts), 2000), table_counts)
    assert ratios == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(("customers", "weight"), [(2, 0.5), (30, 4.0), (3000, 200.0)])
def test_sampled_table_counts_match_posterior(customers, weight):
    table_counts = np.arange(1, customers + 1)
    log_posterior = compute_log_stirling(customers, 0.7) + table_counts * math.log(
        weight
    )
    posterior = np.exp(log_posterior - np.logaddexp.reduce(log_posterior))
    mean = posterior @ table_counts
    stddev = math.sqrt(posterior @ (table_counts - mean) ** 2)
    ratios = StirlingRatios(0.7)
    rng = np.random.default_rng(0)
    samples = sample_table_counts(
        np.full(3000, customers), lambda *_: weight, ratios, rng
    )
    assert samples.mean() == pytest.approx(mean, abs=0.1 * stddev)
    assert samples.std() == pytest.approx(stddev, rel=0.1)
