import math
from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.substring_dedup import (
    remove_duplicate_passages,
    estimate_repeat_lengths,
)
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    sha256,
    read_table_rows,
    split_words,
)


def compute_expected(rows, window_size, digest=str):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window_size))))

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    first_doc_by_ngram = {}
    for doc_id, text in rows:
        for _, words in enumerate_ngrams(split_words(text)):
            first_doc_by_ngram[words] = min(
                first_doc_by_ngram.get(words, math.inf), sort_key(doc_id)
            )
    result = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if first_doc_by_ngram[ngram] < sort_key(doc_id)
        ]
        removed_positions = {
            position
            for start in starts
            for position in range(start, start + window_size)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result[
            doc_id, len(words), len(removed_positions), digest(deduplicated_text)
        ] += 1
    return result


def test_query_matches_brute_force(spark, sample_dir):
    expected = compute_expected(read_table_rows(sample_dir), 13, sha256)
    assert collect_row_counts(queries.substring_dedup(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_handles_edge_case_rows(spark, rows):
    result = remove_duplicate_passages(
        make_documents_df(spark, rows), shard_bytes=20_000
    )
    assert collect_row_counts(result.drop("removed")) == compute_expected(rows, 13)


@pytest.mark.parametrize(("window", "first_length"), [(1, 4), (8, 1), (11, 3)])
def test_custom_window_sizes_on_repetitive_text(spark, window, first_length):
    rows = [(seed, generate_text(seed, 3 * seed, vocabulary=2)) for seed in range(30)]
    result = remove_duplicate_passages(
        make_documents_df(spark, rows), window, first_length, shard_bytes=900
    )
    assert collect_row_counts(result.drop("removed")) == compute_expected(rows, window)


def test_removes_thirteen_word_match_but_not_twelve(spark):
    words = generate_text(0, 13).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["A", *words, "B"])),
        (3, " ".join(words[1:])),
    ]
    assert collect_sorted_tuples(
        remove_duplicate_passages(make_documents_df(spark, rows)),
        "doc_id",
        "removed",
        "text",
    ) == [
        (1, [], rows[0][1]),
        (2, [(1, 14)], "A B"),
        (3, [], rows[2][1]),
    ]


def test_window_size_doubles_until_no_duplicates_remain(spark):
    rows = [
        (1, generate_text(0, 40)),
        (2, generate_text(0, 35)),
        (3, generate_text(0, 9)),
        (4, generate_text(4, 50)),
        (5, None),
    ]
    lengths_df = estimate_repeat_lengths(make_documents_df(spark, rows))
    assert collect_sorted_tuples(lengths_df, "doc_id", "repeat_length") == [
        (1, 32),
        (2, 32),
        (3, 8),
        (4, 0),
        (5, 0),
    ]
