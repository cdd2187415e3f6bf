from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.quality_rules import drop_repetitive, evaluate_repetition
from tests.helpers import collect_row_counts, collect_sorted_tuples, get_query_plan
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected(doc_id, text):
    words = split_words(text)
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    n_repeat_words = len(
        {position for start in starts for position in range(start, start + 5)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_query_matches_brute_force(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir)
    assert collect_row_counts(result.select(BASE_COLUMNS)) == Counter(
        compute_expected(*row) for row in read_table_rows(sample_dir)
    )
    assert result.filter("kept AND base_failed").isEmpty()


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_handles_edge_case_rows(spark, rows):
    result = evaluate_repetition(make_documents_df(spark, rows))
    assert collect_row_counts(result.select(BASE_COLUMNS)) == Counter(
        compute_expected(*row) for row in rows
    )


def test_threshold_boundaries(spark):
    def repeat_passage(passage, n_filler_words):
        return f"{passage} {generate_text('filler', n_filler_words)} {passage}"

    rows = [
        (1, repeat_passage("a b c d e", 40)),
        (2, repeat_passage("a b c d e", 39)),
        (3, repeat_passage(" ".join(letter * 30 for letter in "abcde"), 60)),
        (4, repeat_passage(generate_text(4, 200), 3000)),
        (5, repeat_passage(generate_text(5, 201), 3000)),
        (6, generate_text(6, 9)),
        (7, generate_text(7, 10)),
    ]
    result = evaluate_repetition(make_documents_df(spark, rows))
    assert collect_sorted_tuples(
        result, "doc_id", "longest_repeat", "base_failed", "kept"
    ) == [
        (1, 5, False, True),
        (2, 5, True, False),
        (3, 5, False, False),
        (4, 200, False, True),
        (5, 201, False, False),
        (6, 0, True, False),
        (7, 0, False, True),
    ]
    assert result.filter("doc_id = 1").first().repeats == [(0, 5), (45, 50)]
    assert collect_sorted_tuples(
        drop_repetitive(make_documents_df(spark, rows)), "doc_id"
    ) == [(1,), (4,), (7,)]


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    plan = get_query_plan(drop_repetitive(queries.read_corpus_table(spark, sample_dir)))
    assert plan.count("measure_repetition(") == 1 and "Exchange" not in plan
