import re
from collections import Counter, defaultdict

import pytest

from tallyward.llm import positional_index, queries
from tallyward.llm.decontamination import measure_contamination, drop_contaminated
from tallyward.llm.positional_index import build_postings, find_phrases
from tallyward.sources.tables import create_local_table
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    lower,
    generate_text,
    sha256,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    (2, generate_text("passage", 30).replace(" ", ", ")),
    (10, generate_text("passage", 10)),
    (10, "ONE"),
    (None, generate_text(10, 12)),
    (3, "la " * 11),
    (4, "É é İ"),
    (5, "é é"),
    (6, None),
    (7, "?!"),
]


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


def compute_expected(rows, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_ngram[words[start : start + 10]].add(item_id)
    expected = Counter()
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(matched_id) for matched_id in item_ids - {None}
                    )
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            len(matched_ids),
            sha256(",".join(sorted(matched_ids))),
        ] += 1
    return expected


def collect_digests(report_df):
    digest_expr = "sha2(array_join(items, ','), 256)"
    return collect_row_counts(
        report_df.selectExpr("doc_id", "n_words", "n_hit", "size(items)", digest_expr)
    )


def test_query_matches_brute_force(spark, sample_dir):
    items = read_table_rows(sample_dir, "benchmark", ("item_id", "text"))
    result_df = queries.decontamination(spark, sample_dir)
    assert collect_row_counts(result_df.drop("contaminated")) == compute_expected(
        read_table_rows(sample_dir), items
    )
    assert (
        result_df.filter("contaminated").count()
        == result_df.filter("n_hit > 0").count()
        > 0
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        (make_edge_case_rows(), BENCHMARK_ITEMS),
        ([], BENCHMARK_ITEMS),
        ([(1, "text")], []),
    ],
    ids=["awkward", "no documents", "no items"],
)
def test_handles_edge_cases(spark, rows, items):
    report_df = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_digests(report_df) == compute_expected(rows, items)


def test_frequent_words_with_broadcast_disabled(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(positional_index, "_MOST_BROADCAST_ROWS", -1)
    rows = [(seed, generate_text(seed, 60, vocabulary=2)) for seed in range(40)]
    items = [
        (seed, generate_text(seed, seed - 93, vocabulary=2)) for seed in range(100, 106)
    ]
    report_df = measure_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_digests(report_df) == compute_expected(rows, items)


def test_phrase_search_matches_within_slop(spark):
    texts = ["x a b c d", "a b x c d", "a c b d", "a b x x c d", "a b c"]
    source_df = make_documents_df(spark, list(enumerate(texts)))
    phrases_df = create_local_table(
        spark, [(1, list("abcd"))], "phrase long, terms array<string>"
    )
    matches_df = find_phrases(build_postings(source_df), source_df, phrases_df, slop=1)
    assert collect_sorted_tuples(matches_df, "doc_id", "start", "exact") == [
        (0, 1, True),
        (1, 0, False),
        (2, 0, False),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    source_df = make_documents_df(
        spark,
        [
            (1, generate_text("passage", 10)),
            (1, generate_text("passage", 9)),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(source_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == source_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (1, generate_text("passage", 9)),
    ]
