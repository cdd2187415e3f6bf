import random
from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    cluster_similar_documents,
)
from tallyward.llm.tiles import BlockedProduct
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    lower,
    generate_text,
    read_table_rows,
    split_words,
)


def get_shingles(text, length):
    words = split_words(lower(text))
    if 0 < len(words) < length:
        return {tuple(words)}
    return set(zip(*(words[offset:] for offset in range(length))))


def compute_expected(rows, length=5, min_percent=80):
    shingle_sets = [get_shingles(text, length) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= min_percent * (
                len(left) + len(right) - overlap
            ):
                link_counts.update((i, j))
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    component_doc_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (
            doc_id,
            len(shingle_sets[index]),
            min(component_doc_ids[index], default=None),
            link_counts[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("ABC")
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    assert collect_row_counts(
        queries.jaccard_join(spark, sample_dir)
    ) == compute_expected(read_table_rows(sample_dir))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["awkward", "none"])
def test_handles_edge_cases(spark, rows):
    assert collect_row_counts(
        cluster_similar_documents(make_documents_df(spark, rows))
    ) == compute_expected(rows)


def test_large_near_duplicate_cluster_is_split_into_blocks(spark, no_broadcast):
    rows = [
        (seed, apply_random_edits(generate_text(0, 150), seed, seed % 5))
        for seed in range(300)
    ]
    settings = JaccardSettings(block_rows=40, shard_bytes=50_000)
    result_df = cluster_similar_documents(make_documents_df(spark, rows), settings)
    assert collect_row_counts(result_df) == compute_expected(rows)


def test_custom_shingle_size_and_threshold(spark):
    rows = [
        (seed, generate_text(seed, 1 + seed % 12, vocabulary=5)) for seed in range(150)
    ]
    settings = JaccardSettings(shingle_words=2, min_percent=50, block_entries=100)
    result_df = cluster_similar_documents(make_documents_df(spark, rows), settings)
    assert collect_row_counts(result_df) == compute_expected(rows, 2, 50)


@pytest.mark.parametrize(
    ("rows", "length", "percent"),
    [
        (
            [
                (seed, apply_random_edits(generate_text(0, 150), seed, 1 + seed % 4))
                for seed in range(300)
            ],
            5,
            80,
        ),
        (
            [
                (seed, generate_text(seed, 3 + seed % 9, vocabulary=6))
                for seed in range(250)
            ],
            2,
            55,
        ),
        (make_edge_case_rows(), 5, 80),
        ([], 5, 80),
    ],
    ids=["near copies", "common probes", "awkward", "none"],
)
def test_components_match_brute_force_without_link_counts(
    spark, configured, rows, length, percent
):
    settings = JaccardSettings(length, percent, block_rows=10)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = cluster_similar_documents(
            make_documents_df(spark, rows), settings, count_links=False
        )
    assert collect_row_counts(result_df) == Counter(
        row[:3] for row in compute_expected(rows, length, percent).elements()
    )


def test_deduplication_cost_is_linear_in_near_duplicate_count(spark, monkeypatch):
    original_multiply = BlockedProduct._multiply
    shuffled_row_counts = []

    def multiply_spy(product, partners_df):
        shuffled_row_counts.append(partners_df.distinct().count())
        return original_multiply(product, partners_df)

    monkeypatch.setattr(BlockedProduct, "_multiply", multiply_spy)
    rows = [(doc_id, f"{generate_text(0, 100)} copy{doc_id}") for doc_id in range(2000)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), JaccardSettings(block_rows=20)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,)]
    # An all-pairs product of the 100 blocks would replicate each row to 100 tiles.
    assert sum(shuffled_row_counts) < 4 * len(rows)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    rows = [
        (1, generate_text(0, 104)),
        (2, generate_text(0, 84)),
        (3, generate_text(0, 68)),
        (4, generate_text(0, 55)),
    ]
    result_df = cluster_similar_documents(make_documents_df(spark, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == [
        (1, 100, 1, 1),
        (2, 80, 1, 2),
        (3, 64, 1, 1),
        (4, 51, 4, 0),
    ]


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    duplicate_rows = [
        (3, text),
        (3, text),
        (3, text + " more"),
        (4, apply_random_edits(text, 0, 1)),
    ]
    other_rows = [
        (3, "another text"),
        (7, "ANOTHER text"),
        (5, None),
        (6, None),
        (None, "alone"),
    ]
    source_df = make_documents_df(spark, duplicate_rows + other_rows)
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (3,),
        (5,),
        (6,),
    ]
