import random
from collections import Counter

import numpy as np
import pytest

from tallyward.llm import queries
from tallyward.llm.suffix_dedup import remove_repeated_strings
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    generate_text,
    sha256,
    read_table_rows,
)


def compute_expected(rows, length):
    def iter_windows(data):
        return (data[start : start + length] for start in range(len(data) - length + 1))

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, data in encoded_rows for window in iter_windows(data)
    )
    result = Counter()
    for doc_id, data in encoded_rows:
        removed_mask = np.zeros(len(data), int)
        for start, window in enumerate(iter_windows(data)):
            if counts[window] > 1:
                removed_mask[start : start + length] = 1
        remaining_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        n_spans = (np.diff(removed_mask, prepend=0) == 1).sum()
        result[
            doc_id, len(data), removed_mask.sum(), n_spans, sha256(remaining_bytes)
        ] += 1
    return result


def collect_digests(df):
    columns = ("doc_id", "n_bytes", "n_removed", "size(removed)", "sha2(kept, 256)")
    return collect_row_counts(df.selectExpr(*columns))


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = compute_expected(read_table_rows(data_dir), 400)
    assert collect_row_counts(queries.suffix_array_dedup(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_handles_edge_case_rows(spark, rows):
    assert collect_digests(
        remove_repeated_strings(make_documents_df(spark, rows))
    ) == compute_expected(rows, 400)


def test_length_threshold_is_exact_and_overlapping_repeats_match(spark):
    text = generate_text(0, 200).replace("é", "x")
    rows = [(1, text[:400]), (2, f"A{text[:400]}B"), (3, text[:399])]
    rows += [(4, "y" * 401), (5, "z" * 400)]
    assert collect_sorted_tuples(
        remove_repeated_strings(make_documents_df(spark, rows)), "doc_id", "removed"
    ) == [
        (1, [(0, 400)]),
        (2, [(1, 401)]),
        (3, []),
        (4, [(0, 401)]),
        (5, []),
    ]


def test_splitting_skewed_anchors_preserves_matches(spark, no_broadcast):
    rng = random.Random(0)
    passage = generate_text("passage", 5)
    padding = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(201)]
    rows = [
        (doc_id, padding[doc_id] + passage + padding[doc_id + 1])
        for doc_id in range(200)
    ]
    documents_df = make_documents_df(spark, rows)
    result = remove_repeated_strings(
        documents_df, length=40, max_index_bytes=100, shard_bytes=9000
    )
    assert collect_digests(result) == compute_expected(rows, 40)
