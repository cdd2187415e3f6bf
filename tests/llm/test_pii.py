"""Tests for PII detection and masking. All addresses, numbers and handles here are fictitious."""

import random
import re
from collections import Counter

import pytest

from tallyward.llm import queries
from tallyward.llm.bootstrapping import BootstrapSettings
from tallyward.llm.pii import find_personal_data, mask_personal_data
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sha256,
    read_table_rows,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def is_address(match):
    return all(int(octet) <= 255 for octet in match.split("."))


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_expected_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


def generate_random_text(seed):
    parts = [
        "a@b.co",
        "@",
        ".",
        "+",
        "-",
        " ",
        "_",
        "é",
        "😀",
        "1.2.3.4",
        "256",
        "007",
        "9" * 12,
    ]
    parts += ["4111 1111-1111 1111", "+1 (555) 010-9999", "(", "x", "\n", "0"]
    return "".join(random.Random(seed).choices(parts, k=25))


def test_query_matches_brute_force(spark, sample_dir):
    expected = Counter()
    for doc_id, text in read_table_rows(sample_dir):
        spans = find_expected_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        expected[
            doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in spans))
        ] += 1
    assert (
        collect_row_counts(queries.personal_data(spark, sample_dir).drop("spans"))
        == expected
    )


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(),
            *(
                (seed % 250 or None, generate_random_text(seed % 400))
                for seed in range(2100)
            ),
        ],
        [],
    ],
    ids=["awkward", "none"],
)
def test_handles_edge_cases(spark, rows):
    actual = Counter(
        (
            doc_id,
            tuple(
                (span.kind, span.start, span.end)
                for span in spans
                if span.kind in PII_RULES
            ),
        )
        for doc_id, spans in find_personal_data(
            make_documents_df(spark, rows)
        ).collect()
    )
    assert actual == Counter(
        (doc_id, find_expected_spans(text)) for doc_id, text in rows
    )


def test_handles_very_long_runs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "x@" + "y." * 200_000,
        "é a@b.co " * 20_000,
    ]
    masked_df = mask_personal_data(make_documents_df(spark, list(enumerate(texts))))
    expected = [texts[0], texts[1], "[EMAIL].", "é [EMAIL] " * 20_000]
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def make_handle_context_rows():
    """Return rows where emails bootstrap one context pattern and the handles it matches bootstrap a second."""
    texts = [f"Please write to person{index}@example.org" for index in range(200)]
    texts += [f"Please write to user_{index:03}" for index in range(12)]
    texts += [f"my login user_{index:03}" for index in range(12)]
    texts += ["my login ZX-81-Q7", "built from ZX-81-Q7"]
    texts += ["order number AB-12345", "write to people"]
    return list(enumerate(texts))


@pytest.mark.parametrize(("steps", "expected"), [(1, "ZX-81-Q7"), (4, "[IDENTIFIER]")])
def test_bootstrapping_discovers_new_identifiers_across_iterations(
    spark, no_broadcast, steps, expected
):
    source_df = make_documents_df(spark, make_handle_context_rows())
    masked_df = mask_personal_data(
        source_df, settings=BootstrapSettings(iterations=steps)
    )
    assert [
        text for _, text in collect_sorted_tuples(masked_df, "doc_id", "text")[-5:]
    ] == [
        "my login [IDENTIFIER]",
        f"my login {expected}",
        f"built from {expected}",
        "order number AB-12345",
        "write to people",
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "é a@10.0.0.1.org, +1 555 010 9999!"),
        (1, "plain"),
        (2, None),
        (3, "id K9-7781"),
    ]
    source_df = make_documents_df(spark, rows)
    masked_df = mask_personal_data(source_df, seeds=["K9-7781"])
    assert masked_df.columns == source_df.columns
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == [
        (1, "plain"),
        (1, "é [EMAIL], [PHONE]!"),
        (2, None),
        (3, "id [IDENTIFIER]"),
    ]
