import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import queries
from tallyward.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from tallyward.llm.texts import Texts
from tallyward.llm.tokenization import Encoder
from tests.helpers import collect_row_counts, collect_sorted_tuples
from tests.llm.corpus import make_edge_case_rows, make_documents_df, read_table_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "é",
    "à",
    "'s",
    "'",
    "a",
    "The",
]
TEXT_FRAGMENTS += ["12", "...", "😀", "中文", "<|endoftext|>", "<|end", "\x00"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(queries.default_tokenizer_path())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    tokens = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]


def assert_valid_packing(pieces, rows, capacity):
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            expected[doc_id, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    pieces, spans_by_sequence = pieces.collect(), defaultdict(list)
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return 1 - sum(piece.length for piece in pieces) / (
        capacity * len(spans_by_sequence) or 1
    )


def test_query_packs_all_tokens_with_low_padding(spark, sample_dir):
    assert (
        assert_valid_packing(
            queries.packing(spark, sample_dir), read_table_rows(sample_dir), 1024
        )
        < 0.02
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_handles_edge_cases(spark, rows):
    pieces_df = pack_documents(
        make_documents_df(spark, rows), queries.default_tokenizer_path(), capacity=100
    )
    select_exprs = [
        "crc32(ids)" if name == "ids" else name for name in pieces_df.columns
    ]
    assert_valid_packing(pieces_df.selectExpr(select_exprs), rows, 100)


def test_packing_is_independent_of_row_order(spark):
    rows = [(doc_id, "tie " * (doc_id % 3)) for doc_id in range(60)]
    forward_result, reversed_result = (
        collect_row_counts(
            pack_documents(
                make_documents_df(spark, input_rows),
                queries.default_tokenizer_path(),
                capacity=8,
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_sequences_are_padded_unless_length_is_power_of_two(spark, configured):
    with configured({"spark.sql.shuffle.partitions": 1}):
        rows = [(1, " a" * 4), (2, " a" * 3), (3, " a")]
        pieces_df = pack_documents(
            make_documents_df(spark, rows), queries.default_tokenizer_path(), capacity=8
        )
        sequences_df = assemble_sequences(pieces_df, 8, pad_id=9)
        sequences = collect_sorted_tuples(
            sequences_df, "length", "piece_offsets", "ids"
        )
    assert [(*row[:2], np.frombuffer(row[2], "<u4").tolist()) for row in sequences] == [
        (4, [0], [257, 257, 257, 0]),
        (7, [0, 5], [257, 257, 257, 257, 0, 257, 0, 9]),
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(zip(*first_fit_decreasing(np.array(sizes), 20)))) == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encoder.merger is not None
    assert encode_texts(encoder, texts) == [
        get_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_encodes_full_vocabulary_and_very_long_runs(encoder):
    texts = encoder.tokenizer.decode_batch([[token_id] for token_id in range(50_256)])
    texts += [" " * 1_100_000 + "x", "ab" * 20_000]
    assert encode_texts(encoder, texts) == [
        get_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    fallback_encoder = Encoder.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words", "", "é 12"]
    assert fallback_encoder.merger is None
    assert encode_texts(fallback_encoder, texts) == [
        get_token_ids(fallback_encoder.tokenizer, text) for text in texts
    ]
