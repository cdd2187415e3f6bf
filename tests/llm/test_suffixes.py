from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.run_length_index import RunLengthIndex
from tallyward.llm.sparse import count_overlaps
from tallyward.llm.suffixes import lcp_array, suffix_array
from tallyward.llm.texts import Texts
from tests.llm.corpus import generate_text

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def build_index(texts):
    return RunLengthIndex(Texts.of(pa.array(texts, pa.binary())))


@deterministic_settings
@given(st.lists(st.sampled_from([0, 1, 1 << 20]), max_size=120))
def test_suffix_and_lcp_arrays(values):
    symbols = np.array(values, np.int64)
    suffix_starts = suffix_array(symbols)
    sorted_suffixes = sorted(values[start:] for start in range(len(values)))
    assert [values[start:] for start in suffix_starts] == sorted_suffixes
    expected = [
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    ]
    assert lcp_array(symbols, suffix_starts).tolist() == expected


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=30).map(bytes), min_size=1)
)
def test_matching_statistics(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            len(commonprefix([suffix, other]))
            for other in [b"", *suffixes[:i], *suffixes[i + 1 :]]
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert build_index(texts).matching_statistics().tolist() == expected


def test_duplicate_texts_add_at_most_two_runs():
    text = generate_text(0, 200).encode()
    assert build_index([text] * 50).runs <= build_index([text]).runs + 2


def test_overlap_counts_of_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.3, 60).tolist()) for _ in range(150)]
    rows = pa.array([list(values) for values in sets])
    expected = [[len(left & right) for right in sets[70:]] for left in sets[:70]]
    assert count_overlaps(rows[:70], rows[70:]).tolist() == expected
