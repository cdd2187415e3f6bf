"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tallyward.llm.arrays import (
    iter_batch_ranges,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from tallyward.llm.texts import Texts

# The byte-level pre-tokenization pattern, and the bytes that the vocabulary file stores as
# themselves. All other bytes are mapped, in order, to characters starting at U+0100.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_WORDS_AT_ONCE = 4096
# tiktoken's regex engine fails on runs of about a million characters of the same class.
_MAX_MERGE_LENGTH = 200_000


class Tokens(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray


class Encoder(NamedTuple):
    """Encodes texts to the same ids as ``tokenizer``, without adding special tokens.

    In a plain byte-level BPE, no token crosses a word boundary. For such a vocabulary each distinct
    word is encoded only once, using the tiktoken encoding ``merger``, which produces the same ids
    ten times faster. In that case ``token_bytes`` holds the byte length of each token.
    """

    tokenizer: Tokenizer
    merger: tiktoken.Encoding | None = None
    token_bytes: np.ndarray | None = None

    @classmethod
    def load(cls, path: str) -> Encoder:
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _is_plain_byte_bpe(json.loads(config_json)):
            return cls(tokenizer)
        encoding = _build_tiktoken_encoding(tokenizer)
        tokens = encoding.decode_tokens_bytes(range(encoding.n_vocab))
        return cls(tokenizer, encoding, np.array([len(token) for token in tokens]))

    def encode(self, texts: Texts) -> Tokens:
        return self._by_word(texts) if self.merger else self._one_by_one(texts)

    def _by_word(self, texts: Texts) -> Tokens:
        boundaries = _word_end_mask(texts.data)
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        word_tokens = self._distinct_words(Texts.of(words.dictionary))
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(word_tokens.offsets)
        word_offsets = np.searchsorted(boundaries, texts.offsets)
        offsets = lengths_to_offsets(
            segment_sums(token_counts[word_indices], word_offsets)
        )
        ids = np.empty(offsets[-1], np.uint32)
        for start, stop in iter_batch_ranges(word_offsets, _WORDS_AT_ONCE):
            batch = word_indices[word_offsets[start] : word_offsets[stop]]
            token_indices = concat_ranges(
                word_tokens.offsets[batch], token_counts[batch]
            )
            ids[offsets[start] : offsets[stop]] = word_tokens.ids[token_indices]
        return Tokens(ids, offsets)

    def _distinct_words(self, words: Texts) -> Tokens:
        """Encode words in concatenated batches, split where a neighbour could alter the tokens."""
        split_mask = ~_word_end_mask(words.data)[words.offsets]
        split_mask[::_WORDS_AT_ONCE] = True
        ids = self._one_by_one(
            Texts(words.data, np.append(0, words.offsets[split_mask]))
        ).ids
        return Tokens(
            ids,
            np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), words.offsets),
        )

    def _one_by_one(self, texts: Texts) -> Tokens:
        ids = [
            self._ids(text)
            for text in texts.to_arrow().cast(pa.large_string()).to_pylist()
        ]
        return Tokens(
            np.concatenate(ids), lengths_to_offsets([len(text_ids) for text_ids in ids])
        )

    def _ids(self, text: str) -> np.ndarray:
        if self.merger and len(text) <= _MAX_MERGE_LENGTH:
            return self.merger.encode_to_numpy(text, allowed_special="all")
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _build_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }
    special_tokens = {
        token.content: token_id for token_id, token in added_tokens.items()
    }
    return tiktoken.Encoding(
        "merger",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer only splits on ``SPLIT_PATTERN`` and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        ),
    )
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space that follows a visible ASCII character or a two-byte one from U+00C0 up."""
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = (data[2:] == ord(" ")) & (
        (data[1:-1] - 0x21 < 0x5E) | (data[:-2] >= 0xC3)
    )
    return mask
