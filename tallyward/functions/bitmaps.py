"""Bitmaps of non-negative integers, stored as tables of 64-bit words small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.numbers import zero_if_null

WORD_BITS = 64


def word_index(value: Column | str) -> Column:
    """Return the index of the word that contains the bit for ``value``."""
    return F.shiftright(value, 6)


def bit_mask(value: Column | str) -> Column:
    """Return a word with only the bit for ``value`` set. Combine masks with ``bit_or``."""
    bit_position = F.pmod(value, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def has_bit(word: Column | str, value: Column | str) -> Column:
    """Check whether the bit for ``value`` is set in ``word``. A null word is treated as 0."""
    return zero_if_null(word).bitwiseAND(bit_mask(value)) != 0
