"""Numeric expressions. None of them fail on invalid input, with ANSI mode on or off.

Amounts and their products have four decimal places, and rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.text import WHITE_SPACE, as_column
from tallyward.schema import AMOUNT_TYPE, MONEY_TYPE

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_PADDED_NUMBER = rf"\A{WHITE_SPACE}*+({_NUMBER}){WHITE_SPACE}*+\z"
# Fast path: nearly all numbers match this pattern and can be cast without regex extraction.
_BARE_NUMBER = r"\A-?\d++\.?\d*+\z"
# Underflow and overflow thresholds, safely outside the range that AMOUNT_TYPE can represent.
_ROUNDS_TO_ZERO, _TOO_LARGE = 1e-5, 1e15


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def sum_where(condition: Column, number: Column | str) -> Column:
    """Sum ``number`` over the rows that match ``condition``. The result is 0 if none match."""
    return F.sum(F.when(condition, as_column(number)).otherwise(0))


def clamp_non_negative(number: Column | str) -> Column:
    """Replace negative values with 0, preserving nulls."""
    number = as_column(number)
    return F.when(number < 0, 0).otherwise(number)


def parse_amount(text: Column | str) -> Column:
    """Parse a number with a decimal point. Return null if it is invalid or overflows."""
    text = as_column(text)
    extracted = F.get(F.regexp_extract_all(text, F.lit(_PADDED_NUMBER)), 0)
    # Rescaling a decimal takes time proportional to its exponent, so handle extreme values first.
    magnitude = F.abs(extracted.try_cast("double"))
    return (
        F.when(text.isNull() | text.rlike(_BARE_NUMBER), text)
        .when(magnitude < _ROUNDS_TO_ZERO, "0")
        .when(magnitude < _TOO_LARGE, extracted)
        .try_cast(AMOUNT_TYPE)
    )


def parse_comma_amount(text: Column | str) -> Column:
    """Parse a number, treating commas as decimal points. Return 0 if it is missing or invalid."""
    return zero_if_null(parse_amount(F.replace(text, F.lit(","), F.lit("."))))


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by price, treating nulls as 0. Return null only on overflow."""
    return (zero_if_null(quantity) * zero_if_null(price)).try_cast(AMOUNT_TYPE)


def truncate_to_int(number: Column | str) -> Column:
    """Truncate toward zero to an ``int``. Return 0 on null or overflow."""
    return zero_if_null(as_column(number).try_cast("int"))


def round_to_cents(number: Column | str) -> Column:
    """Round to two decimal places, treating null as 0."""
    return zero_if_null(number).cast(MONEY_TYPE)
