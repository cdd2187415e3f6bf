"""Date parsing and formatting expressions.

A *plain* date is a valid calendar date formatted as year-month-day, day/month/year or
year/month/day. A *timed* date is year-month-day, a space or ``T``, and a valid ``HH:MM:SS``. Each
value is parsed independently, so the result never depends on other rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.text import WHITE_SPACE, as_column

UNDATED_PARTITION = "undated"

_YEAR = r"(?!0000)(\d{4})"
_MONTH_OR_DAY = r"(\d{1,2})"
_TIME = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_HOURS_AND_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
_EXPORTED_TIME = rf"(?:[ T]{_HOURS_AND_MINUTES}(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_HOURS_AND_MINUTES})?)?"
_PADDING = f"{WHITE_SPACE}*+"


def _parse_date(
    text: Column | str, time: str = "", padding: str = "", suffix: str = ""
) -> Column:
    """Normalize any supported format to year-month-day with one regex, then validate by casting.

    Capture groups of unmatched formats are empty, so unsupported text becomes ``--``.
    """
    formats = f"{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}{time}|{_MONTH_OR_DAY}/{_MONTH_OR_DAY}/{_YEAR}|{_YEAR}/{_MONTH_OR_DAY}/{_MONTH_OR_DAY}"
    pattern = rf"(?s)\A(?:{padding}(?:{formats}){suffix}{padding}|.*)\z"
    return F.regexp_replace(text, pattern, "$1$6$7-$2$5$8-$3$4$9").try_cast("date")


def parse_plain_date(text: Column | str) -> Column:
    """Parse a plain date with no surrounding whitespace, or return null (loader rule)."""
    return _parse_date(text)


def parse_date(text: Column | str) -> Column:
    """Parse a plain or timed date, ignoring surrounding whitespace, or return null (report rule)."""
    return _parse_date(text, time=_TIME, padding=_PADDING)


def parse_exported_date(text: Column | str) -> Column:
    """Like ``parse_date``, but also accept the time formats of spreadsheet and database exports.

    Any plain date may be followed by a time with optional seconds, fractional seconds and UTC
    offset. The date is taken as written, with no time zone conversion.
    """
    return _parse_date(text, padding=_PADDING, suffix=_EXPORTED_TIME)


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def month_partition(date_col: Column | str) -> Column:
    """Return the monthly partition value for a date, or ``UNDATED_PARTITION`` if it is null."""
    return F.coalesce(month_label(date_col), F.lit(UNDATED_PARTITION))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def date_literal(value: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
