"""Parsing of delimited text. The encoding and delimiter are columns, so they can vary by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.text import as_column

# Candidate delimiters in priority order. The first is also the fallback.
DELIMITERS = (",", ";", "|", "\t")
LATIN_1 = "ISO-8859-1"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def is_utf8(content: Column | str) -> Column:
    return F.is_valid_utf8(as_column(content).cast("string"))


def decode_text(content: Column | str, use_utf8: Column | str) -> Column:
    """Decode bytes as UTF-8 where ``use_utf8`` is true, otherwise as Latin-1."""
    content = as_column(content)
    return F.when(as_column(use_utf8), content.cast("string")).otherwise(
        F.decode(content, LATIN_1)
    )


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF and drop empty lines."""
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def detect_delimiter(header: Column | str) -> Column:
    """Return the highest-priority delimiter found in the header, regardless of frequency."""
    header = as_column(header)
    matches = [
        F.when(header.contains(candidate), candidate) for candidate in DELIMITERS
    ]
    return F.coalesce(*matches, F.lit(DELIMITERS[0]))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    trailing = F.regexp_extract(field, pattern, 2)
    # Fast path: most quoted fields have no embedded quotes and need no regex.
    enclosed = F.substring_index(F.substring_index(field, '"', 2), '"', -1)
    is_simple = F.octet_length(enclosed) + 2 == F.octet_length(field)
    text = F.when(is_simple, enclosed).otherwise(F.concat(unescaped, trailing))
    return F.when(field.startswith('"'), text).otherwise(field)


def split_fields(line: Column | str, delimiter: Column | str) -> Column:
    """Split a line into fields. Quoted fields may contain delimiters and doubled quotes.

    Nearly all lines have no quotes and take a fast path that skips regex matching.
    """
    line = as_column(line)
    field_pattern = _delimiter_pattern(f'D((?:"{_QUOTED_TEXT}"?)?+[^D]*+)', delimiter)
    quoted_fields = F.regexp_extract_all(F.concat(delimiter, line), field_pattern, 1)
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, _escape_delimiter(delimiter))
    )


def split_records(text: Column | str, delimiter: Column | str) -> Column:
    """Like ``split_lines``, but preserve line breaks inside quoted fields."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^D\r\n]++|\r(?!\n))*+'
    record_pattern = _delimiter_pattern(
        f"{field_pattern}(?:D{field_pattern})*+", delimiter
    )
    return F.array_remove(F.regexp_extract_all(text, record_pattern, 0), "")


def ends_in_quotes(text: Column, delimiter: Column | str) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted field.

    A single regex match skips unquoted text, mid-field quotes and closed fields without copying.
    """
    balanced_pattern = rf'\A(?:[^"]++|(?<=[^D\n])"|"{_QUOTED_TEXT}")*+\z'
    return ~F.regexp_like(text, _delimiter_pattern(balanced_pattern, delimiter))


def _delimiter_pattern(template: str, delimiter: Column | str) -> Column:
    """Build a regex by replacing each ``D`` placeholder in ``template`` with the delimiter.

    Patterns for the standard delimiters are literals, so they are not rebuilt for every row.
    """
    delimiter = as_column(delimiter)
    prebuilt = (
        F.when(delimiter == sep, template.replace("D", f"\\{sep}"))
        for sep in DELIMITERS
    )
    return F.coalesce(
        *prebuilt, F.replace(F.lit(template), F.lit("D"), _escape_delimiter(delimiter))
    )


def _escape_delimiter(delimiter: Column | str) -> Column:
    return F.concat(F.lit("\\"), delimiter)
