"""String expressions for whitespace trimming, missing values and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace, including tabs and no-break spaces. ``trim`` only removes spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Placeholders that spreadsheets and export tools write for missing values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DEFAULT_LABEL = "N/A"
SERIES_SEPARATOR = " \N{EN DASH} "


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. A blank string becomes ``''``, not null."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def trimmed(column: str) -> Column:
    """Trim a named column like ``strip_white_space``, but about ten times faster on typical data.

    Values that start and end with a visible ASCII byte are passed through without being decoded.
    """
    edge_bytes = (f"substring(CAST(`{column}` AS BINARY), {pos}, 1)" for pos in (1, -1))
    is_trimmed = F.expr(
        " AND ".join(f"{byte} BETWEEN X'21' AND X'7E'" for byte in edge_bytes)
    )
    text = F.col(column)
    return F.when(is_trimmed, text).otherwise(strip_white_space(text))


def is_present(column: str) -> Column:
    """Check that the untrimmed value is not one of ``MISSING_TOKENS``."""
    return F.expr(f"`{column}` NOT IN {MISSING_TOKENS!r}")


def null_if_missing(column: str) -> Column:
    return F.when(is_present(column), F.col(column))


def clean_text(column: str) -> Column:
    """Convert missing-value tokens to null and trim all other values (report rule)."""
    return F.when(is_present(column), trimmed(column))


def text_or_default(column: str, default: str) -> Column:
    """Return ``default`` if the untrimmed value is null or empty, else trim it (loader rule)."""
    return F.when(F.col(column) != "", trimmed(column)).otherwise(default)


def top_level_folder(path: Column | str) -> Column:
    """Return the first component of a relative path."""
    return F.substring_index(path, "/", 1)


def series_label(customer: Column | str, segment: Column | str) -> Column:
    """Build the dashboard series label for a customer and segment. Null if the customer is null."""
    return F.concat(
        customer, F.lit(SERIES_SEPARATOR), F.coalesce(segment, F.lit(DEFAULT_LABEL))
    )


def pivot_column_name(ordinal: int, *labels: str | None) -> str:
    """Build a pivot column name. The ordinal disambiguates labels that differ only in case."""
    return f"{ordinal}: " + " | ".join(
        "(null)" if label is None else label for label in labels
    )
