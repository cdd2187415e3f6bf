"""Helpers for selecting and keying document rows, regardless of any extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, treating null text as empty."""
    return documents.select(_doc_id(), _text(), *extra_columns)


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and the text hash.

    The key distinguishes rows with null or duplicate ids. Rows with the same id and text share it.
    """
    return F.struct(_doc_id(), F.xxhash64(_text()).alias("text_hash")).alias("row_key")


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest all columns in a ``row`` struct to avoid name clashes in joins."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def _doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
