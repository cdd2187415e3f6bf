"""Source columns outside the standard schema, preserved under their header names."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column metadata keys for an extra column's header name and origin.
HEADER, ORIGIN = "header", "origin"


def column_named(name: str) -> Column:
    """Reference a column by quoted name, since names taken from data may have dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_extra_columns(
    df: DataFrame,
    extra_cols: Iterable[tuple[str, Column]],
    origin: str,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Add each extra column under its header name.

    Spark and spreadsheets treat names as case-insensitive, so a name that collides with an existing
    or ``reserved`` one, ignoring case, gets a numeric suffix, as in ``Receita (2)``. Existing
    columns are never overwritten.
    """
    used_names = {name.casefold() for name in (*df.columns, *reserved)}
    new_cols = []
    for header, value in extra_cols:
        candidates = chain([header], (f"{header} ({suffix})" for suffix in count(2)))
        name = next(
            candidate
            for candidate in candidates
            if candidate.casefold() not in used_names
        )
        used_names.add(name.casefold())
        new_cols.append(value.alias(name, metadata={HEADER: header, ORIGIN: origin}))
    return df.select("*", *new_cols)


def extra_values(df: DataFrame, origin: str) -> Column:
    """Return a map of header name to non-null value for the extra columns from ``origin``."""
    fields = [field for field in df.schema if field.metadata.get(ORIGIN) == origin]
    pairs = (
        (F.lit(field.metadata[HEADER]), column_named(field.name)) for field in fields
    )
    values = F.create_map(*chain.from_iterable(pairs)).cast("map<string,string>")
    return F.map_filter(values, lambda _, value: value.isNotNull())
