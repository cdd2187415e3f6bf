"""Enrichment of visits with the customer dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import clean_text
from tallyward.operators.extras import column_named
from tallyward.operators.joins import lookup_join


def clean_dimension(dimension: DataFrame) -> DataFrame:
    """Clean the customer id and segment using the report rules for text."""
    return dimension.withColumns(
        {name: clean_text(name) for name in ("cliente_id", "segmento")}
    )


def deduplicate_dimension(dimension: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate a cleaned dimension, counting identical rows in ``_copies``."""
    return (
        dimension.filter(F.col("cliente_id").isNotNull())
        .groupBy(*map(column_named, dimension.columns))
        .agg(F.count("*").alias("_copies"))
    )


def add_segments(
    visits: DataFrame, dimension: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a cleaned dimension on customer id, adding its columns and a ``matched`` flag.

    A null id matches nothing, and a visit is repeated once per dimension row of its customer.
    ``salt_cols`` names columns that distinguish one customer's visits, used to salt hot keys such
    as corporate accounts.
    """
    return join_dimension_entries(visits, deduplicate_dimension(dimension), salt_cols)


def join_dimension_entries(
    visits: DataFrame, deduped_dim: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Like ``add_segments``, for jobs that reuse one ``deduplicate_dimension`` result."""
    copy_index = F.explode_outer(F.sequence(F.lit(1), "_copies"))
    return (
        lookup_join(visits, deduped_dim, ["cliente_id"], salt_cols)
        .withColumns({"matched": F.col("_copies").isNotNull(), "_copy": copy_index})
        .drop("_copies", "_copy")
    )
