"""Dimension coverage and identity resolution for billed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import trimmed
from tallyward.operators.graph import find_connected_components, resolve_chains
from tallyward.operators.ranking import sum_revenue
from tallyward.operators.recode import get_valid_mappings
from tallyward.schema import MONEY_SUM_TYPE


def _aggregate_by_customer(visits: DataFrame) -> DataFrame:
    """Aggregate by trimmed id. Doing so before any join avoids skew from corporate accounts."""
    by_customer = visits.groupBy(trimmed("cliente_id").alias("cliente_id"))
    return by_customer.agg(F.count("*").alias("visit_count"), sum_revenue())


def dimension_coverage(visits: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return billed customers that are missing from or duplicated in a cleaned dimension.

    ``inflated_receita`` is the revenue that join fan-out would overcount.
    """
    dimension_counts = dimension.groupBy("cliente_id").agg(
        F.count("*").alias("dimension_rows"),
        F.count_distinct("segmento").alias("segment_count"),
    )
    inflated_revenue = F.col("receita") * F.greatest(
        F.col("dimension_rows") - 1, F.lit(0)
    )
    return (
        _aggregate_by_customer(visits)
        .join(dimension_counts, "cliente_id", "left")
        .fillna(0, ["dimension_rows", "segment_count"])
        .filter("dimension_rows != 1")
        .withColumn("inflated_receita", inflated_revenue.cast(MONEY_SUM_TYPE))
    )


def _get_mapping_edges(customer_map: DataFrame) -> DataFrame:
    return get_valid_mappings(customer_map).filter("de != para")


def resolve_current_ids(customer_map: DataFrame) -> DataFrame:
    """Flatten chains in the mapping table so that a single lookup gives a customer's current id."""
    return resolve_chains(_get_mapping_edges(customer_map)).withColumnRenamed(
        "node", "cliente_id"
    )


def aggregate_merged_revenue(visits: DataFrame, customer_map: DataFrame) -> DataFrame:
    """Aggregate visits and revenue per customer, merging ids linked by the mapping table."""
    components = find_connected_components(
        _get_mapping_edges(customer_map)
    ).withColumnRenamed("node", "cliente_id")
    return (
        _aggregate_by_customer(visits)
        .filter("cliente_id != ''")
        .join(components, "cliente_id", "full")
        .groupBy(F.coalesce("group_id", "cliente_id").alias("group_id"))
        .agg(
            F.count("*").alias("id_count"),
            F.sum("visit_count").alias("visit_count"),
            F.sum("receita").cast(MONEY_SUM_TYPE).alias("receita"),
        )
        .filter("visit_count IS NOT NULL")
    )
