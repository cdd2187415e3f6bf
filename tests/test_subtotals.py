"""Test that subtotals count distinct customers exactly without duplicating rows per grouping set."""

import pytest
from pyspark.sql import functions as F

from tallyward.reports.pivots import compute_subtotals
from tests.helpers import collect_row_counts, get_query_plan


@pytest.fixture
def detail(spark):
    """Return synthetic visits with customers in many groups and nulls in every column but revenue."""

    def nullable_hash_bucket(seed, num_buckets):
        return F.nullif(F.pmod(F.hash("id", F.lit(seed)), F.lit(num_buckets)), F.lit(0))

    return spark.range(600).select(
        F.make_date(F.lit(2024), nullable_hash_bucket(1, 4), F.lit(5)).alias(
            "data_atend"
        ),
        nullable_hash_bucket(2, 60).cast("string").alias("cliente_id"),
        nullable_hash_bucket(3, 3).cast("string").alias("uf"),
        nullable_hash_bucket(4, 3).cast("string").alias("categoria"),
        nullable_hash_bucket(5, 3).cast("string").alias("segmento"),
        F.col("id").cast("decimal(18,4)").alias("receita"),
    )


def test_subtotals_match_cube(detail):
    dimensions = ("mes", "uf", "categoria", "segmento")
    expected_df = (
        detail.withColumn("mes", F.date_format("data_atend", "yyyy-MM"))
        .cube(*dimensions)
        .agg(
            F.grouping_id(),
            F.count("*"),
            F.count_distinct("cliente_id"),
            F.sum("receita"),
        )
    )
    actual_df = compute_subtotals(detail).select(
        *dimensions, "rolled_up", "row_count", "customers", "receita"
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_customer_rows_are_not_exploded_per_grouping_set(detail):
    plan_nodes = get_query_plan(compute_subtotals(detail)).split("\n\n")
    (generate_node,) = (node for node in plan_nodes if ") Generate" in node)
    assert "cliente_id" not in generate_node
