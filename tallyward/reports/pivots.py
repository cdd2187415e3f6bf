"""Revenue pivots and multi-dimensional subtotals of the detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyward.functions.dates import month_label, month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.functions.text import pivot_column_name
from tallyward.operators.ranking import sum_revenue
from tallyward.schema import AMOUNT_SUM_TYPE
from tallyward.workspace import materialize

_PIVOT_COLUMNS = ("categoria", "operadora")
# The bit each column sets in the grouping ID (``rolled_up``) when it is aggregated away.
_GROUPING_BITS = {"mes": 8, "uf": 4, "categoria": 2, "segmento": 1}
_GRAND_TOTAL_GROUPING_ID = sum(_GROUPING_BITS.values())
# Every grouping set is a prefix of one of these sort orders.
_ROLLUP_ORDERS = (
    ("mes", "uf", "categoria", "segmento"),
    ("uf", "categoria", "segmento"),
    ("categoria", "segmento", "mes"),
    ("segmento", "mes", "uf"),
    ("mes", "categoria"),
    ("uf", "segmento"),
)


class CategoryInsurerPivot:
    """Monthly revenue for each observed (category, insurer) pair, with missing months filled with 0.

    Materialized as one row per pair with a map of amounts, at most one entry per calendar month.
    """

    def __init__(self, detail: DataFrame):
        amounts = F.map_from_entries(F.collect_list(F.struct("month", "receita")))
        self._pairs = materialize(
            detail.filter(F.col("data_atend").isNotNull())
            .groupBy(month_start("data_atend").alias("month"), *_PIVOT_COLUMNS)
            .agg(sum_revenue())
            .groupBy(F.struct(*_PIVOT_COLUMNS).alias("pair"))
            .agg(amounts.alias("amounts")),
            "pairs",
        )

    def long_form(self) -> DataFrame:
        return self._cells().select("mes", "pair.*", "receita")

    def wide_form(self) -> DataFrame:
        """Return one row per month and one column per pair.

        Each month's cells are collected into an array, which executors expand into columns with Arrow.
        Planning an expression for each of thousands of columns would take longer than computing them.
        """
        pairs = self._pairs.agg(F.sort_array(F.collect_list("pair"))).first()[0]
        sorted_cells = F.sort_array(F.collect_list(F.struct("pair", "receita")))
        monthly_df = (
            self._cells()
            .groupBy("mes")
            .agg(sorted_cells["receita"].alias("cells"))
            .orderBy("mes")
        )
        month_field = monthly_df.schema["mes"]
        amount_type = monthly_df.schema["cells"].dataType.elementType
        column_names = [
            pivot_column_name(index, *pair) for index, pair in enumerate(pairs, 1)
        ]

        def expand_cells(batches):
            import pyarrow as pa
            import pyarrow.compute as pc

            for batch in batches:
                cells = batch["cells"]
                columns = (
                    pc.list_element(cells, index) for index in range(len(column_names))
                )
                yield pa.record_batch(
                    [batch["mes"], *columns], names=["mes", *column_names]
                )

        schema = StructType(
            [month_field, *(StructField(name, amount_type) for name in column_names)]
        )
        return monthly_df.mapInArrow(expand_cells, schema)

    def _cells(self) -> DataFrame:
        """Return one row per pair and month, exploding an array of all months to avoid a join."""
        observed_months = self._pairs.select(
            F.explode(F.map_keys("amounts")).alias("month")
        )
        all_months = observed_months.agg(F.collect_set("month")).scalar()
        amount = zero_if_null(F.try_element_at("amounts", "month"))
        return self._pairs.withColumn("month", F.explode(all_months)).select(
            month_label("month").alias("mes"), "pair", amount.alias("receita")
        )


def compute_subtotals(detail: DataFrame) -> DataFrame:
    """Aggregate rows, customers and revenue for all 16 grouping sets of month, state, category, segment.

    A cube with a distinct count would replicate every customer's rows once per grouping set. Instead,
    each customer is counted only at their first occurrence in each group. This makes the counts
    additive like the other measures, so only the finest-grained aggregates are replicated.
    """
    dimensions = list(_GROUPING_BITS)
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in _GROUPING_BITS.items()
    }
    sums = F.sum("row_count").alias("row_count"), F.sum("receita").cast(
        AMOUNT_SUM_TYPE
    ).alias("receita")
    customer_counts = (
        F.sum(F.getbit("first_in", F.lit(gid)))
        for gid in range(_GRAND_TOTAL_GROUPING_ID + 1)
    )
    customer_totals = (
        detail.withColumn("mes", month_start("data_atend"))
        .groupBy("cliente_id", *dimensions)
        .agg(F.count("*").alias("row_count"), sum_revenue())
    )
    return (
        _flag_first_occurrences(customer_totals)
        .groupBy(*dimensions)
        .agg(*sums, F.array(*customer_counts).alias("by_subset"))
        .select("*", F.posexplode("by_subset").alias("rolled_up", "customers"))
        .withColumns(masked_dimensions)
        .groupBy("rolled_up", *dimensions)
        .agg(*sums, zero_if_null(F.sum("customers")).alias("customers"))
        .withColumn("mes", month_label("mes"))
        .select("rolled_up", *dimensions, "row_count", "customers", "receita")
    )


def _flag_first_occurrences(df: DataFrame) -> DataFrame:
    """Add the ``first_in`` bitmask: bit N marks a customer's first row per group of grouping set N."""
    df = df.withColumn("first_in", F.lit(0))
    seen_gids = set()
    for order in _ROLLUP_ORDERS:
        customer_window = Window.partitionBy("cliente_id").orderBy(*order)
        grouping_id = _GRAND_TOTAL_GROUPING_ID
        first_flags = {grouping_id: F.row_number().over(customer_window) == 1}
        for name in order:
            is_first = first_flags[grouping_id] | ~F.lag(name).over(
                customer_window
            ).eqNullSafe(F.col(name))
            grouping_id -= _GROUPING_BITS[name]
            first_flags[grouping_id] = is_first
        bits = [
            F.shiftleft(first_flags[gid].cast("int"), gid)
            for gid in first_flags
            if gid not in seen_gids
        ]
        df = df.withColumn("first_in", sum(bits, F.col("first_in")))
        seen_gids.update(first_flags)
    return df.withColumn(
        "first_in", F.when(F.isnotnull("cliente_id"), F.col("first_in"))
    )
