"""Dashboard of monthly revenue, in total and for the top series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_label, month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.functions.text import pivot_column_name, series_label
from tallyward.operators.ranking import sum_revenue, top_by_revenue
from tallyward.schema import AMOUNT_SUM_TYPE
from tallyward.settings import DEFAULT_DASHBOARD_GROUP, DEFAULT_DASHBOARD_SERIES

_SINGLE_COLUMN_GROUPS = {
    "ClienteId": "cliente_id",
    "Operadora": "operadora",
    "Procedimento": "procedimento",
}
DASHBOARD_GROUPS = (DEFAULT_DASHBOARD_GROUP, *_SINGLE_COLUMN_GROUPS)


def get_series_label(group: str) -> Column:
    """Return the series label for a grouping, falling back to customer and segment if unknown."""
    column = _SINGLE_COLUMN_GROUPS.get(group)
    return F.col(column) if column else series_label("cliente_id", "segmento")


def _add_series_labels(
    detail: DataFrame, group: str = DEFAULT_DASHBOARD_GROUP
) -> DataFrame:
    """Select the month, series label and revenue of each row with a non-null date."""
    return detail.filter(F.col("data_atend").isNotNull()).select(
        month_start("data_atend").alias("mes"),
        get_series_label(group).alias("label"),
        "receita",
    )


def compute_monthly_totals(detail: DataFrame) -> DataFrame:
    """Return the total revenue for each month present in the data."""
    totals = _add_series_labels(detail).groupBy("mes").agg(sum_revenue().alias("total"))
    return totals.withColumn("mes", month_label("mes"))


def get_top_series(
    detail: DataFrame,
    group: str = DEFAULT_DASHBOARD_GROUP,
    top_n: int = DEFAULT_DASHBOARD_SERIES,
) -> DataFrame:
    """Return the top ``top_n`` series by revenue over the whole period."""
    totals = _add_series_labels(detail, group).groupBy("label").agg(sum_revenue())
    return top_by_revenue(totals, "label", top_n).select("rank_no", "label", "receita")


def compute_monthly_series(
    detail: DataFrame, group: str = DEFAULT_DASHBOARD_GROUP
) -> DataFrame:
    """Return the revenue for each series and month present in the data, with the monthly total.

    The totals have one row per calendar month, so they can always be broadcast.
    """
    series_revenue = (
        _add_series_labels(detail, group).groupBy("mes", "label").agg(sum_revenue())
    )
    totals = F.broadcast(compute_monthly_totals(detail))
    return series_revenue.withColumn("mes", month_label("mes")).join(totals, "mes")


@dataclass(frozen=True)
class Dashboard:
    """The top ``series`` in rank order, and the chart's pivoted ``table``.

    The table has one row per month in ascending order, with the total over all series and one
    column per top series. Missing values are filled with 0.
    """

    series: tuple[str | None, ...]
    table: DataFrame

    def by_rank(self) -> DataFrame:
        """Return the table with the series columns renamed to ``series_1``, ``series_2``, ..."""
        ranks = range(1, len(self.series) + 1)
        return self.table.toDF("mes", "total", *(f"series_{rank}" for rank in ranks))

    def long_form(self) -> DataFrame:
        """Unpivot the table to one row per month and series."""
        table = self.by_rank()
        amounts = F.array(*table.columns[2:]).cast(f"array<{AMOUNT_SUM_TYPE}>")
        labels = F.lit(list(self.series)).cast("array<string>")
        return table.select(
            "*", F.posexplode(amounts).alias("place", "receita")
        ).select(
            "mes",
            (F.col("place") + 1).alias("rank_no"),
            F.get(labels, "place").alias("label"),
            "receita",
            "total",
        )


def build_dashboard(
    detail: DataFrame,
    group: str = DEFAULT_DASHBOARD_GROUP,
    top_n: int = DEFAULT_DASHBOARD_SERIES,
) -> Dashboard:
    """Rank the series first and pivot only the top ones, avoiding a shuffle by series and month."""
    series = tuple(
        row.label for row in sorted(get_top_series(detail, group, top_n).collect())
    )

    def sum_series_revenue(rank: int, label: str | None) -> Column:
        series_revenue = F.when(F.col("label").eqNullSafe(label), F.col("receita"))
        return F.sum(zero_if_null(series_revenue)).alias(pivot_column_name(rank, label))

    series_columns = [
        sum_series_revenue(rank, label) for rank, label in enumerate(series, 1)
    ]
    pivoted = (
        _add_series_labels(detail, group)
        .groupBy("mes")
        .agg(sum_revenue().alias("total"), *series_columns)
    )
    return Dashboard(
        series, pivoted.withColumn("mes", month_label("mes")).orderBy("mes")
    )
