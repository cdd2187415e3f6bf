"""Revenue rankings of insurers, procedures and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.operators.numbering import add_row_numbers
from tallyward.operators.ranking import rank_order, sum_revenue, top_by_revenue
from tallyward.schema import MONEY_SUM_TYPE

RANKED_COLUMNS = ("operadora", "procedimento")
RANKING_TOP_N = 20


def rank_by_revenue(
    visits: DataFrame, column: str, top_n: int = RANKING_TOP_N
) -> DataFrame:
    """Return the top N values of a column by revenue. Nulls are ranked as their own group."""
    totals = visits.groupBy(column).agg(sum_revenue())
    return top_by_revenue(totals, column, top_n).select("rank_no", column, "receita")


def monthly_top_procedures(visits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N procedures by revenue for each insurer and month."""
    totals = (
        visits.filter(F.col("data_atend").isNotNull())
        .groupBy(month_start("data_atend").alias("mes"), "operadora", "procedimento")
        .agg(F.count("*").alias("row_count"), sum_revenue())
    )
    return top_by_revenue(
        totals, "procedimento", top_n, within=["mes", "operadora"]
    ).select("mes", "operadora", "rank_no", "procedimento", "row_count", "receita")


def compute_customer_concentration(visits: DataFrame) -> DataFrame:
    """Rank all customers by revenue, adding cumulative revenue and its share of the total."""
    totals = (
        visits.filter(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(sum_revenue())
    )
    ranked = add_row_numbers(
        totals,
        rank_order("cliente_id"),
        "rank_no",
        running_sums={"running_receita": "receita"},
    ).rows
    running_sum = F.col("running_receita")
    total = ranked.agg(F.sum("receita").cast("double")).scalar()
    return ranked.withColumns(
        {
            "running_receita": running_sum.cast(MONEY_SUM_TYPE),
            "running_share": F.try_divide(
                running_sum.cast("double"), F.greatest(total, F.lit(0.0))
            ),
        }
    )
