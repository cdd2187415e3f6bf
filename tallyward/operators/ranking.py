"""Top-N rankings by revenue descending, with ties broken by label ascending and nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import zero_if_null

# Spark only applies its per-task top-N optimization (WindowGroupLimit) for limits up to this.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000
_SALT_BUCKETS = 256


def rank_order(label_col: str) -> list[Column]:
    return [F.desc_nulls_last("receita"), F.asc_nulls_last(label_col)]


def sum_revenue() -> Column:
    """Sum ``receita``, treating null as 0."""
    return F.sum(zero_if_null("receita")).alias("receita")


def top_by_revenue(
    totals_df: DataFrame, label_col: str, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per group, with a 1-based ``rank_no``.

    A partial top-N always runs first, so no task sorts an entire group.
    """
    sort_order = rank_order(label_col)
    if not within:
        return _rank_by_array_sort(
            totals_df.orderBy(*sort_order).limit(max(n, 0)), label_col
        )

    def top_n_per_group(df: DataFrame, *group_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_order))
        return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)

    if n > _WINDOW_GROUP_LIMIT_THRESHOLD:
        totals_df = top_n_per_group(
            totals_df, *within, F.pmod(F.hash(label_col), _SALT_BUCKETS)
        )
    return top_n_per_group(totals_df, *within)


def _rank_by_array_sort(top_df: DataFrame, label_col: str) -> DataFrame:
    """Rank a small DataFrame using ``sort_array``, which sorts ascending with nulls first."""
    key = F.struct(
        F.isnull("receita"), -F.col("receita"), F.isnull(label_col), label_col
    )
    entries = F.collect_list(
        F.struct(key.alias("key"), F.struct(*top_df.columns).alias("row"))
    )
    ranked_df = top_df.agg(F.sort_array(entries).alias("entries")).select(
        F.posexplode("entries")
    )
    return ranked_df.select("col.row.*", (F.col("pos") + 1).alias("rank_no"))
