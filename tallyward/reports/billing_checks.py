"""Checks that flag likely billing errors in the stored visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.functions.numbers import zero_if_null, sum_where
from tallyward.operators.joins import lookup_join
from tallyward.operators.percentiles import group_percentiles, value_counts
from tallyward.schema import MONEY_SUM_TYPE
from tallyward.workspace import materialize


def revenue_mismatches(visits: DataFrame) -> DataFrame:
    """Summarize differences between revenue and quantity times price, by month and insurer."""
    diff = F.col("gap")
    return (
        visits.withColumn("gap", F.expr("receita - qtde * preco_unitario"))
        .groupBy(month_start("data_atend").alias("mes"), "operadora")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(diff.isNull()).alias("unchecked_rows"),
            F.count_if(diff > 0).alias("over_rows"),
            sum_where(diff > 0, diff).cast(MONEY_SUM_TYPE).alias("over_amount"),
            F.count_if(diff < 0).alias("under_rows"),
            sum_where(diff < 0, diff).cast(MONEY_SUM_TYPE).alias("under_amount"),
        )
    )


def repeat_billing(visits: DataFrame, within_days: int = 7) -> DataFrame:
    """Return visits that repeat the same customer and procedure within ``within_days`` days.

    The stored table has one row per customer, procedure and day, so the date range bounds the size
    of each window partition, even for a corporate account with a large share of all visits.
    """
    epoch_day = F.unix_date("data_atend")
    lookback_window = (
        Window.partitionBy("cliente_id", "procedimento")
        .orderBy(epoch_day)
        .rangeBetween(-within_days, -1)
    )
    return (
        visits.filter(
            "data_atend IS NOT NULL AND cliente_id != '' AND procedimento != ''"
        )
        .withColumn(
            "previous",
            F.max(F.struct("data_atend", "id", "operadora")).over(lookback_window),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "id",
            "data_atend",
            "cliente_id",
            "procedimento",
            "receita",
            "previous.id AS previous_id",
            "datediff(data_atend, previous.data_atend) AS gap_days",
            "operadora <=> previous.operadora AS same_insurer",
        )
    )


def price_outliers(visits: DataFrame, factor: int = 3) -> DataFrame:
    """Return visits priced over ``factor`` times above or below their procedure's yearly median."""
    group_keys = ["procedimento", "year"]
    price = F.col("preco_unitario")
    median = F.col("median_price")
    priced_visits = visits.filter(
        "data_atend IS NOT NULL AND procedimento IS NOT NULL AND preco_unitario > 0"
    ).withColumn("year", F.year("data_atend"))
    medians = group_percentiles(
        value_counts(priced_visits, group_keys, price),
        group_keys,
        {"median_price": 0.5},
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(
            priced_visits, materialize(medians, "medians"), group_keys, ["id"], "inner"
        )
        .withColumns({"direction": direction, "median_price": median.cast("double")})
        .filter("direction IS NOT NULL")
        .select(
            "id",
            "data_atend",
            "procedimento",
            "preco_unitario",
            "median_price",
            "direction",
        )
    )


def summarize_high_value_by(visits: DataFrame, column: str) -> DataFrame:
    """Return each group's 90th revenue percentile, and the row count and revenue at or above it."""
    revenue_counts = materialize(
        value_counts(visits, [column], zero_if_null("receita")), "amounts"
    )
    thresholds = materialize(
        group_percentiles(revenue_counts, [column], {"p90": 0.9}), "thresholds"
    )
    value, weight = F.col("value"), F.col("weight")
    high_value_weight = F.when(value >= F.col("p90"), weight)
    return (
        lookup_join(revenue_counts, thresholds, [column], ["value"], "inner")
        .groupBy(column)
        .agg(
            F.sum(weight).alias("row_count"),
            F.sum(weight * value).cast(MONEY_SUM_TYPE).alias("receita"),
            F.max("p90").cast("double").alias("p90"),
            F.sum(high_value_weight).alias("high_rows"),
            F.sum(high_value_weight * value).cast(MONEY_SUM_TYPE).alias("high_receita"),
        )
    )
