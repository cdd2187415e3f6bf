"""Reports on late-arriving visits and the restatements they cause in closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_label, month_start
from tallyward.functions.numbers import zero_if_null, sum_where
from tallyward.functions.text import top_level_folder
from tallyward.operators.dedup import deduplicate_visits


def delivery_lag(visits: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Summarize the lag in days from service to arrival, by source folder and arrival month.

    Rows are pre-aggregated into a count per lag. Lags are whole days, so the date range bounds the
    number of distinct values that the exact percentile must buffer per group.
    """
    arrival_date = F.col("received_at").cast("date")
    lag = F.col("lag")
    frequency = F.col("count")
    return (
        visits.groupBy(
            top_level_folder("file_path").alias("folder"),
            month_start(arrival_date).alias("mes"),
            F.datediff(arrival_date, "data_atend").alias("lag"),
        )
        .count()
        .groupBy("folder", "mes")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_where(lag < 0, frequency).alias("future_rows"),
            sum_where(lag > late_after_days, frequency).alias("late_rows"),
            F.percentile(lag, 0.5, frequency).alias("median_lag"),
            F.percentile(lag, 0.9, frequency).alias("p90_lag"),
        )
        .withColumn("mes", month_label("mes"))
    )


def month_close_restatement(cleaned: DataFrame, closing_day: int = 10) -> DataFrame:
    """Compare each service month's totals as of month close with its current totals.

    A month closes at the start of ``closing_day`` of the following month.
    """
    close_date = F.date_add(F.last_day("data_atend"), closing_day)
    seq_before_close = F.when(
        F.col("received_at").cast("date") < close_date, F.col("seq")
    )
    closing_aggs = [
        F.max(seq_before_close).alias("closing_seq"),
        F.max_by("receita", seq_before_close).alias("closing_receita"),
    ]
    return (
        deduplicate_visits(cleaned, "seq", ["receita"], also=closing_aggs)
        .groupBy(month_start("data_atend").alias("mes"))
        .agg(
            F.count("closing_seq").alias("visits_at_close"),
            F.sum(zero_if_null("closing_receita")).alias("receita_at_close"),
            F.count("*").alias("visits_final"),
            F.sum(zero_if_null("receita")).alias("receita_final"),
            F.count_if(F.col("closing_receita") != F.col("receita")).alias(
                "restated_visits"
            ),
        )
        .withColumn("mes", month_label("mes"))
    )
