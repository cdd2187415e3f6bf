"""Streaming monitors built on Spark's state store. No watermark is set, so late rows are never dropped."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyward.functions.text import top_level_folder
from tallyward.operators.cleaning import (
    clean_for_reports,
    defect_counters,
    coerce_fields,
)
from tallyward.schema import AMOUNT_TYPE, VISIT_KEY
from tallyward.storage.report_folder import ReportFolder
from tallyward.streaming.runner import build_foreach_batch_writer

DAILY_AUDIT = "daily_audit"
ALERT_SCHEMA = (
    "data_atend date, cliente_id string, procedimento string, "
    f"seq bigint, receita {AMOUNT_TYPE}, p90 double"
)


def build_daily_audit_writer(
    feed_df: DataFrame, report_folder: ReportFolder
) -> DataStreamWriter:
    """Build a writer that republishes defect counts by source and arrival date after each micro-batch."""
    received_day = F.col("received_at").cast("date").alias("received_day")
    defect_counts_df = (
        coerce_fields(feed_df)
        .groupBy(top_level_folder("file_path").alias("folder"), received_day)
        .agg(*defect_counters().values())
    )
    writer = build_foreach_batch_writer(
        defect_counts_df, lambda batch: report_folder.publish(DAILY_AUDIT, batch.rows)
    )
    return writer.outputMode("complete")


def build_high_value_alerts_writer(
    feed_df: DataFrame, threshold: Decimal, alerts_path: str
) -> DataStreamWriter:
    """Build a writer that appends an alert the first time a visit's revenue reaches the threshold.

    Alerts are written as Parquet to ``alerts_path``. The deduplication state holds only the keys
    of visits that raised an alert.
    """
    return (
        clean_for_reports(feed_df)
        .filter(F.col("receita") >= threshold)
        .select(*VISIT_KEY, "seq", "receita", F.lit(float(threshold)).alias("p90"))
        .dropDuplicates(list(VISIT_KEY))
        .writeStream.format("parquet")
        .option("path", alerts_path)
    )
