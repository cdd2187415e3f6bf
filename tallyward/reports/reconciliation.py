"""Reconciliation reports that compare the same visits across two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_label, month_start
from tallyward.functions.numbers import round_to_cents, zero_if_null
from tallyward.functions.text import top_level_folder
from tallyward.operators.joins import null_safe_join
from tallyward.schema import AMOUNT_SUM_TYPE, INSURER_FOLDER, PROVIDER_FOLDER, VISIT_KEY


def detail_against_store(detail: DataFrame, stored: DataFrame) -> DataFrame:
    """Return visits that differ between the published detail and the stored table, with the reason."""
    detail_totals = detail.groupBy(*VISIT_KEY).agg(
        F.count("*").alias("detail_rows"),
        F.sum(round_to_cents("receita")).alias("detail_receita"),
    )
    stored_revenue = stored.select(
        *VISIT_KEY, zero_if_null("receita").alias("stored_receita")
    )
    mismatch_reason = (
        F.when(F.col("stored_receita").isNull(), "not_stored")
        .when(F.col("detail_rows").isNull(), "not_published")
        .when(F.col("detail_rows") > 1, "repeated")
        .when(F.col("detail_receita") != F.col("stored_receita"), "amount")
    )
    return (
        null_safe_join(detail_totals, stored_revenue, VISIT_KEY, "full")
        .withColumns(
            {"finding": mismatch_reason, "detail_rows": zero_if_null("detail_rows")}
        )
        .filter("finding IS NOT NULL")
        .select(
            *VISIT_KEY, "finding", "detail_rows", "detail_receita", "stored_receita"
        )
    )


def reconcile_provider_with_insurers(cleaned: DataFrame) -> DataFrame:
    """Compare each visit's latest revenue between the provider and insurers, summarized by month.

    The latest versions from both sources come from one aggregation on the visit key, avoiding a join.
    """
    folder = top_level_folder("file_path")
    source_folders = {"ours": PROVIDER_FOLDER, "theirs": INSURER_FOLDER}
    latest_aggs = []
    for source, folder_name in source_folders.items():
        seq = F.when(folder == folder_name, F.col("seq"))
        latest_aggs += [
            F.max(seq).alias(f"{source}_seq"),
            F.max_by("receita", seq).alias(source),
        ]
    in_both = F.col("ours_seq").isNotNull() & F.col("theirs_seq").isNotNull()
    revenue_matches = F.col("ours").eqNullSafe(F.col("theirs"))
    return (
        cleaned.filter(folder.isin(*source_folders.values()))
        .groupBy(*VISIT_KEY)
        .agg(*latest_aggs)
        .groupBy(month_start("data_atend").alias("mes"))
        .agg(
            F.count_if(F.col("theirs_seq").isNull()).alias(f"only_{PROVIDER_FOLDER}"),
            F.count_if(F.col("ours_seq").isNull()).alias(f"only_{INSURER_FOLDER}"),
            F.count_if(in_both & revenue_matches).alias("agreeing"),
            F.count_if(in_both & ~revenue_matches).alias("differing"),
            F.sum(zero_if_null(F.col("theirs") - F.col("ours")))
            .cast(AMOUNT_SUM_TYPE)
            .alias("receita_gap"),
        )
        .withColumn("mes", month_label("mes"))
    )
