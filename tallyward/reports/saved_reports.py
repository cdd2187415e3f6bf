"""Batch execution of saved reports.

Saved settings are treated as configuration rather than data: they are compiled into predicates, and
a single scan tags each row with the reports it matches. The number of reports per pass is capped to
keep the generated code small; any remaining reports run in additional passes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import parse_date
from tallyward.functions.numbers import zero_if_null
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.ranking import sum_revenue, top_by_revenue
from tallyward.reports.dashboard import get_series_label
from tallyward.settings import DEFAULT_CURRENCY, Settings

REPORTS_PER_PASS = 32


def _read_settings(settings_df: DataFrame) -> dict[int, Settings]:
    spark = settings_df.sparkSession
    date_columns = ("periodo_inicio", "periodo_fim")
    parsed_df = settings_df.withColumns(
        {name: parse_date(name) for name in date_columns}
    )
    return {
        row.settings_id: Settings.from_mapping(spark, row.asDict())
        for row in parsed_df.collect()
    }


def _explode_by_report(
    visits: DataFrame,
    reports: dict[int, Settings],
    extra_columns: Callable[[Settings], list[Column]] = lambda settings: [],
) -> DataFrame:
    """Emit each row once per matching report, adding ``settings_id`` and the ``extra_columns``."""

    def build_tag(settings_id: int, settings: Settings) -> Column:
        fields = [
            F.lit(settings_id).cast("bigint").alias("settings_id"),
            *extra_columns(settings),
        ]
        return F.when(settings.filters.condition(), F.struct(*fields))

    def explode_batch(batch: tuple[tuple[int, Settings], ...]) -> DataFrame:
        tagged = visits.withColumn(
            "report", F.explode(F.array(*(build_tag(*report) for report in batch)))
        )
        return tagged.filter("report IS NOT NULL").select(*visits.columns, "report.*")

    if not reports:
        return explode_batch(((0, Settings()),)).limit(0)
    return reduce(
        DataFrame.unionByName,
        map(explode_batch, batched(reports.items(), REPORTS_PER_PASS)),
    )


def describe_settings(settings_df: DataFrame) -> DataFrame:
    """Format each saved report's currency, state filter and category filter as display text."""

    def format_list(column: str) -> Column:
        return F.coalesce(F.array_join(column, ", "), F.lit(""))

    return settings_df.select(
        "settings_id",
        F.coalesce("moeda", F.lit(DEFAULT_CURRENCY)).alias("moeda"),
        format_list("uf_incluir").alias("uf_text"),
        format_list("categoria_incluir").alias("categoria_text"),
    )


def totals_by_settings(cleaned: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Compute each saved report's totals over the cleaned feed, filtering before deduplication."""
    report_rows = _explode_by_report(cleaned, _read_settings(settings_df))
    totals = (
        deduplicate_visits(report_rows, "seq", ["receita"], within=["settings_id"])
        .groupBy("settings_id")
        .agg(
            F.count("*").alias("kept_rows"),
            F.sum(F.col("versions") - 1).alias("duplicates_removed"),
            sum_revenue(),
        )
    )
    zero_filled = {
        name: zero_if_null(name)
        for name in ("kept_rows", "duplicates_removed", "receita")
    }
    return (
        describe_settings(settings_df)
        .join(totals, "settings_id", "left")
        .withColumns(zero_filled)
    )


def top_series_by_settings(detail: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Return each saved report's top dashboard series, using its own filters, grouping and limit."""

    def series_columns(settings: Settings) -> list[Column]:
        label = get_series_label(settings.dashboard_group)
        return [label.alias("label"), F.lit(settings.dashboard_series).alias("wanted")]

    reports = _read_settings(settings_df)
    max_series = max(
        (settings.dashboard_series for settings in reports.values()), default=0
    )
    totals = (
        _explode_by_report(
            detail.filter(F.col("data_atend").isNotNull()), reports, series_columns
        )
        .groupBy("settings_id", "wanted", "label")
        .agg(sum_revenue())
    )
    return (
        top_by_revenue(totals, "label", max_series, within=["settings_id"])
        .filter("rank_no <= wanted")
        .select("settings_id", "rank_no", "label", "receita")
    )
