"""Publish the detail table and its derived reports, together or individually."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.percentiles import flag_high_value, compute_revenue_threshold
from tallyward.operators.recode import Recoding, TableRecoding
from tallyward.reports.audit import Audit
from tallyward.reports.dashboard import Dashboard, build_dashboard
from tallyward.reports.pivots import CategoryInsurerPivot
from tallyward.reports.rankings import RANKED_COLUMNS, rank_by_revenue
from tallyward.schema import DETAIL_COLUMNS, DETAIL_SCHEMA, LENGTH_LIMITS
from tallyward.settings import (
    DEFAULT_DASHBOARD_GROUP,
    DEFAULT_DASHBOARD_SERIES,
    Settings,
)
from tallyward.sources.tables import create_local_table
from tallyward.storage.report_folder import ReportFolder
from tallyward.workspace import run_concurrently

log = logging.getLogger(__name__)

DETAIL_REPORT = "detail"
DIMENSION_REPORT = "customers"
DASHBOARD_REPORT = "dashboard"
PIVOT_REPORT = "category_insurer"
AUDIT_REPORT = "audit"
MAPPING_ERRORS_REPORT = "mapping_faults"
RANKING_REPORTS = dict(zip(RANKED_COLUMNS, ("top_insurers", "top_procedures")))


class PublishedDetail(NamedTuple):
    rows: DataFrame
    row_count: int
    threshold: Decimal


def publish_dashboard(
    reports: ReportFolder, detail_df: DataFrame, group: str, series: int
) -> Dashboard:
    dashboard = build_dashboard(detail_df, group, series)
    return Dashboard(
        dashboard.series, reports.publish(DASHBOARD_REPORT, dashboard.table)
    )


def publish_rankings(reports: ReportFolder, detail_df: DataFrame) -> DataFrame:
    """Publish the insurer and procedure rankings and return their union."""
    tasks = [
        partial(reports.publish, name, rank_by_revenue(detail_df, column))
        for column, name in RANKING_REPORTS.items()
    ]
    return _union_rankings(run_concurrently(reports.spark, *tasks))


def _union_rankings(ranking_dfs: list[DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.selectExpr(
            f"'{column}' AS ranking", "rank_no", f"{column} AS label", "receita"
        )
        for column, df in zip(RANKING_REPORTS, ranking_dfs)
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def publish_pivot(reports: ReportFolder, detail_df: DataFrame) -> DataFrame:
    """Publish the category and insurer pivot in wide format and return it in long format."""
    pivot = CategoryInsurerPivot(detail_df)
    reports.publish(PIVOT_REPORT, pivot.wide_form())
    return pivot.long_form()


def publish_mapping_errors(
    reports: ReportFolder, recodings: Sequence[Recoding]
) -> None:
    """Publish invalid mapping table entries for their owner to fix. No-op without such tables."""
    error_dfs = [
        recoding.faults(LENGTH_LIMITS.get(recoding.column)).withColumn(
            "recodes", F.lit(recoding.column)
        )
        for recoding in recodings
        if isinstance(recoding, TableRecoding)
    ]
    if error_dfs:
        reports.publish(MAPPING_ERRORS_REPORT, reduce(DataFrame.unionByName, error_dfs))


def publish_audit(reports: ReportFolder, audit: Audit) -> None:
    reports.publish(AUDIT_REPORT, audit.as_entries(reports.spark).coalesce(1))


def publish_all(
    reports: ReportFolder, segmented_df: DataFrame, settings: Settings
) -> PublishedDetail:
    """Flag high-value rows, then publish the detail table along with every derived report.

    ``segmented_df`` is scanned several times, so pass a materialized table rather than a lazy join.
    """
    detail_df = segmented_df.select(*DETAIL_COLUMNS, "segmento")
    group = settings.dashboard_group
    series = settings.dashboard_series

    def publish_detail() -> tuple[DataFrame, Decimal]:
        threshold = compute_revenue_threshold(detail_df)
        return (
            reports.publish(DETAIL_REPORT, flag_high_value(segmented_df, threshold)),
            threshold,
        )

    (published_df, threshold), row_count, *_ = run_concurrently(
        reports.spark,
        publish_detail,
        detail_df.count,
        lambda: publish_rankings(reports, detail_df),
        lambda: publish_pivot(reports, detail_df),
        lambda: publish_dashboard(reports, detail_df, group, series),
    )
    return PublishedDetail(published_df, row_count, threshold)


def read_published_detail(reports: ReportFolder) -> DataFrame:
    """Return the last published detail table, or an empty DataFrame if there is none."""
    detail_df = reports.read(DETAIL_REPORT)
    return (
        create_local_table(reports.spark, [], DETAIL_SCHEMA)
        if detail_df is None
        else detail_df
    )


def refresh_dashboard(
    reports: ReportFolder,
    detail_df: DataFrame | None = None,
    group: str = DEFAULT_DASHBOARD_GROUP,
    series: int = DEFAULT_DASHBOARD_SERIES,
) -> Dashboard:
    """Rebuild the dashboard from the published detail table or a user-edited copy.

    If the detail is missing or empty, the published dashboard is left unchanged.
    """
    detail_df = read_published_detail(reports) if detail_df is None else detail_df
    if detail_df.isEmpty():
        log.info("there is no detail; the dashboard stays as it is")
        return build_dashboard(detail_df, group, series)
    return publish_dashboard(reports, detail_df, group, series)


def refresh_rankings(
    reports: ReportFolder, detail_df: DataFrame | None = None
) -> DataFrame:
    """Rebuild both rankings from the published detail table or a user-edited copy.

    If the detail is missing or empty, the published rankings are left unchanged.
    """
    detail_df = read_published_detail(reports) if detail_df is None else detail_df
    if detail_df.isEmpty():
        log.info("there is no detail; the rankings stay as they are")
        return _union_rankings(
            [rank_by_revenue(detail_df, column) for column in RANKING_REPORTS]
        )
    return publish_rankings(reports, detail_df)
