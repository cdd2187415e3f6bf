"""Report queries on the detail sheet."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import dates, text
from tallyward.operators import percentiles
from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import read_cleaned_feed
from tallyward.reports import dashboard, pivots, saved_reports
from tallyward.reports.rankings import rank_by_revenue
from tallyward.schema import AMOUNT_SUM_TYPE, VISIT_KEY
from tallyward.settings import DEFAULT_DASHBOARD_SERIES
from tallyward.sources.tables import read_table
from tallyward.workspace import run_concurrently


def _read_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_sheet")


def exact_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail row count and the exact 90th percentile of revenue."""
    detail_df = _read_detail(spark, data_dir)
    threshold = F.lit(float(percentiles.compute_revenue_threshold(detail_df)))
    return detail_df.agg(F.count("*").alias("row_count"), threshold.alias("p90"))


EXACT_PERCENTILE_SQL = f"""
SELECT count(*) AS row_count, {sql.percentile_90()}::DOUBLE AS p90 FROM detail_sheet"""


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag detail rows with revenue at or above the table-wide 90th percentile."""
    detail_df = _read_detail(spark, data_dir).select(*VISIT_KEY, "receita")
    threshold = percentiles.compute_revenue_threshold(detail_df)
    return percentiles.flag_high_value(
        detail_df.withColumn("p90", F.lit(float(threshold))), threshold
    )


FLAG_HIGH_VALUE_SQL = f"""
SELECT {sql.KEY_COLUMNS}, receita, threshold::DOUBLE AS p90,
    (coalesce(receita, 0) >= threshold)::INT AS alto_valor
FROM (SELECT *, (SELECT {sql.percentile_90()} FROM detail_sheet) AS threshold FROM detail_sheet)"""


def top_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 insurers by revenue."""
    return rank_by_revenue(_read_detail(spark, data_dir), "operadora")


TOP_INSURERS_SQL = f"""
SELECT rank_no, label AS operadora, receita FROM {sql.select_top_by_revenue("detail_sheet", "operadora", 20)}"""


def top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 procedures by revenue."""
    return rank_by_revenue(_read_detail(spark, data_dir), "procedimento")


TOP_PROCEDURES_SQL = f"""
SELECT rank_no, label AS procedimento, receita
FROM {sql.select_top_by_revenue("detail_sheet", "procedimento", 20)}"""


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit key and reporting month for each detail row."""
    return _read_detail(spark, data_dir).select(
        *VISIT_KEY, dates.month_label("data_atend").alias("mes")
    )


MONTH_LABEL_SQL = f"SELECT {sql.KEY_COLUMNS}, {sql.MONTH} AS mes FROM detail_sheet"


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit key and dashboard series label for each detail row."""
    label = text.series_label("cliente_id", "segmento").alias("chave")
    return _read_detail(spark, data_dir).select(*VISIT_KEY, label)


SERIES_LABEL_SQL = f"SELECT {sql.KEY_COLUMNS}, {sql.SERIES} AS chave FROM detail_sheet"


def monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total monthly revenue across all series."""
    return dashboard.compute_monthly_totals(_read_detail(spark, data_dir))


MONTHLY_TOTAL_SQL = f"""
SELECT {sql.MONTH} AS mes, {sql.sum_revenue(4)} AS total FROM {sql.DATED_DETAIL} GROUP BY 1"""


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customer-segment series by revenue over the full period."""
    return dashboard.get_top_series(_read_detail(spark, data_dir))


TOP_SERIES_SQL = (
    f"SELECT * FROM {sql.select_top_by_revenue(sql.DATED_DETAIL, sql.SERIES, 5)}"
)


def pivot_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per customer-segment series, along with each month's total."""
    return dashboard.compute_monthly_series(
        _read_detail(spark, data_dir)
    ).withColumnRenamed("label", "chave")


PIVOT_CUSTOMER_SEGMENT_SQL = f"""
SELECT *, (sum(receita) OVER (PARTITION BY mes))::DECIMAL(28, 4) AS total
FROM (
    SELECT {sql.MONTH} AS mes, {sql.SERIES} AS chave, {sql.sum_revenue(4)} AS receita
    FROM {sql.DATED_DETAIL} GROUP BY ALL)"""


def sort_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard data points sorted for plotting: by month, then by rank."""
    return (
        dashboard.build_dashboard(_read_detail(spark, data_dir))
        .long_form()
        .orderBy("mes", "rank_no")
    )


SORT_MONTHS_SQL = (
    f"SELECT * FROM {sql.select_dashboard(sql.SERIES, 5)} ORDER BY mes, rank_no"
)


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard with a fixed schema: month, total and one column per rank."""
    dashboard_data = dashboard.build_dashboard(_read_detail(spark, data_dir))
    missing_ranks = range(len(dashboard_data.series) + 1, DEFAULT_DASHBOARD_SERIES + 1)
    null_amount = F.lit(None).cast(AMOUNT_SUM_TYPE)
    return dashboard_data.by_rank().withColumns(
        {f"series_{rank}": null_amount for rank in missing_ranks}
    )


DASHBOARD_TABLE_SQL = f"""
SELECT mes, total,
    {", ".join(f"max(receita) FILTER (WHERE rank_no = {n}) AS series_{n}" for n in range(1, 6))}
FROM {sql.select_dashboard(sql.SERIES, 5)} GROUP BY ALL"""


def dashboard_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dashboards for all four groupings, with the top ten series in each."""
    detail_df = _read_detail(spark, data_dir)

    def build_group_dashboard(group: str) -> DataFrame:
        points_df = dashboard.build_dashboard(detail_df, group, 10).long_form()
        return points_df.select(F.lit(group).alias("dashboard_group"), "*")

    dashboard_dfs = run_concurrently(
        spark,
        *(
            partial(build_group_dashboard, group)
            for group in dashboard.DASHBOARD_GROUPS
        ),
    )
    return reduce(DataFrame.unionByName, dashboard_dfs)


DASHBOARD_BY_GROUP_SQL = " UNION ALL ".join(
    f"SELECT '{group}' AS dashboard_group, * FROM {sql.select_dashboard(label, 10)}"
    for group, label in {
        "ClienteIdSegmento": sql.SERIES,
        "ClienteId": "cliente_id",
        "Operadora": "operadora",
        "Procedimento": "procedimento",
    }.items()
)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct customers over a cube of month, state, category and segment."""
    return pivots.compute_subtotals(_read_detail(spark, data_dir))


REVENUE_SUBTOTALS_SQL = f"""
SELECT grouping(mes, uf, categoria, segmento)::INT AS rolled_up, mes, uf, categoria, segmento,
    count(*) AS row_count, count(DISTINCT cliente_id) AS customers, {sql.sum_revenue(4)} AS receita
FROM (SELECT *, {sql.MONTH} AS mes FROM detail_sheet)
GROUP BY CUBE (mes, uf, categoria, segmento) HAVING count(*) > 0"""


def totals_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail row count and revenue each saved report would produce from the raw feed."""
    settings_df = read_table(spark, data_dir, "report_settings")
    return saved_reports.totals_by_settings(
        read_cleaned_feed(spark, data_dir), settings_df
    )


_SAVED = f"""saved AS (
    SELECT *, {sql.parse_date_or_timestamp("periodo_inicio")} AS first_day,
        {sql.parse_date_or_timestamp("periodo_fim")} AS last_day,
        coalesce(list_filter(uf_incluir, lambda one: one IS NOT NULL), []) AS states,
        coalesce(list_filter(categoria_incluir, lambda one: one IS NOT NULL), []) AS categories
    FROM report_settings)"""
_KEEPS = """data_atend >= coalesce(first_day, data_atend)
    AND data_atend <= coalesce(last_day, data_atend)
    AND (states = [] OR list_contains(states, uf))
    AND (categories = [] OR list_contains(categories, categoria))"""

TOTALS_BY_SETTINGS_SQL = f"""
WITH {sql.FEED_CTES}, {_SAVED},
passing AS (SELECT settings_id, seq, {sql.KEY_COLUMNS}, receita FROM cleaned JOIN saved ON {_KEEPS})
SELECT settings_id, coalesce(moeda, 'R$') AS moeda,
    coalesce(array_to_string(states, ', '), '') AS uf_text,
    coalesce(array_to_string(categories, ', '), '') AS categoria_text, count(seq) AS kept_rows,
    coalesce(sum(versions - 1), 0)::BIGINT AS duplicates_removed, {sql.sum_revenue(4)} AS receita
FROM saved LEFT JOIN {sql.select_latest_versions("passing", "settings_id")} USING (settings_id)
GROUP BY ALL"""


def top_series_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top dashboard series by revenue for each saved report."""
    settings_df = read_table(spark, data_dir, "report_settings")
    return saved_reports.top_series_by_settings(
        _read_detail(spark, data_dir), settings_df
    )


TOP_SERIES_BY_SETTINGS_SQL = f"""
WITH {_SAVED},
totals AS (
    SELECT settings_id, coalesce(dashboard_top_n, 5) AS wanted,
        CASE dashboard_group WHEN 'ClienteId' THEN cliente_id WHEN 'Operadora' THEN operadora
            WHEN 'Procedimento' THEN procedimento ELSE {sql.SERIES} END AS label,
        {sql.sum_revenue(4)} AS receita
    FROM detail_sheet JOIN saved ON {_KEEPS} GROUP BY ALL)
SELECT settings_id, {sql.rank("label", "settings_id")} AS rank_no, label, receita
FROM totals QUALIFY rank_no <= wanted"""
