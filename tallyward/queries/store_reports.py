"""Reports on the stored visits."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import dates
from tallyward.operators.filters import Filters
from tallyward.queries import sql_rules as sql
from tallyward.reports import billing_checks, kpis, rankings
from tallyward.sources.tables import read_table

LAST_YEAR = (date(2025, 1, 1), date(2025, 12, 31))
SINCE_JULY = (date(2025, 7, 1), None)
KPI_PERIODS = ((None, None), LAST_YEAR, SINCE_JULY, (None, date(2022, 12, 31)))


def _read_stored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_visits")


def filter_optional_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored visits to an open-ended date range."""
    return Filters(*SINCE_JULY).apply(_read_stored_visits(spark, data_dir))


FILTER_OPTIONAL_RANGE_SQL = (
    "SELECT * FROM stored_visits WHERE data_atend >= DATE '2025-07-01'"
)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary, top insurers and top procedures for each of the four standard periods."""
    visits = _read_stored_visits(spark, data_dir)
    period_reports = (
        kpis.kpi_report(visits, *period).select(F.lit(call_no).alias("call_no"), "*")
        for call_no, period in enumerate(KPI_PERIODS, 1)
    )
    return reduce(DataFrame.unionByName, period_reports)


def _kpi_sql(period_filter: str) -> str:
    visits = f"stored_visits WHERE {period_filter}"
    ranking_queries = "".join(f"""
    UNION ALL SELECT '{column}', {sql.rank("label")} AS place, label, NULL, receita, NULL, NULL
    FROM (SELECT {column} AS label, sum(receita)::DECIMAL(28, 2) AS receita
        FROM {visits} GROUP BY 1)
    QUALIFY place <= 5""" for column in ("operadora", "procedimento"))
    return f"""(
    SELECT 'summary' AS section, 1 AS rank_no, NULL::VARCHAR AS label, count(*) AS linhas,
        sum(receita)::DECIMAL(28, 2) AS receita, min(data_atend) AS min_data,
        max(data_atend) AS max_data
    FROM {visits} {ranking_queries})"""


_LAST_YEAR_KPIS = _kpi_sql("year(data_atend) = 2025")

KPI_REPORT_SQL = f"""
SELECT 1 AS call_no, * FROM {_kpi_sql("true")}
UNION ALL SELECT 2, * FROM {_LAST_YEAR_KPIS}
UNION ALL SELECT 3, * FROM {_kpi_sql("data_atend >= DATE '2025-07-01'")}
UNION ALL SELECT 4, * FROM {_kpi_sql("data_atend <= DATE '2022-12-31'")}"""


def _get_last_year_kpis(section: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_report(_read_stored_visits(spark, data_dir), *LAST_YEAR).filter(
        F.col("section") == section
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last year's row count, revenue, and first and last service date."""
    return kpis.kpi_summary(_read_stored_visits(spark, data_dir), *LAST_YEAR)


KPI_SUMMARY_SQL = f"""
SELECT linhas, receita, min_data, max_data FROM {_LAST_YEAR_KPIS} WHERE section = 'summary'"""


def kpi_top_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last year's top five insurers by revenue."""
    return _get_last_year_kpis("operadora", spark, data_dir).select(
        "rank_no", "label", "receita"
    )


KPI_TOP_INSURERS_SQL = f"""
SELECT rank_no, label, receita FROM {_LAST_YEAR_KPIS} WHERE section = 'operadora'"""


def kpi_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last year's top five procedures by revenue."""
    return _get_last_year_kpis("procedimento", spark, data_dir).select(
        "rank_no", "label", "receita"
    )


KPI_TOP_PROCEDURES_SQL = f"""
SELECT rank_no, label, receita FROM {_LAST_YEAR_KPIS} WHERE section = 'procedimento'"""


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored visit's id and the month it is grouped under in the monthly view."""
    return _read_stored_visits(spark, data_dir).select(
        "id", dates.month_start("data_atend").alias("mes")
    )


MONTH_START_SQL = f"SELECT id, {sql.MONTH_START} AS mes FROM stored_visits"


def monthly_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the monthly revenue view that SQL users query and return its contents."""
    kpis.create_monthly_revenue_view(_read_stored_visits(spark, data_dir))
    return spark.table(kpis.MONTHLY_REVENUE_VIEW)


MONTHLY_REVENUE_VIEW_SQL = f"""
SELECT {sql.MONTH_START} AS mes, sum(receita)::DECIMAL(28, 2) AS receita_total
FROM stored_visits GROUP BY 1"""


def insurer_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insurer's monthly revenue with prior-month, prior-year and YTD figures."""
    return kpis.insurer_growth(_read_stored_visits(spark, data_dir))


INSURER_MONTHLY_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT operadora, {sql.MONTH_START} AS mes, {sql.sum_revenue(2)} AS receita
    FROM stored_visits WHERE data_atend IS NOT NULL GROUP BY ALL)
SELECT n.*, m.receita AS previous_month, y.receita AS previous_year,
    (sum(n.receita) OVER (PARTITION BY n.operadora, year(n.mes) ORDER BY n.mes))::DECIMAL(28, 2)
        AS year_to_date,
    if(m.receita > 0, (n.receita - m.receita)::DOUBLE / m.receita::DOUBLE, NULL) AS growth
FROM monthly n
LEFT JOIN monthly m
    ON m.operadora IS NOT DISTINCT FROM n.operadora AND m.mes = n.mes - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.operadora IS NOT DISTINCT FROM n.operadora AND y.mes = n.mes - INTERVAL 1 YEAR"""


def monthly_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five procedures by revenue for each insurer and month."""
    return rankings.monthly_top_procedures(_read_stored_visits(spark, data_dir))


MONTHLY_TOP_PROCEDURES_SQL = f"""
SELECT mes, operadora, {sql.rank("procedimento", "mes, operadora")} AS rank_no, procedimento,
    row_count, receita
FROM (
    SELECT {sql.MONTH_START} AS mes, operadora, procedimento, count(*) AS row_count,
        {sql.sum_revenue(2)} AS receita
    FROM stored_visits WHERE data_atend IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 5"""


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with their cumulative share of the total."""
    return rankings.compute_customer_concentration(_read_stored_visits(spark, data_dir))


CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""
SELECT *, {sql.rank("cliente_id")}::BIGINT AS rank_no,
    (sum(receita) OVER (ORDER BY receita DESC, cliente_id))::DECIMAL(28, 2) AS running_receita,
    if(sum(receita) OVER () > 0, running_receita::DOUBLE / sum(receita) OVER (), NULL)
        AS running_share
FROM (
    SELECT cliente_id, {sql.sum_revenue(2)} AS receita
    FROM stored_visits WHERE cliente_id IS NOT NULL GROUP BY 1)"""


def high_value_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each procedure's high-value threshold (p90) and the revenue at or above it."""
    return billing_checks.summarize_high_value_by(
        _read_stored_visits(spark, data_dir), "procedimento"
    )


HIGH_VALUE_BY_PROCEDURE_SQL = f"""
SELECT v.procedimento, count(*) AS row_count, {sql.sum_revenue(2)} AS receita, threshold::DOUBLE AS p90,
    {sql.count_where("coalesce(receita, 0) >= threshold")} AS high_rows,
    sum(if(receita >= threshold, receita, 0))::DECIMAL(28, 2) AS high_receita
FROM stored_visits v
JOIN (SELECT procedimento, {sql.percentile_90()} AS threshold FROM stored_visits GROUP BY 1) t
    ON t.procedimento IS NOT DISTINCT FROM v.procedimento
GROUP BY v.procedimento, threshold"""
