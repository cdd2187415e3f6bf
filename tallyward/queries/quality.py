"""Queries that check data quality, timeliness and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import FILTERS, read_cleaned_feed, new_reports
from tallyward.reports import billing_checks, feed_quality, reconciliation, timeliness
from tallyward.sources.tables import read_feed, read_table


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid dates, negative numbers and imputed revenue values per input file."""
    return feed_quality.count_quality_issues(read_feed(spark, data_dir))


QUALITY_COUNTERS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT file_path, {sql.QUALITY_COUNTS}, count(data_atend) FILTER (WHERE receita IS NULL) AS imputed_receita
FROM typed GROUP BY file_path"""


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns by source: missing, padded, distinct, unparseable and max length."""
    return feed_quality.profile_columns(read_feed(spark, data_dir))


PROFILE_FEED_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT {sql.FOLDER} AS folder, field_name, raw, {sql.clean("raw")} AS text
    FROM feed_rows UNPIVOT INCLUDE NULLS (raw FOR field_name IN ({sql.FEED_COLUMNS})))
SELECT folder, field_name, count(*) AS row_count, count(*) - count(text) AS missing_count,
    {sql.count_where("text <> raw")} AS padded_count, count(DISTINCT text) AS distinct_count,
    coalesce(max(length(text)), 0)::INT AS max_length,
    count(text) FILTER (WHERE CASE
        WHEN field_name = 'data_atend' THEN {sql.parse_date_or_timestamp("text")} IS NULL
        WHEN field_name IN ('qtde', 'preco_unitario', 'receita') THEN {sql.number("text")} IS NULL
    END) AS unreadable_count
FROM cells GROUP BY folder, field_name"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a dry run of the bulk loader for each input file."""
    return feed_quality.dry_run_loader(read_feed(spark, data_dir))


LOAD_SUMMARY_SQL = f"""
WITH {sql.loader_cleaning_ctes("feed_rows")},
per_key AS (
    SELECT file_path, count(*) AS n, {sql.count_where(sql.EXCEEDS_LENGTH_LIMITS)} AS overlong
    FROM loadable GROUP BY file_path, {sql.KEY_COLUMNS})
SELECT file_path, linhas_lidas, coalesce(sum(n), 0)::BIGINT AS linhas_consideradas,
    {sql.count_where("n > 1")} AS repeated_keys,
    coalesce(sum(overlong), 0)::BIGINT AS overlong_rows,
    if(repeated_keys + overlong_rows = 0, linhas_consideradas, 0) AS linhas_persistidas
FROM (SELECT file_path, count(*) AS linhas_lidas FROM feed_rows GROUP BY file_path)
LEFT JOIN per_key USING (file_path) GROUP BY file_path, linhas_lidas"""


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported row's disposition and write dropped rows to a quarantine table."""
    dispositions = feed_quality.compute_row_dispositions(
        read_feed(spark, data_dir), FILTERS
    )
    dropped = feed_quality.get_dropped_rows(
        read_table(spark, data_dir, "feed_rows"), dispositions
    )
    new_reports(spark).publish("quarantine", dropped)
    return dispositions


ROW_DISPOSITION_SQL = f"""
WITH {sql.FEED_CTES}
SELECT seq, CASE WHEN data_atend IS NULL THEN 'invalid_date'
    WHEN NOT {sql.IN_PERIOD} THEN 'out_of_period'
    WHEN ({sql.IN_STATES}) IS NOT TRUE THEN 'state_excluded'
    WHEN ({sql.IN_CATEGORIES}) IS NOT TRUE THEN 'category_excluded'
    WHEN seq < kept_seq THEN 'superseded' ELSE 'kept' END AS disposition, kept_seq
FROM typed
LEFT JOIN (SELECT seq, max(seq) OVER (PARTITION BY {sql.KEY_COLUMNS}) AS kept_seq FROM in_scope)
    USING (seq)"""


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose revenue differs between the report and loader cleaning rules."""
    return feed_quality.find_cleaning_mismatches(read_feed(spark, data_dir))


COMPARE_CLEANING_PROFILES_SQL = f"""
WITH {sql.FEED_CTES}, {sql.loader_cleaning_ctes("feed_rows")}
SELECT seq, round(r.receita, 2)::DECIMAL(18, 2) AS report_receita, l.receita AS loader_receita
FROM cleaned r FULL JOIN loadable l USING (seq)
WHERE report_receita IS DISTINCT FROM loader_receita"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from visit to delivery, by source and arrival month."""
    return timeliness.delivery_lag(read_cleaned_feed(spark, data_dir))


DELIVERY_LAG_SQL = f"""
WITH {sql.FEED_CTES}
SELECT {sql.FOLDER} AS folder, strftime(received_at, '%Y-%m') AS mes, count(*) AS row_count,
    {sql.count_where("days < 0")} AS future_rows, {sql.count_where("days > 30")} AS late_rows,
    quantile_cont(days, 0.5) AS median_lag, quantile_cont(days, 0.9) AS p90_lag
FROM (SELECT *, (received_at::DATE - data_atend)::DOUBLE AS days FROM cleaned) GROUP BY ALL"""


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's totals at close with those after late-arriving data and corrections."""
    return timeliness.month_close_restatement(read_cleaned_feed(spark, data_dir))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH {sql.FEED_CTES},
in_time AS (FROM cleaned WHERE received_at < {sql.MONTH_START} + INTERVAL '1 month 9 days')
SELECT strftime(f.data_atend, '%Y-%m') AS mes, count(c.seq) AS visits_at_close,
    coalesce(sum(c.receita), 0)::DECIMAL(28, 4) AS receita_at_close, count(*) AS visits_final,
    coalesce(sum(f.receita), 0)::DECIMAL(28, 4) AS receita_final,
    {sql.count_where("c.receita <> f.receita")} AS restated_visits
FROM {sql.select_latest_versions("cleaned")} f
LEFT JOIN {sql.select_latest_versions("in_time")} c ON {sql.key_join_condition("f", "c")} GROUP BY 1"""


def reconcile_feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visits between the provider's system and the insurer feeds, by month."""
    return reconciliation.reconcile_provider_with_insurers(
        read_cleaned_feed(spark, data_dir)
    )


RECONCILE_FEED_SOURCES_SQL = f"""
WITH {sql.FEED_CTES}, latest AS {sql.select_latest_versions("cleaned", sql.FOLDER)}
SELECT strftime(coalesce(s.data_atend, o.data_atend), '%Y-%m') AS mes,
    {sql.count_where("o.seq IS NULL")} AS only_sistema,
    {sql.count_where("s.seq IS NULL")} AS only_operadoras,
    {sql.count_where("s.seq + o.seq IS NOT NULL AND s.receita IS NOT DISTINCT FROM o.receita")}
        AS agreeing,
    count(s.seq + o.seq) - agreeing AS differing,
    coalesce(sum(o.receita - s.receita), 0)::DECIMAL(28, 4) AS receita_gap
FROM (FROM latest WHERE {sql.FOLDER} = 'sistema') s
FULL JOIN (FROM latest WHERE {sql.FOLDER} = 'operadoras') o ON {sql.key_join_condition("s", "o")}
GROUP BY 1"""


def reconcile_detail_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that differ between the detail sheet and the stored table."""
    return reconciliation.detail_against_store(
        read_table(spark, data_dir, "detail_sheet"),
        read_table(spark, data_dir, "stored_visits"),
    )


RECONCILE_DETAIL_WITH_STORE_SQL = f"""
WITH published AS (
    SELECT {sql.KEY_COLUMNS}, count(*) AS n, sum(round(coalesce(receita, 0), 2))::DECIMAL(28, 2) AS amount
    FROM detail_sheet GROUP BY ALL)
SELECT {sql.apply_to_columns(lambda column: f"coalesce(d.{column}, s.{column})", sql.KEY_COLUMNS)},
    CASE WHEN id IS NULL THEN 'not_stored' WHEN n IS NULL THEN 'not_published'
        WHEN n > 1 THEN 'repeated' WHEN amount <> coalesce(receita, 0) THEN 'amount' END AS finding,
    coalesce(n, 0) AS detail_rows, amount AS detail_receita,
    if(id IS NULL, NULL, coalesce(receita, 0)) AS stored_receita
FROM published d FULL JOIN stored_visits s ON {sql.key_join_condition("d", "s")} WHERE finding IS NOT NULL"""


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored revenue that differs from quantity times price, by month and insurer."""
    return billing_checks.revenue_mismatches(
        read_table(spark, data_dir, "stored_visits")
    )


REVENUE_MISMATCHES_SQL = f"""
SELECT {sql.MONTH_START} AS mes, operadora, count(*) AS row_count,
    count(*) - count(gap) AS unchecked_rows,
    {sql.count_where("gap > 0")} AS over_rows, sum(greatest(gap, 0))::DECIMAL(28, 2) AS over_amount,
    {sql.count_where("gap < 0")} AS under_rows, sum(least(gap, 0))::DECIMAL(28, 2) AS under_amount
FROM (SELECT *, receita - qtde * preco_unitario::DECIMAL(28, 2) AS gap FROM stored_visits)
GROUP BY ALL"""


def repeat_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible double billing: the same customer and procedure billed again within a week."""
    return billing_checks.repeat_billing(read_table(spark, data_dir, "stored_visits"))


REPEAT_BILLING_SQL = f"""
SELECT id, {sql.KEY_COLUMNS}, receita, lag(id) OVER earlier AS previous_id,
    (data_atend - lag(data_atend) OVER earlier)::INT AS gap_days,
    operadora IS NOT DISTINCT FROM lag(operadora) OVER earlier AS same_insurer
FROM stored_visits WHERE data_atend IS NOT NULL AND cliente_id <> '' AND procedimento <> ''
WINDOW earlier AS (PARTITION BY cliente_id, procedimento ORDER BY data_atend)
QUALIFY gap_days BETWEEN 1 AND 7"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit prices above three times or below a third of the procedure's yearly median."""
    return billing_checks.price_outliers(read_table(spark, data_dir, "stored_visits"))


PRICE_OUTLIERS_SQL = """
SELECT id, data_atend, procedimento, preco_unitario, middle::DOUBLE AS median_price,
    if(preco_unitario > middle, 'high', 'low') AS direction
FROM (
    SELECT *, median(preco_unitario::DECIMAL(20, 3))
        OVER (PARTITION BY procedimento, year(data_atend)) AS middle
    FROM stored_visits
    WHERE data_atend IS NOT NULL AND procedimento IS NOT NULL AND preco_unitario > 0)
WHERE preco_unitario > 3 * middle OR 3 * preco_unitario < middle"""
