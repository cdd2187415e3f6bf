"""Cleaning queries on the raw feed: individual steps and the full report and loader profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import parse_plain_date
from tallyward.functions.numbers import parse_comma_amount, truncate_to_int
from tallyward.functions.text import clean_text
from tallyward.operators import cleaning
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.filters import Filters
from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import FILTERS, read_cleaned_feed
from tallyward.schema import (
    DETAIL_COLUMNS,
    LABEL_COLUMNS,
    NUMBER_COLUMNS,
    VISIT_COLUMNS,
    VISIT_KEY,
)
from tallyward.sources.tables import read_feed


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse service dates using the report rules; missing or invalid dates become null."""
    return cleaning.coerce_dates(read_feed(spark, data_dir)).select("seq", "data_atend")


COERCE_DATES_SQL = f"WITH {sql.FEED_CTES} SELECT seq, data_atend FROM typed"


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantity, price and revenue using the report rules, without clamping or imputation."""
    return cleaning.coerce_numbers(read_feed(spark, data_dir)).select(
        "seq", *NUMBER_COLUMNS
    )


COERCE_NUMBERS_SQL = (
    f"WITH {sql.FEED_CTES} SELECT seq, qtde, preco_unitario, receita FROM typed"
)


def trim_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the five label columns and convert missing-value tokens to null."""
    return cleaning.trim_labels(read_feed(spark, data_dir)).select(
        "seq", *LABEL_COLUMNS
    )


TRIM_LABELS_SQL = f"""
WITH {sql.FEED_CTES} SELECT seq, cliente_id, operadora, procedimento, categoria, uf FROM typed"""


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows without a valid service date."""
    parsed_df = cleaning.coerce_dates(read_feed(spark, data_dir))
    return cleaning.drop_invalid_dates(parsed_df).select(
        "seq", "file_path", "data_atend"
    )


DROP_INVALID_DATES_SQL = (
    f"WITH {sql.FEED_CTES} SELECT seq, file_path, data_atend FROM cleaned"
)


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns with negative quantities and prices clamped to 0."""
    return cleaning.clamp_negatives(coerce_numbers(spark, data_dir))


CLAMP_NEGATIVES_SQL = (
    f"WITH {sql.FEED_CTES} SELECT seq, qtde, preco_unitario, receita FROM clamped"
)


def impute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing revenue from the clamped quantity and unit price."""
    return cleaning.impute_revenue(clamp_negatives(spark, data_dir))


IMPUTE_REVENUE_SQL = f"""
WITH {sql.FEED_CTES}
SELECT seq, qtde, preco_unitario, coalesce(receita, {sql.IMPUTED_REVENUE}) AS receita,
    receita IS NULL AS imputed
FROM clamped"""


def clean_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the feed using the report rules, before report filters or deduplication."""
    return read_cleaned_feed(spark, data_dir).select("seq", *DETAIL_COLUMNS, "imputed")


CLEAN_REPORT_PROFILE_SQL = (
    f"WITH {sql.FEED_CTES} SELECT seq, {sql.FEED_COLUMNS}, imputed FROM cleaned"
)


def project_for_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned feed onto the stored table's schema."""
    return cleaning.project_for_storage(read_cleaned_feed(spark, data_dir), "seq")


PROJECT_FOR_STORAGE_SQL = f"""
WITH {sql.FEED_CTES}
SELECT * REPLACE ({sql.STORAGE_CASTS}) FROM (SELECT {sql.VISIT}, seq FROM cleaned)"""


def _filter_cleaned_feed(
    filters: Filters, spark: SparkSession, data_dir: str
) -> DataFrame:
    return filters.apply(read_cleaned_feed(spark, data_dir)).select(
        "seq", *DETAIL_COLUMNS
    )


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned feed to the standard date range."""
    return _filter_cleaned_feed(Filters(FILTERS.start, FILTERS.end), spark, data_dir)


FILTER_PERIOD_SQL = f"WITH {sql.FEED_CTES} SELECT seq, {sql.FEED_COLUMNS} FROM cleaned WHERE {sql.IN_PERIOD}"


def filter_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned feed to the standard states."""
    return _filter_cleaned_feed(Filters(states=FILTERS.states), spark, data_dir)


FILTER_STATES_SQL = f"WITH {sql.FEED_CTES} SELECT seq, {sql.FEED_COLUMNS} FROM cleaned WHERE {sql.IN_STATES}"


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned feed to the standard categories."""
    return _filter_cleaned_feed(Filters(categories=FILTERS.categories), spark, data_dir)


FILTER_CATEGORIES_SQL = f"""
WITH {sql.FEED_CTES} SELECT seq, {sql.FEED_COLUMNS} FROM cleaned WHERE {sql.IN_CATEGORIES}"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per visit by ingest order, with the number of duplicates removed."""
    feed_df = read_feed(spark, data_dir).withColumn(
        "receita_text", clean_text("receita")
    )
    value_columns = ("seq", "file_path", "operadora", "receita_text")
    latest_df = deduplicate_visits(
        cleaning.clean_for_reports(feed_df), "seq", value_columns
    )
    return latest_df.selectExpr(
        *VISIT_KEY, *value_columns, "versions - 1 AS duplicates_removed"
    )


DEDUP_KEEP_LAST_SQL = f"""
WITH {sql.report_cleaning_ctes(f"(SELECT *, {sql.clean('receita')} AS receita_text FROM feed_rows)")}
SELECT {sql.KEY_COLUMNS}, seq, file_path, operadora, receita_text, versions - 1 AS duplicates_removed
FROM {sql.select_latest_versions("cleaned")}"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication removes after the standard filters are applied."""
    row_count = F.count("*")
    visit_count = F.count_distinct(F.struct(*VISIT_KEY))
    return FILTERS.apply(read_cleaned_feed(spark, data_dir)).agg(
        row_count.alias("row_count"),
        visit_count.alias("visit_count"),
        (row_count - visit_count).alias("duplicates"),
    )


DUPLICATE_COUNT_SQL = f"""
WITH {sql.FEED_CTES}
SELECT count(*) AS row_count, count(DISTINCT ({sql.KEY_COLUMNS})) AS visit_count,
    row_count - visit_count AS duplicates
FROM in_scope"""


def parse_dates_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse service dates using the loader rules: three date-only formats, with no padding allowed."""
    return read_feed(spark, data_dir).select(
        "seq", parse_plain_date("data_atend").alias("day")
    )


PARSE_DATES_MULTI_SQL = (
    f"SELECT seq, {sql.plain_date('data_atend')} AS day FROM feed_rows"
)


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices using the loader rules: commas are decimal separators and invalid values become 0."""
    price = parse_comma_amount("preco_unitario").alias("price")
    return read_feed(spark, data_dir).select("seq", price)


PARSE_DECIMAL_COMMA_SQL = f"""
SELECT seq, {sql.parse_comma_decimal("preco_unitario")} AS price FROM feed_rows"""


def parse_int_truncating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities using the loader rules, truncating toward zero."""
    quantity = truncate_to_int(parse_comma_amount("qtde")).alias("quantity")
    return read_feed(spark, data_dir).select("seq", quantity)


PARSE_INT_TRUNCATING_SQL = f"""
SELECT seq, {sql.whole(sql.parse_comma_decimal("qtde"))} AS quantity FROM feed_rows"""


def default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing labels with the loader defaults so that none are null."""
    filled_df = cleaning.fill_default_labels(read_feed(spark, data_dir))
    return filled_df.select("seq", *cleaning.LOADER_DEFAULTS)


DEFAULT_LABELS_SQL = f"""
SELECT seq, {sql.apply_to_columns(sql.loader_label, "cliente_id, operadora, procedimento, categoria")}
FROM feed_rows"""


def clean_loader_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the feed for staging using the loader rules."""
    return cleaning.clean_for_loader(read_feed(spark, data_dir)).select(
        "seq", *VISIT_COLUMNS
    )


CLEAN_LOADER_PROFILE_SQL = f"""
WITH {sql.loader_cleaning_ctes("feed_rows")} SELECT seq, {sql.VISIT} FROM loadable"""
