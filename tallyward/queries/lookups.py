"""Queries that apply or maintain the customer dimension and the mapping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import trimmed
from tallyward.operators.cleaning import trim_labels
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.enrich import add_segments
from tallyward.operators.recode import TableRecoding, apply_recodings
from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import (
    FILTERS,
    OLD_PROCEDURE_CODES,
    read_cleaned_dimension,
    read_cleaned_feed,
    new_reports,
)
from tallyward.reports import customers
from tallyward.reports.feed_quality import suggest_mappings
from tallyward.reports.rankings import rank_by_revenue
from tallyward.schema import VISIT_KEY
from tallyward.sources.tables import read_feed, read_table


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the stored visits to customer segments, with one row per dimension match."""
    visits = read_table(spark, data_dir, "stored_visits").select(
        "id", "data_atend", trimmed("cliente_id").alias("cliente_id"), "receita"
    )
    return add_segments(visits, read_cleaned_dimension(spark, data_dir), ["id"])


JOIN_DIMENSION_SQL = f"""
WITH {sql.DIMENSION_CTE}
SELECT v.*, segmento, d.cliente_id IS NOT NULL AS matched
FROM (SELECT id, data_atend, {sql.trim("cliente_id")} AS cliente_id, receita FROM stored_visits) v
LEFT JOIN dimension d ON d.cliente_id = v.cliente_id"""


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed customers that are missing from or duplicated in the dimension."""
    visits = read_table(spark, data_dir, "stored_visits")
    return customers.dimension_coverage(visits, read_cleaned_dimension(spark, data_dir))


_BILLED = f"""billed AS (
    SELECT {sql.trim("cliente_id")} AS cliente_id, count(*) AS visit_count,
        {sql.sum_revenue(2)} AS receita
    FROM stored_visits GROUP BY 1)"""

DIMENSION_COVERAGE_SQL = f"""
WITH {sql.DIMENSION_CTE}, {_BILLED}
SELECT b.*, count(d.cliente_id) AS dimension_rows, count(DISTINCT segmento) AS segment_count,
    (receita * greatest(dimension_rows - 1, 0))::DECIMAL(28, 2) AS inflated_receita
FROM billed b LEFT JOIN dimension d ON d.cliente_id = b.cliente_id
GROUP BY b.cliente_id, visit_count, receita HAVING dimension_rows <> 1"""


def _load_insurer_recoding(spark: SparkSession, data_dir: str) -> TableRecoding:
    return TableRecoding("operadora", read_table(spark, data_dir, "insurer_map"))


def remap_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each feed row's insurer using the mapping table and publish mapping conflicts."""
    recoding = _load_insurer_recoding(spark, data_dir)
    new_reports(spark).publish("mapping_conflicts", recoding.conflicts())
    insurers = trim_labels(read_feed(spark, data_dir)).select("seq", "operadora")
    return recoding.explain(insurers, ["seq"])


_TARGETS = f"""{sql.entries("insurer_map")},
targets AS (
    SELECT lower(de) AS spelling, count(DISTINCT para) AS choices, min(para) AS para
    FROM entries GROUP BY 1)"""

REMAP_FROM_TABLE_SQL = f"""
WITH {sql.FEED_CTES}, {_TARGETS}
SELECT seq, if(choices = 1, para, operadora) AS operadora,
    CASE WHEN choices = 1 THEN 'mapped' WHEN choices > 1 THEN 'conflict' ELSE 'unmapped' END
        AS outcome
FROM typed LEFT JOIN targets ON spelling = lower(operadora)"""


def remap_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode legacy procedure codes, then deduplicate so old and new codes count as one visit."""
    cleaned = read_cleaned_feed(spark, data_dir).withColumn(
        "original", F.col("procedimento")
    )
    recoded_count = F.count_if(F.col("original") != F.col("procedimento")).alias(
        "recoded_rows"
    )
    return deduplicate_visits(
        OLD_PROCEDURE_CODES.apply(cleaned),
        "seq",
        ["seq", "original"],
        also=[recoded_count],
    ).selectExpr(*VISIT_KEY, "seq", "original", "versions AS row_count", "recoded_rows")


REMAP_INLINE_SQL = f"""
WITH {sql.FEED_CTES}
SELECT {sql.KEY_COLUMNS}, max(seq) AS seq, first(original ORDER BY seq DESC) AS original,
    count(*) AS row_count, {sql.count_where("original <> procedimento")} AS recoded_rows
FROM (SELECT * REPLACE ({sql.RECODED_PROCEDURE} AS procedimento), procedimento AS original FROM cleaned)
GROUP BY {sql.KEY_COLUMNS}"""


def remapped_insurer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, recode, filter and deduplicate the raw feed; return the top 20 insurers by revenue."""
    recodings = [_load_insurer_recoding(spark, data_dir), OLD_PROCEDURE_CODES]
    filtered = FILTERS.apply(
        apply_recodings(read_cleaned_feed(spark, data_dir), recodings, ["seq"])
    )
    return rank_by_revenue(
        deduplicate_visits(filtered, "seq", ["operadora", "receita"]), "operadora"
    )


REMAPPED_INSURER_RANKING_SQL = f"""
WITH {sql.FEED_CTES}, {_TARGETS},
recoded AS (
    SELECT * REPLACE (if(choices = 1, para, operadora) AS operadora,
        {sql.RECODED_PROCEDURE} AS procedimento)
    FROM in_scope LEFT JOIN targets ON spelling = lower(operadora))
SELECT rank_no, label AS operadora, receita
FROM {sql.select_top_by_revenue(sql.select_latest_versions("recoded"), "operadora", 20)}"""


def suggest_insurer_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped insurer spellings, each with the closest known name by edit distance."""
    return suggest_mappings(
        read_table(spark, data_dir, "feed_rows"),
        read_table(spark, data_dir, "insurer_map"),
    )


# DuckDB's edit distance counts bytes, so each pair's characters are first mapped to single bytes.
SUGGEST_INSURER_MAPPINGS_SQL = f"""
WITH {sql.FEED_CTES}, {sql.entries("insurer_map")},
spellings AS (
    SELECT operadora AS spelling, count(*) AS row_count FROM typed
    WHERE operadora <> ''
        AND lower(operadora) NOT IN (SELECT lower(unnest([de, para])) FROM entries)
    GROUP BY 1),
pairs AS (
    SELECT spelling, para,
        array_to_string(list_distinct(string_split(lower(spelling || para), '')), '') AS alphabet,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes,
        levenshtein(translate(lower(spelling), alphabet, bytes),
            translate(lower(para), alphabet, bytes))::INT AS distance
    FROM spellings JOIN (SELECT DISTINCT para FROM entries)
        ON length(para) BETWEEN length(spelling) - 3 AND length(spelling) + 3)
SELECT spelling, row_count, para AS suggestion, distance
FROM spellings LEFT JOIN (FROM pairs WHERE distance <= 3) USING (spelling)
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, para) = 1"""


def resolve_customer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each re-registered customer to its current id, flagging cycles and conflicts."""
    return customers.resolve_current_ids(read_table(spark, data_dir, "customer_map"))


RESOLVE_CUSTOMER_CHAINS_SQL = f"""
WITH RECURSIVE {sql.entries("customer_map")},
links AS (FROM entries WHERE de <> para),
pointers AS (SELECT de, min(para) AS para FROM links GROUP BY de HAVING count(*) = 1),
reached AS (
    SELECT DISTINCT id, id AS final_id, 0 AS hops
    FROM (SELECT unnest([de, para]) AS id FROM links) WHERE id NOT IN (SELECT de FROM pointers)
    UNION ALL SELECT de, final_id, hops + 1 FROM reached JOIN pointers ON para = id)
SELECT de AS cliente_id, final_id, hops, CASE WHEN final_id IS NULL THEN 'cycle'
    WHEN final_id IN (SELECT de FROM links) THEN 'conflict' ELSE 'resolved' END AS outcome
FROM (SELECT DISTINCT de FROM links) LEFT JOIN reached ON id = de"""


def merged_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits and revenue per customer, merging all ids linked by the mapping table."""
    return customers.aggregate_merged_revenue(
        read_table(spark, data_dir, "stored_visits"),
        read_table(spark, data_dir, "customer_map"),
    )


MERGED_CUSTOMER_REVENUE_SQL = f"""
WITH RECURSIVE {sql.entries("customer_map")}, {_BILLED},
edges AS (FROM entries WHERE de <> para UNION SELECT para, de FROM entries WHERE de <> para),
reached AS (
    SELECT de AS origin, de AS id FROM edges GROUP BY de HAVING de < min(para)
    UNION SELECT origin, para FROM reached JOIN edges ON de = id AND para > origin),
members AS (SELECT id AS cliente_id, min(origin) AS origin FROM reached GROUP BY id)
SELECT coalesce(origin, cliente_id) AS group_id, count(*) AS id_count,
    sum(visit_count)::BIGINT AS visit_count, {sql.sum_revenue(2)} AS receita
FROM (FROM billed WHERE cliente_id <> '') FULL JOIN members USING (cliente_id)
GROUP BY 1 HAVING sum(visit_count) > 0"""
