"""Ingestion queries on the delivered source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.text import trimmed
from tallyward.queries import sql_rules as sql
from tallyward.queries.standard import restore_deliveries, new_reports
from tallyward.reports import feed_quality
from tallyward.schema import DETAIL_COLUMNS, FEED_HEADERS
from tallyward.sources.delimited import profile_files, read_records
from tallyward.sources.inbox import build_manifest, read_raw_feed

_RECORD = ("file_path", "record_no", *DETAIL_COLUMNS)


def scan_discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files for a run and their sizes, without opening them."""
    return restore_deliveries(spark, data_dir).listing


SCAN_DISCOVER_FILES_SQL = f"WITH {sql.FILE_CTES} SELECT file_path, size FROM listed"


def scan_detect_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's encoding from its full contents."""
    return profile_files(restore_deliveries(spark, data_dir)).select(
        "file_path", "file_encoding"
    )


SCAN_DETECT_ENCODING_SQL = f"""
WITH {sql.FILE_CTES} SELECT file_path, if(utf8, 'utf-8', 'latin-1') AS file_encoding FROM files"""


def scan_detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter from its header."""
    return profile_files(restore_deliveries(spark, data_dir)).select(
        "file_path", "file_delimiter"
    )


SCAN_DETECT_DELIMITER_SQL = (
    f"WITH {sql.FILE_CTES} SELECT file_path, delim AS file_delimiter FROM files"
)


def scan_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest with each file's ingest order, encoding, delimiter and record count."""
    return build_manifest(restore_deliveries(spark, data_dir))


SCAN_MANIFEST_SQL = f"""
WITH {sql.FILE_CTES}
SELECT file_path, row_number() OVER (ORDER BY second_folder, file_path) AS file_no,
    if(utf8, 'utf-8', 'latin-1') AS file_encoding, delim AS file_delimiter,
    greatest(len(lines) - 1, 0) AS record_count
FROM files"""


def trim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header name and the trimmed name that the report rules match on."""
    exploded_headers = F.posexplode("names").alias("place", "written")
    return (
        profile_files(restore_deliveries(spark, data_dir))
        .select("file_path", exploded_headers)
        .withColumn("name", trimmed("written"))
    )


TRIM_HEADERS_SQL = f"""
WITH {sql.FILE_CTES}
SELECT file_path, unnest(range(len(written_names)))::INT AS place,
    unnest(written_names) AS written, unnest(trimmed_names) AS name
FROM files"""


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records using the report rules: match trimmed headers and map missing-value tokens to null."""
    return read_raw_feed(restore_deliveries(spark, data_dir)).select(*_RECORD)


SCAN_DELIMITED_SQL = f"""
WITH {sql.file_records_cte("trimmed_names")}
SELECT file_path, record_no, {sql.apply_to_columns(sql.present, sql.FEED_COLUMNS)} FROM records"""


def scan_delimited_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records using the bulk loader rules: match headers exactly and preserve raw text."""
    records_df = read_records(
        restore_deliveries(spark, data_dir), FEED_HEADERS, trim_names=False
    )
    return records_df.select(*_RECORD)


SCAN_DELIMITED_TEXT_SQL = f"""
WITH {sql.file_records_cte("written_names")} SELECT file_path, record_no, {sql.FEED_COLUMNS} FROM records"""


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform records to the nine standard columns, with extra values in a pipe-delimited column."""
    records_df = read_records(
        restore_deliveries(spark, data_dir), FEED_HEADERS, keep_extras=True
    )
    return records_df.select(
        *_RECORD, F.array_join(F.map_values("extras"), "|").alias("extras")
    )


CONFORM_COLUMNS_SQL = f"""
WITH {sql.file_records_cte("trimmed_names")}
SELECT file_path, record_no, {sql.FEED_COLUMNS}, coalesce(array_to_string(list_filter(fields,
    lambda field, place: list_position(trimmed_names, trimmed_names[place]) = place
        AND NOT list_contains({sql.STANDARD_HEADERS}, trimmed_names[place])), '|'), '') AS extras
FROM records JOIN split_records USING (file_path, record_no)"""


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all files to one raw table, including extra columns, and return the standard columns."""
    raw_feed_df = new_reports(spark).publish(
        "raw_feed", read_raw_feed(restore_deliveries(spark, data_dir))
    )
    return raw_feed_df.select(*_RECORD)


UNION_SOURCES_SQL = SCAN_DELIMITED_SQL


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, extra, padded or reordered columns and field count mismatches."""
    return feed_quality.detect_header_drift(restore_deliveries(spark, data_dir))


HEADER_DRIFT_SQL = f"""
WITH {sql.FILE_CTES},
placed AS (
    SELECT *, list_filter(
        list_transform({sql.STANDARD_HEADERS}, lambda name: list_position(trimmed_names, name)),
        lambda place: place IS NOT NULL) AS places
    FROM files),
lengths AS (
    SELECT file_path, {sql.count_where("len(fields) < len(written_names)")} AS short_records,
        {sql.count_where("len(fields) > len(written_names)")} AS long_records
    FROM split_records GROUP BY file_path)
SELECT file_path,
    coalesce(array_to_string(list_filter({sql.STANDARD_HEADERS},
        lambda name: NOT list_contains(trimmed_names, name)), ','), '') AS missing_columns,
    len(list_filter(trimmed_names,
        lambda name: NOT list_contains({sql.STANDARD_HEADERS}, name)))::INT AS extra_columns,
    trimmed_names <> written_names AS padded, places <> list_sort(places) AS reordered,
    coalesce(short_records, 0) AS short_records, coalesce(long_records, 0) AS long_records
FROM placed LEFT JOIN lengths USING (file_path)"""
