"""Readers for the Parquet tables in a data directory, each with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward import schema
from tallyward.operators.tuning import repartition_if_small

TABLE_SCHEMAS = {
    "feed_files": "file_path string, received_at timestamp_ntz, content binary",
    "feed_rows": schema.FEED_SCHEMA,
    "stored_visits": schema.STORED_SCHEMA,
    "staged_visits": schema.STAGED_SCHEMA,
    "detail_sheet": schema.DETAIL_SCHEMA,
    "customer_segments": schema.DIMENSION_SCHEMA,
    "customer_map": schema.MAPPING_SCHEMA,
    "insurer_map": schema.MAPPING_SCHEMA,
    "load_log": schema.LOAD_LOG_SCHEMA,
    "report_settings": (
        "settings_id bigint, periodo_inicio string, periodo_fim string, moeda string, "
        "uf_incluir array<string>, categoria_incluir array<string>, "
        "dashboard_group string, dashboard_top_n int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, repartitioning it if small. Intended for jobs that parse most of its fields."""
    return repartition_if_small(read_table(spark, data_dir, "feed_rows"), "seq")


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small local relation with a known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema_ddl)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
