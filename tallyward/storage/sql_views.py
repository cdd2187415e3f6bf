"""Persistent SQL views over the stored visits, registered in the catalog shared by all sessions."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql.types import StructType

from tallyward.filesystem import Folder
from tallyward.storage.versioned import VersionedTable

MONTHLY_REVENUE_SUFFIX = "_monthly_revenue"


def validate_view_name(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def update_views(table: VersionedTable, name: str) -> None:
    """Point the view ``name`` and its monthly revenue view at the table's current version.

    Each version is registered as a separate external table, and the view is switched atomically.
    Readers therefore never see a partial load, and no session's cached file listing goes stale.
    """
    spark = table.spark
    version_table = f"{validate_view_name(name)}_v{table.version}"
    schema = StructType.fromJson(table.contents.schema)
    if not spark.catalog.tableExists(version_table):
        data_path = Folder(spark, f"{table.path}/data").absolute_path
        entries = ",".join(table.contents.entries())
        location = f"{data_path}/{{{entries}}}" if entries else f"{data_path}/none"
        spark.catalog.createTable(version_table, location, "parquet", schema)

    column_exprs = {column: f"`{column}`" for column in schema.names}
    if backfill_date := table.properties.get("backfilled_load_date"):
        backfill_literal = f"TIMESTAMP_NTZ '{datetime.fromisoformat(backfill_date)}'"
        column_exprs["load_date"] = (
            f"coalesce(load_date, {backfill_literal}) AS load_date"
        )
    query = f"SELECT {', '.join(column_exprs.values())} FROM {version_table}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {name}{MONTHLY_REVENUE_SUFFIX} AS
        SELECT trunc(data_atend, 'month') AS mes, sum(receita) AS receita_total
        FROM {name} GROUP BY trunc(data_atend, 'month')""")
    # Retain the previous version for queries that are still being planned.
    spark.sql(f"DROP TABLE IF EXISTS {name}_v{max(table.version - 2, 0)}")
