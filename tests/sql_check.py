"""Helpers for comparing Spark results with reference SQL run in DuckDB on a data directory."""

from collections import Counter
from pathlib import Path

import duckdb

from tallyward.sources.tables import TABLE_SCHEMAS, table_path

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _count_normalized_rows(rows):
    """Count the occurrences of each row, rounding floats to 11 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame matches the query's column names, types and rows, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(query)
    types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    assert df.dtypes == [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    actual_rows = _count_normalized_rows(df.collect())
    expected_rows = _count_normalized_rows(expected.fetchall())
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )
