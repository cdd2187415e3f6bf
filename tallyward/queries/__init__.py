"""Jobs and reports exposed as ``(spark, data_dir)`` functions that run against a data directory.

The data directory contains the Parquet tables listed in ``tallyward.sources.tables`` and is
read-only: jobs that write use copies in scratch space. If a result can be expressed in SQL, the
``<FUNCTION>_SQL`` constant next to the function defines the equivalent DuckDB query, and the tests
verify that both return the same result.
"""
