"""Materialized intermediate tables for jobs whose steps each produce corpus-sized output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.filesystem import TemporaryFolder
from tallyward.session import session_settings
from tallyward.workspace import new_scratch_path

# Shuffle files are unused once a step is written, so delete them without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single value can be several megabytes, so keep row groups small and check their size often.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class ScratchTable:
    """A DataFrame materialized once to shared storage, so that it survives executor loss.

    As a context manager, it returns the materialized DataFrame and deletes its files on exit.
    """

    def __init__(self, df: DataFrame, label: str):
        spark = df.sparkSession
        self._folder = TemporaryFolder(spark, new_scratch_path(spark, label))
        path = f"{self._folder.path}/rows"
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_WRITE_OPTIONS).parquet(path)
        self.rows = spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()
