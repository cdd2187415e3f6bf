"""Output folder for published reports, with one table per report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyward.filesystem import Folder
from tallyward.storage.formats import PARQUET, FileFormat
from tallyward.storage.versioned import VersionedTable

log = logging.getLogger(__name__)


class ReportFolder:
    """Publishes reports atomically, so readers never see a partially written version."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def names(self) -> list[str]:
        return Folder(self.spark, self.path).names()

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/{name}", file_format=self.file_format
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a report and read it back from storage. An empty report keeps its schema."""
        table = self.table(name)
        table.replace(rows)
        log.info("published %s in %s", name, *table.folders)
        return table.read()

    def read(self, name: str) -> DataFrame | None:
        """Return the latest version of a report, or None if it was never published."""
        table = self.table(name)
        return table.read() if table.exists else None
