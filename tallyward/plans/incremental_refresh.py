"""Incrementally refresh the published detail and reports by reading only new files.

The job stores the latest version of each visit, its position in ingest order, and the names of the
processed files. A version only overwrites an earlier one, so a late-arriving file that sorts before
processed files gives the same result as a full refresh, and reprocessing a file is idempotent.
Files are marked as processed last, so an interrupted run can simply be retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.operators.enrich import clean_dimension
from tallyward.plans import publishing
from tallyward.plans.refresh import POSITION, read_intake, with_segments_and_extras
from tallyward.settings import Settings
from tallyward.sources.files import FileSet, list_folders
from tallyward.sources.inbox import is_delivery
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.upsert import Upsert
from tallyward.storage.versioned import VersionedTable
from tallyward.workspace import alongside, scratch_scope


@dataclass(frozen=True)
class IncrementalRun:
    files_read: int
    records_read: int
    detail: publishing.PublishedDetail


class IncrementalRefresh:
    """Refresh job with state under ``path``. Use a new path if the filters or recodings change."""

    def __init__(self, path: str, reports: ReportFolder, settings: Settings):
        self.reports, self.settings = reports, settings
        self.visits = VersionedTable(
            reports.spark, f"{path}/visits", month_of="data_atend"
        )
        self.files = VersionedTable(reports.spark, f"{path}/files")

    def run(self, inbox: str, dimension: DataFrame) -> IncrementalRun | None:
        """Ingest files that no completed run has read. If there are none, no-op and return None."""
        spark, reports = self.reports.spark, self.reports
        with scratch_scope(spark):
            files = self._new_files(inbox)
            if not files.count:
                return None
            dim_df = clean_dimension(dimension)
            with alongside(
                spark, lambda: reports.publish(publishing.DIMENSION_REPORT, dim_df)
            ) as dim_future:
                records_read = self._merge(files)
            headers = self.visits.properties["extra_headers"]
            detail_df = with_segments_and_extras(
                self.visits.read(), headers, dim_future.result()
            )
            published = publishing.publish_all(reports, detail_df, self.settings)
            self.files.append(files.listing)
        for table in (self.visits, self.files):
            table.merge_small_writes()
            table.free_space()
        return IncrementalRun(files.count, records_read, published)

    def _new_files(self, inbox: str) -> FileSet:
        folders = self.settings.folders
        listing_df = list_folders(self.reports.spark, inbox, folders).filter(
            is_delivery(folders)
        )
        if self.files.exists:
            listing_df = listing_df.join(self.files.read(), "file_path", "left_anti")
        return FileSet.of(inbox, listing_df)

    def _merge(self, files: FileSet) -> int:
        intake = read_intake(files, self.settings, ["extras", POSITION])
        headers = {
            *self.visits.properties.get("extra_headers", ()),
            *intake.counts.extra_headers,
        }
        upsert = Upsert(
            self.visits, intake.visits, intake.counts.months, version=POSITION
        )
        upsert.commit(extra_headers=sorted(headers))
        return intake.counts.row_count
