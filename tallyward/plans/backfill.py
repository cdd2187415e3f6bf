"""Resumable backfill from the raw feed, one arrival quarter at a time, tracked in a journal.

Each run commits its rows and metrics atomically, then writes its journal entry. If the job fails
in between, the restart reads the metrics from the table properties and journals them without
reloading the run. No run is skipped or repeated, and the journal matches an uninterrupted job's.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.dates import month_partition
from tallyward.operators.cleaning import repair_amounts, coerce_fields
from tallyward.operators.dedup import deduplicate_visits
from tallyward.schema import DETAIL_COLUMNS, VISIT_KEY
from tallyward.sources.tables import create_local_table
from tallyward.storage.layouts import unshuffled
from tallyward.storage.upsert import Upsert
from tallyward.storage.versioned import ROWS_PER_FILE, VersionedTable
from tallyward.workspace import scratch_scope

JOURNAL_SCHEMA = (
    "quarter_start date, linhas_lidas bigint, inserted_keys bigint, updated_keys bigint, "
    "table_rows bigint"
)


class Backfill:
    """A backfill job that keeps all of its state in three tables under ``path``.

    ``rows_per_file`` sets the granularity at which updated visits are rewritten.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.runs = VersionedTable(spark, f"{path}/runs", month_of="quarter_start")
        self.visits = VersionedTable(
            spark, f"{path}/visits", month_of="data_atend", rows_per_file=rows_per_file
        )
        self.journal = VersionedTable(spark, f"{path}/journal")

    def run(self, feed_df: DataFrame) -> DataFrame:
        """Start or resume the backfill, and return the journal when it is complete."""
        for _ in self.steps(feed_df):
            continue
        if not self.journal.exists:
            self.journal.replace(create_local_table(self.spark, [], JOURNAL_SCHEMA))
        return self.journal.read()

    def steps(self, feed_df: DataFrame) -> Iterator[date]:
        """Process the pending quarters, yielding each between its commit and its journal entry.

        Abandoning the iterator at a yield is the worst-case interruption for the job.
        """
        if not self._open_runs():
            self._prepare_runs(feed_df)
        for run in self._open_runs():
            quarter = date.fromisoformat(run["quarter"])
            if self.visits.properties.get("quarter") != run["quarter"]:
                self._load(**run)
            yield quarter
            entry = (quarter, *self.visits.properties["figures"])
            self.journal.append(
                create_local_table(self.spark, [entry], JOURNAL_SCHEMA),
                quarter=run["quarter"],
            )

    def _open_runs(self) -> list[dict]:
        checkpoint = self.journal.properties.get("quarter", "")
        return [
            run
            for run in self.runs.properties.get("runs", [])
            if run["quarter"] > checkpoint
        ]

    def _prepare_runs(self, feed_df: DataFrame) -> None:
        """Clean and deduplicate all pending quarters in one pass to avoid a scan per quarter."""
        quarter = F.trunc(F.col("received_at").cast("date"), "quarter")
        if checkpoint := self.journal.properties.get("quarter"):
            next_quarter = F.add_months(F.lit(checkpoint), 3).cast("timestamp_ntz")
            feed_df = feed_df.filter(F.col("received_at") >= next_quarter)
        deduplicated_df = deduplicate_visits(
            coerce_fields(feed_df),
            order="seq",
            values=[name for name in DETAIL_COLUMNS if name not in VISIT_KEY],
            within=[quarter.alias("quarter_start")],
            only=F.col("data_atend").isNotNull(),
        )
        staged = self.runs.stage(
            repair_amounts(deduplicated_df), unshuffled, sort=False
        )
        runs_df = (
            self.runs.scan(staged)
            .groupBy(F.col("quarter_start").cast("string").alias("quarter"))
            .agg(
                F.sum("versions").alias("rows_read"),
                F.count_if("kept").alias("keys"),
                F.collect_set(
                    F.when(F.col("kept"), month_partition("data_atend"))
                ).alias("months"),
            )
        )
        self.runs.replace(
            staged, runs=[run.asDict() for run in sorted(runs_df.collect())]
        )

    def _load(self, quarter: str, rows_read: int, keys: int, months: list[str]) -> None:
        """Upsert one quarter into the affected months and commit its metrics with the rows."""
        incoming_df = (
            self.runs.read([quarter[:7]]).filter("kept").select(*DETAIL_COLUMNS)
        )
        with scratch_scope(self.spark):
            upsert = Upsert(self.visits, incoming_df, months)
            table_rows = self.visits.properties.get("table_rows", 0) + upsert.inserted
            metrics = [rows_read, upsert.inserted, keys - upsert.inserted, table_rows]
            upsert.commit(quarter=quarter, figures=metrics, table_rows=table_rows)
