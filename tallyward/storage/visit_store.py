"""The visits table: one row per visit key, partitioned by service month.

The visit key includes the date, so a row never moves between partitions. A load reads only the
affected months and rewrites only the files that contain an updated row. Every load is validated
first and committed atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyward.functions.dates import UNDATED_PARTITION, timestamp_literal
from tallyward.operators.filters import Filters
from tallyward.operators.merge import assign_ids, compact_batches
from tallyward.operators.validation import (
    ValidationResult,
    filter_accepted_rows,
    as_single_batch,
    validate_batches,
    group_accepted_batches,
    get_single_result,
    reject_cross_batch_duplicates,
    reject_existing_keys,
    log_rejections,
    get_affected_months,
)
from tallyward.schema import STORED_SCHEMA, VISIT_COLUMNS
from tallyward.settings import LoadMode
from tallyward.sources.tables import create_local_table
from tallyward.storage import layouts
from tallyward.storage.sql_views import validate_view_name, update_views
from tallyward.storage.upsert import Upsert
from tallyward.storage.versioned import ROWS_PER_FILE, VersionedTable
from tallyward.workspace import alongside, scratch_scope


class VisitStore:
    """The visits table at ``path``. Reads return an empty DataFrame until the first load.

    ``rows_per_file`` bounds write amplification: updating one row rewrites at most that many rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.table = VersionedTable(
            spark, path, "data_atend", rows_per_file=rows_per_file
        )
        self.table.after_commit.append(self._update_views)

    @property
    def last_id(self) -> int:
        return self.table.properties.get("last_id", 0)

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        if not self.table.exists:
            return create_local_table(self.spark, [], STORED_SCHEMA)
        visits = self.table.read(months)
        if backfill_date := self.table.properties.get("backfilled_load_date"):
            load_date = F.coalesce(
                "load_date", timestamp_literal(datetime.fromisoformat(backfill_date))
            )
            return visits.withColumn("load_date", load_date)
        return visits

    def read_period(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read the visits in an inclusive date range, scanning only the matching partitions."""
        if start is None and end is None:
            return self.read()
        start_month = (start or date.min).isoformat()[:7]
        end_month = (end or date.max).isoformat()[:7]
        months = [
            m
            for m in self.table.months
            if m != UNDATED_PARTITION and start_month <= m <= end_month
        ]
        return Filters(start, end).apply(self.read(months))

    def follow(self, callback: Callable[[DataFrame], None]) -> None:
        """Call ``callback`` with the visits now and after each commit made through this store."""
        self.table.after_commit.append(lambda: callback(self.read()))
        callback(self.read())

    def serve(self, name: str) -> None:
        """Expose the visits to all SQL sessions as the views ``name`` and ``name_monthly_revenue``.

        The name is stored as a table property, so later commits from any job update the views.
        They outlive the application if its catalog is persistent.
        """
        self.table.extend_schema(
            self.read(months=()).schema, served_as=validate_view_name(name)
        )

    def adopt(self, visits: DataFrame, clustered: bool = False) -> None:
        """Overwrite the table with rows that already have ids, storing them unchanged."""
        with alongside(self.spark, visits.agg(F.max("id")).first) as max_id_future:
            layout = (
                layouts.clustered
                if clustered
                else layouts.compact_small_months_layout(visits)
            )
            snapshot = self.table.stage(visits, layout, sort=clustered)
        last_id = max_id_future.result()[0] or 0
        self.table.replace(
            snapshot, last_id=last_id, backfilled_load_date=None, clustered=clustered
        )

    def rewrite(self, visits: DataFrame) -> None:
        """Overwrite the table with a modified copy of its rows. Assigned ids are never reused."""
        layout = self._clustering or layouts.balanced_layout(visits)
        self.table.replace(self.table.stage(visits, layout))

    def add_column(self, name: str, data_type: str, **properties) -> bool:
        """Add a column if it is missing, without rewriting data. Return whether it was added."""
        schema = self.read(months=()).schema
        if name in schema.names:
            return False
        self.table.extend_schema(
            schema.add(name, DataType.fromDDL(data_type)), **properties
        )
        return True

    def add_load_date(self, clock: datetime) -> bool:
        """Add ``load_date`` if it is missing. Existing rows default to ``clock`` on read."""
        return self.add_column(
            "load_date", "timestamp_ntz", backfilled_load_date=clock.isoformat()
        )

    def cluster(self, months: Collection[str] | None = None) -> None:
        """Z-order month partitions so that lookups by insurer or procedure skip most files.

        Subsequent loads write with the same clustering.
        """
        snapshot = self.table.stage(self.read(months), layouts.clustered)
        self.table.replace_months(snapshot, clustered=True)

    def merge_small_writes(self) -> None:
        """Run ``VersionedTable.merge_small_writes`` with the table's layout."""
        self.table.merge_small_writes(self._clustering or layouts.rebalanced)

    def load(
        self,
        visits: DataFrame,
        mode: LoadMode,
        clock: datetime,
        prior_result: ValidationResult | None = None,
    ) -> ValidationResult:
        """Load one batch atomically. An empty batch is a no-op in every mode.

        Pass ``prior_result`` to skip the in-batch key and length checks if they have already run.
        """
        if prior_result and not prior_result.row_count:
            return prior_result
        batch = as_single_batch(visits)
        return get_single_result(
            self.load_batches(batch, mode, clock, prior_result and [prior_result])
        )

    def load_batches(
        self,
        staged: DataFrame,
        mode: LoadMode,
        clock: datetime,
        prior_results: list[ValidationResult] | None = None,
        batches_per_commit: int | None = None,
    ) -> list[ValidationResult]:
        """Load the batches in ``staged`` in ascending ``batch_id`` order, skipping rejected ones.

        By default all batches share one commit, which rewrites each file at most once. With
        ``batches_per_commit``, intermediate commits are visible to readers and survive a failure.
        """
        with scratch_scope(self.spark):
            results = self.validate(staged, mode, prior_results)
            for group in group_accepted_batches(results, batches_per_commit):
                self.apply(staged, group, mode, clock)
        return results

    def validate(
        self,
        staged: DataFrame,
        mode: LoadMode,
        prior_results: list[ValidationResult] | None = None,
    ) -> list[ValidationResult]:
        """Validate the staged batches and log the reason for each rejection."""
        results = prior_results or validate_batches(staged)
        if LoadMode(mode) is LoadMode.APPEND:
            if months := get_affected_months(results).intersection(self.table.months):
                results = reject_existing_keys(staged, self.read(months), results)
            results = reject_cross_batch_duplicates(staged, results)
        log_rejections(results)
        return results

    def apply(
        self,
        staged: DataFrame,
        results: list[ValidationResult],
        mode: LoadMode,
        clock: datetime,
    ) -> None:
        """Write the accepted batches.

        The result is the same as loading them sequentially, but they are combined into one write,
        so each file is rewritten once regardless of how many batches touch it. Only the visit
        columns are taken from a batch; the store assigns ids and load dates.
        """
        mode = LoadMode(mode)
        accepted = [result for result in results if result.accepted]
        if mode is LoadMode.TRUNCATE:
            accepted = accepted[-1:]
        if not accepted:
            return
        changes = filter_accepted_rows(staged, accepted).select(
            "batch_id", *VISIT_COLUMNS
        )
        if mode is LoadMode.MERGE and len(accepted) > 1:
            changes = compact_batches(changes)
        changes = changes.withColumnRenamed("batch_id", "first_batch")
        changes = changes.withColumn("load_date", timestamp_literal(clock))
        layout = self._clustering or layouts.unshuffled
        if mode is LoadMode.MERGE:
            self.upsert(changes, get_affected_months(accepted))
        elif mode is LoadMode.APPEND:
            rows, last_id = self._new_rows(changes, self.last_id)
            self.table.append(self.table.stage(rows, layout), last_id=last_id)
        else:
            rows, last_id = self._new_rows(changes, 0)
            self.table.replace(self.table.stage(rows, layout), last_id=last_id)

    def upsert(
        self,
        changes: DataFrame,
        months: Collection[str],
        version: str | None = None,
        **properties,
    ) -> None:
        """Upsert valid rows with unique keys, all within ``months``. Matched rows keep their id.

        If ``version`` names a column, a change only overwrites a row with a lower value in it.
        """
        schema = self.read(months=()).schema
        upsert = Upsert(self.table, changes.drop("id"), months, version, schema)
        inserts, last_id = upsert.inserts, self.last_id
        if upsert.inserted:
            inserts, last_id = self._new_rows(inserts, last_id)
        upsert.commit(inserts, self._clustering, last_id=last_id, **properties)

    @property
    def _clustering(self) -> layouts.Layout | None:
        return layouts.clustered if self.table.properties.get("clustered") else None

    def _update_views(self) -> None:
        if name := self.table.properties.get("served_as"):
            update_views(self.table, name)

    def _new_rows(self, visits: DataFrame, id_offset: int) -> tuple[DataFrame, int]:
        """Assign ids and align to the table schema. Return the rows and the last assigned id."""
        with_ids = assign_ids(visits, id_offset)
        empty = self.read(months=())
        rows = empty.unionByName(with_ids.rows, allowMissingColumns=True).select(
            *empty.columns
        )
        return rows, id_offset + with_ids.count
