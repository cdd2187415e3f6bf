"""A monthly totals table, maintained incrementally on upsert without rescanning the visits."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.operators.joins import null_safe_join
from tallyward.operators.merge import compute_monthly_deltas
from tallyward.operators.ranking import sum_revenue
from tallyward.operators.validation import (
    ValidationResult,
    filter_accepted_rows,
    group_accepted_batches,
    get_affected_months,
)
from tallyward.schema import MONEY_SUM_TYPE
from tallyward.settings import LoadMode
from tallyward.storage.versioned import VersionedTable
from tallyward.storage.visit_store import VisitStore
from tallyward.workspace import alongside, materialize, run_concurrently, scratch_scope


class MonthlyTotalsTable:
    """Monthly row counts and revenue for ``store``, materialized at ``path``.

    The table records the store version it reflects. If it is stale, after a failure between the
    two commits or a load that bypassed it, it is recomputed before use.
    """

    def __init__(self, store: VisitStore, path: str):
        self.store = store
        self.table = VersionedTable(store.spark, path, month_of="mes")

    def read(self) -> DataFrame:
        self._catch_up()
        return self.table.read()

    def upsert(
        self,
        staged_df: DataFrame,
        load_time: datetime,
        batches_per_commit: int | None = 1,
    ) -> DataFrame:
        """Merge batches into the store and update the totals of the affected months only.

        Both tables are committed after each batch, so earlier batches survive a failure. Increase
        ``batches_per_commit``, or pass None for all, to process a backlog with fewer rewrites.

        Returns each affected month's totals and revenue delta after each accepted batch.
        """
        results, _ = run_concurrently(
            self.store.spark,
            lambda: self.store.validate(staged_df, LoadMode.MERGE),
            self._catch_up,
        )
        groups = group_accepted_batches(results, batches_per_commit)
        if not groups:
            return self._steps(staged_df, [])
        return reduce(
            DataFrame.union,
            (self._commit(staged_df, group, load_time) for group in groups),
        )

    def _steps(
        self, staged_df: DataFrame, batches: list[ValidationResult]
    ) -> DataFrame:
        months = get_affected_months(batches)
        deltas_df = compute_monthly_deltas(
            self.store.read(months), filter_accepted_rows(staged_df, batches)
        )
        return _compute_running_totals(deltas_df, self.table.read(months))

    def _commit(
        self, staged_df: DataFrame, batches: list[ValidationResult], load_time: datetime
    ) -> DataFrame:
        store = self.store
        running_totals_df = self._steps(staged_df, batches)
        with (
            alongside(
                store.spark, lambda: materialize(running_totals_df, "months")
            ) as totals_future,
            scratch_scope(store.spark),
        ):
            store.apply(staged_df, batches, LoadMode.MERGE, load_time)
        latest = [
            F.max_by(name, "batch_id").alias(name)
            for name in ("row_count", "receita_total")
        ]
        totals_df = totals_future.result().groupBy("mes").agg(*latest)
        self.table.replace_months(totals_df, store_version=store.table.version)
        return totals_future.result()

    def _catch_up(self) -> None:
        if self.table.properties.get("store_version") != self.store.table.version:
            by_month = self.store.read().groupBy(month_start("data_atend").alias("mes"))
            totals_df = by_month.agg(
                F.count("*").alias("row_count"), sum_revenue().alias("receita_total")
            )
            self.table.replace(totals_df, store_version=self.store.table.version)


def _compute_running_totals(
    deltas_df: DataFrame, previous_totals_df: DataFrame
) -> DataFrame:
    window = Window.partitionBy("mes").orderBy("batch_id")
    total = zero_if_null("receita_total") + F.sum("receita_change").over(window).cast(
        MONEY_SUM_TYPE
    )
    return null_safe_join(deltas_df, previous_totals_df, ["mes"], "left").select(
        "batch_id",
        "mes",
        (zero_if_null("row_count") + F.sum("rows_added").over(window)).alias(
            "row_count"
        ),
        total.cast(MONEY_SUM_TYPE).alias("receita_total"),
        F.col("receita_change").cast(MONEY_SUM_TYPE),
    )
