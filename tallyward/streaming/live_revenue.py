"""Streaming revenue totals in which corrections supersede earlier records, however late they are.

Spark cannot chain "latest version per visit" and "sum per month" in one streaming query, because
the second aggregation would have to retract output of the first. The versions seen so far are
therefore stored in a ledger table. Each micro-batch looks up only its own visits there, by month
and key bucket, and applies signed adjustments to a small totals table. It then appends its own
versions. Small writes are compacted and deduplicated to one version per visit as they accumulate,
so the ledger grows with the number of visits rather than the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyward.functions.dates import month_label, month_start
from tallyward.operators.cleaning import clean_for_reports
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.filters import Filters
from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import top_by_revenue
from tallyward.reports.rankings import RANKING_TOP_N
from tallyward.schema import AMOUNT_SUM_TYPE, VISIT_KEY
from tallyward.storage.layouts import MONTH_PARTITION_COLUMN
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.versioned import VersionedTable
from tallyward.streaming.runner import MicroBatch, build_foreach_batch_writer

_VERSION_COLUMNS = ("seq", "operadora", "receita")
_NUM_BUCKETS = 1024


class RevenueLedger:
    """Stores each batch's latest version of each visit, plus totals by month and insurer."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(spark, f"{path}/versions", month_of="data_atend")
        self.totals = VersionedTable(spark, f"{path}/totals")

    def record(self, batch: MicroBatch) -> None:
        """Apply a micro-batch of cleaned rows idempotently.

        The totals are committed before the versions, so whichever step a replay has to repeat
        still sees the versions table as it was before the batch.
        """
        if not batch.is_new_to(self.versions):
            return
        staged = self.versions.stage(
            _get_latest_versions(batch.rows), _cluster_by_bucket
        )
        if batch.is_new_to(self.totals):
            incoming = self.versions.scan(staged)
            existing = (
                self.versions.read(staged.folders)
                if self.versions.exists
                else incoming.limit(0)
            )
            entries = _build_adjustment_entries(
                incoming, _filter_to_affected_buckets(existing, incoming)
            )
            if self.totals.exists:
                entries = entries.unionByName(self.totals.read())
            self.totals.replace(
                _aggregate_entries(entries, "mes", "operadora"), **batch.mark
            )
        self.versions.append(staged, **batch.mark)
        self.versions.merge_small_writes(_cluster_by_bucket, _get_latest_versions)
        for table in (self.versions, self.totals):
            table.free_space()


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64(*VISIT_KEY), F.lit(_NUM_BUCKETS)).cast("int")
    return deduplicate_visits(rows, "seq", _VERSION_COLUMNS).withColumn(
        "bucket", bucket
    )


def _cluster_by_bucket(versions: DataFrame) -> DataFrame:
    """Sort by month and bucket so that lookups can skip pages using Parquet statistics."""
    return versions.hint("rebalance", MONTH_PARTITION_COLUMN).sortWithinPartitions(
        MONTH_PARTITION_COLUMN, "bucket"
    )


def _filter_to_affected_buckets(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    buckets = incoming.agg(F.collect_set("bucket")).first()[0]
    return (
        existing
        if len(buckets) == _NUM_BUCKETS
        else existing.filter(F.col("bucket").isin(buckets))
    )


def _build_adjustment_entries(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Build signed deltas that count incoming rows, add newer versions and retract replaced ones."""
    previous = (
        null_safe_join(existing, incoming.select(*VISIT_KEY), VISIT_KEY, "left_semi")
        .groupBy(*VISIT_KEY)
        .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("previous"))
    )
    return (
        null_safe_join(incoming, previous, VISIT_KEY, "left")
        .withColumn("wins", F.expr("int(previous IS NULL OR seq > previous.seq)"))
        .withColumn("reverses", F.expr("if(previous IS NULL, 0, wins)"))
        .withColumn("mes", month_start("data_atend"))
        .selectExpr(
            "mes",
            """stack(2,
                operadora, versions, wins, wins * receita,
                previous.operadora, 0L, -reverses, -reverses * previous.receita
            ) AS (operadora, arrivals, visit_count, receita)""",
        )
        .filter("arrivals != 0 OR visit_count != 0")
    )


def _aggregate_entries(entries: DataFrame, *group_columns: str) -> DataFrame:
    return entries.groupBy(*group_columns).agg(
        F.sum("arrivals").alias("arrivals"),
        F.sum("visit_count").alias("visit_count"),
        F.sum(F.zeroifnull("receita")).cast(AMOUNT_SUM_TYPE).alias("receita"),
    )


def revenue_by_month(totals: DataFrame) -> DataFrame:
    return _aggregate_entries(totals, "mes").select(
        month_label("mes").alias("mes"),
        "visit_count",
        "receita",
        F.expr("arrivals - visit_count").alias("duplicates_removed"),
    )


def leading_insurers(totals: DataFrame, count: int = RANKING_TOP_N) -> DataFrame:
    """Rank the top insurers by revenue, excluding any whose visits were all reassigned."""
    active_insurers = _aggregate_entries(totals, "operadora").filter("visit_count > 0")
    top_insurers = top_by_revenue(active_insurers, "operadora", count)
    return top_insurers.select("rank_no", "operadora", "visit_count", "receita")


def build_live_revenue_writer(
    raw_stream: DataFrame,
    filters: Filters,
    ledger: RevenueLedger,
    reports: ReportFolder,
    report_builders: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataStreamWriter:
    """Build a stream writer that updates the ledger and republishes each report per micro-batch."""

    def process_batch(batch: MicroBatch) -> None:
        ledger.record(batch)
        for name, build_report in report_builders.items():
            reports.publish(name, build_report(ledger.totals.read()))

    filtered = filters.apply(clean_for_reports(raw_stream))
    return build_foreach_batch_writer(
        filtered.select(*VISIT_KEY, *_VERSION_COLUMNS), process_batch
    )
