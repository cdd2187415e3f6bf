"""Tests for streaming recovery between commits and results that SQL cannot reproduce exactly."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tallyward.operators.cleaning import clean_for_reports
from tallyward.operators.filters import Filters
from tallyward.queries import sql_rules as sql
from tallyward.schema import DIMENSION_SCHEMA, FEED_SCHEMA
from tallyward.sources.tables import read_table
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.versioned import MAX_LIVE_WRITES, VersionedTable
from tallyward.streaming import live_revenue, monitoring
from tallyward.streaming.runner import (
    MicroBatch,
    read_landing_stream,
    run_available_now,
    start,
)
from tests.helpers import (
    NOW,
    collect_row_counts,
    collect_sorted_tuples,
    make_raw_feed,
    inject_commit_failure,
)
from tests.sql_check import connect_duckdb


class StreamHarness:
    """Manage the landing directory, checkpoint and tables of a single streaming job."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.folder = str(base_dir)
        self.monkeypatch = monkeypatch

    def land(self, df):
        df.write.mode("append").parquet(f"{self.folder}/landing")

    def land_feed(self, *row_overrides):
        self.land(make_raw_feed(self.spark, *row_overrides))

    def rows(self, schema=FEED_SCHEMA):
        return read_landing_stream(self.spark, f"{self.folder}/landing", schema)

    def table(self, name):
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def run(self, writer):
        run_available_now(self.spark, writer, f"{self.folder}/progress")

    def crash(self, writer, failing_table):
        inject_commit_failure(self.monkeypatch, failing_table)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run(writer)
        self.monkeypatch.undo()


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


@pytest.mark.parametrize("failing", ["totals", "versions"])
def test_correction_updates_live_revenue_exactly_once(spark, stream, failing):
    ledger = live_revenue.RevenueLedger(spark, f"{stream.folder}/ledger")
    reports = ReportFolder(spark, f"{stream.folder}/reports")
    views = {
        "months": live_revenue.revenue_by_month,
        "insurers": live_revenue.leading_insurers,
    }
    stream.land_feed({"seq": 5}, {"seq": 6, "cliente_id": "2", "operadora": "OpB"})
    writer = live_revenue.build_live_revenue_writer(
        stream.rows(), Filters(), ledger, reports, views
    )
    stream.run(writer)
    assert reports.read("insurers").collect() == [(1, "OpA", 1, 10), (2, "OpB", 1, 10)]

    correction = {"seq": 7, "operadora": None, "receita": "-4"}
    stream.land_feed(correction, {"seq": 1, "cliente_id": "2", "receita": "999"})
    stream.crash(writer, getattr(ledger, failing))
    stream.run(writer)
    assert reports.read("insurers").collect() == [(1, "OpB", 1, 10), (2, None, 1, -4)]
    assert reports.read("months").collect() == [("2024-01", 2, 6, 2)]


def test_ledger_size_does_not_grow_with_batch_count(spark, tmp_path):
    ledger = live_revenue.RevenueLedger(spark, str(tmp_path))
    for batch_id in range(30):
        row = {
            "seq": batch_id,
            "cliente_id": str(batch_id % 2),
            "receita": str(batch_id),
        }
        ledger.record(
            MicroBatch(clean_for_reports(make_raw_feed(spark, row)), "stream", batch_id)
        )
    assert live_revenue.revenue_by_month(ledger.totals.read()).collect() == [
        ("2024-01", 2, 57, 28)
    ]
    assert len(list(tmp_path.glob("*/data/*"))) <= MAX_LIVE_WRITES + 1
    assert ledger.versions.read().count() <= 2 * MAX_LIVE_WRITES
    manifest_sizes = [
        path.stat().st_size
        for path in sorted(tmp_path.glob("versions/versions/*.json"))
    ]
    assert max(manifest_sizes) <= manifest_sizes[MAX_LIVE_WRITES] + 1


def test_streaming_audit_republishes_after_each_batch(spark, stream):
    reports = ReportFolder(spark, f"{stream.folder}/reports")
    stream.land_feed({"qtde": "-1"}, {"received_at": datetime(2030, 1, 1)})
    writer = monitoring.build_daily_audit_writer(stream.rows(), reports)
    query = start(spark, writer, f"{stream.folder}/progress")
    try:
        query.processAllAvailable()
        initial_row = min(collect_row_counts(reports.read(monitoring.DAILY_AUDIT)))
        stream.land_feed({"qtde": "-1", "data_atend": None}, {"preco_unitario": "-1,5"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert initial_row == ("sistema", date(2024, 3, 1), 1, 0, 1, 0)
    assert min(collect_row_counts(reports.read(monitoring.DAILY_AUDIT))) == (
        *initial_row[:2],
        3,
        1,
        1,
        0,
    )


def test_alerts_are_deduplicated_per_visit_across_restarts(spark, stream):
    alerts_path = f"{stream.folder}/alerts"
    below_threshold = {"seq": 2, "cliente_id": None, "receita": "9.9999"}
    for batch in (
        [{"seq": 1}, below_threshold],
        [{"seq": 3}, {"seq": 4, "cliente_id": None}],
        [below_threshold],
    ):
        stream.land_feed(*batch)
        stream.run(
            monitoring.build_high_value_alerts_writer(
                stream.rows(), Decimal(10), alerts_path
            )
        )
    assert collect_sorted_tuples(spark.read.parquet(alerts_path), "seq") == [(1,), (4,)]
