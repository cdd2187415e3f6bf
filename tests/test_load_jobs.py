"""Tests for the bulk loader, table setup, load log, monthly totals table and backfill."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import pytest

from tallyward.plans.backfill import Backfill
from tallyward.plans.bulk_load import LoadReport, bulk_load
from tallyward.plans.monthly_table import MonthlyTotalsTable
from tallyward.plans.table_setup import MigrationReport, create_table, migrate
from tallyward.settings import LoadMode, Settings
from tallyward.storage.load_log import LoadLog, LogEntry
from tallyward.storage.visit_store import VisitStore
from tests.helpers import (
    CSV_HEADER,
    NOW,
    Stopped,
    collect_sorted_tuples,
    make_raw_feed,
    make_staged_visits,
    inject_commit_failure,
    make_stored_visits,
    visit,
    write_files,
)

JANUARY, JUNE = date(2024, 1, 1), date(2024, 6, 1)


@pytest.fixture
def store(spark, tmp_path):
    return VisitStore(spark, str(tmp_path / "visits"))


@pytest.fixture
def load_log(spark, tmp_path):
    return LoadLog(spark, str(tmp_path / "log"))


@pytest.mark.parametrize(
    ("argument", "setting", "mode"),
    [
        ("truncate", "merge", LoadMode.TRUNCATE),
        (None, "MERGE", LoadMode.MERGE),
        (None, "unheard of", LoadMode.APPEND),
        (None, None, LoadMode.APPEND),
    ],
)
def test_load_mode_precedence(argument, setting, mode):
    assert LoadMode.choose(argument, setting) is mode


def test_bulk_load_reports_row_counts_and_rejects_duplicate_append(
    spark, store, tmp_path
):
    csv_text = f'{CSV_HEADER}\n5/2/2024,,,P1,A,"2,9",10,SP,\n2024-02-05 10:00:00,1,O,P,A,1,1,SP,1\n'
    inbox = write_files(tmp_path / "inbox", {"operadoras/a.csv": csv_text})
    assert bulk_load(inbox, store, NOW) == LoadReport(LoadMode.APPEND, 2, 1, 1, None)
    append_report = bulk_load(inbox, store, NOW)
    assert (append_report.rows_persisted, append_report.rejection) == (
        0,
        "visit keys already in the table",
    )
    merge_report = bulk_load(inbox, store, NOW, settings=Settings(load_mode="merge"))
    assert merge_report.rows_persisted == 1
    assert store.read().collect() == [
        (1, date(2024, 2, 5), "", "N/A", "P1", "A", 2, 10, 20, NOW)
    ]


def test_migration_backfills_load_date_once_without_rewriting_files(
    spark, store, load_log
):
    store.adopt(make_stored_visits(spark, visit("earlier table")))
    rejected_df = create_table(
        store, make_stored_visits(spark, visit("a"), visit("b"), visit("c" + " " * 50))
    )
    assert [row.id for row in rejected_df.collect()] == [30]
    assert "load_date" not in store.read().columns
    original_files = store.read().inputFiles()
    next_day = NOW + timedelta(days=1)

    assert migrate(store, load_log, NOW) == MigrationReport(True, True, 0)
    assert migrate(store, load_log, next_day) == MigrationReport(False, False, 0)
    assert store.read().inputFiles() == original_files
    assert load_log.read().isEmpty()
    assert spark.sql("SELECT * FROM monthly_revenue").collect() == [(JANUARY, 20)]

    store.load(
        make_staged_visits(spark, [visit("b"), visit("d")]), LoadMode.MERGE, next_day
    )
    assert collect_sorted_tuples(store.read(), "id", "load_date") == [
        (10, NOW),
        (20, next_day),
        (21, next_day),
    ]
    assert spark.sql("SELECT * FROM monthly_revenue").collect() == [(JANUARY, 30)]


def test_migration_reports_duplicate_keys(spark, store, load_log):
    create_table(store, make_stored_visits(spark, visit(None), visit(None)))
    report = migrate(store, load_log, NOW)
    assert (
        report.repeated_keys == 1
        and report.added_load_date
        and store.read().count() == 2
    )
    assert report.repeats.collect() == [(date(2024, 1, 10), None, "P1", 2)]


def test_load_log_appends_without_rewriting_existing_files(spark, load_log):
    load_log.append([LogEntry(2, 2, Decimal("-1.005"), "first")], NOW)
    old_files = set(load_log.read().inputFiles())
    reopened_log = LoadLog(spark, load_log.table.path)
    reopened_log.append([LogEntry(3, 0, None, "second")], NOW)
    assert collect_sorted_tuples(reopened_log.read(), "id", "p90_receita") == [
        (1, Decimal("-1.01")),
        (2, None),
    ]
    assert old_files < set(reopened_log.read().inputFiles())


@pytest.mark.parametrize("per_commit", [1, 2, None])
def test_monthly_table_rewrites_only_affected_partitions(
    spark, store, tmp_path, per_commit
):
    store.adopt(make_stored_visits(spark, visit("a", 10), visit("z", 7, day=JUNE)))
    monthly_table = MonthlyTotalsTable(store, str(tmp_path / "monthly"))
    june_files = {
        file for file in monthly_table.read().inputFiles() if "2024-06" in file
    }
    batches = [visit("a", None), visit("b", 5)], [visit("x")] * 2, [visit("b", 6)]
    changes_df = monthly_table.upsert(
        make_staged_visits(spark, *batches, [visit("n", 1, day=None)]), NOW, per_commit
    )
    assert collect_sorted_tuples(changes_df, *changes_df.columns) == [
        (1, JANUARY, 2, 5, -5),
        (3, JANUARY, 2, 6, 1),
        (4, None, 1, 1, 1),
    ]
    totals_df = monthly_table.read()
    assert collect_sorted_tuples(totals_df, *totals_df.columns) == [
        (None, 1, 1),
        (JANUARY, 2, 6),
        (JUNE, 1, 7),
    ]
    assert june_files and june_files < set(totals_df.inputFiles())


def test_monthly_table_commits_totals_after_each_batch(spark, store, tmp_path):
    monthly_table = MonthlyTotalsTable(store, str(tmp_path / "monthly"))
    snapshots = []
    monthly_table.table.after_commit.append(
        lambda: snapshots.append(monthly_table.table.read().collect())
    )
    batches = [visit("a", 3)], [visit("x")] * 2, [visit("a", 4), visit("b", 1)]
    monthly_table.upsert(make_staged_visits(spark, *batches), NOW)
    assert snapshots == [[], [(JANUARY, 1, 3)], [(JANUARY, 2, 5)]]
    assert (
        monthly_table.upsert(make_staged_visits(spark, [visit("x")] * 2), NOW).isEmpty()
        and len(snapshots) == 3
    )


def test_monthly_table_recovers_after_commit_failure(
    spark, store, tmp_path, monkeypatch
):
    monthly_table = MonthlyTotalsTable(store, str(tmp_path / "monthly"))
    assert monthly_table.read().isEmpty()
    inject_commit_failure(monkeypatch, monthly_table.table)
    with pytest.raises(Stopped):
        monthly_table.upsert(make_staged_visits(spark, [visit("a", 3)]), NOW)
    assert MonthlyTotalsTable(store, monthly_table.table.path).read().collect() == [
        (JANUARY, 1, 3)
    ]


@pytest.fixture
def three_quarters(spark):
    return make_raw_feed(
        spark,
        {"seq": 9, "received_at": datetime(2024, 3, 31, 23, 59, 59), "receita": "1"},
        {"seq": 4, "received_at": datetime(2024, 4, 1), "data_atend": "junk"},
        {"seq": 3, "received_at": datetime(2024, 10, 1), "receita": "3"},
        {"seq": 2, "received_at": datetime(2024, 12, 1), "receita": "2"},
        {"seq": 1, "received_at": datetime(2024, 12, 1), "cliente_id": None},
    )


def assert_backfill_completes(spark, path, feed_df):
    backfill = Backfill(spark, path)
    journal_df = backfill.run(feed_df)
    assert collect_sorted_tuples(journal_df, *journal_df.columns) == [
        (date(2024, 1, 1), 1, 1, 0, 1),
        (date(2024, 4, 1), 1, 0, 0, 1),
        (date(2024, 10, 1), 3, 1, 1, 2),
    ]
    assert collect_sorted_tuples(backfill.visits.read(), "cliente_id", "receita") == [
        (None, 10),
        ("1", 3),
    ]
    assert backfill.visits.version == backfill.journal.version == 3


@pytest.mark.parametrize("runs_written", [0, 1, 3])
def test_backfill_resumes_between_data_write_and_journal_entry(
    spark, tmp_path, three_quarters, runs_written
):
    list(islice(Backfill(spark, str(tmp_path)).steps(three_quarters), runs_written))
    assert_backfill_completes(spark, str(tmp_path), three_quarters)


def test_backfill_resumes_after_commit_failure(
    spark, tmp_path, three_quarters, monkeypatch
):
    failing_backfill = Backfill(spark, str(tmp_path))
    inject_commit_failure(monkeypatch, failing_backfill.visits)
    with pytest.raises(Stopped):
        failing_backfill.run(three_quarters)
    assert_backfill_completes(spark, str(tmp_path), three_quarters)


def test_backfill_rerun_processes_only_later_quarters(spark, tmp_path, three_quarters):
    Backfill(spark, str(tmp_path)).run(three_quarters.filter("seq = 9"))
    for _ in range(2):
        assert_backfill_completes(spark, str(tmp_path), three_quarters)


def test_insert_only_quarter_does_not_rewrite_files(spark, tmp_path):
    feed_df = make_raw_feed(
        spark, {}, {"received_at": datetime(2024, 7, 1), "cliente_id": "2"}
    )
    backfill = Backfill(spark, str(tmp_path))
    files_before, files_after = (
        set(backfill.visits.read().inputFiles()) for _ in backfill.steps(feed_df)
    )
    assert files_before < files_after and backfill.visits.unused_folders() == []
