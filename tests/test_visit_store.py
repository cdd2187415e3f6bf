"""Tests for load parity between file and database stores, and each store's layout and failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyward.settings import LoadMode
from tallyward.sources.tables import read_table
from tallyward.storage.visit_store import VisitStore
from tests.helpers import (
    NOW,
    Stopped,
    collect_row_counts,
    collect_sorted_tuples,
    make_staged_visits,
    inject_commit_failure,
    make_stored_visits,
    visit,
)

EXISTING_VISITS = [
    visit("a"),
    visit(None, day=None, procedure=None),
    visit("z", day=date(2023, 6, 1)),
]


@pytest.fixture
def on_files(spark, tmp_path):
    store = VisitStore(spark, str(tmp_path))
    store.adopt(make_stored_visits(spark, *EXISTING_VISITS))
    return store


@pytest.fixture(params=["on_files", "in_database"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("mode", LoadMode)
def test_load_ignores_incoming_ids_and_load_dates(spark, tmp_path, mode):
    existing_df = make_stored_visits(spark, visit("a", 10), visit("b", 20))
    batch_df = make_staged_visits(
        spark, [visit("a" if mode is LoadMode.MERGE else "c", 99)]
    )
    extra_cols_df = batch_df.selectExpr(
        "*", "20L AS id", "localtimestamp() AS load_date", "1 AS stray"
    )
    baseline_store, extra_cols_store = (
        VisitStore(spark, str(tmp_path / name)) for name in "ab"
    )
    for store, df in ((baseline_store, batch_df), (extra_cols_store, extra_cols_df)):
        store.adopt(existing_df)
        assert store.load(df, mode, NOW).accepted
    assert collect_row_counts(extra_cols_store.read()) == collect_row_counts(
        baseline_store.read()
    )


@pytest.mark.parametrize("mode", LoadMode)
def test_multi_batch_load_matches_sequential_loads(spark, odd_dir, tmp_path, mode):
    batches_df = read_table(spark, odd_dir, "staged_visits").filter(
        "batch_id IN (0, 2, 6, 10)"
    )
    bulk_store, sequential_store = (
        VisitStore(spark, str(tmp_path / name)) for name in "ab"
    )
    bulk_store.load_batches(batches_df, mode, NOW)
    for batch_id in (0, 2, 6, 10):
        sequential_store.load(
            batches_df.filter(F.col("batch_id") == batch_id), mode, NOW
        )
    assert collect_row_counts(bulk_store.read()) == collect_row_counts(
        sequential_store.read()
    )


@pytest.mark.parametrize("mode", LoadMode)
def test_failed_load_leaves_file_store_unchanged(spark, on_files, monkeypatch, mode):
    inject_commit_failure(monkeypatch, on_files.table)
    with pytest.raises(Stopped):
        on_files.load(make_staged_visits(spark, [visit("new")]), mode, NOW)
    assert collect_row_counts(
        VisitStore(spark, on_files.table.path).read()
    ) == collect_row_counts(make_stored_visits(spark, *EXISTING_VISITS))


def test_upsert_rewrites_only_months_with_updated_rows(spark, on_files):
    files_before = set(on_files.read().inputFiles())
    batch = [visit("a"), visit("new", day=date(2023, 6, 2))]
    on_files.load(make_staged_visits(spark, batch), LoadMode.MERGE, NOW)
    assert on_files.read().count() == 4
    (replaced_file,) = files_before - set(on_files.read().inputFiles())
    assert "2024-01" in replaced_file


def test_single_row_update_rewrites_one_file_and_space_is_reclaimed(spark, tmp_path):
    store = VisitStore(spark, str(tmp_path), rows_per_file=50)
    store.adopt(
        make_stored_visits(
            spark, *(visit(str(customer_id)) for customer_id in range(1000))
        )
    )
    files_before = set(store.read().inputFiles())
    for amount in (1, 2):
        store.load(make_staged_visits(spark, [visit("7", amount)]), LoadMode.MERGE, NOW)
    files_after = set(store.read().inputFiles())
    assert (
        len(files_before) == 20
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )

    VisitStore(spark, str(tmp_path)).table.free_space()
    assert len(store.table.unused_folders()) == 2
    store.table.free_space()
    assert set(tmp_path.rglob("*.parquet")) == set(map(Path.from_uri, files_after))
    reloaded_df = VisitStore(spark, str(tmp_path)).read()
    assert reloaded_df.selectExpr("count(*)", "sum(receita)").first() == (1000, 9992)


def test_each_load_is_visible_to_other_sessions_via_sql(spark, on_files):
    on_files.serve("served")
    reader_session = spark.newSession()

    def query_january_revenue():
        return reader_session.sql(
            "SELECT * FROM served_monthly_revenue WHERE year(mes) = 2024"
        ).collect()

    assert query_january_revenue() == [(date(2024, 1, 1), 10)]
    for amount in (5, 6, 7):
        writer_store = VisitStore(spark, on_files.table.path)
        writer_store.load(
            make_staged_visits(spark, [visit("a", amount), visit("b", 1)]),
            LoadMode.MERGE,
            NOW,
        )
        assert query_january_revenue() == [(date(2024, 1, 1), amount + 1)]
    assert collect_row_counts(reader_session.table("served")) == collect_row_counts(
        writer_store.read()
    )
    assert len(reader_session.catalog.listTables(pattern="served_v*")) == 2


@pytest.mark.parametrize("mode", list(LoadMode))
def test_per_batch_commits_match_single_commit(spark, on_files, tmp_path_factory, mode):
    per_batch_store = VisitStore(spark, str(tmp_path_factory.mktemp("one_by_one")))
    per_batch_store.adopt(make_stored_visits(spark, *EXISTING_VISITS))
    batches_df = make_staged_visits(
        spark, [visit("c")], [visit("x")] * 2, [visit("b")], [visit("c", 2)]
    )
    results = per_batch_store.load_batches(batches_df, mode, NOW, batches_per_commit=1)
    assert on_files.load_batches(batches_df, mode, NOW) == results
    assert collect_row_counts(per_batch_store.read()) == collect_row_counts(
        on_files.read()
    )
    assert per_batch_store.table.version == 1 + sum(
        result.accepted for result in results
    )


def test_failure_preserves_previously_committed_batches(spark, on_files, monkeypatch):
    on_files.table.after_commit.append(
        lambda: inject_commit_failure(monkeypatch, on_files.table)
    )
    batches_df = make_staged_visits(spark, [visit("a", 1)], [visit("a", 2)])
    with pytest.raises(Stopped):
        on_files.load_batches(batches_df, LoadMode.MERGE, NOW, batches_per_commit=1)
    reloaded_df = VisitStore(spark, on_files.table.path).read()
    assert collect_sorted_tuples(reloaded_df, "id", "receita") == [
        (10, 1),
        (20, 10),
        (30, 10),
    ]


def test_upsert_rejects_rows_outside_scanned_months(spark, on_files):
    with pytest.raises(ValueError, match="2024-01"):
        on_files.upsert(make_staged_visits(spark, [visit("new")]), months=["2023-06"])
    assert collect_row_counts(on_files.read()) == collect_row_counts(
        make_stored_visits(spark, *EXISTING_VISITS)
    )


def test_skewed_month_is_distributed_evenly_across_tasks(spark, on_files):
    day = F.when(F.col("id") > 100, date(2024, 2, 1)).when(
        F.col("id") > 50, date(2024, 1, 1)
    )
    on_files.adopt(spark.range(400_000, numPartitions=1).withColumn("data_atend", day))
    file_row_counts = [
        row[1] for row in on_files.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        len(file_row_counts) == 6
        and sum(file_row_counts) == 400_000
        and max(file_row_counts) < 102_000
    )


def test_read_period_prunes_month_partitions(on_files):
    period_df = on_files.read_period(end=date(2023, 6, 1))
    assert collect_sorted_tuples(period_df, "cliente_id") == [("z",)]
    assert len(period_df.inputFiles()) == 1
    assert on_files.read_period().count() == 3


@pytest.mark.parametrize("then_upsert", [False, True])
def test_clustering_colocates_insurers_and_procedures_in_few_files(
    spark, on_files, configured, no_broadcast, then_upsert
):
    visits = [
        visit(str(i), insurer=f"O{i}", procedure=f"P{p}")
        for i in range(60)
        for p in range(60)
    ]
    on_files.adopt(make_stored_visits(spark, *visits))
    with configured({"spark.sql.shuffle.partitions": 64}):
        on_files.cluster()
        assert collect_row_counts(on_files.read()) == collect_row_counts(
            make_stored_visits(spark, *visits)
        )
        if then_upsert:
            on_files.load(make_staged_visits(spark, visits[::2]), LoadMode.MERGE, NOW)
    assert len(on_files.read().inputFiles()) == 64
    with_file_df = on_files.read().withColumn("file", F.input_file_name())
    for column in ("operadora", "procedimento"):
        files_per_value = with_file_df.select(column, "file").distinct().count() / 60
        assert files_per_value < 16
