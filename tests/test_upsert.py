"""Test that upsert shuffle and write volumes scale with the change set, not the table size."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyward.operators.merge import match_changes
from tallyward.storage.upsert import Upsert
from tallyward.storage.versioned import VersionedTable
from tallyward.storage.visit_store import VisitStore
from tests.helpers import (
    executed_plans,
    collect_sorted_tuples,
    get_query_plan,
    shuffled_records,
    make_staged_visits,
    make_stored_visits,
    visit,
)

JUNE_FIRST = date(2024, 6, 1)


def visits(spark, *rows):
    return make_staged_visits(spark, rows).drop("batch_id")


@pytest.fixture
def table(spark, tmp_path):
    """Return a table with one month partition stored as three files of ten visits each."""
    table = VersionedTable(spark, str(tmp_path), "data_atend", rows_per_file=10)
    table.replace(
        visits(spark, *(visit(str(customer_id)) for customer_id in range(30)))
    )
    return table


def test_write_counts_are_available_before_commit(spark, table):
    files_before = set(table.read().inputFiles())
    changes_df = visits(spark, visit("7", 99), visit("new"), visit("7", day=JUNE_FIRST))
    upsert = Upsert(table, changes_df, ["2024-01", "2024-06"])
    assert (upsert.inserted, upsert.rows_to_write) == (2, {"2024-01": 11, "2024-06": 1})
    upsert.commit()
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - files_before).count() == 12
    )


def test_full_rows_are_written_once(spark, table):
    with executed_plans(spark) as plans:
        Upsert(
            table, visits(spark, visit("7", 99), visit("new", 1)), ["2024-01"]
        ).commit()
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in plans) == 1
    assert table.read().agg(F.count("*"), F.sum("receita")).first() == (31, 390)


def test_preserves_columns_missing_from_changes(spark, table):
    changes_df = visits(spark, visit("7", 99), visit("new", 1)).drop("operadora")
    Upsert(table, changes_df, ["2024-01"]).commit()
    upserted_df = table.read().filter("receita != 10")
    assert collect_sorted_tuples(upserted_df, "cliente_id", "operadora") == [
        ("7", "OpA"),
        ("new", None),
    ]


@pytest.mark.parametrize("limit, narrowed", [(2_000, True), (-1, False)])
def test_small_batch_prefilters_large_table_with_semi_join(
    spark, configured, limit, narrowed
):
    null_key_visit = visit(None, day=None, procedure=None)
    target_df = make_stored_visits(
        spark, null_key_visit, *(visit(str(customer_id)) for customer_id in range(500))
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": limit}):
        matched_df = match_changes(
            visits(spark, null_key_visit, visit("0"), visit("new")), target_df
        )
        assert ("BroadcastHashJoin LeftSemi" in get_query_plan(matched_df)) == narrowed
        assert collect_sorted_tuples(matched_df, "cliente_id", "id") == [
            (None, 10),
            ("0", 20),
            ("new", None),
        ]


def make_customer_visits(spark, id_range, revenue=10):
    """Return one visit for each customer ID in the given range."""
    template_df = visits(spark, visit("", revenue))
    customer_ids = F.sequence(
        *map(F.lit, (id_range.start, id_range.stop - 1, id_range.step))
    )
    return template_df.withColumn(
        "cliente_id", F.explode(customer_ids.cast("array<string>"))
    )


def test_unchanged_rows_in_large_files_are_not_shuffled(spark, tmp_path, configured):
    table = VersionedTable(spark, str(tmp_path), "data_atend", rows_per_file=25_000)
    table.replace(make_customer_visits(spark, range(50_100)))
    changes_df = make_customer_visits(spark, range(0, 50_200, 63), revenue=99)
    with configured({"spark.sql.autoBroadcastJoinThreshold": 1}), shuffled_records(
        spark
    ) as shuffle_counts:
        Upsert(table, changes_df, ["2024-01"]).commit()
    assert 0 < sum(shuffle_counts) < 10_000
    expected = dict.fromkeys(range(50_100), 10) | dict.fromkeys(
        range(0, 50_200, 63), 99
    )
    actual_df = table.read().selectExpr(
        "int(cliente_id) AS customer", "int(receita) AS revenue"
    )
    assert collect_sorted_tuples(actual_df, "customer", "revenue") == sorted(
        expected.items()
    )


def test_files_rewritten_in_multiple_groups_share_one_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyward.storage.upsert._WORDS_AT_ONCE", 1)
    table = VersionedTable(spark, str(tmp_path), "data_atend", rows_per_file=25_000)
    table.replace(make_customer_visits(spark, range(50_000)))
    newer_df = make_customer_visits(spark, range(0, 50_000, 500), revenue=11)
    changes_df = newer_df.union(visits(spark, visit("1", 9)))
    Upsert(table, changes_df, ["2024-01"], version="receita").commit()
    totals_df = table.read().agg(
        F.count("*"), F.count_distinct("cliente_id"), F.sum("receita")
    )
    assert (table.version, *totals_df.first()) == (2, 50_000, 50_000, 500_100)


def test_adopt_shuffles_only_small_month_partitions(spark, tmp_path):
    small_months_df = visits(spark, visit("-1", day=JUNE_FIRST), visit("-2", day=None))
    df = (
        make_customer_visits(spark, range(100_000))
        .union(small_months_df)
        .selectExpr("bigint(cliente_id) id", "*")
    )
    store = VisitStore(spark, str(tmp_path))
    with shuffled_records(spark) as shuffle_counts:
        store.adopt(df)
    assert 0 < sum(shuffle_counts) < 100
    rows_per_month = {
        month: store.read([month]).count() for month in store.table.months
    }
    assert rows_per_month == {"2024-01": 100_000, "2024-06": 1, "undated": 1}
