"""Test reports against hand-computed results on small tables that cover boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyward.operators.filters import Filters
from tallyward.queries import lookups, quality
from tallyward.queries.catalog import QUERIES
from tallyward.reports.feed_quality import compute_row_dispositions
from tallyward.sources.tables import TABLE_SCHEMAS, create_local_table, table_path
from tallyward.storage.report_folder import ReportFolder
from tests.helpers import (
    collect_sorted_tuples,
    get_query_plan,
    make_raw_feed,
    make_staged_visits,
    make_stored_visits,
    visit,
)

DAY, JANUARY = date(2024, 1, 10), date(2024, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on input tables given as DataFrames or lists of rows."""

    def run_query(name, **tables):
        for table, rows in tables.items():
            if isinstance(rows, list):
                rows = create_local_table(spark, rows, TABLE_SCHEMAS[table])
            pq.write_table(rows.toArrow(), table_path(tmp_path, table))
        return QUERIES[name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def side_tables(spark, tmp_path, monkeypatch):
    reports = ReportFolder(spark, str(tmp_path / "reports"))
    for module in (lookups, quality):
        monkeypatch.setattr(module, "new_reports", lambda _: reports)
    return reports


def collect_sorted_rows(df):
    return collect_sorted_tuples(df, *df.columns)


def make_detail_row(
    customer, revenue, day=DAY, state="SP", segment=None, insurer="OpA"
):
    amount = None if revenue is None else Decimal(revenue)
    return (day, customer, insurer, "P1", "A", state, None, None, amount, segment)


def test_kpi_report(spark, run):
    first_day = date(2025, 1, 1)
    last_day = date(2025, 12, 31)
    visits_df = make_stored_visits(
        spark,
        visit("1", 5, first_day, insurer="b"),
        visit("2", 5, first_day, insurer=None),
        visit("3", 5, first_day, insurer="B"),
        visit("4", None, last_day, insurer="unpriced"),
        visit("5", -1, date(2024, 12, 31), insurer="refunded"),
        visit("6", 9, None, insurer="undated"),
    )
    report_df = run("kpi_report", stored_visits=visits_df)
    assert collect_sorted_rows(
        report_df.filter("section = 'summary'").drop("section")
    ) == [
        (1, 1, None, 6, 23, date(2024, 12, 31), last_day),
        (2, 1, None, 4, 15, first_day, last_day),
        (3, 1, None, 1, None, last_day, last_day),
        (4, 1, None, 0, None, None, None),
    ]
    insurer_df = report_df.filter("section = 'operadora'")
    insurer_rows = collect_sorted_tuples(
        insurer_df, "call_no", "rank_no", "label", "receita"
    )
    assert [row[2:] for row in insurer_rows] == [
        *[("undated", 9), ("B", 5), ("b", 5), (None, 5), ("refunded", -1)],
        *[("B", 5), ("b", 5), (None, 5), ("unpriced", None)],
        ("unpriced", None),
    ]
    procedure_rows = collect_sorted_tuples(
        report_df.filter("section = 'procedimento'"), "call_no", "receita", "linhas"
    )
    assert procedure_rows == [(1, 23, None), (2, 15, None), (3, None, None)]


def test_insurer_monthly_growth(spark, run):
    months = [date(2023, 12, 1), JANUARY, date(2024, 2, 1), date(2024, 12, 1)]
    visits = [visit("1", amount, day) for amount, day in zip([10, None, 4, 7], months)]
    visits_df = make_stored_visits(spark, *visits, visit("2", day=None))
    growth_df = run("insurer_monthly_growth", stored_visits=visits_df)
    assert collect_sorted_rows(growth_df.drop("operadora")) == [
        (months[0], 10, None, None, 10, None),
        (months[1], 0, 10, None, 0, -1.0),
        (months[2], 4, 0, None, 4, None),
        (months[3], 7, None, 10, 11, None),
    ]


def test_monthly_top_procedures(spark, run):
    amounts = [
        ("z", 3),
        ("z", 3),
        (None, 5),
        ("b", 5),
        ("B", 5),
        ("free", None),
        ("refund", -1),
    ]
    visits = [
        visit(str(i), amount, procedure=name)
        for i, (name, amount) in enumerate(amounts)
    ]
    ranked_df = run(
        "monthly_top_procedures", stored_visits=make_stored_visits(spark, *visits)
    )
    assert collect_sorted_rows(ranked_df.drop("mes", "operadora")) == [
        (1, "z", 2, 6),
        (2, "B", 1, 5),
        (3, "b", 1, 5),
        (4, None, 1, 5),
        (5, "free", 1, 0),
    ]


def test_high_value_by_procedure(spark, run):
    exact_percentile_visits = [visit(str(amount), amount) for amount in range(11)]
    interpolated_percentile_visits = [
        visit(str(amount), amount, procedure="P2") for amount in (None, -10, 20)
    ]
    visits_df = make_stored_visits(
        spark,
        *exact_percentile_visits,
        *interpolated_percentile_visits,
        visit("1", None, procedure=None),
    )
    assert collect_sorted_rows(
        run("high_value_by_procedure", stored_visits=visits_df)
    ) == [
        (None, 1, 0, 0.0, 1, 0),
        ("P1", 11, 55, 9.0, 2, 19),
        ("P2", 3, 10, 16.0, 1, 20),
    ]


def test_price_outliers(spark, run):
    prices = ["9.99", "10", "29", "31", "90", "90.01", "0", None]
    visits = [visit(str(i), price) for i, price in enumerate(prices)]
    next_year_visit = visit("x", 5000, date(2025, 1, 1))
    outliers_df = run(
        "price_outliers",
        stored_visits=make_stored_visits(spark, *visits, next_year_visit),
    )
    actual = collect_sorted_tuples(outliers_df, "id", "median_price", "direction")
    assert actual == [(10, 30, "low"), (60, 30, "high")]


def test_repeat_billing(spark, run):
    insurer_by_offset = {0: None, 7: None, 15: "OpA", 16: None}
    visits = [
        visit(customer, day=DAY + timedelta(offset_days), insurer=insurer)
        for customer in ("1", "", None)
        for offset_days, insurer in insurer_by_offset.items()
    ]
    repeats_df = run("repeat_billing", stored_visits=make_stored_visits(spark, *visits))
    actual = collect_sorted_tuples(
        repeats_df, "id", "previous_id", "gap_days", "same_insurer"
    )
    assert actual == [(20, 10, 7, True), (40, 30, 1, False)]


def test_revenue_mismatches(spark, run):
    charges = [(3, "30"), (3, "30.01"), (3, "29.99"), (0, "-5"), (None, "1")]
    visits = [
        (*visit(str(quantity))[:5], quantity, Decimal(10), Decimal(total))
        for quantity, total in charges
    ]
    mismatches_df = run(
        "revenue_mismatches",
        stored_visits=make_stored_visits(spark, *visits, visit("u", None, None)),
    )
    assert collect_sorted_rows(mismatches_df.drop("operadora")) == [
        (None, 1, 1, 0, 0, 0, 0),
        (JANUARY, 5, 1, 1, Decimal("0.01"), 2, Decimal("-5.01")),
    ]


def test_revenue_subtotals(run):
    detail_rows = [
        make_detail_row("1", 5),
        make_detail_row("1", 5),
        make_detail_row("1", 2, state=None),
        make_detail_row(None, None),
    ]
    totals = collect_sorted_rows(run("revenue_subtotals", detail_sheet=detail_rows))
    assert len(totals) == 8 * 2 + 8
    assert [row for row in totals if row[0] in (0, 11, 15)] == [
        (0, "2024-01", None, "A", None, 1, 1, 2),
        (0, "2024-01", "SP", "A", None, 3, 1, 10),
        (11, None, None, None, None, 1, 1, 2),
        (11, None, "SP", None, None, 3, 1, 10),
        (15, None, None, None, None, 4, 1, 12),
    ]


def test_delivery_lag(spark, run):
    visit_dates = [date(2024, 3, 1) - timedelta(lag) for lag in (-1, 0, 30, 31)]
    feed_df = make_raw_feed(
        spark,
        *({"data_atend": str(day)} for day in visit_dates),
        {"data_atend": "junk"},
    )
    assert collect_sorted_rows(run("delivery_lag", feed_rows=feed_df)) == [
        ("sistema", "2024-03", 4, 1, 1, 15.0, pytest.approx(30.7))
    ]


def test_month_close_restatement(spark, run):
    cutoff = datetime(2024, 2, 10)
    before_cutoff = cutoff - timedelta(microseconds=1)
    feed_df = make_raw_feed(
        spark,
        {"received_at": before_cutoff},
        {"received_at": cutoff, "receita": "12"},
        {"received_at": cutoff, "cliente_id": "late", "receita": "100"},
        {"received_at": cutoff, "cliente_id": "overruled", "receita": "7"},
        {"received_at": before_cutoff, "cliente_id": "overruled", "receita": "1"},
    )
    restatement_df = run("month_close_restatement", feed_rows=feed_df)
    assert collect_sorted_rows(restatement_df) == [("2024-01", 2, 11, 3, 113, 1)]


def test_reconcile_feed_sources(spark, run):
    records = [
        ("sistema", None, "1"),
        ("sistema", None, "10"),
        ("operadoras", None, "10.0"),
    ]
    records += [
        ("sistema", "2", "10"),
        ("operadoras", "2", "7"),
        ("operadoras", "3", "1"),
    ]
    records += [("outros", "3", "1"), ("sistema", "4", "1"), ("sistema", "04", "1")]
    rows = [
        {"file_path": f"{f}/a.csv", "cliente_id": c, "receita": r}
        for f, c, r in records
    ]
    reconciliation_df = run(
        "reconcile_feed_sources", feed_rows=make_raw_feed(spark, *rows)
    )
    assert collect_sorted_rows(reconciliation_df) == [("2024-01", 2, 1, 1, 1, -3)]


def test_reconcile_detail_with_store(spark, run):
    detail_rows = [
        make_detail_row("equal", "10.004"),
        make_detail_row("rounded", "10.005"),
        make_detail_row(None, None),
    ]
    detail_rows += [
        make_detail_row("twice", 5),
        make_detail_row("twice", 5),
        make_detail_row("unstored", 1),
        make_detail_row("unstored", 1),
    ]
    stored_rows = [visit(customer) for customer in ("equal", "rounded", "twice")]
    visits_df = make_stored_visits(
        spark, *stored_rows, visit(None, 0), visit("unpublished", None)
    )
    discrepancies_df = run(
        "reconcile_detail_with_store", detail_sheet=detail_rows, stored_visits=visits_df
    )
    assert collect_sorted_rows(discrepancies_df.drop("data_atend", "procedimento")) == [
        ("rounded", "amount", 1, Decimal("10.01"), 10),
        ("twice", "repeated", 2, 10, 10),
        ("unpublished", "not_published", 0, None, 0),
        ("unstored", "not_stored", 2, 2, None),
    ]


def test_profile_feed_columns(spark, run):
    feed_df = make_raw_feed(
        spark, *({"qtde": text} for text in ("1", "\xa01", "NA", None, " NA", "1,5"))
    )
    profile_df = run("profile_feed_columns", feed_rows=feed_df)
    assert profile_df.count() == 9
    assert collect_sorted_rows(profile_df.filter("field_name IN ('qtde', 'uf')")) == [
        ("sistema", "qtde", 6, 2, 2, 3, 3, 2),
        ("sistema", "uf", 6, 0, 0, 1, 2, 0),
    ]


def test_load_summary(spark, run):
    feed_df = make_raw_feed(
        spark,
        {"file_path": "fine", "operadora": " " + "x" * 50},
        {"file_path": "fine", "data_atend": " 2024-01-10"},
        {"file_path": "long", "categoria": "x" * 11},
        *(
            {"file_path": "repeats", "cliente_id": customer}
            for customer in (None, "", " ")
        ),
    )
    assert collect_sorted_rows(run("load_summary", feed_rows=feed_df)) == [
        ("fine", 2, 1, 0, 0, 1),
        ("long", 1, 1, 0, 1, 0),
        ("repeats", 3, 3, 1, 0, 0),
    ]


def test_row_disposition_quarantines_dropped_rows(spark, run, side_tables):
    feed_df = make_raw_feed(
        spark,
        {"receita": " first "},
        {},
        {"uf": "sp", "categoria": None},
        {"categoria": None},
        {"data_atend": "2023-04-30", "uf": None},
        {"data_atend": "2023-05-01"},
        {"data_atend": "2024-02-30"},
    )
    assert collect_sorted_rows(run("row_disposition", feed_rows=feed_df)) == [
        (1, "superseded", 2),
        (2, "kept", 2),
        (3, "state_excluded", None),
        (4, "category_excluded", None),
        (5, "out_of_period", None),
        (6, "kept", 6),
        (7, "invalid_date", None),
    ]
    quarantine_df = side_tables.read("quarantine")
    assert collect_sorted_rows(
        quarantine_df.select(feed_df.columns)
    ) == collect_sorted_rows(feed_df.filter("seq NOT IN (2, 6)"))
    assert collect_sorted_tuples(quarantine_df, "seq", "disposition")[0] == (
        1,
        "superseded",
    )
    assert "Join" not in get_query_plan(compute_row_dispositions(feed_df, Filters()))


def test_compare_cleaning_profiles(spark, run):
    feed_df = make_raw_feed(
        spark,
        {},
        {"data_atend": "junk"},
        {"data_atend": "2024-01-10 08:00:00"},
        {"qtde": "2.9", "receita": "NA"},
        {"receita": "12,5"},
        {"receita": "NaN"},
    )
    differences = collect_sorted_rows(
        run("compare_cleaning_profiles", feed_rows=feed_df)
    )
    assert differences == [(3, 10, None), (4, 29, 20), (5, 10, 12.5), (6, 10, 0)]


def test_upsert_change_history(spark, run):
    batches = (
        [visit("a")],
        [visit("a", None), visit("b")],
        [visit("a", 3)] * 2,
        [visit("a")],
    )
    tables = {
        "stored_visits": make_stored_visits(spark, visit("a")),
        "staged_visits": make_staged_visits(spark, *batches),
    }
    history_df = run("upsert_change_history", **tables)
    assert collect_sorted_tuples(
        history_df, "cliente_id", "version_no", "receita", "from_batch", "to_batch"
    ) == [
        ("a", 1, 10, None, 2),
        ("a", 2, None, 2, 4),
        ("a", 3, 10, 4, None),
        ("b", 1, 10, 2, None),
    ]


def test_join_merge_match_and_check_unique_key(spark, run):
    stored_df = make_stored_visits(
        spark, visit("same"), visit(None, None), visit(None), visit("idle")
    )
    staged_df = make_staged_visits(
        spark, [visit("same"), visit(None), visit("")], [visit(""), visit("")]
    )
    preview_df = run(
        "join_merge_match", stored_visits=stored_df, staged_visits=staged_df
    )
    assert collect_sorted_rows(preview_df.drop("data_atend", "procedimento")) == [
        (None, "update", 20, 1, True),
        (None, "update", 30, 1, False),
        ("", "insert", None, 3, None),
        ("idle", "untouched", 40, 0, None),
        ("same", "update", 10, 1, False),
    ]
    assert collect_sorted_rows(
        run("check_unique_key").drop("data_atend", "procedimento")
    ) == [
        (1, None, 1, 20),
        (1, None, 1, 30),
        (1, "same", 1, 10),
        (2, "", 2, None),
    ]


def test_dimension_coverage(spark, run):
    dimension_rows = [
        ("1", "Ouro"),
        (" 2", "Ouro"),
        ("2", "Ouro "),
        ("2", "N/A"),
        (None, "Ouro"),
    ]
    visits_df = make_stored_visits(
        spark, visit("1"), visit("2"), visit("2 ", 5), visit("01"), visit(None, None)
    )
    coverage_df = run(
        "dimension_coverage", stored_visits=visits_df, customer_segments=dimension_rows
    )
    assert collect_sorted_rows(coverage_df) == [
        (None, 1, 0, 0, 0, 0),
        ("01", 1, 10, 0, 0, 0),
        ("2", 2, 15, 3, 1, 30),
    ]


SAVED_FILTER_ROWS = [
    (1, "junk", None, None, [None], None, "unknown", None),
    (2, " 10/1/2024", "2024-01-10", "US$", ["SP", None, "SP"], ["A"], "Operadora", 1),
    (3, "2024-01-11", None, "", ["sp"], [], "ClienteId", 3),
    (4, None, None, None, None, ["B"], None, 0),
]


def test_totals_by_settings(spark, run):
    feed_df = make_raw_feed(spark, {}, {"uf": "RJ", "receita": "7"})
    assert collect_sorted_rows(
        run("totals_by_settings", feed_rows=feed_df, report_settings=SAVED_FILTER_ROWS)
    ) == [
        (1, "R$", "", "", 1, 1, 7),
        (2, "US$", "SP, SP", "A", 1, 0, 10),
        (3, "", "sp", "", 0, 0, 0),
        (4, "R$", "", "B", 0, 0, 0),
    ]


def test_top_series_by_settings(run):
    detail_rows = [
        make_detail_row("1", 5, segment="Ouro"),
        make_detail_row("2", 5, insurer=None),
    ]
    detail_rows += [
        make_detail_row("9", 99, day=None),
        make_detail_row(None, 5, state="RJ", insurer="OpB"),
    ]
    assert collect_sorted_rows(
        run(
            "top_series_by_settings",
            detail_sheet=detail_rows,
            report_settings=SAVED_FILTER_ROWS,
        )
    ) == [
        (1, 1, "1 – Ouro", 5),
        (1, 2, "2 – N/A", 5),
        (1, 3, None, 5),
        (2, 1, "OpA", 5),
    ]


def test_remap_from_table_reports_conflicts(spark, run, side_tables):
    mapping = [
        (" SAÚDE", "opb"),
        ("saúde", "opb "),
        ("opb", "X"),
        ("OpB", "Y"),
        ("saude", " "),
    ]
    feed_df = make_raw_feed(
        spark, *({"operadora": name} for name in ("Saúde", "OPB", "saude", "NA"))
    )
    assert collect_sorted_rows(
        run("remap_from_table", feed_rows=feed_df, insurer_map=mapping)
    ) == [
        (1, "opb", "mapped"),
        (2, "OPB", "conflict"),
        (3, "saude", "unmapped"),
        (4, None, "unmapped"),
    ]
    assert collect_sorted_rows(side_tables.read("mapping_conflicts")) == [
        ("OpB", "Y"),
        ("opb", "X"),
    ]


def test_sort_months_orders_by_month_and_rank(run):
    detail_rows = [
        make_detail_row("1", 1, date(2024, 10, 1)),
        make_detail_row("2", 9, date(2023, 12, 1)),
        make_detail_row("1", 2),
    ]
    rows = run("sort_months", detail_sheet=detail_rows).collect()
    assert [(row.mes, row.rank_no, row.receita) for row in rows] == [
        *[("2023-12", 1, 9), ("2023-12", 2, 0)],
        *[("2024-01", 1, 0), ("2024-01", 2, 2)],
        *[("2024-10", 1, 0), ("2024-10", 2, 1)],
    ]


def test_recode_stored_visits(spark, run):
    mapping = [("opa", "Alfa"), ("long", "x" * 51)]
    legacy_visits = [
        visit("1", 1, procedure="P01"),
        visit("1", 2, insurer=" OPA", procedure="Proc1"),
    ]
    visits_df = make_stored_visits(spark, *legacy_visits, visit("2", insurer="long "))
    recoded_df = run(
        "recode_stored_visits", stored_visits=visits_df, insurer_map=mapping
    )
    columns = (
        "id",
        "operadora",
        "procedimento",
        "receita",
        "year(load_date)",
        "removed_rows",
    )
    assert sorted(recoded_df.selectExpr(*columns).collect()) == [
        (20, "Alfa", "Proc1", 2, 2026, 1),
        (30, "long ", "P1", 10, 2025, 0),
    ]
