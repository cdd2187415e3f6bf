from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyward.operators.cleaning import (
    clean_for_loader,
    clean_for_reports,
    project_for_storage,
)
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.filters import Filters
from tallyward.operators.recode import InlineRecoding, TableRecoding
from tallyward.schema import MAPPING_SCHEMA, NUMBER_COLUMNS
from tallyward.sources.tables import create_local_table, read_table
from tests.helpers import collect_sorted_tuples, get_query_plan, make_raw_feed


def to_decimals(*values):
    return tuple(None if value is None else Decimal(str(value)) for value in values)


@pytest.mark.parametrize(
    ("written", "by_report_rules", "by_loader_rules"),
    [
        (("1", "12,5", None), (1, None, 0), (1, 12.5, 12.5)),
        (("2.9", "10", ""), (2.9, 10, 29), (2, 10, 20)),
        (("-2", "-5", "NA"), (0, 0, 0), (0, 0, 0)),
        (("2", "10", "NaN"), (2, 10, 20), (2, 10, 0)),
        (("2", "10", " "), (2, 10, 20), (2, 10, 0)),
        (("-1", "40", "-30"), (0, 40, -30), (0, 40, -30)),
        ((None, None, None), (None, None, 0), (0, 0, 0)),
        (("3", "0.335", None), (3, 0.335, 1.005), (3, 0.34, 1.01)),
        (("1e9", "1e9", None), (10**9, 10**9, None), (10**9, 10**9, 0)),
    ],
)
def test_cleans_quantity_price_and_revenue(
    spark, written, by_report_rules, by_loader_rules
):
    feed_df = make_raw_feed(spark, dict(zip(NUMBER_COLUMNS, written)))
    assert collect_sorted_tuples(clean_for_reports(feed_df), *NUMBER_COLUMNS) == [
        to_decimals(*by_report_rules)
    ]
    assert collect_sorted_tuples(clean_for_loader(feed_df), *NUMBER_COLUMNS) == [
        to_decimals(*by_loader_rules)
    ]


def test_storage_truncates_quantity_after_imputing_revenue(spark):
    feed_df = make_raw_feed(
        spark, {"qtde": "2.9", "preco_unitario": "1.005", "receita": None}
    )
    storage_df = project_for_storage(clean_for_reports(feed_df))
    assert collect_sorted_tuples(storage_df, *NUMBER_COLUMNS) == [
        to_decimals(2, 1.01, 2.91)
    ]


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        (Filters(), [1, 2, 3]),
        (Filters(date(2024, 1, 10), date(2024, 1, 10)), [1, 3]),
        (Filters("11/1/2024", "em aberto"), [2]),
        (Filters("2025-01-01", "2023-01-01"), []),
        (Filters(states=("SP",)), [1]),
        (Filters(categories=("B", "C")), [3]),
    ],
)
def test_filters(spark, filters, kept):
    overrides = (
        {},
        {"data_atend": "2024-01-11", "uf": "sp"},
        {"uf": None, "categoria": "B"},
    )
    cleaned_df = clean_for_reports(make_raw_feed(spark, *overrides))
    assert sorted(row.seq for row in filters.apply(cleaned_df).collect()) == kept


def test_string_date_filter_is_pushed_down(spark, sample_dir):
    visits_df = read_table(spark, sample_dir, "stored_visits")
    plan = get_query_plan(Filters("1/7/2025", "junk").apply(visits_df))
    assert "GreaterThanOrEqual(data_atend,2025-07-01)" in plan


def test_date_filter_parses_once_and_prunes_unused_columns(spark, sample_dir):
    cleaned_df = clean_for_reports(read_table(spark, sample_dir, "feed_rows"))
    year_filter = Filters(date(2024, 1, 1), date(2024, 12, 31))
    plan = get_query_plan(year_filter.apply(cleaned_df).select("data_atend"))
    assert plan.count("regexp_replace") == 1
    assert "ReadSchema: struct<data_atend:string>" in plan


def test_dedup_keeps_latest_record_including_nulls_with_null_safe_keys(spark):
    first = {"seq": 1, "cliente_id": None}
    last = {
        "seq": 9,
        "cliente_id": "NULL",
        "operadora": None,
        "data_atend": "10/1/2024",
    }
    other = {"seq": 5, "cliente_id": " "}
    latest_df = deduplicate_visits(
        clean_for_reports(make_raw_feed(spark, last, other, first)),
        "seq",
        ["operadora"],
    )
    actual = collect_sorted_tuples(latest_df, "cliente_id", "operadora", "versions")
    assert actual == [(None, None, 2), ("", "OpA", 1)]


def test_dedup_counts_excluded_rows_without_overwriting_included_rows(spark):
    cleaned_df = clean_for_reports(
        make_raw_feed(spark, {}, {"uf": "SC"}, {"uf": None, "cliente_id": "2"})
    )
    latest_df = deduplicate_visits(cleaned_df, "seq", ["seq"], only=F.col("uf") == "SP")
    assert collect_sorted_tuples(latest_df, "kept", "cliente_id", "versions") == [
        (False, None, 2),
        (True, "1", 1),
    ]
    assert latest_df.filter("kept").first().seq == 1


def test_table_recoding_is_not_transitive_and_skips_conflicts(spark):
    entries = [
        ("SAÚDE ", "B"),
        ("saúde", " B"),
        ("b", "C"),
        ("x", "1"),
        ("X", "2"),
        ("y", ""),
    ]
    mapping_df = create_local_table(spark, entries, MAPPING_SCHEMA)
    feed_df = make_raw_feed(
        spark, *({"operadora": name} for name in ["Saúde", "saude", "x", "y", None])
    )
    recoding = TableRecoding("operadora", mapping_df)
    assert collect_sorted_tuples(
        recoding.explain(feed_df, ["seq"]), "seq", "operadora", "outcome"
    ) == [
        (1, "B", "mapped"),
        (2, "saude", "unmapped"),
        (3, "x", "conflict"),
        (4, "y", "unmapped"),
        (5, None, "unmapped"),
    ]
    assert collect_sorted_tuples(recoding.conflicts(), "de", "para") == [
        ("X", "2"),
        ("x", "1"),
    ]

    exact_match_df = TableRecoding(
        "operadora", mapping_df, ignore_case=False, strip=False
    ).apply(feed_df, ["seq"])
    assert collect_sorted_tuples(exact_match_df, "seq", "operadora")[:3] == [
        (1, "Saúde"),
        (2, "saude"),
        (3, "1"),
    ]


def test_inline_recoding_matches_exactly_and_is_not_transitive(spark):
    raw_codes = ["P01", "p01", "P011", "New", None]
    feed_df = make_raw_feed(spark, *({"procedimento": code} for code in raw_codes))
    recoded_df = InlineRecoding("procedimento", {"P01": "New", "New": "Newer"}).apply(
        feed_df
    )
    codes = [
        code for _, code in collect_sorted_tuples(recoded_df, "seq", "procedimento")
    ]
    assert codes == ["New", "p01", "P011", "Newer", None]
