"""Tests for the full refresh and report-only jobs against hand-computed results."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tallyward.cli import main
from tallyward.operators.filters import Filters
from tallyward.plans import publishing
from tallyward.plans.ingest import ingest
from tallyward.reports.pivots import CategoryInsurerPivot
from tallyward.settings import Settings
from tallyward.sources.inbox import list_deliveries
from tallyward.sources.tables import read_table
from tallyward.storage.formats import delimited_text_format
from tallyward.storage.report_folder import ReportFolder
from tests.helpers import (
    CSV_HEADER,
    NOW,
    collect_sorted_tuples,
    make_stored_visits,
    visit,
    write_files,
)

PROVIDER_CSV = f"""{CSV_HEADER}
2024-01-10,1,OpA,P1,A,2,10.00,SP,
2024-01-01,2,OpB,P2,B,-2,-5.00,RJ,
2024-01-12,2,OpB,P1,B,-1,40.00,RJ,40.00
2024-02-30,3,OpA,P1,A,-1,10.00,SP,10.00
2024-02-01,3,OpA,P2,C,1,30.00,MG,-30.00
2024-02-29,99,OpC,P3,A,4,25.00,SP,
2024-03-01,1,OpA,P1,A,-3,10.00,SP,
2024-02-05,1,OpB,P2,B,1,60.00,SP,60.00
"""
# Row 1 supersedes the provider's first row. Row 2 is filtered out, so it supersedes nothing.
INSURER_CSV = f"""{CSV_HEADER}
2024-01-10,1,Saúde,P1,A,3,10.00,SP,
2024-02-05,1,OpB,P2,B,1,999.00,SC,999.00
"""
INBOX_FILES = {
    "sistema/z.csv": PROVIDER_CSV,
    "operadoras/a.txt": INSURER_CSV.replace(",", ";").encode("latin-1"),
    "clientes.csv": "ClienteId,Segmento\n1,Ouro\n 2,Prata\n3,Bronze\n",
}
SETTINGS = Settings(Filters(date(2024, 1, 1), "29/02/2024", ("SP", "RJ", "MG")))


def test_wide_pivot_is_published_as_one_table_with_literal_labels(spark, tmp_path):
    insurers = ["${env:HOME}", *(f"Op{number}" for number in range(2099))]
    reports = ReportFolder(spark, str(tmp_path))
    publishing.publish_pivot(
        reports, make_stored_visits(spark, *(visit("1", insurer=i) for i in insurers))
    )
    assert reports.names() == [publishing.PIVOT_REPORT]
    pivot_df = reports.read(publishing.PIVOT_REPORT)
    assert len(pivot_df.columns) == 2101 and pivot_df.columns[1] == "1: A | ${env:HOME}"
    assert sum(pivot_df.first()[1:]) == 21_000


def test_wide_form_has_one_unique_column_per_category_insurer_pair(spark, odd_dir):
    pivot = CategoryInsurerPivot(read_table(spark, odd_dir, "detail_sheet"))
    wide_df = pivot.wide_form().drop("mes")
    column_names = {name.lower() for name in wide_df.columns}
    values = [value for row in wide_df.collect() for value in row]
    assert (
        len(column_names)
        == pivot.long_form().select("categoria", "operadora").distinct().count()
    )
    assert sorted(values) == sorted(row.receita for row in pivot.long_form().collect())


def test_multiline_and_extra_date_formats_are_opt_in(spark, tmp_path):
    csv_text = 'Data,Operadora\n2024-01-10 10:00,"two\nlines"\n2024-01-10 25:00,x'
    files = list_deliveries(spark, write_files(tmp_path, {"sistema/a.csv": csv_text}))
    assert ingest(files, Settings())[1:] == (3, 3)
    result = ingest(files, Settings(multiline=True, more_date_forms=True))
    assert result[1:] == (2, 1)
    assert collect_sorted_tuples(result.rows, "data_atend", "operadora") == [
        (date(2024, 1, 10), "two\nlines")
    ]


def test_cli_end_to_end(spark, tmp_path, capsys):
    settings_toml = f"""
        periodo_fim = 2024-02-29
        uf_incluir = ["SP", "RJ", "MG"]
        dashboard_group = "Operadora"
        dashboard_top_n = 1
        load_mode = "Merge"
        recodings = [
            {{ column = "Operadora", file = "{tmp_path}/insurers.csv" }},
            {{ column = "procedimento", map = {{ P3 = "P1" }} }},
        ]
    """
    write_files(
        tmp_path,
        {**INBOX_FILES, "run.toml": settings_toml, "insurers.csv": "De;Para\nopc;OpB"},
    )
    inbox_arg = f"--inbox={tmp_path}"
    store_arg = f"--store={tmp_path}/visits"
    report_args = [f"--reports={tmp_path}/out", "--csv"]
    settings_arg = f"--settings={tmp_path}/run.toml"
    reports = ReportFolder(spark, f"{tmp_path}/out", delimited_text_format())

    assert main(["refresh", inbox_arg, store_arg, settings_arg, *report_args]) == 0
    assert json.loads(capsys.readouterr().out)["persistidos_sql"] == 6
    assert reports.read(publishing.DASHBOARD_REPORT).columns == [
        "mes",
        "total",
        "1: OpB",
    ]

    assert main(["dashboard", *report_args]) == main(["rankings", *report_args]) == 0
    assert len(reports.read(publishing.DASHBOARD_REPORT).columns) == 6
    assert reports.read("top_procedures").first() == (1, "P1", 170)

    assert main(["load", inbox_arg, store_arg, settings_arg]) == 1
    assert json.loads(capsys.readouterr().out)["mode"] == "merge"

    assert main(["kpis", store_arg, "--start=2024-02-01"]) == 0
    assert "130.00" in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "--name=top_series",
                f"--data={odd_dir}",
                f"--output={tmp_path}/x",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/x").count() == 5
