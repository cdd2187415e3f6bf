import tomllib
from pathlib import Path

from tallyward.queries import detail_reports, standard
from tallyward.reports import saved_reports
from tallyward.settings import Settings
from tests.sql_check import assert_matches_sql

REPO_ROOT = Path(__file__).parents[1]


def test_missing_and_null_settings_use_defaults(spark):
    assert (
        Settings.from_mapping(spark, {"moeda": None, "uf_incluir": [None]})
        == Settings()
    )


def test_example_config_matches_standard_settings(spark):
    config = tomllib.loads((REPO_ROOT / "settings.example.toml").read_text())
    settings = Settings.from_mapping(spark, config)
    table_recoding, inline_recoding = settings.recodings
    assert settings.filters == standard.FILTERS
    assert inline_recoding == standard.OLD_PROCEDURE_CODES
    assert table_recoding.column == "operadora" and table_recoding.mapping.isEmpty()


def test_all_saved_reports_are_computed_across_multiple_passes(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(saved_reports, "REPORTS_PER_PASS", 2)
    totals_df = detail_reports.totals_by_settings(spark, odd_dir)
    assert_matches_sql(totals_df, detail_reports.TOTALS_BY_SETTINGS_SQL, odd_dir)
