"""Run the billing jobs from a shell, a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallyward.plans import publishing
from tallyward.plans.bulk_load import bulk_load
from tallyward.plans.refresh import refresh_all
from tallyward.queries.catalog import QUERIES
from tallyward.reports.kpis import kpi_report
from tallyward.schema import DIMENSION_HEADERS
from tallyward.session import build_session
from tallyward.settings import LoadMode, Settings
from tallyward.sources.delimited import read_lookup
from tallyward.storage.formats import PARQUET, delimited_text_format
from tallyward.storage.load_log import LoadLog
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.stores import open_store

DIMENSION_FILE = "clientes.csv"


def _load_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    toml_text = options.settings.read_text(encoding="utf-8") if options.settings else ""
    return Settings.from_mapping(spark, tomllib.loads(toml_text))


def _get_report_folder(
    spark: SparkSession, options: argparse.Namespace
) -> ReportFolder:
    return ReportFolder(
        spark, options.reports, delimited_text_format() if options.csv else PARQUET
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> str | None:
    """Build all reports from the input files and upsert visits into the store."""
    dimension_path = options.dimension or f"{options.inbox}/{DIMENSION_FILE}"
    result = refresh_all(
        options.inbox,
        read_lookup(spark, dimension_path, DIMENSION_HEADERS),
        _get_report_folder(spark, options),
        options.store and open_store(spark, options.store),
        _load_settings(spark, options),
        options.clock,
        options.load_log and LoadLog(spark, options.load_log),
    )
    print(json.dumps(asdict(result.audit), ensure_ascii=False))
    return result.rejection


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild only the dashboard from the published detail report."""
    settings = _load_settings(spark, options)
    publishing.refresh_dashboard(
        _get_report_folder(spark, options),
        group=settings.dashboard_group,
        series=settings.dashboard_series,
    )


def _run_rankings(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild only the two rankings from the published detail report."""
    publishing.refresh_rankings(_get_report_folder(spark, options))


def _load(spark: SparkSession, options: argparse.Namespace) -> str | None:
    """Bulk load the input files into the visit store using the loader's rules."""
    store = open_store(spark, options.store)
    settings = _load_settings(spark, options)
    report = bulk_load(options.inbox, store, options.clock, options.mode, settings)
    print(json.dumps(asdict(report)))
    return report.rejection


def _run_kpis(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the summary, top insurers and top procedures of the stored visits."""
    visits_df = open_store(spark, options.store).read_period(options.start, options.end)
    kpi_report(visits_df).orderBy("section", "rank_no").show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data folder, and write its result or show its first rows."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "data": {"help": "folder of Parquet tables"},
    "output": {"help": "new folder for the result, as Parquet"},
    "inbox": {"help": "folder that holds the delivery folders"},
    "reports": {"help": "folder of the published reports"},
    "store": {"help": "folder or JDBC URL of the stored visits"},
    "dimension": {"help": f"customer segments (default: INBOX/{DIMENSION_FILE})"},
    "load-log": {"help": "folder of the load history"},
    "settings": {"type": Path, "help": "TOML file of filters and recodings"},
    "csv": {
        "action": "store_true",
        "help": "publish delimited text instead of Parquet",
    },
    "mode": {
        "choices": [str(mode) for mode in LoadMode],
        "help": "overrides load_mode",
    },
    "clock": {"type": datetime.fromisoformat, "help": "time of the run (default: now)"},
    "start": {"type": date.fromisoformat, "help": "first day, inclusive"},
    "end": {"type": date.fromisoformat, "help": "last day, inclusive"},
}

# Maps each command to (handler, required options, optional options).
_COMMANDS = {
    "refresh": (
        _run_refresh,
        "inbox reports",
        "store dimension load-log settings csv clock",
    ),
    "dashboard": (_run_dashboard, "reports", "settings csv"),
    "rankings": (_run_rankings, "reports", "csv"),
    "load": (_load, "inbox store", "mode settings clock"),
    "kpis": (_run_kpis, "store", "start end"),
    "query": (_run_query, "name data", "output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(run=handler, clock=datetime.now())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the store rejected the load, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    rejection = options.run(build_session(), options)
    return 1 if rejection else 0
