"""Standard parameters and scratch data setup shared by the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.cleaning import clean_for_reports
from tallyward.operators.enrich import clean_dimension
from tallyward.operators.filters import Filters
from tallyward.operators.recode import InlineRecoding, Recoding, TableRecoding
from tallyward.settings import Settings
from tallyward.sources.files import FileSet
from tallyward.sources.inbox import list_deliveries, restore_files
from tallyward.sources.tables import read_feed, read_table
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.visit_store import VisitStore
from tallyward.workspace import run_concurrently, new_scratch_path

# A fixed timestamp keeps every query deterministic.
CLOCK = datetime(2026, 4, 1)

FILTERS = Filters(
    start=date(2023, 5, 1),
    end=date(2025, 12, 31),
    states=("SP", "RJ", "MG", "PR", "RS", "BA"),
    categories=("A", "B", "C"),
)
SETTINGS = Settings(FILTERS)

# Map legacy procedure codes to their current name.
OLD_PROCEDURE_CODES = InlineRecoding(
    "procedimento", {"PROC-01": "Proc1", "P01": "Proc1", "PROC 1": "Proc1"}
)


def load_standard_recodings(spark: SparkSession, data_dir: str) -> tuple[Recoding, ...]:
    """Return the recodings for insurers (from their mapping table) and legacy procedure codes."""
    insurer_recoding = TableRecoding(
        "operadora", read_table(spark, data_dir, "insurer_map")
    )
    return insurer_recoding, OLD_PROCEDURE_CODES


def read_cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_for_reports(read_feed(spark, data_dir))


def read_cleaned_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dimension(read_table(spark, data_dir, "customer_segments"))


def restore_inbox(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries as files in a scratch directory and return its path."""
    inbox_dir = new_scratch_path(spark, "inbox")
    restore_files(read_table(spark, data_dir, "feed_files"), inbox_dir)
    return inbox_dir


def restore_deliveries(spark: SparkSession, data_dir: str) -> FileSet:
    return list_deliveries(spark, restore_inbox(spark, data_dir))


def new_reports(spark: SparkSession) -> ReportFolder:
    return ReportFolder(spark, new_scratch_path(spark, "reports"))


def create_scratch_store(spark: SparkSession) -> VisitStore:
    return VisitStore(spark, new_scratch_path(spark, "visits"))


def create_populated_store(spark: SparkSession, data_dir: str) -> VisitStore:
    store = create_scratch_store(spark)
    store.adopt(read_table(spark, data_dir, "stored_visits"))
    return store


def create_inbox_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[str, VisitStore]:
    inbox_dir, store = run_concurrently(
        spark,
        lambda: restore_inbox(spark, data_dir),
        lambda: create_populated_store(spark, data_dir),
    )
    return inbox_dir, store
