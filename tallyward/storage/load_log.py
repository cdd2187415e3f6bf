"""Audit log of loads: timestamp, rows read, rows persisted and threshold for each one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.numbers import zero_if_null
from tallyward.operators.percentiles import group_percentiles, value_counts
from tallyward.operators.validation import ValidationResult, filter_accepted_rows
from tallyward.schema import LOAD_LOG_SCHEMA
from tallyward.sources.tables import create_local_table
from tallyward.storage.versioned import VersionedTable

_CENT = Decimal("0.01")


class LogEntry(NamedTuple):
    rows_read: int
    rows_persisted: int
    threshold: Decimal | None
    note: str


class LoadLog:
    """An append-only table: new entries go into new files and old ones are never rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        return self.table.read()

    def adopt(self, entries: DataFrame) -> None:
        """Replace the log with existing entries, preserving their ids."""
        self.table.replace(entries, last_id=entries.agg(F.max("id")).first()[0] or 0)

    def create_if_absent(self) -> bool:
        if self.table.exists:
            return False
        self.table.replace(create_local_table(self.spark, [], LOAD_LOG_SCHEMA))
        return True

    def append(self, entries: Sequence[LogEntry], clock: datetime) -> None:
        """Append entries with sequential ids, rounding thresholds to cents."""
        last_id = self.table.properties.get("last_id", 0)
        rows = [
            (
                entry_id,
                clock,
                rows_read,
                rows_persisted,
                _round_to_cents(threshold),
                note,
            )
            for entry_id, (rows_read, rows_persisted, threshold, note) in enumerate(
                entries, last_id + 1
            )
        ]
        new_entries = create_local_table(self.spark, rows, LOAD_LOG_SCHEMA).hint(
            "rebalance"
        )
        self.table.append(new_entries, last_id=last_id + len(rows))


def _round_to_cents(amount: Decimal | None) -> Decimal | None:
    return None if amount is None else amount.quantize(_CENT, ROUND_HALF_UP)


def build_batch_entries(
    staged: DataFrame, results: Sequence[ValidationResult]
) -> list[LogEntry]:
    """Build one log entry per staged batch, with p90 revenue as the threshold of accepted ones."""
    revenue_counts = value_counts(
        filter_accepted_rows(staged, results), ["batch_id"], zero_if_null("receita")
    )
    thresholds = dict(
        group_percentiles(revenue_counts, ["batch_id"], {"p90": 0.9}).collect()
    )
    return [
        LogEntry(
            result.row_count,
            result.persisted,
            thresholds.get(result.batch_id),
            f"batch {result.batch_id} {'ok' if result.accepted else 'rejected'}",
        )
        for result in results
    ]
