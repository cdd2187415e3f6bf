"""Create the visits table and migrate older tables to the current schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyward.operators.validation import exceeds_length_limits, repeated_keys
from tallyward.reports.kpis import create_monthly_revenue_view
from tallyward.schema import VISIT_SCHEMA
from tallyward.storage.load_log import LoadLog
from tallyward.storage.visit_store import VisitStore
from tallyward.workspace import materialize

log = logging.getLogger(__name__)

INITIAL_SCHEMA = f"id bigint, {VISIT_SCHEMA}"


@dataclass(frozen=True)
class MigrationReport:
    added_load_date: bool
    created_load_log: bool
    repeated_keys: int
    # The duplicate keys, each with its ``count``.
    repeats: DataFrame | None = field(default=None, compare=False)


def create_table(store: VisitStore, seed_df: DataFrame) -> DataFrame:
    """Replace any earlier table by one in the first form, without ``load_date``, holding ``seed``.

    Overlong rows are refused and never cut. They are returned for correction.
    """
    typed_df = seed_df.to(StructType.fromDDL(INITIAL_SCHEMA))
    store.adopt(typed_df.filter(~exceeds_length_limits()))
    return typed_df.filter(exceeds_length_limits())


def migrate(
    store: VisitStore, load_log: LoadLog, load_time: datetime
) -> MigrationReport:
    """Add ``load_date``, the load log and the monthly view, and check key uniqueness. Idempotent.

    No stored row is rewritten. Duplicate visit keys are reported but not removed, since only the
    table's owner can tell which row is correct.
    """
    duplicates_df = materialize(repeated_keys(store.read()), "repeated-keys")
    report = MigrationReport(
        added_load_date=store.add_load_date(load_time),
        created_load_log=load_log.create_if_absent(),
        repeated_keys=duplicates_df.count(),
        repeats=duplicates_df,
    )
    if report.repeated_keys:
        log.error(
            "%d visit keys are repeated, such as %s",
            report.repeated_keys,
            duplicates_df.take(5),
        )
    store.follow(create_monthly_revenue_view)
    return report
