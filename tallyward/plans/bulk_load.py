"""Bulk load delivered files directly into the visit store, using the loader's coercion rules.

No filtering, deduplication or enrichment is applied. The whole load is rejected if it would
duplicate a visit key or exceed a column length limit.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from tallyward.operators.cleaning import drop_invalid_dates, coerce_for_loader
from tallyward.schema import FEED_HEADERS, VISIT_COLUMNS
from tallyward.settings import LoadMode, Settings
from tallyward.sources.delimited import read_records
from tallyward.sources.inbox import list_deliveries
from tallyward.storage.stores import Store
from tallyward.workspace import materialize, run_concurrently, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    mode: LoadMode
    rows_read: int
    rows_considered: int
    rows_persisted: int
    rejection: str | None


def bulk_load(
    inbox: str,
    store: Store,
    clock: datetime,
    mode: str | None = None,
    settings: Settings = Settings(),
) -> LoadReport:
    """Load the inbox into ``store``. ``mode`` falls back to the settings, then to append."""
    spark, mode = store.spark, LoadMode.choose(mode, settings.load_mode)
    with scratch_scope(spark):
        files = list_deliveries(spark, inbox, settings.folders)
        raw_df = read_records(files, FEED_HEADERS, settings.multiline, trim_names=False)
        typed_df = materialize(
            coerce_for_loader(raw_df).select(*VISIT_COLUMNS), "typed"
        )
        rows_read, result = run_concurrently(
            spark,
            typed_df.count,
            lambda: store.load(drop_invalid_dates(typed_df), mode, clock),
        )
    report = LoadReport(
        mode, rows_read, result.row_count, result.persisted, result.rejection
    )
    log.info("%s", report)
    return report
