"""Parse delivered files using the report coercion rules, without filtering or deduplication."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.cleaning import (
    drop_invalid_dates,
    repair_amounts,
    coerce_fields,
)
from tallyward.schema import FEED_HEADERS
from tallyward.settings import Settings
from tallyward.sources.delimited import read_records
from tallyward.sources.files import FileSet
from tallyward.workspace import materialize

log = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    rows: DataFrame
    records_read: int
    invalid_dates: int


def ingest(
    files: FileSet, settings: Settings, extra_headers: Mapping[str, str] | None = None
) -> IngestResult:
    """Return the typed, repaired records with a valid date, plus the read and dropped counts.

    ``settings`` enables multiline quoted fields and additional date formats, as found in
    spreadsheet and database exports. ``extra_headers`` names columns to pass through unchanged.
    """
    raw_df = read_records(
        files, {**FEED_HEADERS, **(extra_headers or {})}, settings.multiline
    )
    typed_df = materialize(coerce_fields(raw_df, settings.more_date_forms), "typed")
    total, valid = typed_df.agg(F.count("*"), F.count("data_atend")).first()
    log.info("read %d records and dropped %d for their date", total, total - valid)
    return IngestResult(
        repair_amounts(drop_invalid_dates(typed_df)), total, total - valid
    )
