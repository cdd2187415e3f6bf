"""Recode previously stored visits when recodings are enabled.

Otherwise, a later upsert with the new code would not match the visit stored under the old code and
would insert a duplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import timestamp_literal
from tallyward.functions.text import trimmed
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.recode import Recoding, TableRecoding
from tallyward.plans.publishing import publish_mapping_errors
from tallyward.schema import LENGTH_LIMITS, VISIT_KEY
from tallyward.storage.report_folder import ReportFolder
from tallyward.storage.visit_store import VisitStore
from tallyward.workspace import materialize


def recode_store(
    store: VisitStore,
    recodings: Sequence[Recoding],
    reports: ReportFolder,
    load_time: datetime,
) -> DataFrame:
    """Recode all stored visits in one commit and publish the mapping table errors.

    Targets that exceed the column length limit are not applied. Rows that then share a visit key
    are deduplicated, keeping the latest ``load_date`` and breaking ties by highest id. ``load_date``
    is set to ``load_time`` only on rows whose labels changed. Returns the ``id`` of each retained
    row that had duplicates, with its ``removed_rows`` count.
    """
    publish_mapping_errors(reports, recodings)
    stored_df = store.read()
    labels = F.struct(*LENGTH_LIMITS)
    df = stored_df.withColumn("before", labels)
    for recoding in recodings:
        if recoding.column in LENGTH_LIMITS:
            df = _recode_stored_labels(df, recoding)
    value_cols = [name for name in df.columns if name not in VISIT_KEY]
    load_date = F.when(labels == F.col("before"), F.col("load_date")).otherwise(
        timestamp_literal(load_time)
    )
    latest_df = deduplicate_visits(
        df, F.struct("load_date", "id"), value_cols
    ).withColumn("load_date", load_date)
    latest_df = materialize(latest_df.drop("before"), "recoded")
    store.rewrite(latest_df.select(stored_df.columns))
    return latest_df.filter("versions > 1").selectExpr(
        "id", "versions - 1 AS removed_rows"
    )


def _recode_stored_labels(df: DataFrame, recoding: Recoding) -> DataFrame:
    """Recode stored labels, which may be padded: look them up trimmed, keep unmapped ones as is."""
    name = recoding.column
    df = df.withColumn("old", F.col(name))
    should_recode = F.length(name) <= LENGTH_LIMITS[name]
    if isinstance(recoding, TableRecoding):
        lookup_key = trimmed(name) if recoding.strip else F.col(name)
        df = recoding.explain(df.withColumn(name, lookup_key), ["id"])
        should_recode &= F.col("outcome") == "mapped"
    else:
        df = recoding.apply(df)
    label = F.when(should_recode, F.col(name)).otherwise(F.col("old"))
    return df.withColumn(name, label).drop("old", "outcome")
