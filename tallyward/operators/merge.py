"""Upsert transformations that match staged rows to stored rows on the visit key.

Keys are unique in the stored table and within each accepted batch, so a key has at most one row per
batch here. When rejected batches are included, they are aggregated before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.bitmaps import bit_mask, has_bit, word_index
from tallyward.functions.dates import month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.operators.dedup import deduplicate_visits
from tallyward.operators.joins import null_safe_join
from tallyward.operators.numbering import NumberedRows, add_row_numbers
from tallyward.operators.tuning import get_broadcast_threshold, can_broadcast
from tallyward.schema import VISIT_COLUMNS, VISIT_KEY, VISIT_VALUES

# An 8 MB bitmap, with a false positive rate of about 1 in 7 for a batch of ten million keys.
_KEY_FILTER_BITS = 1 << 26


def compact_batches(batches: DataFrame) -> DataFrame:
    """Compact batches to one row per key, with its latest values and its ``first_batch``."""
    first_batch = F.min("batch_id").alias("first_batch")
    return deduplicate_visits(
        batches, "batch_id", VISIT_VALUES, also=[first_batch]
    ).drop("versions")


def anti_join_visits(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` whose visit key is not in ``right``."""
    return null_safe_join(left, right.select(*VISIT_KEY), VISIT_KEY, "left_anti")


def assign_ids(visits: DataFrame, offset: int) -> NumberedRows:
    """Assign consecutive ids after ``offset``, by ``first_batch`` (if present) then visit key."""
    order_by = [name for name in ("first_batch", *VISIT_KEY) if name in visits.columns]
    return add_row_numbers(visits, order_by, "id", offset)


def match_changes(
    changes: DataFrame, stored: DataFrame, version_col: str | None = None
) -> DataFrame:
    """Add the columns each change lacks, such as ``id``, from its stored row (null for inserts).

    With ``version_col``, a change is dropped unless that column is null or smaller in the stored
    row. The stored values that would be overwritten are never read.
    """
    stored_only_cols = [name for name in stored.columns if name not in changes.columns]
    stored_version = F.col(version_col) if version_col else F.lit(None)
    existing = stored.select(
        *VISIT_KEY, *stored_only_cols, stored_version.alias("_held")
    )
    matched = null_safe_join(
        changes, _prefilter_stored(existing, changes), VISIT_KEY, "left"
    )
    if version_col:
        matched = matched.filter(
            F.col("_held").isNull() | (F.col("_held") < F.col(version_col))
        )
    return matched.drop("_held")


def _prefilter_stored(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter a large stored table by the keys of a batch during the scan.

    An outer join cannot broadcast its preserved side, so it would shuffle every stored key. If the
    batch's keys are too large to broadcast, a bitmap of their hashes is broadcast instead. Like a
    Bloom filter, it allows false positives but no false negatives.
    """
    keys = changes.select(*VISIT_KEY)
    if can_broadcast(stored) or get_broadcast_threshold(stored) < 0:
        return stored
    if can_broadcast(keys):
        return null_safe_join(stored, F.broadcast(keys), VISIT_KEY, "left_semi")
    cast_keys = (F.col(name).cast(stored.schema[name].dataType) for name in VISIT_KEY)
    bit_index = F.pmod(F.xxhash64(*cast_keys), F.lit(_KEY_FILTER_BITS))
    bitmap = keys.groupBy(word_index(bit_index).alias("_word")).agg(
        F.bit_or(bit_mask(bit_index)).alias("_bits")
    )
    is_set = (word_index(bit_index) == F.col("_word")) & has_bit("_bits", bit_index)
    return stored.join(F.broadcast(bitmap), is_set, "left_semi")


def preview_merge(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each visit as insert, update or untouched, and flag updates that change values."""
    values = F.struct(*VISIT_VALUES)
    # All of a key's staged rows equal the stored row only if their minimum and maximum do.
    staged_by_key = staged.groupBy(*VISIT_KEY).agg(
        F.count("*").alias("staged_rows"),
        F.min(values).alias("least"),
        F.max(values).alias("greatest"),
    )
    existing = stored.select(
        *VISIT_KEY, F.col("id").alias("stored_id"), values.alias("held")
    )
    action = (
        F.when(F.col("stored_id").isNull(), "insert")
        .when(F.col("staged_rows").isNull(), "untouched")
        .otherwise("update")
    )
    return null_safe_join(staged_by_key, existing, VISIT_KEY, "full").select(
        *VISIT_KEY,
        action.alias("merge_action"),
        "stored_id",
        zero_if_null("staged_rows").alias("staged_rows"),
        F.expr("least != held OR greatest != held").alias("changed"),
    )


def _build_timeline(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Union the stored rows, which get a null ``batch_id``, with the incoming batch rows."""
    return stored.select("id", *VISIT_COLUMNS).unionByName(
        batches, allowMissingColumns=True
    )


def _version_window() -> Window:
    return Window.partitionBy(*VISIT_KEY).orderBy(F.asc_nulls_first("batch_id"), "id")


def build_version_history(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each visit's versions (SCD Type 2), valid from ``from_batch`` until ``to_batch``."""
    values = F.struct(*VISIT_VALUES)
    return (
        _build_timeline(stored, batches)
        .withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(_version_window()))
        )
        .filter("NOT unchanged")
        .select(
            *VISIT_COLUMNS,
            F.row_number().over(_version_window()).alias("version_no"),
            F.col("batch_id").alias("from_batch"),
            F.lead("batch_id").over(_version_window()).alias("to_batch"),
        )
    )


def compute_monthly_deltas(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute monthly ``rows_added`` and ``receita_change`` from upserting each batch in order."""
    affected = null_safe_join(
        stored, batches.select(*VISIT_KEY), VISIT_KEY, "left_semi"
    )
    revenue = zero_if_null("receita")
    return (
        _build_timeline(affected, batches)
        .withColumn("replaced", F.lag(revenue).over(_version_window()))
        .filter("batch_id IS NOT NULL")
        .groupBy("batch_id", month_start("data_atend").alias("mes"))
        .agg(
            F.count_if(F.col("replaced").isNull()).alias("rows_added"),
            F.sum(revenue - zero_if_null("replaced")).alias("receita_change"),
        )
    )
