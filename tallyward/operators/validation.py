"""Batch validation that emulates a database's unique index and column length constraints.

Batches load atomically, so every check runs before anything is written. All pending batches are
validated in one pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_partition
from tallyward.operators.joins import null_safe_join
from tallyward.schema import LENGTH_LIMITS, VISIT_KEY
from tallyward.workspace import materialize

log = logging.getLogger(__name__)

KEY_CONFLICT_REASON = "visit keys already in the table"
# Batch id assigned to rows that are loaded as a single batch.
SINGLE_BATCH_ID = 1


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of validating a batch. ``rejection`` holds the reason if it was rejected."""

    batch_id: int
    row_count: int
    months: frozenset[str] = frozenset()
    rejection: str | None = None

    @property
    def accepted(self) -> bool:
        return self.rejection is None

    @property
    def persisted(self) -> int:
        return self.row_count if self.accepted else 0


EMPTY_BATCH_RESULT = ValidationResult(SINGLE_BATCH_ID, 0)


def exceeds_length_limits() -> Column:
    """Return a non-null boolean column: whether any label exceeds its column's length limit."""
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in LENGTH_LIMITS.items()
    )
    return F.expr(f"({too_long}) IS TRUE")


def format_rejection_reason(duplicate_count: int, too_long_count: int) -> str | None:
    errors = {"repeated visit keys": duplicate_count, "overlong rows": too_long_count}
    return (
        "; ".join(f"{error}: {count}" for error, count in errors.items() if count)
        or None
    )


def validate_batches(staged_df: DataFrame) -> list[ValidationResult]:
    """Check each batch for duplicate visit keys and length violations, ordered by batch id."""
    key_stats_df = staged_df.groupBy("batch_id", *VISIT_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(exceeds_length_limits()).alias("overlong"),
    )
    batch_stats_df = key_stats_df.groupBy("batch_id").agg(
        F.sum("copies"),
        F.collect_set(month_partition("data_atend")),
        F.count_if(F.col("copies") > 1),
        F.sum("overlong"),
    )
    return [
        ValidationResult(
            batch_id,
            row_count,
            frozenset(months),
            format_rejection_reason(duplicates, too_long),
        )
        for batch_id, row_count, months, duplicates, too_long in sorted(
            batch_stats_df.collect()
        )
    ]


def as_single_batch(visits_df: DataFrame) -> DataFrame:
    return visits_df.withColumn("batch_id", F.lit(SINGLE_BATCH_ID))


def get_single_result(results: list[ValidationResult]) -> ValidationResult:
    """Return the result for a single-batch load. An empty batch is always accepted."""
    return results[0] if results else EMPTY_BATCH_RESULT


def reject_existing_keys(
    staged_df: DataFrame, stored_df: DataFrame, results: list[ValidationResult]
) -> list[ValidationResult]:
    """For append mode, also reject batches containing a key that is already stored."""
    matched_df = null_safe_join(
        filter_accepted_rows(staged_df, results),
        stored_df.select(*VISIT_KEY),
        VISIT_KEY,
    )
    conflicting_ids = {
        row.batch_id for row in matched_df.select("batch_id").distinct().collect()
    }
    return _mark_key_conflicts(results, conflicting_ids)


def reject_cross_batch_duplicates(
    staged_df: DataFrame, results: list[ValidationResult]
) -> list[ValidationResult]:
    """For append mode, also reject batches that share a key with an earlier accepted batch.

    The keys are shuffled once to find which sets of batches overlap. Accepting a batch depends on
    the results for earlier batches, but each check only reads that small summary.
    """
    if sum(result.accepted for result in results) < 2:
        return results
    overlaps_df = materialize(
        filter_accepted_rows(staged_df, results)
        .groupBy(*VISIT_KEY)
        .agg(F.sort_array(F.collect_set("batch_id")).alias("batches"))
        .filter("size(batches) > 1")
        .select("batches")
        .distinct(),
        "overlaps",
    )
    overlap_ids = {
        row.col for row in overlaps_df.select(F.explode("batches")).distinct().collect()
    }

    def overlaps_any(batch_id: int, other_ids: list[int]) -> bool:
        shares_key = F.array_contains("batches", batch_id) & F.arrays_overlap(
            "batches", F.lit(other_ids)
        )
        return not overlaps_df.filter(shares_key).isEmpty()

    accepted_ids = []
    for batch_id in sorted(overlap_ids):
        if not (accepted_ids and overlaps_any(batch_id, accepted_ids)):
            accepted_ids.append(batch_id)
    return _mark_key_conflicts(results, overlap_ids.difference(accepted_ids))


def _mark_key_conflicts(
    results: list[ValidationResult], batch_ids: set[int]
) -> list[ValidationResult]:
    return [
        replace(r, rejection=KEY_CONFLICT_REASON) if r.batch_id in batch_ids else r
        for r in results
    ]


def filter_accepted_rows(
    staged_df: DataFrame, results: Iterable[ValidationResult]
) -> DataFrame:
    return staged_df.filter(
        F.col("batch_id").isin([r.batch_id for r in results if r.accepted])
    )


def group_accepted_batches(
    results: Iterable[ValidationResult], size: int | None
) -> list[list[ValidationResult]]:
    """Split the accepted batches, in order, into groups of ``size``, or one group if it is None."""
    accepted = [result for result in results if result.accepted]
    if size is None:
        return [accepted] if accepted else []
    return [list(group) for group in batched(accepted, size)]


def get_affected_months(results: Iterable[ValidationResult]) -> frozenset[str]:
    return frozenset().union(*(result.months for result in results if result.accepted))


def log_rejections(results: Iterable[ValidationResult]) -> None:
    for result in results:
        if not result.accepted:
            log.warning("batch %d rejected: %s", result.batch_id, result.rejection)


def repeated_keys(df: DataFrame) -> DataFrame:
    """Return the duplicate visit keys with their ``count``."""
    return df.groupBy(*VISIT_KEY).count().filter("count > 1")


def find_key_violations(staged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each batch's keys that are duplicated within the batch or already stored."""
    key_counts_df = staged_df.groupBy("batch_id", *VISIT_KEY).agg(
        F.count("*").alias("batch_rows")
    )
    stored_ids_df = stored_df.select(*VISIT_KEY, F.col("id").alias("stored_id"))
    return null_safe_join(key_counts_df, stored_ids_df, VISIT_KEY, "left").filter(
        "batch_rows > 1 OR stored_id IS NOT NULL"
    )
