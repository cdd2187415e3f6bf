"""Partitioning strategies that distribute a month-partitioned table's rows across write tasks.

Each layout takes a DataFrame that contains ``MONTH_PARTITION_COLUMN``. It must keep the number of
files per month low without sending a large month to a single task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_partition, month_start
from tallyward.schema import VISIT_KEY

MONTH_PARTITION_COLUMN = "month"
Layout = Callable[[DataFrame], DataFrame]

# Files with at least this many rows are not worth compacting with others in the same month.
MIN_FILE_ROWS = 20_000

_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 5_000_000


def rebalanced(rows: DataFrame) -> DataFrame:
    """Rebalance input of unknown size: AQE splits large months and coalesces small ones."""
    return rows.hint("rebalance", MONTH_PARTITION_COLUMN)


def unshuffled(rows: DataFrame) -> DataFrame:
    """Keep the existing partitioning, for rows that are already sorted by date."""
    return rows


def balanced_layout(
    reference: DataFrame, month_counts: Mapping[str, int] | None = None
) -> Layout:
    """Return a layout that spreads visits evenly across tasks.

    ``reference`` must cover the same months as the rows to write. The months are mapped to
    consecutive offset ranges, and the total range is split into equal partitions. Unlike range
    partitioning, which samples whole rows, computing the boundaries reads only the date column of
    ``reference``, and needs no scan at all if the caller provides ``month_counts``.
    """
    month_counts = dict(
        sorted(
            (
                _count_rows_by_month(reference)
                if month_counts is None
                else month_counts
            ).items()
        )
    )
    if not month_counts:
        return rebalanced
    total_rows = sum(month_counts.values())
    cores = reference.sparkSession.sparkContext.defaultParallelism
    # Additional tasks only help while each one gets its own month or enough rows.
    max_useful_tasks = min(cores, len(month_counts) + total_rows // _MIN_TASK_ROWS)
    num_tasks = max(math.ceil(total_rows / _MAX_TASK_ROWS), max_useful_tasks)
    offsets = accumulate(month_counts.values(), initial=0)
    ranges_sql = ", ".join(
        f"'{month}', named_struct('start', {start}L, 'size', {size}L)"
        for (month, size), start in zip(month_counts.items(), offsets)
    )
    month_range = F.try_element_at(F.expr(f"map({ranges_sql})"), MONTH_PARTITION_COLUMN)
    key_columns = ["id"] if "id" in reference.columns else VISIT_KEY
    position = month_range["start"] + F.pmod(
        F.xxhash64(*key_columns), month_range["size"]
    )
    return lambda rows: rows.repartitionById(
        num_tasks, (position / total_rows * num_tasks).cast("int")
    )


def compact_small_months_layout(
    reference: DataFrame, month_counts: Mapping[str, int] | None = None
) -> Layout:
    """Return a layout that applies ``balanced_layout`` to small months only.

    Months with at least ``MIN_FILE_ROWS`` rows per task are not shuffled. The input may be scanned
    twice, so it should come from materialized tables. If ``month_counts`` is omitted, the counting
    pass also detects skewed months, where one task holds too many rows, and repartitions them too.
    """
    cores, skewed_months = reference.sparkSession.sparkContext.defaultParallelism, set()
    if month_counts is None:
        month_tasks = reference.select(
            month_partition("data_atend"), F.spark_partition_id()
        ).toDF(MONTH_PARTITION_COLUMN, "task")
        task_counts, month_counts = (
            month_tasks.groupBy(MONTH_PARTITION_COLUMN, "task").count().collect(),
            Counter(),
        )
        for month, _, count in task_counts:
            month_counts[month] += count
        skew_threshold = max(_MIN_TASK_ROWS, month_counts.total() / cores)
        skewed_months = {
            month for month, _, count in task_counts if count > skew_threshold
        }
    min_month_rows = MIN_FILE_ROWS * max(
        cores, sum(month_counts.values()) / _MAX_TASK_ROWS
    )
    months_to_shuffle = {
        month: size
        for month, size in month_counts.items()
        if size < min_month_rows or month in skewed_months
    }
    if len(months_to_shuffle) == len(month_counts):
        return balanced_layout(reference, month_counts)
    if not months_to_shuffle:
        return unshuffled
    repartition = balanced_layout(reference, months_to_shuffle)
    needs_shuffle = F.col(MONTH_PARTITION_COLUMN).isin(*months_to_shuffle)
    return lambda rows: rows.filter(~needs_shuffle).unionByName(
        repartition(rows.filter(needs_shuffle))
    )


def _count_rows_by_month(visits: DataFrame) -> dict[str, int]:
    counts = visits.groupBy(month_start("data_atend").alias("first_day")).count()
    return dict(counts.select(month_partition("first_day"), "count").collect())


def clustered(visits: DataFrame) -> DataFrame:
    """Range-partition and sort visits by month and a Z-order of the insurer and procedure hashes.

    Each file then contains few distinct values of either column, so Parquet dictionary filtering
    can skip row groups. Including the id splits frequent pairs across partitions. Parsing the
    binary digits as base 4 spaces out the bits for interleaving.
    """
    insurer_bits, procedure_bits = (
        F.conv(F.bin(F.pmod(F.hash(column), 1 << 16)), 4, 10).cast("bigint")
        for column in ("operadora", "procedimento")
    )
    sort_columns = (MONTH_PARTITION_COLUMN, "_z", "id")
    partitioned = visits.withColumn(
        "_z", insurer_bits * 2 + procedure_bits
    ).repartitionByRange(*sort_columns)
    return partitioned.sortWithinPartitions(*sort_columns).drop("_z")
