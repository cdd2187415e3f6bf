"""Global row numbers and running sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.workspace import materialize

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    offset: int = 0,
    running_sums: Mapping[str, str] | None = None,
) -> NumberedRows:
    """Number rows ``offset + 1``, ``offset + 2``, ... by ``order_by``, which must have no ties.

    ``running_sums`` maps additional output columns to the non-null columns that they accumulate.

    Rows are range-partitioned, sorted and materialized, so retries cannot change the partition
    boundaries. Each partition is then offset by the totals of the preceding partitions; only those
    totals, one row per shuffle partition, are collected to the driver.
    """
    running_sums = running_sums or {}
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_position": position}),
        "ranges",
    )
    sums = [
        F.sum(source_col).alias(sum_col) for sum_col, source_col in running_sums.items()
    ]
    totals = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias(output_col), *sums)
        .collect()
    )

    def get_partition_offset(col_name: str) -> Column:
        by_partition = {row["_range"]: row[col_name] for row in totals}
        preceding_totals = (
            by_partition.get(index, 0) for index in range(max(by_partition, default=0))
        )
        starts = ", ".join(
            f"{Decimal(start):f}" for start in accumulate(preceding_totals, initial=0)
        )
        return F.expr(f"array({starts})[_range]")

    running_window = Window.partitionBy("_range").orderBy("_position")
    columns = {
        output_col: get_partition_offset(output_col) + F.col("_position") + (offset + 1)
    }
    for sum_col, source_col in running_sums.items():
        columns[sum_col] = get_partition_offset(sum_col) + F.sum(source_col).over(
            running_window
        )
    numbered = partitioned.withColumns(columns).drop("_range", "_position")
    return NumberedRows(numbered, sum(row[output_col] for row in totals))
