"""Helpers that tune a query plan without changing its result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.session import SHUFFLE_PARTITIONS_KEY

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum amount of Parquet data that justifies a separate task.
_MIN_TASK_BYTES = 128 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if switched off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per megabyte of ``df``."""
    return min(get_shuffle_partitions(df), 1 + (estimate_size_bytes(df) >> 20))


def repartition_if_small(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition ``df`` if it is too small to give each core a split, else return it unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
    return df.repartition(num_tasks, id_col) if num_tasks >= 2 * num_splits else df


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    comparison, so a date tested against a period would be parsed four times. Filters cannot be
    pushed through the generator used here, and the plan stays within one codegen stage.
    """
    temp_names = {name: f"_computed_{name}" for name in columns}
    values = F.struct(
        *(column.alias(temp_names[name]) for name, column in columns.items())
    )
    return (
        df.select("*", F.inline(F.array(values)))
        .withColumns({name: F.col(temp_name) for name, temp_name in temp_names.items()})
        .drop(*temp_names.values())
    )
