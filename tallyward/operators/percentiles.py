"""Exact, linearly interpolated percentiles that never collect a group's values into one task.

Spark's ``percentile`` holds every distinct value of a group in one task. Here values are first
counted in a histogram of narrow, log-scale buckets. The counts identify the bucket containing the
target rank, and only that bucket is refined. Interpolation uses decimal arithmetic, so comparing
an amount with its threshold is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.numbers import zero_if_null
from tallyward.operators.joins import null_safe_join

# Each bucket spans under 1% of its value, so all of decimal(18,x) needs at most 11,000 buckets.
_BUCKETS_PER_LOG_UNIT = 128
_SUB_BUCKETS_PER_BUCKET = 4096


def _log_bucket(value: Column) -> Column:
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log1p(F.abs(double_value)) * _BUCKETS_PER_LOG_UNIT
    )


def _fraction_to_decimal(fraction: float) -> Decimal:
    decimal_value = Decimal(str(fraction))
    if not 0 <= decimal_value <= 1 or decimal_value != round(decimal_value, 6):
        raise ValueError(
            f"a fraction lies in [0, 1] and has at most six places, not {fraction}"
        )
    return decimal_value


def exact_percentile(df: DataFrame, value: Column, fraction: float) -> Decimal:
    """Return the exact percentile of all non-null decimal or integer values, or 0 if none exist.

    Each pass is a map-side count into a bounded number of buckets. One or two usually suffice.
    """
    fraction = _fraction_to_decimal(fraction)
    value_col = F.col("value")
    values_df = df.select(value.alias("value")).filter(value_col.isNotNull())

    def collect_histogram(candidates_df: DataFrame, bucket: Column) -> list:
        bounds = F.min(value_col).alias("low"), F.max(value_col).alias("high")
        histogram_df = candidates_df.groupBy(bucket).agg(
            *bounds, F.count("*").alias("size")
        )
        return sorted(histogram_df.collect(), key=lambda row: row.low)

    buckets = collect_histogram(values_df, _log_bucket(value_col))
    if not buckets:
        return Decimal(0)
    rank, weight = divmod(fraction * (sum(bucket.size for bucket in buckets) - 1), 1)
    while True:
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
        index = bisect_right(cumulative_counts, rank)
        bucket = buckets[index]
        if rank + 1 == cumulative_counts[index]:
            next_value = buckets[index + 1].low if weight else bucket.high
            return bucket.high + weight * (next_value - bucket.high)
        if bucket.low == bucket.high:
            return Decimal(bucket.low)
        rank -= cumulative_counts[index] - bucket.size
        normalized = (value_col - bucket.low).cast("double") / float(
            bucket.high - bucket.low
        )
        bucket_df = values_df.filter(value_col.between(bucket.low, bucket.high))
        buckets = collect_histogram(
            bucket_df, F.floor(normalized * _SUB_BUCKETS_PER_BUCKET)
        )


def value_counts(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences of each ``value`` per group, as ``weight``."""
    return df.groupBy(*group_cols, value.alias("value")).agg(
        F.count("*").alias("weight")
    )


def group_percentiles(
    counts_df: DataFrame, group_cols: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute per-group percentiles from ``value_counts``, one decimal column per named fraction.

    Values must not be null. One window runs over a group's buckets and the other over the distinct
    values of one bucket, so neither grows with the number of rows in the group.
    """
    positions = {
        name: (F.col("total") - 1) * F.lit(_fraction_to_decimal(fraction))
        for name, fraction in fractions.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (rank < F.col("end")) & (rank >= F.col("end") - F.col("weight"))

    def cumulative_weight(partition_cols: Sequence[str], order_col: str) -> Column:
        return F.sum("weight").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )

    counts_df = counts_df.withColumn("cell", _log_bucket(F.col("value")))
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets_df = (
        counts_df.groupBy(*group_cols, "cell")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("end", cumulative_weight(group_cols, "cell"))
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*group_cols)))
        .filter(F.exists(F.array(*ranks), contains_rank))
        .select(
            *group_cols,
            "cell",
            "total",
            (F.col("end") - F.col("weight")).alias("cell_start"),
        )
    )
    candidates_df = null_safe_join(
        counts_df, target_buckets_df, [*group_cols, "cell"]
    ).withColumn(
        "end", F.col("cell_start") + cumulative_weight([*group_cols, "cell"], "value")
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(position)), F.col("value")))
        upper = F.max(F.when(contains_rank(F.ceil(position)), F.col("value")))
        return lower + F.max(position - F.floor(position)).cast("decimal(7,6)") * (
            upper - lower
        )

    return candidates_df.groupBy(*group_cols).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def compute_revenue_threshold(df: DataFrame, fraction: float = 0.9) -> Decimal:
    """Return the minimum revenue for a high-value visit, treating null revenue as 0."""
    return exact_percentile(df, zero_if_null("receita"), fraction)


def flag_high_value(df: DataFrame, threshold: Decimal) -> DataFrame:
    """Add ``alto_valor``: 1 where revenue (null treated as 0) is at or above the threshold."""
    return df.withColumn(
        "alto_valor", (zero_if_null("receita") >= threshold).cast("int")
    )
