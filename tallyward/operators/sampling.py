"""Deterministic stratified sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup_join
from tallyward.workspace import materialize

# The top 14 bits of a row's hash determine its bucket.
_HASH_BUCKET_SHIFT = 50


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's ``n`` rows.

    Adds ``group_rows`` and ``sample_rows``. Selects the rows with the lowest hashes of ``id_col``,
    which must be unique. Hashes are counted per bucket to find the cutoff bucket that fills each
    stratum's quota. Rows in later buckets are dropped before any shuffle and the rest are ranked
    per bucket, which avoids sorting an entire stratum.
    """
    hashed_df = df.withColumn("_ticket", F.xxhash64(F.lit(seed), id_col)).withColumn(
        "_lot", F.shiftright("_ticket", _HASH_BUCKET_SHIFT)
    )
    stratum_window = Window.partitionBy(stratum_col)
    quotas_df = (
        hashed_df.groupBy(stratum_col, "_lot")
        .count()
        .withColumn("through", F.sum("count").over(stratum_window.orderBy("_lot")))
        .withColumn("group_rows", F.sum("count").over(stratum_window))
        .withColumn("sample_rows", F.expr(f"(group_rows + {one_in - 1}) DIV {one_in}"))
        .filter("sample_rows BETWEEN through - count + 1 AND through")
        .select(
            stratum_col,
            "group_rows",
            "sample_rows",
            F.col("_lot").alias("_last_lot"),
            F.expr("sample_rows - through + count").alias("_still_needed"),
        )
    )
    bucket_window = Window.partitionBy(stratum_col, "_lot").orderBy("_ticket", id_col)
    return (
        lookup_join(
            hashed_df,
            materialize(quotas_df, "quotas"),
            [stratum_col],
            [id_col],
            "inner",
        )
        .filter("_lot <= _last_lot")
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_lot < _last_lot OR _place <= _still_needed")
        .select(*df.columns, "group_rows", "sample_rows")
    )
