"""Visit deduplication that keeps the latest version of each key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyward.schema import VISIT_KEY


def deduplicate_visits(
    df: DataFrame,
    order: Column | str,
    values: Iterable[str],
    within: Sequence[Column | str] = (),
    also: Iterable[Column] = (),
    only: Column | None = None,
) -> DataFrame:
    """Return one row per visit, with the ``values`` of its latest row and a ``versions`` count.

    ``order`` must be unique within a visit. ``within`` adds grouping columns so that each group is
    deduplicated separately, and ``also`` adds aggregates over all of a visit's rows.

    Rows that fail the ``only`` condition never supersede other rows. They are aggregated into one
    extra row with a null key and the added column ``kept`` set to false. Auditing dropped rows
    therefore needs no second scan and, unlike accumulators, stays exact when stages are retried.

    Uses an aggregate instead of a window to get map-side partial aggregation: a heavily duplicated
    visit is shuffled only once per task.
    """
    key_cols = list(VISIT_KEY)
    if only is not None:
        df = df.withColumn("kept", only.eqNullSafe(True))
        key_cols = [
            "kept",
            *(F.when(F.col("kept"), F.col(name)).alias(name) for name in VISIT_KEY),
        ]
    values, grouped = list(values), df.groupBy(*within, *key_cols)
    versions = F.count("*").alias("versions")
    # All-numeric columns allow a hash aggregate. Otherwise, pack the values into one struct so the
    # ordering value is stored only once per row.
    if all(
        isinstance(field.dataType, NumericType)
        for field in df.select(order, *values).schema
    ):
        return grouped.agg(
            versions, *(F.max_by(name, order).alias(name) for name in values), *also
        )
    deduped = grouped.agg(
        versions, F.max_by(F.struct(*values), order).alias("_last"), *also
    )
    return deduped.select(
        *("_last.*" if name == "_last" else name for name in deduped.columns)
    )
