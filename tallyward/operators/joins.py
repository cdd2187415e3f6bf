"""Null-safe equi-joins and a lookup join that handles key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.tuning import can_broadcast, get_shuffle_partitions

# Less frequent keys hold under 1/256 of the rows each and are left to Spark's adaptive skew join.
_MAX_SALTED_KEYS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but a null key matches a null key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key (``left`` or ``inner``).

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise each hot key is
    salted in proportion to its share of the facts, and only the lookup rows for those keys are
    replicated. ``salt_cols`` names fact columns that distinguish rows with the same join key.
    """
    if can_broadcast(lookup):
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    salt_count = _estimate_salt_counts(facts, keys)
    if salt_count is None:
        return null_safe_join(facts, lookup, keys, how)
    salted = facts.withColumn("_salt", F.pmod(F.hash(*salt_cols), salt_count))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _estimate_salt_counts(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate salt buckets per key from a fixed-size sketch. Return None if no key is hot."""
    num_partitions = get_shuffle_partitions(facts)
    key_hash = F.xxhash64(*keys)
    total_rows, top_keys = (
        facts.select(key_hash.alias("key_hash"))
        .agg(F.count("*"), F.expr(f"approx_top_k(key_hash, {_MAX_SALTED_KEYS})"))
        .first()
    )
    # Size buckets at a quarter of a partition so load stays balanced when several share a task.
    salt_counts = {
        item: math.ceil(4 * num_partitions * count / total_rows)
        for item, count in top_keys
    }
    hot_key_entries = ", ".join(
        f"{item}L, {count}" for item, count in salt_counts.items() if count > 1
    )
    if not hot_key_entries:
        return None
    return F.coalesce(
        F.try_element_at(F.expr(f"map({hot_key_entries})"), key_hash), F.lit(1)
    )
