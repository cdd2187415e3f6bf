"""Fuzzy name matching by edit distance, using an equi-join instead of a cross join.

If a name is split into ``k + 1`` segments, ``k`` edits leave at least one of them intact and near
its original position. Only strings that share such a segment are compared, and no match is missed.
This is the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (PVLDB 5(3), 2011).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup_join

_SEGMENT_KEY = ("name_length", "segment_no", "segment")


def _extract_segment(text_col: str, num_segments: int, shift: Column | int) -> Column:
    """Extract segment ``segment_no``, using boundaries for ``name_length`` offset by ``shift``."""
    start = F.expr(f"name_length * segment_no DIV {num_segments}")
    end = F.expr(f"name_length * (segment_no + 1) DIV {num_segments}")
    return F.substring(
        text_col, (start + shift + 1).cast("int"), (end - start).cast("int")
    )


def _segment_probes(max_distance: int) -> Column:
    """Generate every (length difference, segment, shift) at which an intact segment can occur.

    Some intact segment ``i`` has at most ``i`` edits before it and at most ``k - i`` after it.
    """
    offsets = range(-max_distance, max_distance + 1)
    probes = ", ".join(
        f"({length_diff}, {segment_no}, {shift})"
        for length_diff in offsets
        for segment_no in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_no
        and abs(length_diff - shift) <= max_distance - segment_no
    )
    return F.inline(F.expr(f"array({probes})")).alias("longer", "segment_no", "shift")


def find_nearest_names(
    spellings: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Return each ``spelling``'s closest ``name`` and ``distance``, if within ``max_distance``.

    Distances are case-insensitive and count code points. Ties go to the name that sorts first.
    """
    num_segments = max_distance + 1
    segment_index = (
        names.select("name", F.lower("name").alias("known"))
        .distinct()
        .withColumn("name_length", F.length("known"))
        .withColumn("segment_no", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .withColumn("segment", _extract_segment("known", num_segments, 0))
    )
    max_name_length = names.agg(F.max(F.length(F.lower("name")))).scalar()
    probes = (
        spellings.select("spelling", F.lower("spelling").alias("sought"))
        .filter(F.length("sought") <= max_name_length + max_distance)
        .select("*", _segment_probes(max_distance))
        .withColumn("name_length", F.length("sought") - F.col("longer"))
        .filter("name_length >= 0")
        .withColumn("segment", _extract_segment("sought", num_segments, F.col("shift")))
    )
    distance = F.levenshtein("sought", "known", max_distance)
    return (
        lookup_join(probes, segment_index, _SEGMENT_KEY, ["spelling"], "inner")
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "name")).alias("best"))
        .select("spelling", "best.name", "best.distance")
    )
