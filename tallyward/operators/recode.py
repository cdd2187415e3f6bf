"""Recode labels using a mapping table (``de`` to ``para``) or a configured dictionary.

Recoding is not transitive: a target is never mapped again. Unmapped values pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import as_column, trimmed
from tallyward.operators.joins import lookup_join


def get_valid_mappings(mapping_df: DataFrame, strip: bool = True) -> DataFrame:
    """Return entries with a non-empty source and target, trimmed unless ``strip`` is False."""
    columns = [
        (trimmed(name) if strip else F.col(name)).alias(name) for name in ("de", "para")
    ]
    return mapping_df.select(*columns).filter("de != '' AND para != ''")


@dataclass(frozen=True)
class InlineRecoding:
    """Replace values of ``column`` using a dictionary. Matching is exact and case-sensitive."""

    column: str
    replacements: Mapping[str, str]

    def apply(self, df: DataFrame, salt_cols: Sequence[str] = ()) -> DataFrame:
        if not self.replacements:
            return df
        return df.replace(dict(self.replacements), subset=[self.column])


@dataclass(frozen=True)
class TableRecoding:
    """Replace values of ``column`` using a mapping table.

    A source value with multiple distinct targets is a conflict and is left unchanged.
    """

    column: str
    mapping: DataFrame
    ignore_case: bool = True
    strip: bool = True

    def _spelling(self, text: Column | str) -> Column:
        return F.lower(text) if self.ignore_case else as_column(text)

    def _entries(self) -> DataFrame:
        return get_valid_mappings(self.mapping, self.strip).withColumn(
            "_de", self._spelling("de")
        )

    def _targets(self) -> DataFrame:
        """Return one row per join key, so duplicate entries cannot fan out the join."""
        is_conflict = F.min("para") != F.max("para")
        grouped = self._entries().groupBy("_de")
        return grouped.agg(F.min("para").alias("_para"), is_conflict.alias("_conflict"))

    def conflicts(self) -> DataFrame:
        """Return the distinct conflicting entries, for the table's owner to resolve."""
        conflict_keys_df = self._targets().filter("_conflict")
        return (
            self._entries()
            .distinct()
            .join(conflict_keys_df, "_de", "left_semi")
            .drop("_de")
        )

    def faults(self, max_length: int | None = None) -> DataFrame:
        """Return invalid entries, with ``fault`` set to ``conflict`` or ``overlong`` (target)."""
        errors_df = self.conflicts().withColumn("fault", F.lit("conflict"))
        if max_length is None:
            return errors_df
        too_long_df = get_valid_mappings(self.mapping, self.strip).filter(
            F.length("para") > max_length
        )
        return errors_df.unionByName(
            too_long_df.distinct().withColumn("fault", F.lit("overlong"))
        )

    def explain(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        """Recode the column and add ``outcome``: ``mapped``, ``conflict`` or ``unmapped``."""
        is_conflict = F.col("_conflict")
        keyed_df = df.withColumn("_de", self._spelling(self.column))
        recoded_cols = {
            self.column: F.when(~is_conflict, F.col("_para")).otherwise(
                F.col(self.column)
            ),
            "outcome": F.when(is_conflict, "conflict")
            .when(~is_conflict, "mapped")
            .otherwise("unmapped"),
        }
        joined_df = lookup_join(keyed_df, self._targets(), ["_de"], salt_cols)
        return joined_df.withColumns(recoded_cols).drop("_de", "_para", "_conflict")

    def apply(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        return self.explain(df, salt_cols).drop("outcome")


Recoding = InlineRecoding | TableRecoding


def apply_recodings(
    df: DataFrame, recodings: Sequence[Recoding], salt_cols: Sequence[str]
) -> DataFrame:
    """Apply the recodings in order. ``salt_cols`` names columns that identify a row."""
    for recoding in recodings:
        df = recoding.apply(df, salt_cols)
    return df
