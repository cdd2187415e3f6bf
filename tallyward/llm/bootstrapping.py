"""Mutual bootstrapping on a bipartite graph of patterns and the instances they extract.

Based on Agichtein and Gravano, "Snowball" (ACM DL 2000). A pattern's confidence is derived from the
instances it extracts, and an accepted pattern propagates that confidence to its other instances.
Each iteration runs two joins with map-side aggregation and is materialized in the shared directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.scratch import ScratchTable
from tallyward.operators.joins import lookup_join


@dataclass(frozen=True)
class BootstrapSettings:
    """Pattern acceptance thresholds and the iteration limit.

    A pattern needs ``min_support`` distinct known instances and a confidence of at least
    ``min_confidence``. Its confidence is ``sum(instance confidences) / (instance count + 1)``, so
    by default it is accepted if what it extracts is more likely than not to be PII.
    ``iterations`` caps the number of hops from a seed, which limits semantic drift.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    iterations: int = 4


def bootstrap(
    edges_df: DataFrame, seeds_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return each known ``instance`` with its ``confidence`` and the ``iteration`` that found it.

    ``edges_df`` has ``pattern`` and ``instance`` columns. Edges are deduplicated, so duplicate
    documents add no support to a pattern. Seeds have confidence 1 and iteration 0. A new instance
    gets the highest confidence among its patterns. Stops early when an iteration finds nothing.
    """
    initial_df = seeds_df.distinct().withColumns(
        {"confidence": F.lit(1.0), "iteration": F.lit(0)}
    )
    known_df = ScratchTable(initial_df, "seeds").rows
    with ScratchTable(edges_df.distinct(), "edges") as graph_df:
        for iteration in range(1, settings.iterations + 1):
            new_df = _score_new_instances(graph_df, known_df, settings).withColumn(
                "iteration", F.lit(iteration)
            )
            new_df = ScratchTable(new_df, "instances").rows
            if new_df.isEmpty():
                break
            known_df = known_df.unionByName(new_df)
    return known_df


def _score_new_instances(
    graph_df: DataFrame, known_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    # Decimal sums are order-independent, so the set of accepted patterns is deterministic.
    pattern_confidence = F.sum(F.col("confidence").cast("decimal(10,9)")) / (
        F.count("*") + 1
    )
    patterns_df = (
        lookup_join(graph_df, known_df, ["instance"], ["pattern"])
        .groupBy("pattern")
        .agg(
            F.count("confidence").alias("support"),
            pattern_confidence.cast("double").alias("trust"),
        )
        .filter(F.col("support") >= settings.min_support)
        .filter(F.col("trust") >= settings.min_confidence)
    )
    accepted_df = ScratchTable(patterns_df, "patterns").rows
    return (
        lookup_join(graph_df, accepted_df, ["pattern"], ["instance"], "inner")
        .groupBy("instance")
        .agg(F.max("trust").alias("confidence"))
        .join(known_df, "instance", "left_anti")
    )
