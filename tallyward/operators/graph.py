"""Chain resolution and connected components on an edge list, in logarithmically many iterations.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration. High-degree nodes are handled with map-side aggregation and
salted joins; adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup_join
from tallyward.workspace import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow each ``de`` to its final id, returning ``node``, ``final_id``, ``hops``, ``outcome``.

    An id with several targets is not followed, and walks that end there are a ``conflict``. Walks
    that never end are a ``cycle``, with null ``final_id`` and ``hops``. The rest are ``resolved``.

    Uses pointer jumping: each iteration doubles the length of every unfinished walk by appending
    the walk of the id it has reached. If an iteration finishes no walk, only cycles remain.
    """
    has_conflict = F.min("para") != F.max("para")
    walks = materialize(
        links.groupBy(F.col("de").alias("node")).agg(
            F.when(has_conflict, F.min("de"))
            .otherwise(F.min("para"))
            .alias("final_id"),
            F.when(has_conflict, 0).otherwise(1).cast("bigint").alias("hops"),
            F.when(has_conflict, "conflict").alias("outcome"),
        ),
        "walks",
    )
    is_unfinished = F.col("outcome").isNull()
    prev_remaining = None
    remaining = walks.filter(is_unfinished).count()
    while remaining and remaining != prev_remaining:
        finished = walks.filter(~is_unfinished)
        extended = _extend_walks(walks.filter(is_unfinished), walks)
        walks = materialize(finished.unionByName(extended).hint("rebalance"), "walks")
        prev_remaining = remaining
        remaining = walks.filter(is_unfinished).count()
    return walks.select(
        "node",
        F.when(~is_unfinished, F.col("final_id")).alias("final_id"),
        F.when(~is_unfinished, F.col("hops")).cast("int").alias("hops"),
        F.coalesce("outcome", F.lit("cycle")).alias("outcome"),
    )


def _extend_walks(unfinished_walks: DataFrame, walks: DataFrame) -> DataFrame:
    next_walks = walks.select(
        F.col("node").alias("final_id"),
        F.struct("final_id", "hops", "outcome").alias("onward"),
    )
    return lookup_join(unfinished_walks, next_walks, ["final_id"], ["node"]).selectExpr(
        "node",
        "coalesce(onward.final_id, final_id) AS final_id",
        "hops + coalesce(onward.hops, 0) AS hops",
        "if(onward IS NULL, 'resolved', onward.outcome) AS outcome",
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked id (``node``) with the smallest id in its component (``group_id``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), until every component is a star rooted at its smallest id.
    The number of edges never grows.
    """
    edges = materialize(
        links.filter("de != para")
        .selectExpr("greatest(de, para) AS high", "least(de, para) AS low")
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.unionByName(roots).selectExpr("high AS node", "low AS group_id")


def _min_lower_neighbor(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup_join(edges, _min_lower_neighbor(edges, "low"), ["low"], ["high"])
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined = lookup_join(edges, _min_lower_neighbor(edges, "high"), ["high"], ["low"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has no other neighbor."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    not_converged = (F.max("downward") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
