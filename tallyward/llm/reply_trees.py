"""Select conversations from reply trees using only DataFrame functions.

A message has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths
hold only ids until one is selected, so texts are joined once instead of copied in every iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.llm.scratch import ScratchTable
from tallyward.operators.joins import lookup_join


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into a linear chain of replies.

    All rows are kept, including duplicates. Null turns sort last; ties break by role, then text.
    """
    order = F.col("turn").asc_nulls_last(), "role", "text"
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return turns.select(
        "conv_id", position.alias("message_id"), "role", "text"
    ).withColumns(
        {"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)}
    )


def select_best_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Return the turns of the top ``keep`` root-to-leaf paths in each conversation.

    The output has ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``turn`` (0-based),
    ``role`` and ``text``. A path's score is the mean of its messages' non-null scores. Ties go to
    the longer path, then to the smaller leaf id. Paths with no scores rank last.

    A message with a null or missing parent is a root. Messages are deduplicated by id, keeping the
    highest score. Messages with a null id, and those in or descended from a cycle, are dropped.
    A null ``conv_id`` is treated as a regular conversation.
    """
    content = F.struct(
        F.col("score").cast("double").alias("score"), "parent_id", "role", "text"
    )
    deduplicated = (
        messages.filter("message_id IS NOT NULL")
        .groupBy("conv_id", "message_id")
        .agg(F.max(content).alias("content"))
        .withColumns(
            {"node": _node_key("message_id"), "parent": _node_key("content.parent_id")}
        )
        .select("node", "parent", "content.score", "content.role", "content.text")
    )
    nodes = ScratchTable(deduplicated, "messages").rows
    path_nodes = _paths(nodes)

    # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
    mean_score = F.avg(F.col("score").try_cast("decimal(28,12)")).cast("double")
    scored = lookup_join(
        path_nodes, nodes.select("node", "score"), ["node"], ["leaf"], "inner"
    )
    branches = scored.groupBy("leaf").agg(
        mean_score.alias("branch_score"), F.count("*").alias("turns")
    )
    rank_window = Window.partitionBy("leaf.conv_id").orderBy(
        F.desc_nulls_last("branch_score"), F.desc("turns"), "leaf.id"
    )
    ranked = branches.withColumn("branch", F.row_number().over(rank_window))
    selected = path_nodes.join(ranked.filter(F.col("branch") <= keep), "leaf")
    return selected.join(nodes, "node").selectExpr(
        "leaf.conv_id",
        "branch",
        "branch_score",
        "turns - 1 - height AS turn",
        "role",
        "text",
    )


def _node_key(id_col: str) -> Column:
    return F.struct("conv_id", F.col(id_col).alias("id"))


def _paths(nodes: DataFrame) -> DataFrame:
    """Return ``leaf``, ``node`` and ``height`` above the leaf for all root-to-leaf path nodes.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor ``stride`` levels up. Each
    iteration joins both the partial paths and the jumps with ``jumps``, doubling their length.
    Jumps past a root are dropped, so if an iteration drops none, only cycles remain.
    """
    edges = nodes.select(F.col("node").alias("origin"), F.col("parent").alias("node"))
    leaves = nodes.join(edges.select("node").distinct(), "node", "left_anti")
    initial_paths = leaves.selectExpr("node AS origin", "node", "0L AS height")
    initial_jumps = edges.join(nodes, "node", "left_semi")
    table = ScratchTable(
        initial_paths.unionByName(initial_jumps, allowMissingColumns=True), "paths"
    )

    is_jump, stride = F.isnull("height"), 1
    prev_num_jumps = None
    num_jumps = table.rows.filter(is_jump).count()
    while num_jumps and num_jumps != prev_num_jumps:
        with table as current:
            jumps = current.filter(is_jump).selectExpr(
                "origin AS node", "node AS above"
            )
            extended = lookup_join(
                current, jumps, ["node"], ["origin"], "inner"
            ).select(
                "origin",
                F.col("above").alias("node"),
                (F.col("height") + stride).alias("height"),
            )
            table = ScratchTable(
                current.filter(~is_jump).unionByName(extended), "paths"
            )
        stride = 2 * stride
        prev_num_jumps = num_jumps
        num_jumps = table.rows.filter(is_jump).count()

    path_nodes = table.rows.filter(~is_jump)
    if num_jumps:
        path_nodes = path_nodes.join(table.rows.filter(is_jump), "origin", "left_anti")
    return path_nodes.withColumnRenamed("origin", "leaf")
