"""Plan and execute the tiles of the blocked matrix product behind the Jaccard join.

Each matrix row has a ``node`` id, its ``n_shingles``, its ``shared`` columns, a prefix of those
columns as ``probes``, a blocking key ``home`` that similar rows usually share, and its number of
``copies``. Similar rows have a probe in common. Rows are partitioned into blocks of bounded size,
and a row is multiplied only with blocks that contain one of its probes in a row of compatible size.

A tile is a pair of blocks. It returns a link count and one neighbour per row rather than every
matching pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.scratch import ScratchTable
from tallyward.llm.sparse import label_components, count_overlaps
from tallyward.operators.graph import find_connected_components
from tallyward.operators.joins import lookup_join


@dataclass(frozen=True)
class BlockedProduct:
    """The product of ``matrix`` and its transpose, linking rows at least ``percent`` % similar."""

    matrix: DataFrame
    percent: int
    block_rows: int
    block_entries: int

    def all_links(self) -> DataFrame:
        """Return a connected ``neighbour`` and ``n_links`` per linked ``node`` and tile.

        Every link is counted, so the cost is quadratic in the size of a near-duplicate group.
        """
        probes = _explode_probes(self._blocked(self.matrix))
        return self._multiply(self._partners(probes, probes))

    def groups(self) -> DataFrame:
        """Return each linked ``node`` and its ``group_id``: the components of ``all_links``.

        Links within an already connected group are skipped, so the cost is linear in the number of
        near-duplicates. All rows with a given probe are first compared with its hub, the block in
        which it is most frequent. Rows outside the hub are then compared only where their groups
        still differ.
        """
        probes = _explode_probes(self._blocked(self.matrix))
        with ScratchTable(
            _most_common_per_probe(probes, "block", "hub"), "hubs"
        ) as hubs:
            probes = lookup_join(probes, hubs, ["probe"], ["node"])
            hub_probes = probes.filter("hub IS NULL OR block = hub")
            with ScratchTable(
                self._links_between(probes, hub_probes), "links"
            ) as links:
                groups = find_linked_components(links)
            non_hub_probes = probes.filter("block != hub").join(groups, "node", "left")
            non_hub_probes = non_hub_probes.withColumn(
                "group_id", F.coalesce("group_id", "node")
            )
            with ScratchTable(non_hub_probes.drop("hub"), "outside") as non_hub_probes:
                return self._join_strays(non_hub_probes, groups)

    def _join_strays(self, probes: DataFrame, groups: DataFrame) -> DataFrame:
        """Update ``groups`` by comparing each probe's rows with those outside its largest group.

        These minority rows are moved to separate blocks. Otherwise, a few of them would cause a
        large group to be compared with every one of its own blocks.
        """
        with ScratchTable(
            _most_common_per_probe(probes, "group_id", "largest_group"), "mixed"
        ) as multi_group_probes:
            if multi_group_probes.isEmpty():
                return groups
            probes = lookup_join(
                probes, multi_group_probes, ["probe"], ["node"], "inner"
            )
            is_minority = F.col("group_id") != F.col("largest_group")
            minority_rows = self.matrix.join(
                probes.filter(is_minority), "node", "left_semi"
            )
            minority_blocks = self._blocked(minority_rows).select(
                "node", F.xxhash64("block").alias("own_block")
            )
            probes = probes.join(minority_blocks, "node", "left")
            probes = probes.withColumn("block", F.coalesce("own_block", "block"))
            with (
                ScratchTable(probes, "probes") as probes,
                ScratchTable(
                    self._links_between(probes, probes.filter(is_minority)), "links"
                ) as links,
            ):
                if links.isEmpty():
                    return groups
                existing_links = groups.withColumnRenamed("group_id", "neighbour")
                return find_linked_components(
                    existing_links.unionByName(links.drop("n_links"))
                )

    def _blocked(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``block`` by its ``home`` key, salting keys too large for one block."""
        block_fraction = F.greatest(
            F.col("n_shingles") / self.block_entries, F.lit(1 / self.block_rows)
        )
        split_counts = (
            rows.groupBy("home")
            .agg(F.ceil(F.sum(block_fraction)).alias("parts"))
            .filter("parts > 1")
        )
        block = F.xxhash64("home", F.pmod("set_hash", F.coalesce("parts", F.lit(1))))
        return rows.join(split_counts, "home", "left").select(
            "node", "n_shingles", "probes", block.alias("block")
        )

    def _partners(self, probes: DataFrame, other_probes: DataFrame) -> DataFrame:
        """Find the blocks of ``other_probes`` to multiply with each row of ``probes``."""
        block_stats = other_probes.groupBy(
            "probe", F.col("block").alias("partner")
        ).agg(
            F.when(F.count("*") == 1, F.min("node")).alias("sole_holder"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
        )
        size = F.col("n_shingles")
        return (
            probes.join(block_stats, "probe")
            .filter("NOT node <=> sole_holder")
            .filter(100 * F.col("largest") >= self.percent * size)
            .filter(100 * size >= self.percent * F.col("smallest"))
            .select("node", "block", "partner")
        )

    def _links_between(self, probes: DataFrame, other_probes: DataFrame) -> DataFrame:
        return self._multiply(
            self._partners(probes, other_probes).union(
                self._partners(other_probes, probes)
            )
        )

    def _multiply(self, partners: DataFrame) -> DataFrame:
        percent = self.percent
        tile_keys = {
            "low": F.least("block", "partner"),
            "high": F.greatest("block", "partner"),
        }
        return (
            partners.distinct()
            .join(self.matrix.select("node", "n_shingles", "copies", "shared"), "node")
            .withColumns(tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _find_tile_links(tile, percent),
                "node long, neighbour long, n_links long",
            )
        )


def find_linked_components(links: DataFrame) -> DataFrame:
    """Label each linked ``node`` with the smallest node in its component, as ``group_id``."""
    return find_connected_components(
        links.selectExpr("node AS de", "neighbour AS para")
    )


def _explode_probes(blocked_rows: DataFrame) -> DataFrame:
    return blocked_rows.select(
        "node", "n_shingles", "block", F.explode("probes").alias("probe")
    )


def _most_common_per_probe(probes: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the probes with multiple values of ``column``, and the most common as ``alias``."""
    return (
        probes.groupBy("probe", column)
        .count()
        .groupBy("probe")
        .agg(
            F.count("*").alias("kinds"),
            F.max(F.struct("count", column))[column].alias(alias),
        )
        .filter("kinds > 1")
        .drop("kinds")
    )


def _find_tile_links(tile: pa.Table, percent: int) -> pa.Table:
    nodes, sizes, copies, blocks, partners = (
        tile[name].to_numpy()
        for name in ("node", "n_shingles", "copies", "block", "partner")
    )
    left = np.flatnonzero(blocks <= partners)
    right = np.flatnonzero(blocks >= partners)
    columns = tile["shared"].combine_chunks()
    overlaps = count_overlaps(columns.take(left), columns.take(right))
    is_similar = 100 * overlaps >= percent * (
        sizes[left, None] + sizes[right] - overlaps
    )
    on_diagonal = blocks[0] == partners[0]
    src, dst = np.nonzero(np.triu(is_similar, 1) if on_diagonal else is_similar)
    src, dst = left[src], right[dst]

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    labels = label_components(len(nodes), src, dst)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    rows = pa.table({"node": nodes, "neighbour": min_nodes[labels], "n_links": n_links})
    return rows.filter(n_links > 0)
