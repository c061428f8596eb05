"""Exact set similarity join under the Jaccard distance, using recursive Voronoi partitioning.

The Jaccard distance is a metric. A few members of a region are chosen as pivots, and every other
member is assigned to the cell of its nearest pivot. If x is within r of a member of another cell,
then by the triangle inequality that cell's pivot is at most 2r further from x than its own pivot.
Replicating x to the cells within that margin therefore keeps every similar pair inside some cell,
and each cell is then joined recursively.

Spark splits the regions that are too large for one task; smaller regions are split within a task.
Members known to be connected share a component label, ``ball``, and need not be compared again, so
a dense cluster of any size is resolved after one comparison with its pivots.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.batches import (
    segments_to_lists,
    lengths_to_offsets,
    get_segment_positions,
)
from tillwatch.llm.steps import MaterializeFn

N_PIVOTS = 8

# A split is worthwhile only if its cells contain at most this fraction of the region's pairs.
MAX_REMAINING_PAIR_RATIO = 0.75

PIVOT_ORDER = [("n_unshared", "ascending"), ("node", "ascending")]
MEMBER_COLUMNS = ["node", "ball", "n_shingles", "n_unshared"]


@dataclass(frozen=True)
class TaskSizeLimits:
    """Approximate limits on the number of members and shingles that one task joins at a time."""

    members: int = 256
    shingles: int = 1 << 21

    def share(self) -> Column:
        """Return the fraction of task capacity a member uses. Two members of any size always fit."""
        shingle_fraction = F.least(F.col("n_shingles") / self.shingles, F.lit(0.5))
        return F.greatest(shingle_fraction, F.lit(1 / self.members))


def similarity_join_regions(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: Fraction,
    task_limits: TaskSizeLimits,
    materialize: MaterializeFn,
    every_link: bool = False,
) -> DataFrame:
    """Return (``node``, ``other``) edges that connect all similar members of each ``region``.

    ``members`` has ``region``, ``node``, ``n_shingles`` and ``n_unshared``, the number of shingles
    unique to that node. ``shingle_sets`` has the ``shingles`` of each ``node``. With ``every_link``,
    components are not merged and every similar pair is returned at least once.
    """
    members = members.withColumn("ball", F.col("node"))
    leaf_dfs, edge_dfs = [], []
    while True:
        members = materialize(
            _find_unresolved_regions(members, task_limits, materialize)
        )
        leaf_dfs.append(members.where("n_parts = 1").select("region", *MEMBER_COLUMNS))
        oversized = members.where("n_parts > 1")
        if oversized.isEmpty():
            break
        assigned = materialize(
            _assign_members_by_pivots(oversized, shingle_sets, similarity, every_link)
        )
        edge_dfs.append(
            assigned.select("node", F.explode("near_pivots").alias("other"))
        )
        assigned = assigned.where(F.size("cells") > 0)
        assigned = materialize(
            assigned.join(materialize(_evaluate_split_benefit(assigned)), "region")
        )
        leaf_dfs.append(
            _build_block_pairs(
                assigned.where(~F.col("pays")), similarity, task_limits, materialize
            )
        )
        cell_members = assigned.where("pays").select(
            "region", F.explode("cells").alias("cell"), *MEMBER_COLUMNS
        )
        members = cell_members.select(
            F.xxhash64("region", "cell").alias("region"), *MEMBER_COLUMNS
        )

    def join_leaf(table: pa.Table) -> pa.Table:
        region = _Region(table.sort_by(PIVOT_ORDER), similarity, every_link)
        region.join()
        return region.links()

    leaf_members = reduce(DataFrame.unionByName, leaf_dfs).join(shingle_sets, "node")
    leaf_edges = leaf_members.groupBy("region").applyInArrow(
        join_leaf, "node long, other long"
    )
    return reduce(DataFrame.unionByName, edge_dfs, leaf_edges)


def assign_cells(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a cell membership mask for a pivot-by-member distance matrix.

    A pair that spans two cells only has to be found in one of them, so members are replicated only
    to cells with a lower index.
    """
    within_margin = distances <= distances.min(axis=0) + 2 * radius + 1e-9
    return within_margin & (
        np.arange(len(distances))[:, None] <= distances.argmin(axis=0)
    )


class _Region:
    """The shingle sets of one task and the connected components found among them so far."""

    def __init__(self, table: pa.Table, similarity: Fraction, every_link: bool):
        self.nodes = table["node"].to_numpy()
        self.balls = table["ball"].to_numpy().copy()
        self.sizes = table["n_shingles"].to_numpy()
        self.similarity = similarity
        self.radius = float(1 - similarity)
        self._every_link, self._pairs = every_link, []
        self._offsets = lengths_to_offsets(self.sizes)
        encoded = table["shingles"].combine_chunks().flatten().dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._n_codes = len(encoded.dictionary)

    def measure(
        self, pivots: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pivot-by-member Jaccard distances and a match mask computed in exact arithmetic."""
        sizes = self.sizes[members]
        offsets = lengths_to_offsets(sizes)
        codes = self._codes[
            np.repeat(self._offsets[members], sizes) + get_segment_positions(offsets)
        ]
        intersection = np.empty((len(pivots), len(members)), np.int64)
        for row, pivot in enumerate(pivots):
            in_pivot = np.zeros(self._n_codes, bool)
            in_pivot[self._codes[self._offsets[pivot] : self._offsets[pivot + 1]]] = (
                True
            )
            intersection[row] = np.add.reduceat(
                in_pivot[codes], offsets[:-1], dtype=np.int64
            )
        union = self.sizes[pivots, None] + sizes - intersection
        is_similar = (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )
        return 1 - intersection / union, is_similar

    def connect(self, members: np.ndarray) -> None:
        labels = self.balls[members]
        if labels.min() < labels.max() and not self._every_link:
            self.balls[np.isin(self.balls, labels, kind="sort")] = labels.min()

    def join(self) -> None:
        """Connect all similar members.

        Pivots are compared with every member and then dropped, so each step shrinks the input.
        """
        stack = [np.arange(len(self.nodes))]
        while stack:
            members = stack.pop()
            if (self.balls[members] == self.balls[members[:1]]).all():
                continue
            pivots, non_pivots = members[:N_PIVOTS], members[N_PIVOTS:]
            distances, is_similar = self.measure(pivots, members)
            for match_mask in is_similar:
                self.connect(members[match_mask])
            if self._every_link:
                self._pairs.append(
                    self.nodes[members[np.array(np.nonzero(is_similar))]]
                )
            cells = assign_cells(distances[:, N_PIVOTS:], self.radius)
            should_split = (
                np.square(cells.sum(axis=1)).sum()
                <= MAX_REMAINING_PAIR_RATIO * len(non_pivots) ** 2
            )
            stack += (
                [non_pivots[cell] for cell in cells] if should_split else [non_pivots]
            )

    def links(self) -> pa.Table:
        nodes, neighbors = np.hstack([np.stack([self.nodes, self.balls]), *self._pairs])
        return pa.table({"node": nodes, "other": neighbors}).filter(nodes != neighbors)


def _find_unresolved_regions(
    members: DataFrame, task_limits: TaskSizeLimits, materialize: MaterializeFn
) -> DataFrame:
    """Return the members of regions with multiple components, adding the required ``n_parts``."""
    regions = members.groupBy("region").agg(
        F.ceil(F.sum(task_limits.share())).alias("n_parts"),
        (F.min("ball") < F.max("ball")).alias("is_unsettled"),
    )
    return members.join(
        materialize(regions.where("is_unsettled").drop("is_unsettled")), "region"
    )


def _assign_members_by_pivots(
    members: DataFrame, shingle_sets: DataFrame, similarity: Fraction, every_link: bool
) -> DataFrame:
    """Compute each member's ``cells``, matching pivots (``near_pivots``) and updated ``ball``.

    The pivots are the members with the fewest unique shingles, as these are central to their
    clusters. They are replicated to every partition of a region and are not assigned to any cell.
    """
    centrality_window = Window.partitionBy("region").orderBy(
        "n_unshared", F.xxhash64("node"), "node"
    )
    pivots = (
        members.withColumn("pivot", F.row_number().over(centrality_window))
        .where(F.col("pivot") <= N_PIVOTS)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
    )
    partitioned = members.withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))

    def assign_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot")
        region = _Region(table, similarity, every_link)
        indices = np.arange(table.num_rows)
        n_pivots = table.num_rows - table["pivot"].null_count
        distances, is_similar = region.measure(indices[:n_pivots], indices)
        for match_mask in is_similar:
            region.connect(np.flatnonzero(match_mask[:n_pivots]))
        should_merge = is_similar.any(axis=0) & (not every_link)
        label_indices = np.where(should_merge, is_similar.argmax(axis=0), indices)
        cells = assign_cells(distances, region.radius) & ~np.isin(
            region.nodes, region.nodes[:n_pivots]
        )

        def to_pivot_lists(mask: np.ndarray) -> pa.Array:
            return segments_to_lists(
                region.nodes[np.nonzero(mask.T)[1]],
                lengths_to_offsets(mask.sum(axis=0)),
            )

        return (
            table.select(["region", "node", "n_shingles", "n_unshared"])
            .append_column("ball", pa.array(region.balls[label_indices]))
            .append_column("near_pivots", to_pivot_lists(is_similar))
            .append_column("cells", to_pivot_lists(cells))
            .slice(n_pivots)
        )

    return (
        pivots.unionByName(partitioned, allowMissingColumns=True)
        .join(shingle_sets, "node")
        .groupBy("region", "part")
        .applyInArrow(
            assign_partition,
            "region long, node long, n_shingles long, n_unshared long, ball long,"
            " near_pivots array<long>, cells array<long>",
        )
    )


def _evaluate_split_benefit(assigned: DataFrame) -> DataFrame:
    cell_sizes = (
        assigned.select("region", F.posexplode("cells").alias("copy", "cell"))
        .groupBy("region", "cell")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("copy") == 0).alias("n_members"),
        )
    )
    should_split = F.sum(F.pow("size", 2)) <= MAX_REMAINING_PAIR_RATIO * F.pow(
        F.sum("n_members"), 2
    )
    return cell_sizes.groupBy("region").agg(should_split.alias("pays"))


def _build_block_pairs(
    members: DataFrame,
    similarity: Fraction,
    task_limits: TaskSizeLimits,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build leaf regions from pairs of blocks, the exact fallback when pivots cannot split a region.

    Two members of the region's largest component need not be compared. Neither do two outliers:
    members with so many unique shingles that they can only match a member with fewer. ``kind`` is a
    bitmask of these two properties, and blocks are paired only if their masks have no bit in common.
    """
    component_sizes = members.groupBy("region", "ball").count()
    largest_components = component_sizes.groupBy("region").agg(
        F.max(F.struct("count", "ball")).ball.alias("largest")
    )
    n_shingles = F.col("n_shingles")
    n_unshared = F.col("n_unshared")
    max_intersection = n_shingles - n_unshared
    min_union = n_shingles + n_unshared
    is_outlier = (
        max_intersection * similarity.denominator < min_union * similarity.numerator
    )
    kind = (F.col("ball") == F.col("largest")).cast("int") + 2 * is_outlier.cast("int")
    members = materialize(
        members.join(materialize(largest_components), "region").withColumn("kind", kind)
    )

    n_blocks = F.ceil(2 * F.sum(task_limits.share())).alias("n_blocks")
    block_counts = materialize(
        members.groupBy("region", "kind")
        .agg(n_blocks)
        .groupBy("region")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "n_blocks"))).alias(
                "blocks"
            )
        )
    )
    block_id = F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("kind")])
    block_pair = F.array(F.array("kind", "block"), F.array("other_kind", "other_block"))
    return (
        members.join(block_counts, "region")
        .select(
            "*",
            block_id.alias("block"),
            F.explode("blocks").alias("other_kind", "n_blocks"),
        )
        .where(F.col("kind").bitwiseAND(F.col("other_kind")) == 0)
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .select(
            F.xxhash64("region", F.sort_array(block_pair)).alias("region"),
            *MEMBER_COLUMNS,
        )
    )
