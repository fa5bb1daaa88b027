"""Conflict-free parallel node moves and multilevel graph contraction for community detection.

A node's gain from joining a community is the weight of its edges into it, minus ``penalty`` times the node's degree
times the community's volume (total degree). In each step, every node finds its best move. Candidates with a positive
gain are then coloured using hash-based priorities (Jones and Plassmann 1993), and the first colour class moves:

- Two adjacent nodes conflict if one leaves the community that the other joins. The lower-priority move is deferred.
- Nodes that enter or leave the same community together reduce each other's gain. A move is deferred unless it has the
  highest priority, or its gain covers the loss from all moves with a higher or slightly lower priority.

Every step therefore increases modularity, and the result is independent of partitioning. The same steps refine a
community into well-connected subcommunities (Traag et al. 2019): all nodes start as singletons, only singletons move,
and both they and their targets must be connected to the rest of the community at least as well as expected by chance.

A level whose edges fit in one tile needs no shuffles; ``functions.tile_moves`` runs the same steps in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from cellweave.functions.batches import numbers
from cellweave.functions.tile_moves import (
    MIN_GAIN,
    TURN_BY_NODE,
    TURN_BY_STEP,
    TURN_PRIME,
    TileGraph,
    has_converged,
)
from cellweave.operators.skew import salted_join
from cellweave.runtime import release, stage, stage_with_metrics

# Maximum number of edges held by one task. Affects only the execution plan, not the result.
TILE_LINKS = 1_000_000

# Safety limit, far above normal step and level counts. Reaching it fails the job instead of returning a partial result.
MAX_STEPS = 1000

PROPOSAL_COLUMNS = ["inside", "staying", "offer", "gain"]
_EXCEEDS_MIN_GAIN = f"gain > {MIN_GAIN}"


def few_are_willing(step: int, wanted: dict[str, Any]) -> bool:
    return has_converged(step, wanted["n_willing"], wanted["n_nodes"])


@dataclass(frozen=True)
class Level:
    """One graph level: at most ``n_edges`` materialised ``edges`` (src, dst, weight), stored in both directions.

    Steps operate on *labels*: rows of ``node, degree, penalty, community`` plus any extra columns. A null community
    marks a singleton. ``pack`` may convert a large contracted level to a representation that is faster to iterate on.
    """

    edges: DataFrame
    n_edges: int
    pack: Callable[["Level"], "Level | None"] | None = field(default=None, kw_only=True)

    def release(self) -> None:
        release(self.edges)

    def degrees(self) -> DataFrame:
        return self.edges.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("degree")
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join on a node or community key, since either can be heavily skewed."""
        return salted_join(rows, lookup, key, self.n_edges, how)

    def renamed(self, rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
        """Remap ``column`` using the (old, new) pairs in ``names``, leaving unmatched values unchanged."""
        joined = self.join(rows, names.toDF(column, "new_name"), column, "left")
        return joined.withColumn(column, coalesce("new_name", column)).select(
            *rows.columns
        )

    def with_ends(self, labels: DataFrame, *columns: str) -> DataFrame:
        """Return edges between nodes in ``labels``, with ``columns`` in structs ``one`` (src) and ``other`` (dst)."""
        node_attrs = labels.select("node", struct(*columns))
        with_dst_attrs = self.join(self.edges, node_attrs.toDF("dst", "other"), "dst")
        return self.join(with_dst_attrs, node_attrs.toDF("src", "one"), "src")

    def offers(self, labels: DataFrame, refining: bool = False) -> DataFrame:
        """Label each community by its smallest node id, and add each node's best target (``offer``) and its ``gain``.

        ``inside`` is the node's edge weight to its own community; ``staying`` is the cost of becoming a singleton.
        """
        labels = labels.drop(*PROPOSAL_COLUMNS)
        keyed = labels.withColumn(
            "community",
            expr("(isnull(community) AS lone, coalesce(community, node) AS id)"),
        )
        volumes = keyed.groupBy("community").agg(
            F.sum("degree").alias("volume"), F.min("node").alias("name")
        )
        nodes = self.join(keyed, volumes, "community").withColumn(
            "community", col("name")
        )
        targets = nodes.selectExpr(
            "node AS dst", "community AS offer", "volume AS offer_volume"
        )
        by_target = self.join(self.edges, targets, "dst").groupBy(
            col("src").alias("node"), "offer", "offer_volume"
        )
        candidates = nodes.join(
            by_target.agg(F.sum("weight").alias("tie")), "node", "left"
        )

        move_score = "tie - penalty * degree * offer_volume"
        is_allowed = "offer != community"
        stay_score = "inside - penalty * degree * (volume - degree)"
        if refining:
            is_well_connected = f"sum(if({is_allowed}, tie, 0)) >= max(penalty * volume * (room - volume)) - {MIN_GAIN}"
            connectivity = candidates.groupBy("community").agg(
                expr(f"{is_well_connected} AS sound")
            )
            candidates = candidates.withColumn("offer", coalesce("offer", "community"))
            candidates = self.join(
                self.join(candidates, connectivity, "community"),
                connectivity.toDF("offer", "sound_offer"),
                "offer",
            )
            is_allowed += " AND sound AND sound_offer AND volume = degree"
            move_score = f"{move_score} + {2 * MIN_GAIN}"
            stay_score = "0D"
        return (
            candidates.groupBy(*labels.columns, "volume")
            .agg(
                expr("sum(if(offer = community, coalesce(tie, 0), 0)) AS inside"),
                expr(
                    f"max(if({is_allowed} AND {move_score} > 0, ({move_score} AS value, offer), NULL)) AS best"
                ),
            )
            .selectExpr(
                *labels.columns,
                "inside",
                f"{stay_score} AS staying",
                "best.offer",
                "best.value",
            )
            .selectExpr(
                *labels.columns,
                "inside",
                "staying",
                "offer",
                "coalesce(value, 0) - staying AS gain",
            )
        )

    def moved(self, proposals: DataFrame, step: int) -> DataFrame:
        """Apply the staged ``proposals`` of the first colour class of candidates and return the updated labels."""
        node_hash = f"pmod(pmod(node, {TURN_PRIME}) * {TURN_BY_NODE} + {step * TURN_BY_STEP}L, {TURN_PRIME})"
        priority = expr(
            f"({node_hash} * {node_hash} % {TURN_PRIME} + 1 AS number, node)"
        )
        candidates = proposals.where(_EXCEEDS_MIN_GAIN).withColumn("turn", priority)
        conflicts = self.with_ends(candidates, "community", "offer", "turn").where(
            "(one.offer = other.community OR other.offer = one.community) AND other.turn < one.turn"
        )

        # Bucket priorities by bit length, so each (community, direction) window has about 30 rows at any node count.
        flows_expr = "explode(array((false AS inwards, community AS id), (true AS inwards, offer AS id))) AS door"
        flows = candidates.selectExpr("*", flows_expr).where("door.id IS NOT NULL")
        flows = flows.withColumn(
            "rank", expr("(door, length(bin(turn.number)) AS bits)")
        )
        running_window = Window.partitionBy("rank.door").orderBy("rank.bits")
        buckets = flows.groupBy("rank").agg(
            F.sum("degree").alias("degree"), F.min("turn").alias("turn")
        )
        buckets = buckets.select(
            "rank",
            F.sum("degree").over(running_window),
            F.min("turn").over(running_window),
        )
        insufficient_gain = self.join(
            flows, buckets.toDF("rank", "passing", "first_turn"), "rank"
        ).where(
            "turn != first_turn AND gain <= 2 * penalty * degree * (passing - degree)"
        )

        deferred = (
            insufficient_gain.select("node")
            .union(conflicts.select("src"))
            .distinct()
            .withColumn("waits", lit(True))
        )
        community = expr(f"if({_EXCEEDS_MIN_GAIN} AND waits IS NULL, offer, community)")
        return (
            proposals.join(deferred, "node", "left")
            .withColumn("community", community)
            .drop("waits", *PROPOSAL_COLUMNS)
        )

    def settled(
        self,
        labels: DataFrame,
        should_stop: Callable[[int, dict], bool] = few_are_willing,
        refining: bool = False,
    ) -> tuple[DataFrame, int]:
        """Iterate until the proposal metrics satisfy ``should_stop``. Return the staged proposals and step count."""
        for step in range(MAX_STEPS):
            proposals, metrics = stage_with_metrics(
                self.offers(labels, refining),
                n_nodes="count(*)",
                n_willing=f"count_if({_EXCEEDS_MIN_GAIN})",
                gain=f"coalesce(2 * sum(if({_EXCEEDS_MIN_GAIN}, gain * penalty, 0)), 0)",
            )
            if step:
                release(labels)
            if should_stop(step, metrics):
                return proposals, step
            labels = stage(self.moved(proposals, step))
            release(proposals)
        raise RuntimeError(f"the communities did not settle in {MAX_STEPS} steps")

    def with_room(self, labels: DataFrame) -> DataFrame:
        """Add ``room``, the volume of each node's community."""
        return self.join(
            labels,
            labels.groupBy("community").agg(F.sum("degree").alias("room")),
            "community",
        )

    def refined(self, labels: DataFrame) -> DataFrame:
        """Return staged labels that assign each node to a well-connected subcommunity (``part``)."""
        internal_edges = (
            self.with_ends(labels, "community")
            .where("one = other")
            .select("src", "dst", "weight")
        )
        subgraph = Level(stage(internal_edges), self.n_edges)
        subcommunities = subgraph.grown_parts(labels)
        subgraph.release()
        return subcommunities

    def grown_parts(self, labels: DataFrame) -> DataFrame:
        """Run refinement from singletons and stage the result. ``home`` tracks each node's original community."""
        singletons = self.with_room(labels).withColumns(
            {"home": col("community"), "community": col("node")}
        )
        proposals, _ = self.settled(singletons, refining=True)
        subcommunities = stage(
            proposals.selectExpr(
                "node", "penalty", "community AS part", "home AS community"
            )
        )
        release(proposals)
        return subcommunities

    def between_parts(self, labels: DataFrame, inner: bool = False) -> DataFrame:
        """Map edge endpoints to their ``part`` without aggregating. ``inner`` keeps only intra-community edges."""
        triplets = self.with_ends(labels, "part", "penalty", "community")
        triplets = (
            triplets.where("one.community = other.community") if inner else triplets
        )
        return triplets.selectExpr(
            "one.part AS src",
            "other.part AS dst",
            "one.penalty",
            "one.community",
            "weight",
        )

    def contracted(self, labels: DataFrame) -> "Level":
        """Contract each ``part`` to one node, keeping self-loops and the source's ``penalty`` and ``community``."""
        grouped_edges = self.between_parts(labels).groupBy(
            "src", "dst", "penalty", "community"
        )
        edges, metrics = stage_with_metrics(
            grouped_edges.agg(F.sum("weight").alias("weight")), n_links="count(*)"
        )
        return Level(edges, metrics["n_links"], pack=self.pack)

    def merged(self, refine: bool) -> DataFrame:
        """Recursively merge a contracted level. Return a staged mapping from ``node`` to its final ``merged`` node.

        Without ``refine``, whole communities are contracted (Louvain, Blondel et al. 2008). With it, subcommunities are
        contracted, so every merged group is connected. In both cases, merging any two final groups yields no gain.
        """
        if self.n_edges <= TILE_LINKS:
            single_partition = self.edges.coalesce(1)
            return stage(
                single_partition.mapInArrow(
                    partial(_merge_in_tile, refine), "node bigint, merged bigint"
                )
            )
        nodes = self.edges.groupBy(
            col("src").alias("node"), "penalty", "community"
        ).agg(F.sum("weight").alias("degree"), expr("bool_or(src != dst) AS linked"))
        level = Level(
            self.edges.where("src != dst").select("src", "dst", "weight"), self.n_edges
        )
        packed = self.pack and self.pack(level)
        level = packed or level
        labels, n_steps = level.settled(nodes.where("linked").drop("linked"))
        staged_dfs = [labels, level.refined(labels)] if refine else [labels]
        if packed:
            packed.release()
        part_labels = (
            staged_dfs[-1] if refine else labels.withColumn("part", col("community"))
        )
        mapping = part_labels.selectExpr("node", "part AS merged")
        if n_steps or not mapping.where("node != merged").isEmpty():
            next_level = Level(
                self.edges.select("src", "dst", "weight"), self.n_edges, pack=self.pack
            ).contracted(part_labels)
            staged_dfs += [next_level.edges, next_level.merged(refine)]
            mapping = self.renamed(mapping, "merged", staged_dfs[-1])
        mapping = stage(mapping)
        release(*staged_dfs)
        return mapping


def _merge_in_tile(
    refine: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        columns = numbers(
            pa.concat_batches(edge_batches),
            "src",
            "dst",
            "weight",
            "penalty",
            "community",
        )
        src, dst, weight, penalty, community = (
            column[columns[0] != columns[1]] for column in columns
        )
        nodes, first_indices, src = np.unique(
            src, return_index=True, return_inverse=True
        )
        has_neighbors = np.isin(columns[0], nodes)
        degree = np.bincount(
            np.searchsorted(nodes, columns[0][has_neighbors]), columns[2][has_neighbors]
        )
        graph = TileGraph(
            nodes,
            degree,
            penalty[first_indices],
            src,
            np.searchsorted(nodes, dst),
            weight,
        )
        yield pa.record_batch(
            {"node": nodes, "merged": graph.merged(community[first_indices], refine)}
        )
