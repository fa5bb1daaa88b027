"""Modularity-based community detection on the undirected, unweighted neighbour graph.

Every stage uses the local-move rule in ``moves``, regardless of graph size:

1. Cluster the cells within each tile, then merge the clusters level by level.
2. Run local moves on the full cell graph until convergence, to reassign cells misplaced at tile boundaries.
3. For the Leiden method, refine each community into well-connected parts within each tile.
4. Merge the communities, or their parts, again until no pairwise merge improves modularity.

If the graph is too large for one task, each tile runs extra coarsening levels in stages 1 and 3, which leaves little
to merge across tiles. Local moves on the full cell graph, and on any contracted level that is too large for one
task, use packed blocks to avoid shuffling edges.

Results are deterministic: edge counts are integers and every random choice is derived from a hash.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from cellweave.functions.arrays import flatten_list_array, with_columns
from cellweave.functions.tile_moves import TileGraph
from cellweave.operators import moves
from cellweave.operators.block_moves import BlockLevel
from cellweave.operators.moves import Level
from cellweave.operators.neighbors import NeighborGraph
from cellweave.operators.ranking import with_position
from cellweave.operators.tiling import apply_by_tile
from cellweave.runtime import (
    checkpoint_with_metrics,
    release,
    stage,
    stage_with_metrics,
)

# Local moves on the full cell graph stop once the total modularity gain of the proposed moves is at most this.
CONVERGENCE_GAIN = 0.005

# Fraction of one task's edge budget allowed for intra-tile edges after coarsening.
# Most of the remainder goes to cross-tile edges.
WITHIN_TILE_THRESHOLD = 0.03

_LABELS_SCHEMA = (
    "node bigint, degree bigint, penalty double, community bigint, part bigint"
)


def find_clusters(
    graph: NeighborGraph, resolution: float = 1.0, connected: bool = True
) -> DataFrame:
    """Return each cell's ``cluster``, numbered from 0 by descending total degree, and the overall ``modularity``.

    Uses the Leiden method if ``connected`` is true, and the Louvain method otherwise.
    """
    cell_graph = CellGraph.of(graph, resolution)
    level = cell_graph.level
    volume = cell_graph.level.n_edges
    if not volume:
        return graph.lists.selectExpr("cell_id", "0L AS cluster", "0D AS modularity")
    labels, community_edges = cell_graph.communities(
        cell_graph.degrees().withColumn("penalty", lit(resolution / volume)), connected
    )

    cluster_stats = community_edges.groupBy(col("src").alias("community")).agg(
        expr("sum(if(src = dst, weight, 0)) AS inside"), F.sum("weight").alias("volume")
    )
    modularity_expr = (
        f"sum(inside - {resolution / volume}D * volume * volume) / {volume}"
    )
    cluster_stats, metrics = checkpoint_with_metrics(
        cluster_stats, modularity=modularity_expr
    )
    level.release()
    cluster_ids = with_position(
        cluster_stats, [], [desc("volume"), "community"]
    ).select("community", "position")
    return level.join(labels, cluster_ids, "community").select(
        expr("node AS cell_id"),
        expr("position AS cluster"),
        lit(metrics["modularity"]).alias("modularity"),
    )


@dataclass(frozen=True)
class CellGraph:
    """Tiled neighbour lists, with their edges as the base ``level`` of the clustering hierarchy."""

    graph: NeighborGraph
    level: Level
    resolution: float

    @classmethod
    def of(cls, graph: NeighborGraph, resolution: float) -> Self:
        if resolution <= 0:
            raise ValueError("the resolution must be positive")
        if level := BlockLevel.of(graph):
            return cls(graph, level, resolution)
        directed_edges = graph.lists.selectExpr(
            "cell_id", "explode(neighbor_ids) AS neighbor_id"
        )
        symmetric_edges = directed_edges.selectExpr(
            "stack(2, cell_id, neighbor_id, neighbor_id, cell_id) AS (src, dst)"
        )
        edges, metrics = stage_with_metrics(
            symmetric_edges.distinct().selectExpr("*", "1L AS weight"),
            n_edges="count(*)",
        )
        return cls(
            graph,
            Level(edges, metrics["n_edges"], pack=BlockLevel.of_level),
            resolution,
        )

    def degrees(self) -> DataFrame:
        return self.level.degrees()

    def communities(
        self, nodes: DataFrame, connected: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Assign a ``community`` to each ``node, degree, penalty`` row. Return the labels and community-level edges."""
        n_edges = self.level.n_edges
        max_edge_fraction = (
            WITHIN_TILE_THRESHOLD * moves.TILE_LINKS / n_edges
            if n_edges > moves.TILE_LINKS
            else math.inf
        )

        def cluster_tile(tile: TileGraph, _: pa.Table) -> np.ndarray:
            return tile.coarsened(
                tile.settled(np.arange(len(tile.nodes))),
                max_edge_fraction * tile.degree.sum(),
            )

        tile_labels = self.cut_tiles(
            nodes.withColumn("community", col("node")), cluster_tile
        )
        labels, _ = self._merged(
            tile_labels.withColumn("community", col("part")), connected
        )
        labels, _ = self.level.settled(
            labels,
            lambda _, metrics: metrics["gain"] <= CONVERGENCE_GAIN * self.resolution,
        )
        release(tile_labels)
        if not connected:
            return self._merged(labels.withColumn("part", col("community")), False)

        def refine_tile(tile: TileGraph, cells: pa.Table) -> np.ndarray:
            community_attrs = tuple(
                cells[name].to_numpy() for name in ("community", "room", "inside")
            )
            return tile.coarsened(
                tile.refined(*community_attrs),
                max_edge_fraction * tile.degree.sum(),
                community_attrs,
            )

        # A cell that still has a positive-gain move remains a singleton part, so it can move at the next level.
        internal_weight = expr("if(gain > 0, -1, inside)")
        return self._merged(
            self.cut_tiles(
                self.level.with_room(labels).withColumn("inside", internal_weight),
                refine_tile,
            ),
            True,
        )

    def cut_tiles(
        self,
        labels: DataFrame,
        partition_fn: Callable[[TileGraph, pa.Table], np.ndarray],
    ) -> DataFrame:
        """Partition each tile's subgraph and return the materialized labels with a ``part`` column.

        ``partition_fn`` takes a tile's graph and labels and returns, for each node, the first row index of its part.
        """

        def relabel_tile(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("node")
            node_ids = cells["node"].to_numpy()
            n_nodes = cells.num_rows
            neighbor_counts, neighbor_ids = flatten_list_array(cells["neighbor_ids"])
            in_tile = np.isin(neighbor_ids, node_ids)
            node_idx = np.repeat(np.arange(n_nodes), neighbor_counts)[in_tile]
            neighbor_idx = np.searchsorted(node_ids, neighbor_ids[in_tile])
            src, dst = np.divmod(
                np.union1d(
                    node_idx * n_nodes + neighbor_idx, neighbor_idx * n_nodes + node_idx
                ),
                n_nodes,
            )
            tile = TileGraph(
                node_ids,
                cells["degree"].to_numpy(),
                cells["penalty"].to_numpy(),
                src,
                dst,
                np.ones(len(src)),
            )
            return with_columns(cells, part=node_ids[partition_fn(tile, cells)])

        cells = self.graph.lists.selectExpr(
            "cell_id AS node", "tile", "neighbor_ids"
        ).join(labels, "node")
        return stage(
            apply_by_tile(cells, self.graph.n_tiles, relabel_tile, _LABELS_SCHEMA)
        )

    def _merged(self, labels: DataFrame, refine: bool) -> tuple[DataFrame, DataFrame]:
        coarse_level = self.level.contracted(labels)
        community_map = coarse_level.merged(refine)
        part_labels = labels.selectExpr(
            "node", "degree", "penalty", "part AS community"
        )
        community_edges = coarse_level.renamed(
            coarse_level.renamed(coarse_level.edges, "src", community_map),
            "dst",
            community_map,
        )
        return self.level.renamed(
            part_labels, "community", community_map
        ), community_edges.select("src", "dst", "weight")
