"""Detection of well-connected subclusters in many cell groups at once, with a separate neighbour graph per group.

All groups share the same Spark jobs, so there is no per-group overhead and group sizes may be heavily skewed.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    desc,
    expr,
    posexplode,
    size,
)

from cellweave.functions.small_graphs import (
    find_bridges,
    component_roots,
    split_at_bridges,
)
from cellweave.functions.tile_moves import TileGraph
from cellweave.operators import moves
from cellweave.operators.communities import CellGraph
from cellweave.operators.components import connected_components
from cellweave.operators.neighbors import NeighborGraph, nearest_neighbors
from cellweave.operators.ranking import with_position
from cellweave.runtime import checkpoint, release, stage, stage_with_metrics

_IS_WEAKLY_ATTACHED = "staying < -1e-12"


def find_neighbors_within_groups(
    vectors: DataFrame, n_neighbors: int, recall: float = 1.0
) -> NeighborGraph:
    """Find each cell's nearest neighbours within the same zero-based ``group_no``.

    An extra dimension separates the groups by more than any distance between cells, so one search covers all groups.
    """
    ranges = (
        vectors.select(posexplode("vec"))
        .groupBy("pos")
        .agg(expr("double(max(col)) - min(col) AS extent"))
    )
    diameter = ranges.selectExpr("sqrt(sum(extent * extent))").first()[0] or 1.0
    spacing = 2.0 ** math.ceil(math.log2(diameter) + 1)
    offset = (col("group_no") * spacing).cast(
        vectors.schema["vec"].dataType.elementType
    )
    graph = nearest_neighbors(
        vectors.withColumn("vec", array_append("vec", offset)), n_neighbors, recall
    )
    n_group_neighbors = size(F.filter("distances", lambda distance: distance < spacing))
    truncated_cols = {
        column: F.slice(column, 1, n_group_neighbors)
        for column in ("neighbor_ids", "distances")
    }
    return replace(graph, lists=graph.lists.withColumns(truncated_cols))


def find_subclusters(
    graph: NeighborGraph, members: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Add ``subcluster`` (zero-based within each group) and the group's ``modularity`` to ``members``.

    ``members`` must be materialised and contain ``cell_id, group_no``. ``graph`` must have no edges between groups.
    Every subcluster is connected, and splitting off a single cell, or a subgraph attached by a bridge, would not
    increase the modularity.
    """
    cell_graph = CellGraph.of(graph, resolution)
    join = replace(
        cell_graph.level, n_edges=cell_graph.level.n_edges + graph.n_cells
    ).join
    nodes = cell_graph.degrees().join(
        members.selectExpr("cell_id AS node", "group_no"), "node"
    )
    volumes = checkpoint(
        nodes.groupBy("group_no").agg(F.sum("degree").alias("group_volume"))
    )
    penalty_sql = f"{float(resolution)}D / group_volume AS penalty"
    labels, _ = cell_graph.communities(
        join(nodes, volumes, "group_no").selectExpr("node", "degree", penalty_sql), True
    )
    labels = _refine_communities(cell_graph, labels).selectExpr(
        "node AS cell_id", "community", "degree", "inside"
    )
    assignments = members.join(labels, "cell_id", "left").withColumn(
        "community", coalesce("community", "cell_id")
    )
    assignments = checkpoint(assignments)
    cell_graph.level.release()

    community_stats = assignments.groupBy("group_no", "community").agg(
        F.sum("degree").alias("volume"), F.sum("inside").alias("inside")
    )
    ranked_communities = with_position(
        community_stats, ["group_no"], [desc("volume"), "community"]
    )
    modularity_sql = f"(sum(inside) - {float(resolution)}D * sum(double(volume) * volume) / sum(volume)) / sum(volume)"
    scores = ranked_communities.groupBy("group_no").agg(
        expr(f"coalesce({modularity_sql}, 0) AS modularity")
    )
    subclusters = join(ranked_communities, scores, "group_no").selectExpr(
        "community", "position AS subcluster", "modularity"
    )
    return join(assignments, subclusters, "community").select(
        *members.columns, "subcluster", "modularity"
    )


def _refine_communities(cells: CellGraph, labels: DataFrame) -> DataFrame:
    """Split off weakly attached cells and subgraphs until none remain. The first pass may reassign such cells instead."""
    for attempt in range(moves.MAX_STEPS):
        candidate_moves, metrics = stage_with_metrics(
            cells.level.offers(labels), n_loose=f"count_if({_IS_WEAKLY_ATTACHED})"
        )
        if attempt:
            release(labels)
            if not metrics["n_loose"]:
                return candidate_moves
        community = expr(
            f"if({_IS_WEAKLY_ATTACHED}, {'NULL' if attempt else 'offer'}, community)"
        )
        labels = _split_at_weak_bridges(
            cells, candidate_moves.withColumn("community", community)
        )
        release(candidate_moves)
    raise RuntimeError(
        f"subclusters were still falling apart after {moves.MAX_STEPS} attempts"
    )


def _split_at_weak_bridges(cells: CellGraph, labels: DataFrame) -> DataFrame:
    """Split communities into connected components, and at every bridge where splitting increases the modularity.

    Bridges never lie on a cycle, so cycles are contracted first: those within a tile, then two-edge cycles while the
    remaining graph is too large for one task. A cell with a single edge is contracted too, because the check for
    weakly attached cells covers it.
    """
    partitioned_nodes = cells.cut_tiles(labels, _find_bridgeless_components)
    while True:
        internal_edges = cells.level.between_parts(partitioned_nodes, inner=True).where(
            "src != dst"
        )
        by_part_pair = internal_edges.groupBy(
            expr("src AS part"), expr("dst AS other_part")
        )
        contracted_edges = stage(by_part_pair.agg(F.sum("weight").alias("weight")))
        part_stats = partitioned_nodes.groupBy("part", "community", "penalty").agg(
            F.sum("degree").alias("degree"), count("*").alias("n_cells")
        )
        links, metrics = stage_with_metrics(
            cells.level.join(contracted_edges, part_stats, "part"), n_links="count(*)"
        )
        release(contracted_edges)
        if metrics["n_links"] <= moves.TILE_LINKS:
            break
        singletons = (
            links.where("n_cells = 1")
            .groupBy("part")
            .agg(F.max("other_part"), count("*").alias("n_links"))
        )
        contractible_edges = (
            links.where("weight > 1")
            .select("part", "other_part")
            .union(singletons.where("n_links = 1").drop("n_links"))
        )
        if contractible_edges.isEmpty():
            break
        roots = connected_components(contractible_edges.toDF("src", "dst"))
        previous_nodes = partitioned_nodes
        partitioned_nodes = stage(cells.level.renamed(partitioned_nodes, "part", roots))
        release(previous_nodes, links)
    label_mapping = links.groupBy("community").applyInArrow(
        _cut_weak_bridges, "part bigint, merged bigint"
    )
    part_stats = partitioned_nodes.selectExpr(
        "node", "degree", "penalty", "part AS community"
    )
    labels = stage(cells.level.renamed(part_stats, "community", label_mapping))
    release(partitioned_nodes, links)
    return labels


def _find_bridgeless_components(tile: TileGraph, cells: pa.Table) -> np.ndarray:
    community = cells["community"].fill_null(0).to_numpy()
    is_assigned = cells["community"].is_valid().to_numpy()
    is_internal = (
        (tile.src < tile.dst)
        & is_assigned[tile.src]
        & is_assigned[tile.dst]
        & (community[tile.src] == community[tile.dst])
    )
    src = tile.src[is_internal]
    dst = tile.dst[is_internal]
    bridges, _ = find_bridges(tile.degree, src, dst)
    return component_roots(
        len(tile.nodes), np.delete(src, bridges), np.delete(dst, bridges)
    )


def _cut_weak_bridges(links: pa.Table) -> pa.Table:
    links = links.sort_by([("part", "ascending"), ("other_part", "ascending")])
    part_ids, first_indices, src = np.unique(
        links["part"].to_numpy(), return_index=True, return_inverse=True
    )
    dst = np.searchsorted(part_ids, links["other_part"].to_numpy())
    multiplicity = (src < dst) * np.minimum(links["weight"].to_numpy(), 2)
    degree = links["degree"].to_numpy()[first_indices]
    penalty = links["penalty"][0].as_py()
    roots = split_at_bridges(
        degree, np.repeat(src, multiplicity), np.repeat(dst, multiplicity), penalty
    )
    return pa.table({"part": part_ids, "merged": part_ids[roots]})
