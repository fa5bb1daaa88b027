"""K-nearest-neighbour search over cells, either exact (``exact_search``) or approximate (``inverted_file``).

Both methods can search within one table or against a second table, such as the controls of a screen.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from cellweave.operators.exact_search import exact_search
from cellweave.operators.inverted_file import approximate_search
from cellweave.operators.tile_exchange import NEIGHBOR_LISTS_SCHEMA, Tiles
from cellweave.operators.tiling import Tiling, compute_tile_size
from cellweave.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    broadcast_if_small,
    checkpoint_with_size,
    run_concurrently,
)

# Target recall for jobs that don't need exact neighbours.
DEFAULT_RECALL = 0.95

# Sample size that estimates the recall of an approximate search to within about half a percent.
RECALL_SAMPLE_CELLS = 1000


@dataclass(frozen=True)
class NeighborGraph:
    """A kNN graph. ``lists`` has one row per cell: ``tile``, plus ``neighbor_ids`` and ``distances``, nearest first.

    ``n_neighbors`` includes the cell itself, so each list has one fewer entry.
    """

    lists: DataFrame
    n_cells: int
    n_tiles: int
    n_neighbors: int

    def ranked(self) -> DataFrame:
        """Explode the lists to one row per cell and neighbour, where ``rank_no`` 1 is the nearest."""
        exploded = self.lists.selectExpr(
            "cell_id", "distances", "posexplode(neighbor_ids) AS (place, neighbor_id)"
        )
        return exploded.selectExpr(
            "cell_id",
            "place + 1 AS rank_no",
            "neighbor_id",
            "distances[place] AS distance",
        )


def nearest_neighbors(
    vectors: DataFrame,
    n_neighbors: int = 15,
    recall: float = 1.0,
    sample_size: int = RECALL_SAMPLE_CELLS,
) -> NeighborGraph:
    """Find each cell's nearest neighbours by Euclidean distance on ``vec``, breaking ties by smaller id.

    A ``recall`` of 1 runs an exact search. Any lower value runs an approximate search regardless of table size,
    tuned to reach that recall on a sample of ``sample_size`` cells.
    """
    if n_neighbors < 2 or not 0 < recall <= 1:
        raise ValueError(
            "n_neighbors must be at least 2, and recall above 0 and at most 1"
        )
    k = n_neighbors - 1
    points = vectors.select("cell_id", "vec")
    capped_points, n_cells, has_full_groups = cap_duplicate_vectors(points, k)
    if n_cells == 0:
        return NeighborGraph(
            vectors.sparkSession.createDataFrame([], NEIGHBOR_LISTS_SCHEMA),
            0,
            0,
            n_neighbors,
        )

    tiling, tiled = Tiling.cut(capped_points, n_cells)
    if recall == 1:
        neighbor_lists = exact_search(tiled, tiling, n_cells, k).lists()
    else:
        neighbor_lists = approximate_search(
            tiled, tiling, n_cells, k, recall, sample_size
        ).lists()
    if has_full_groups:
        neighbor_lists = neighbor_lists.union(
            _build_duplicate_neighbor_lists(points, capped_points, k, tiling.n_tiles)
        )
    neighbor_lists, metrics = checkpoint_with_metrics(
        neighbor_lists, n_cells="count(*)", n_tiles="max(tile) + 1"
    )
    return NeighborGraph(
        neighbor_lists, metrics["n_cells"], metrics["n_tiles"], n_neighbors
    )


def find_nearest_candidates(
    vectors: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 1.0,
    sample_size: int = RECALL_SAMPLE_CELLS,
) -> NeighborGraph:
    """Find up to ``k`` nearest ``candidates`` for each cell in ``vectors``.

    Both tables may be large, and neither is broadcast. They share an id space, so a cell in both is never its own
    neighbour. Ties and ``recall`` work as in :func:`nearest_neighbors`. The graph is empty if there are no candidates.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    spark, inputs = vectors.sparkSession, [
        df.select("cell_id", "vec") for df in (vectors, candidates)
    ]
    if len({df.schema["vec"].dataType.elementType for df in inputs}) > 1:
        inputs = [
            df.withColumn("vec", col("vec").cast("array<double>")) for df in inputs
        ]
    (queries, query_metrics), (capped_candidates, n_candidates, _) = run_concurrently(
        spark,
        lambda: checkpoint_with_metrics(inputs[0], n_cells="count(*)"),
        lambda: cap_duplicate_vectors(inputs[1], k),
    )
    if not (query_metrics["n_cells"] and n_candidates):
        return NeighborGraph(
            spark.createDataFrame([], NEIGHBOR_LISTS_SCHEMA), 0, 0, k + 1
        )

    (query_tiling, tiled_queries), (candidate_tiling, tiled_candidates) = (
        run_concurrently(
            spark,
            lambda: Tiling.cut(queries, query_metrics["n_cells"]),
            lambda: Tiling.cut(capped_candidates, n_candidates),
        )
    )
    if len(query_tiling.origin) != len(candidate_tiling.origin):
        raise ValueError("the vectors of both tables must be equally long")
    query_tiles = Tiles(tiled_queries, query_tiling.n_tiles, query_metrics["n_cells"])
    if recall == 1:
        search = exact_search(
            tiled_candidates, candidate_tiling, n_candidates, k
        ).for_guests(query_tiles)
    else:
        search = approximate_search(
            tiled_candidates,
            candidate_tiling,
            n_candidates,
            k,
            recall,
            sample_size,
            query_tiles,
        )
    return NeighborGraph(
        checkpoint(search.lists()), query_tiles.n_cells, query_tiles.n_tiles, k + 1
    )


def cap_duplicate_vectors(points: DataFrame, k: int) -> tuple[DataFrame, int, bool]:
    """Return the first ``k + 1`` cells per distinct vector, their total count, and whether any vector hit that cap.

    Ties are broken by smaller id, so later duplicates can never be neighbours. Spark applies the limit before the shuffle.
    """
    vector_window = Window.partitionBy(xxhash64("vec"), "vec").orderBy("cell_id")
    numbered = points.withColumn("copy_no", row_number().over(vector_window)).where(
        col("copy_no") <= k + 1
    )
    capped_points, metrics = checkpoint_with_metrics(
        numbered, n_cells="count(*)", full_groups=f"count_if(copy_no = {k + 1})"
    )
    return (
        capped_points.drop("copy_no"),
        metrics["n_cells"],
        bool(metrics["full_groups"]),
    )


def _build_duplicate_neighbor_lists(
    points: DataFrame, capped_points: DataFrame, k: int, first_tile: int
) -> DataFrame:
    """Build lists for duplicates beyond the ``k + 1`` cap: the first ``k`` cells with that vector, at distance 0."""
    full_groups = (
        capped_points.groupBy("vec")
        .agg(sort_array(collect_list("cell_id")).alias("first_ids"))
        .where(size("first_ids") > k)
    )
    duplicates = points.join(broadcast_if_small(full_groups), "vec").where(
        f"cell_id > first_ids[{k}]"
    )
    duplicates = checkpoint_with_size(
        duplicates.select("cell_id", F.slice("first_ids", 1, k).alias("neighbor_ids"))
    )
    n_tiles = max(
        1, math.ceil(duplicates.n_rows / compute_tile_size(duplicates.n_rows))
    )
    tile_expr = f"int({first_tile} + pmod(xxhash64(cell_id), {n_tiles})) AS tile"
    return duplicates.frame.selectExpr(
        "cell_id", tile_expr, "neighbor_ids", f"array_repeat(0D, {k}) AS distances"
    )
