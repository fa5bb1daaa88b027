"""Symmetric fuzzy connectivities of a nearest-neighbour graph (McInnes et al. 2018)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cellweave.functions.arrays import from_matrix, to_matrix
from cellweave.operators.neighbors import NeighborGraph


def compute_connectivities(graph: NeighborGraph, *extra_aggs: Column) -> DataFrame:
    """Return one row per undirected edge ``cell_a < cell_b``, with its connectivity ``weight``.

    ``weight`` is the probability that at least one of the two directed edges exists. ``listed_by_a`` and
    ``listed_by_b`` indicate which cell has the other as a neighbour. ``extra_aggs`` are additional
    aggregations over the pair's one or two rows of ``cell_id, tile, neighbor_id``.
    """
    target = math.log2(graph.n_neighbors)

    @arrow_udf("array<double>")
    def strengths_udf(distances: pa.Array) -> pa.Array:
        return from_matrix(compute_membership_strengths(to_matrix(distances), target))

    directed_edges = graph.lists.withColumn(
        "strengths", strengths_udf("distances")
    ).selectExpr(
        "cell_id",
        "tile",
        "inline(arrays_zip(neighbor_ids, strengths)) AS (neighbor_id, strength)",
    )
    edge_key = [
        expr("least(cell_id, neighbor_id) AS cell_a"),
        expr("greatest(cell_id, neighbor_id) AS cell_b"),
    ]
    return directed_edges.groupBy(*edge_key).agg(
        expr(
            "least(1D, sum(strength) - if(count(*) = 2, min(strength) * max(strength), 0)) AS weight"
        ),
        expr("bool_or(cell_id < neighbor_id) AS listed_by_a"),
        expr("bool_or(cell_id > neighbor_id) AS listed_by_b"),
        *extra_aggs,
    )


def compute_membership_strengths(distances: np.ndarray, target: float) -> np.ndarray:
    """Compute ``exp(-(d - rho) / sigma)``, choosing ``sigma`` so that each row sums to ``target``.

    ``rho`` is the row's smallest positive distance, and neighbours within it have strength 1. If those
    alone reach the target, all others get 0. Rows with too few neighbours to reach it get all ones.
    """
    if distances.shape[1] <= target:
        return np.ones_like(distances)
    rho = distances.min(axis=1, keepdims=True, where=distances > 0, initial=np.inf)
    excess_distances = np.maximum(distances - rho, 0)
    result = (excess_distances == 0).astype(np.float64)
    solvable = result.sum(axis=1) < target
    excess_distances = excess_distances[solvable] / excess_distances[solvable].max(
        axis=1, keepdims=True
    )
    log_rate = np.zeros((len(excess_distances), 1))
    step = 256.0
    for _ in range(56):
        exceeds_target = (
            np.exp(-excess_distances * np.exp(log_rate)).sum(axis=1, keepdims=True)
            > target
        )
        log_rate += np.where(exceeds_target, step, -step)
        step /= 2
    result[solvable] = np.exp(-excess_distances * np.exp(log_rate))
    return result
