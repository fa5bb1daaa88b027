"""Distributed connected components over an edge table."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from cellweave.functions.small_graphs import component_roots
from cellweave.operators.skew import salted_join
from cellweave.runtime import release, stage, stage_with_metrics

# Multiplying by an odd number permutes 64-bit IDs, so chains of ascending IDs do not slow down contraction.
_HASH_MULTIPLIER = np.int64(0x61C8864680B583EB)


def connected_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in the ``(src, dst)`` edges with the ``root`` node of its connected component.

    Each task contracts the local components of about ``task_edges`` edges. Nodes that appear in multiple
    partitions link their local roots, forming a smaller graph that is solved recursively.
    """
    edges, metrics = stage_with_metrics(edges.select("src", "dst"), n_edges="count(*)")
    n_tasks = max(1, math.ceil(metrics["n_edges"] / task_edges))
    partitioned = (
        edges.repartitionByRange(n_tasks, "dst", "src")
        if n_tasks > 1
        else edges.coalesce(1)
    )
    local_roots = stage(
        partitioned.mapInArrow(
            _contract_local_components, "node bigint, root bigint, priority bigint"
        )
    )
    release(edges)
    if n_tasks == 1:
        return local_roots.drop("priority")
    roots = stage(
        local_roots.groupBy("node").agg(min_by("root", "priority").alias("root"))
    )
    root_pairs = local_roots.selectExpr("node", "root AS src").join(
        roots.selectExpr("node", "root AS dst"), "node"
    )
    root_edges = root_pairs.where("src != dst").select("src", "dst").distinct()
    root_mapping = connected_components(root_edges, task_edges).toDF(
        "root", "final_root"
    )
    relabeled = salted_join(roots, root_mapping, "root", 2 * metrics["n_edges"], "left")
    components = stage(
        relabeled.selectExpr("node", "coalesce(final_root, root) AS root")
    )
    release(local_roots, roots)
    return components


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        ids = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        priorities, first_indices, endpoints = np.unique(
            ids * _HASH_MULTIPLIER, return_index=True, return_inverse=True
        )
        nodes = ids[first_indices]
        roots = component_roots(len(priorities), *np.split(endpoints, 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )
