"""Connected components and bridges of a bounded-size graph. Nodes are numbered from 0; edges are parallel arrays."""

import numpy as np


def component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. Edges need only be listed in one direction."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_crossing = roots[src] != roots[dst]
        src = roots[src[is_crossing]]
        dst = roots[dst[is_crossing]]
    return roots


def find_bridges(
    sizes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bridge's edge index and the product of the summed ``sizes`` on its two sides.

    Each edge must be listed once. Every edge outside a spanning forest XORs a random label into both endpoints. A tree
    edge is a bridge if the labels in its subtree cancel, since no other edge then leaves that subtree (Pritchard and
    Thurimella 2011).
    """
    n_nodes = len(sizes)
    roots = component_roots(len(sizes), src, dst)
    sources, targets, edge_ids = (
        np.r_[src, dst],
        np.r_[dst, src],
        np.tile(np.arange(len(src)), 2),
    )
    visited = roots == np.arange(n_nodes)
    bfs_levels = []
    while len(edge_ids):
        frontier = np.flatnonzero(visited[sources] & ~visited[targets])
        children, first_indices = np.unique(targets[frontier], return_index=True)
        bfs_levels.append(
            (
                children,
                sources[frontier[first_indices]],
                edge_ids[frontier[first_indices]],
            )
        )
        visited[children] = True
        sources, edge_ids, targets = (
            values[~visited[targets]] for values in (sources, edge_ids, targets)
        )

    edge_labels = np.random.default_rng(0).integers(1, 1 << 63, len(src))
    xors = np.zeros(n_nodes, np.int64)
    subtotal = sizes.astype(np.float64)
    products = np.full(len(src), -1.0)
    for _, _, tree_edges in bfs_levels:
        edge_labels[tree_edges] = 0
    np.bitwise_xor.at(xors, np.r_[src, dst], np.tile(edge_labels, 2))
    total = np.bincount(roots, sizes, n_nodes)[roots]
    for children, parents, tree_edges in reversed(bfs_levels):
        products[tree_edges] = np.where(
            xors[children],
            -1,
            subtotal[children] * (total[children] - subtotal[children]),
        )
        np.bitwise_xor.at(xors, parents, xors[children])
        np.add.at(subtotal, parents, subtotal[children])
    return np.flatnonzero(products >= 0), products[products >= 0]


def split_at_bridges(
    degree: np.ndarray, src: np.ndarray, dst: np.ndarray, penalty: float
) -> np.ndarray:
    """Remove bridges, highest gain first, while modularity improves, and return the resulting component roots."""
    while True:
        roots, (bridges, products) = component_roots(
            len(degree), src, dst
        ), find_bridges(degree, src, dst)
        candidates = bridges[np.argsort(-products, kind="stable")][
            : np.count_nonzero(penalty * products > 1 + 1e-12)
        ]
        if not len(candidates):
            return roots
        cut_edges = candidates[np.unique(roots[src[candidates]], return_index=True)[1]]
        src = np.delete(src, cut_edges)
        dst = np.delete(dst, cut_edges)
