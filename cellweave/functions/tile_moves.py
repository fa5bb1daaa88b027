"""An in-memory version of ``operators.moves`` for a single tile. Results exactly match the join-based version."""

from dataclasses import dataclass, replace
from itertools import count
from typing import Self

import numpy as np

from cellweave.functions.batches import changes

# Gains below this threshold are rounding noise.
MIN_GAIN = 1e-6
# Stop iterating once at most one in this many nodes has an improving move. The next level handles the remainder.
CONVERGENCE_NODE_RATIO = 200
SINGLETON = -1
# A subcommunity with less than this fraction of its outgoing edges in its own tile is deferred to a level where all of
# them are visible.
HOME_FRACTION = 0.1

# The modulus and multipliers of the hash that assigns each node a priority in each step.
TURN_PRIME = 2_147_483_647
TURN_BY_NODE = 1_327_217_885
TURN_BY_STEP = 950_706_376


def has_converged(step: int, n_candidates: int, n_nodes: int) -> bool:
    return n_candidates * CONVERGENCE_NODE_RATIO <= (n_nodes if step else 0)


def turns(nodes: np.ndarray, step: int) -> np.ndarray:
    hashed = (nodes % TURN_PRIME * TURN_BY_NODE + step * TURN_BY_STEP) % TURN_PRIME
    return hashed * hashed % TURN_PRIME + 1


@dataclass(frozen=True)
class TileGraph:
    """A tile's ``nodes`` in ascending order and the edges between them, stored as row indices in both directions.

    ``degree`` includes self-loops and edges that leave the tile. A community is identified by its first row index.
    """

    nodes: np.ndarray
    degree: np.ndarray
    penalty: np.ndarray
    src: np.ndarray
    dst: np.ndarray
    weight: np.ndarray

    def settled(self, community: np.ndarray) -> np.ndarray:
        """Run local moving until convergence and return each node's community."""
        return self._steps(first_index_in_group(community), None, None)

    def refined(
        self,
        community: np.ndarray,
        parent_volume: np.ndarray | None = None,
        intra_degree: np.ndarray | None = None,
    ) -> np.ndarray:
        """Refine the communities into well-connected subcommunities.

        If communities extend beyond the tile, ``parent_volume`` is the total volume of each node's community and
        ``intra_degree`` is the node's total edge weight to that community.
        """
        is_internal = community[self.src] == community[self.dst]
        subgraph = replace(
            self,
            src=self.src[is_internal],
            dst=self.dst[is_internal],
            weight=self.weight[is_internal],
        )
        if parent_volume is None:
            parent_volume = self._sums(community, self.degree)[community]
            intra_degree = self._sums(subgraph.src, subgraph.weight)
        return subgraph._steps(np.arange(len(self.nodes)), parent_volume, intra_degree)

    def merged(self, community: np.ndarray, refine: bool) -> np.ndarray:
        """Contract the graph level by level and return the smallest node ID in each node's final supernode."""
        graph, labels = self, self.nodes.copy()
        while len(graph.nodes):
            moved = graph.settled(community)
            parts = graph.refined(moved) if refine else moved
            if np.array_equal(
                moved, first_index_in_group(community)
            ) and np.array_equal(parts, np.arange(len(parts))):
                break
            is_active = np.isin(labels, graph.nodes)
            labels[is_active] = graph.nodes[
                parts[np.searchsorted(graph.nodes, labels[is_active])]
            ]
            graph, rows = graph._contracted(parts)
            community = moved[rows]
        return labels

    def coarsened(
        self,
        parts: np.ndarray,
        max_edges: float,
        refine_args: tuple[np.ndarray, ...] | None = None,
    ) -> np.ndarray:
        """Merge ``parts`` level by level until at most ``max_edges`` remain between them or no move is beneficial.

        If ``refine_args`` holds the arguments of :meth:`refined`, they stay well-connected subsets of those communities.
        """
        while True:
            graph, rows = self._contracted(parts)
            if len(graph.src) <= max_edges:
                return parts
            self_loops = self._sums(
                parts[self.src], self.weight * (parts[self.src] == parts[self.dst])
            )[rows]
            is_local = graph._sums(graph.src, graph.weight) >= HOME_FRACTION * (
                graph.degree - self_loops
            )
            edge_mask = is_local[graph.src] & is_local[graph.dst]
            singletons = np.arange(len(rows))
            graph = replace(
                graph,
                src=graph.src[edge_mask],
                dst=graph.dst[edge_mask],
                weight=graph.weight[edge_mask],
            )
            if refine_args is None:
                merged = graph.settled(singletons)
            else:
                community, parent_volume, intra_degree = refine_args
                merged = graph.refined(
                    community[rows],
                    parent_volume[rows],
                    self._sums(parts, intra_degree)[rows] - self_loops,
                )
            if np.array_equal(merged, singletons):
                return parts
            labels = np.arange(len(parts))
            labels[rows] = rows[merged]
            parts = labels[parts]

    def _contracted(self, parts: np.ndarray) -> tuple[Self, np.ndarray]:
        """Contract ``parts`` into supernodes, dropping isolated ones. Return the graph and their rows in this one."""
        is_cut = parts[self.src] != parts[self.dst]
        src, dst, weight = self._summed_pairs(
            parts[self.src[is_cut]], parts[self.dst[is_cut]], self.weight[is_cut]
        )
        rows, src = np.unique(src, return_inverse=True)
        node_fields = (
            self.nodes[rows],
            self._sums(parts, self.degree)[rows],
            self.penalty[rows],
        )
        return TileGraph(*node_fields, src, np.searchsorted(rows, dst), weight), rows

    def _steps(
        self,
        community: np.ndarray,
        parent_volume: np.ndarray | None,
        intra_degree: np.ndarray | None,
    ) -> np.ndarray:
        rows = np.arange(len(self.nodes))
        for step in count():
            target, gain = self._offers(community, parent_volume, intra_degree)
            if has_converged(step, np.count_nonzero(gain > MIN_GAIN), len(rows)):
                return community
            moving = self._first_colour(community, target, gain, step)
            community = first_index_in_group(
                np.where(
                    moving, np.where(target == SINGLETON, ~rows, target), community
                )
            )

    def _offers(
        self,
        community: np.ndarray,
        parent_volume: np.ndarray | None,
        intra_degree: np.ndarray | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        volume = self._sums(community, self.degree)
        cost = self.penalty * self.degree
        node, target, weight = self._summed_pairs(
            self.src, community[self.dst], self.weight
        )
        is_current = target == community[node]
        score = weight - cost[node] * volume[target]
        current_weight = self._sums(node[is_current], weight[is_current])
        eligible = ~is_current
        if parent_volume is None:
            current_score = current_weight - cost * (volume[community] - self.degree)
        else:
            well_connected = (
                self._sums(community, intra_degree - current_weight)
                >= self.penalty * volume * (parent_volume - volume) - MIN_GAIN
            )
            eligible &= (
                well_connected[target]
                & (well_connected[community] & (volume[community] == self.degree))[node]
            )
            current_score, score = 0.0, score + 2 * MIN_GAIN
        eligible &= score > 0
        node = node[eligible]
        target = target[eligible]
        score = score[eligible]
        best_score = np.zeros(len(self.nodes))
        best_target = np.full(len(self.nodes), SINGLETON)
        np.maximum.at(best_score, node, score)
        np.maximum.at(
            best_target, node, np.where(score == best_score[node], target, SINGLETON)
        )
        return best_target, best_score - current_score

    def _first_colour(
        self, community: np.ndarray, target: np.ndarray, gain: np.ndarray, step: int
    ) -> np.ndarray:
        priority = turns(self.nodes, step)
        moving = gain > MIN_GAIN
        candidates = np.flatnonzero(moving)
        both_moving = moving[self.src] & moving[self.dst]
        u = self.src[both_moving]
        v = self.dst[both_moving]
        conflict = (target[u] == community[v]) | (target[v] == community[u])
        moving[
            u[
                conflict
                & (
                    (priority[v] < priority[u])
                    | ((priority[v] == priority[u]) & (v < u))
                )
            ]
        ] = False
        for group_key in (community, target):
            queue = candidates[group_key[candidates] != SINGLETON]
            queue = queue[np.lexsort((priority[queue], group_key[queue]))]
            keys = group_key[queue]
            ranks = 64 * group_key[queue] + np.frexp(priority[queue])[1]
            cum_degree = np.cumulative_sum(self.degree[queue], include_initial=True)
            moved_volume = (
                cum_degree[np.searchsorted(ranks, ranks, "right")]
                - cum_degree[np.searchsorted(keys, keys)]
            )
            max_loss = (
                2
                * self.penalty[queue]
                * self.degree[queue]
                * (moved_volume - self.degree[queue])
            )
            moving[queue[~changes(keys) & (gain[queue] <= max_loss)]] = False
        return moving

    def _sums(self, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(self.nodes))

    def _summed_pairs(
        self, left: np.ndarray, right: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        pair_keys, inverse = np.unique(
            left * len(self.nodes) + right, return_inverse=True
        )
        return *np.divmod(pair_keys, len(self.nodes)), np.bincount(inverse, values)


def first_index_in_group(groups: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each row's group."""
    _, first_indices, inverse = np.unique(
        groups, return_index=True, return_inverse=True
    )
    return first_indices[inverse]
