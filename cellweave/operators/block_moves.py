"""Run the steps of ``operators.moves`` on a block-partitioned graph, with results identical to the join-based version.

No step shuffles the edges. Blocks exchange messages and emit *tallies*: partial sums of each community's volume and
of the degrees of the nodes queued to enter or leave it. A window aggregates these over at most a few rows per block.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cellweave.functions.arrays import with_columns
from cellweave.functions.batches import changes, iter_rows, numbers
from cellweave.functions.tile_moves import MIN_GAIN, turns
from cellweave.operators import moves
from cellweave.operators.link_blocks import (
    FEWEST_BLOCK_LINKS,
    Block,
    assign_blocks,
    pack_blocks,
    unpacked,
)
from cellweave.operators.moves import PROPOSAL_COLUMNS, Level, few_are_willing
from cellweave.operators.neighbors import NeighborGraph
from cellweave.runtime import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_with_size,
    release,
    stage,
    stage_with_metrics,
    task_count,
)

# Neighbour-list edges per block, counting both directions. Affects only the execution plan, not the results.
BLOCK_LINKS = 600_000

_TALLY_COLUMNS = ["place", "side", "key", "bits", "total", "turn", "node"]
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "sender": pa.int32(),
        "payload": pa.binary(),
        "gain": pa.float64(),
    }
    | dict.fromkeys(["n_nodes", "n_willing", *_TALLY_COLUMNS], pa.int64())
)


@dataclass(frozen=True)
class BlockLevel(Level):
    """A graph without self-loops, stored as cached ``blocks``.

    ``homes`` maps each node to its block. Labels must cover all nodes.
    """

    blocks: DataFrame
    n_blocks: int
    homes: DataFrame

    @classmethod
    def of(cls, graph: NeighborGraph) -> Self | None:
        """Pack the neighbour graph into blocks, or return ``None`` if it can't be packed."""
        node_blocks, n_blocks = assign_blocks(
            graph.lists, 2 * graph.n_cells * (graph.n_neighbors - 1), BLOCK_LINKS
        )
        if (node_blocks := checkpoint_with_size(node_blocks)).n_rows != graph.n_cells:
            return None
        adjacency = graph.lists.selectExpr("cell_id AS node", "neighbor_ids").join(
            node_blocks.frame.hint("merge"), "node"
        )
        neighbors = checkpoint(adjacency).selectExpr(
            "block AS home", "node AS cell_id", "explode(neighbor_ids) AS node"
        )
        links = neighbors.join(node_blocks.for_join(), "node").selectExpr(
            "stack(2, home, cell_id, block, node, block, node, home, cell_id) AS (block, src, other_block, dst)"
        )
        return cls._of_links(links, n_blocks, node_blocks.frame)

    @classmethod
    def of_level(cls, level: Level) -> Self | None:
        """Hash-partition a contracted level's nodes, since it has no tiles. Return ``None`` if it can't be packed."""
        n_blocks = task_count(
            level.edges.sparkSession, level.n_edges, FEWEST_BLOCK_LINKS, BLOCK_LINKS
        )
        src_block, dst_block = (
            pmod(xxhash64(endpoint), lit(n_blocks)).cast("int")
            for endpoint in ("src", "dst")
        )
        links = level.edges.withColumns({"block": src_block, "other_block": dst_block})
        return cls._of_links(
            links,
            n_blocks,
            checkpoint(links.selectExpr("src AS node", "block").distinct()),
        )

    @classmethod
    def _of_links(
        cls, links: DataFrame, n_blocks: int, node_blocks: DataFrame
    ) -> Self | None:
        if (
            packed := pack_blocks(links, n_blocks, lambda *edge_arrays: edge_arrays)
        ) is None:
            return None
        checkpointed, metrics = checkpoint_with_metrics(packed, n_edges="sum(n_links)")
        # Spark only knows a cached table's partitioning once the cache is materialized.
        blocks = checkpointed.repartitionById(n_blocks, "block").persist()
        blocks.count()
        edges = checkpointed.mapInArrow(
            _unpack_edges, "src bigint, dst bigint, weight bigint"
        )
        return cls(
            edges, metrics["n_edges"], blocks, n_blocks, node_blocks, pack=cls.of_level
        )

    def release(self) -> None:
        self.blocks.unpersist()

    def degrees(self) -> DataFrame:
        return stage(
            self.blocks.mapInArrow(_compute_degrees, "node bigint, degree bigint")
        )

    def offers(self, labels: DataFrame, refining: bool = False) -> DataFrame:
        label_tallies = checkpoint(
            self._visit(self._at_home(labels), _emit_label_tallies)
        )
        return self._visit(
            self._placed(label_tallies, refining),
            partial(_propose_moves, refining),
            _build_proposal_schema(labels),
        )

    def settled(
        self,
        labels: DataFrame,
        has_converged: Callable[[int, dict], bool] = few_are_willing,
        refining: bool = False,
    ) -> tuple[DataFrame, int]:
        label_tallies = stage(self._visit(self._at_home(labels), _emit_label_tallies))
        for step in range(moves.MAX_STEPS):
            queued = self._visit(
                self._placed(label_tallies, refining),
                partial(_queue_moves, refining, step),
            )
            queued, metrics = stage_with_metrics(
                queued,
                **{name: f"sum({name})" for name in ("n_nodes", "n_willing", "gain")},
            )
            release(label_tallies)
            if has_converged(step, metrics):
                proposals = stage(
                    self._visit(
                        queued.where("sender = block"),
                        _get_saved_proposals,
                        _build_proposal_schema(labels),
                    )
                )
                release(queued)
                return proposals, step
            label_tallies = stage(
                self._visit(_aggregate_tallies(queued), partial(_moved, step))
            )
            release(queued)
        raise RuntimeError(f"the communities did not settle in {moves.MAX_STEPS} steps")

    def refined(self, labels: DataFrame) -> DataFrame:
        """Refine communities without repacking the blocks, since refinement skips edges between parent communities."""
        return self.grown_parts(labels)

    def between_parts(self, labels: DataFrame, inner: bool = False) -> DataFrame:
        messages = self._visit(
            self._at_home(labels.select("node", "part", "penalty", "community")),
            _emit_part_labels,
        )
        schema = (
            "src bigint, dst bigint, penalty double, community bigint, weight bigint"
        )
        return self._visit(messages, partial(_aggregate_part_edges, inner), schema)

    def _placed(self, label_tallies: DataFrame, refining: bool) -> DataFrame:
        """Build messages with each node's community and that community's volume.

        If ``refining``, also include the parent community (``home``) and whether the node's part is well connected.
        """
        messages = self._visit(
            _aggregate_tallies(label_tallies), partial(_emit_community_labels, refining)
        )
        return (
            self._visit(
                _aggregate_tallies(self._visit(messages, _tally_part_connectivity)),
                _check_part_connectivity,
            )
            if refining
            else messages
        )

    def _at_home(self, labels: DataFrame) -> DataFrame:
        return labels.drop(*PROPOSAL_COLUMNS).join(self.homes.hint("merge"), "node")

    def _visit(
        self,
        rows: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Cogroup each block with its ``rows`` and apply ``block_fn``. The output defaults to the message schema."""

        def process_block(block_table: pa.Table, incoming: pa.Table) -> pa.Table:
            return block_fn(
                unpacked(block_table["payload"][0]), incoming.drop_columns("block")
            )

        rows_by_block = rows.repartitionById(self.n_blocks, "block").groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(rows_by_block)
            .applyInArrow(process_block, schema or from_arrow_schema(_MESSAGE_SCHEMA))
        )


def _build_proposal_schema(labels: DataFrame) -> str:
    label_fields = (
        f"`{name}` {dtype}" for name, dtype in labels.drop(*PROPOSAL_COLUMNS).dtypes
    )
    return ", ".join(
        [*label_fields, "inside bigint, staying double, offer bigint, gain double"]
    )


def _aggregate_tallies(mail: DataFrame) -> DataFrame:
    """Compute each tally's running ``total`` and highest-priority ``node`` by side and key, ordered by ``bits``."""
    running_window = Window.partitionBy("side", "key").orderBy("bits")
    total = F.sum("total").over(running_window)
    first_node = F.min(struct("turn", "node")).over(running_window)["node"]
    tallies = mail.where("place IS NOT NULL").select(
        "block", "place", total.alias("total"), first_node.alias("node")
    )
    messages = mail.where("place IS NULL").select("block", "sender", "payload")
    return messages.unionByName(tallies, allowMissingColumns=True)


def _build_messages(
    block: Block,
    kept: Any,
    node_values: np.ndarray | None,
    *tallies: pa.Table,
    **metrics: float,
) -> pa.Table:
    """Build a block's output: its state for the next pass (``kept``), node values for other blocks, and any tallies."""
    outgoing = {} if node_values is None else block.letters(node_values)
    rows = [
        {"block": dst_block, "payload": pickle.dumps(values)}
        for dst_block, values in outgoing.items()
    ]
    rows.append({"block": block.number, "payload": pickle.dumps(kept), **metrics})
    messages = pa.Table.from_pylist(
        [{"sender": block.number, **row} for row in rows], _MESSAGE_SCHEMA
    )
    return pa.concat_tables([messages, *tallies], promote_options="default")


def _read_messages(block: Block, mail: pa.Table) -> tuple[Any, dict[int, np.ndarray]]:
    """Deserialize the block's saved state and the messages from other blocks, keyed by sender."""
    rows = mail.filter(mail["sender"].is_valid())
    messages = dict(zip(rows["sender"].to_pylist(), map(unpacked, rows["payload"])))
    return messages.pop(block.number), messages


def _tally_degrees(
    block: Block,
    rows: np.ndarray,
    side: np.ndarray,
    key: np.ndarray,
    degree: np.ndarray,
    turn: np.ndarray,
) -> tuple[np.ndarray, pa.Table]:
    """Sum ``degree`` for the nodes at ``rows`` by side, key and the bit length of their priority (``turn``).

    Returns each row's tally index and the table of tallies.
    """
    nodes = block.nodes[rows]
    bit_lengths = np.frexp(turn)[1]
    order = np.lexsort((nodes, turn, key, side))
    is_group_start = changes(side[order], key[order], bit_lengths[order])
    tally_idx = np.empty(len(rows), np.int64)
    tally_idx[order], first_idx = np.cumsum(is_group_start) - 1, order[is_group_start]
    columns = (
        tally_idx,
        side,
        key,
        bit_lengths,
        np.bincount(tally_idx, degree)[tally_idx],
        turn,
        nodes,
    )
    tallies = {
        name: values[first_idx].astype(np.int64)
        for name, values in zip(_TALLY_COLUMNS, columns)
    }
    return tally_idx, pa.table(
        {"block": np.full(len(first_idx), block.number, np.int32), **tallies}
    )


def _lookup_totals(mail: pa.Table, tally_idx: np.ndarray) -> list[np.ndarray]:
    """Return the highest-priority node and the total, across all blocks, for the tallies at ``tally_idx``."""
    tallies = mail.select(["place", "node", "total"]).drop_null().sort_by("place")
    return [values[tally_idx] for values in numbers(tallies, "node", "total")]


def _get_edges(block: Block) -> tuple[np.ndarray, np.ndarray]:
    neighbor_counts, dst, _ = block.links
    return np.repeat(np.arange(len(neighbor_counts)), neighbor_counts), dst


def _get_edge_weights(
    block: Block, kept: np.ndarray | slice = slice(None)
) -> np.ndarray | None:
    """Return the weights of the edges selected by ``kept``, or ``None`` if all weights are 1."""
    return None if block.links[2] is None else block.links[2][kept]


def _summed_pairs(
    left: np.ndarray, right: np.ndarray, n_right: int, weights: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    if weights is None:
        pairs, sums = np.unique(left * n_right + right, return_counts=True)
    else:
        pairs, pair_idx = np.unique(left * n_right + right, return_inverse=True)
        sums = np.bincount(pair_idx, weights).astype(np.int64)
    return *np.divmod(pairs, n_right), sums


def _coalesce_with_node(labels: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the column's non-null mask and its values with nulls replaced by the node ID."""
    return (
        labels[column].is_valid().to_numpy(),
        pc.coalesce(labels[column], labels["node"]).to_numpy(),
    )


def _emit_label_tallies(block: Block, labels: pa.Table) -> pa.Table:
    labels = labels.sort_by("node")
    rows = np.arange(len(block.nodes))
    tally_idx, tallies = _tally_degrees(
        block,
        rows,
        *_coalesce_with_node(labels, "community"),
        labels["degree"].to_numpy(),
        0 * rows,
    )
    return _build_messages(block, (labels, tally_idx), None, tallies)


def _emit_community_labels(refining: bool, block: Block, mail: pa.Table) -> pa.Table:
    (labels, tally_idx), _ = _read_messages(block, mail)
    node_attrs = np.column_stack(
        _lookup_totals(mail, tally_idx) + (numbers(labels, "home") if refining else [])
    )
    return _build_messages(block, (labels, node_attrs), node_attrs)


def _tally_part_connectivity(block: Block, mail: pa.Table) -> pa.Table:
    """Tally the cut weight between each part and the rest of its parent community."""
    ((labels, node_attrs), messages), (src, dst), rows = (
        _read_messages(block, mail),
        _get_edges(block),
        np.arange(len(block.nodes)),
    )
    (part, _, parent), (dst_part, _, dst_parent) = (
        node_attrs.T,
        block.at_ends(node_attrs, messages).T,
    )
    is_cut_edge = (parent[src] == dst_parent[dst]) & (part[src] != dst_part[dst])
    cut_weight = np.bincount(
        src[is_cut_edge], _get_edge_weights(block, is_cut_edge), len(rows)
    )
    tally_idx, tallies = _tally_degrees(
        block, rows, 0 * rows, part, cut_weight, 0 * rows
    )
    return _build_messages(block, (labels, node_attrs, tally_idx), None, tallies)


def _check_part_connectivity(block: Block, mail: pa.Table) -> pa.Table:
    (labels, node_attrs, tally_idx), _ = _read_messages(block, mail)
    (penalty, parent_volume), volume = (
        numbers(labels, "penalty", "room"),
        node_attrs[:, 1],
    )
    node_attrs = np.column_stack(
        [
            node_attrs,
            _lookup_totals(mail, tally_idx)[1]
            >= penalty * volume * (parent_volume - volume) - MIN_GAIN,
        ]
    )
    return _build_messages(block, (labels, node_attrs), node_attrs)


def _propose_moves(refining: bool, block: Block, mail: pa.Table) -> pa.Table:
    ((labels, node_attrs), messages), (src, dst), n_nodes = (
        _read_messages(block, mail),
        _get_edges(block),
        len(block.nodes),
    )
    (community, volume), (degree, penalty) = node_attrs.T[:2], numbers(
        labels, "degree", "penalty"
    )
    dst_attrs = block.at_ends(node_attrs, messages)
    community_ids, first_idx, dst_community_idx = np.unique(
        dst_attrs[:, 0], return_index=True, return_inverse=True
    )
    edge_filter = node_attrs[src, 2] == dst_attrs[dst, 2] if refining else slice(None)
    node, target, weight = _summed_pairs(
        src[edge_filter],
        dst_community_idx[dst[edge_filter]],
        len(community_ids),
        _get_edge_weights(block, edge_filter),
    )
    is_current, score = (
        community_ids[target] == community[node],
        weight - (penalty * degree)[node] * dst_attrs[first_idx, 1][target],
    )
    internal_weight = np.bincount(node[is_current], weight[is_current], n_nodes).astype(
        np.int64
    )
    current_score, is_eligible = (
        internal_weight - penalty * degree * (volume - degree),
        ~is_current,
    )
    if refining:
        is_eligible &= ((node_attrs[:, 3] == 1) & (volume == degree))[node] & (
            dst_attrs[first_idx, 3] == 1
        )[target]
        current_score, score = np.zeros(n_nodes), score + 2 * MIN_GAIN

    node, target, score = (
        values[is_eligible & (score > 0)] for values in (node, target, score)
    )
    best_score = np.zeros(n_nodes)
    best_target = np.full(n_nodes, -1)
    np.maximum.at(best_score, node, score)
    np.maximum.at(best_target, node, np.where(score == best_score[node], target, -1))
    best_community = pa.array(community_ids[best_target], mask=best_target < 0)
    gain = best_score - current_score
    return with_columns(
        labels,
        community=community,
        inside=internal_weight,
        staying=current_score,
        offer=best_community,
        gain=gain,
    )


def _queue_moves(refining: bool, step: int, block: Block, mail: pa.Table) -> pa.Table:
    proposals = _propose_moves(refining, block, mail)
    community, degree, penalty, gain = numbers(
        proposals, "community", "degree", "penalty", "gain"
    )
    (has_target, target), is_candidate = (
        _coalesce_with_node(proposals, "offer"),
        gain > MIN_GAIN,
    )
    is_inbound, rows = np.nonzero([is_candidate, is_candidate & has_target])
    queue_keys = np.where(is_inbound, target[rows], community[rows])
    tally_idx, tallies = _tally_degrees(
        block,
        rows,
        is_inbound,
        queue_keys,
        degree[rows],
        turns(block.nodes[rows], step),
    )
    requests = np.rec.fromarrays(
        [is_candidate, has_target, community, target * is_candidate],
        names="willing, joins, community, offer",
    )
    metrics = {
        "n_nodes": len(gain),
        "n_willing": int(is_candidate.sum()),
        "gain": 2 * (gain * penalty)[is_candidate].sum(),
    }
    return _build_messages(
        block, (proposals, requests, rows, tally_idx), requests, tallies, **metrics
    )


def _get_saved_proposals(block: Block, mail: pa.Table) -> pa.Table:
    return _read_messages(block, mail)[0][0]


def _moved(step: int, block: Block, mail: pa.Table) -> pa.Table:
    ((proposals, requests, rows, tally_idx), messages), (src, dst) = _read_messages(
        block, mail
    ), _get_edges(block)
    neighbor_requests = block.at_ends(requests, messages)
    should_move = requests["willing"].copy()
    both_candidates = should_move[src] & neighbor_requests["willing"][dst]
    src = src[both_candidates]
    dst = dst[both_candidates]
    src_request = requests[src]
    dst_request = neighbor_requests[dst]
    src_id = block.nodes[src]
    dst_id = block.ends[dst]
    has_conflict = src_request["joins"] & (
        src_request["offer"] == dst_request["community"]
    )
    has_conflict |= dst_request["joins"] & (
        dst_request["offer"] == src_request["community"]
    )
    src_priority = turns(src_id, step)
    dst_priority = turns(dst_id, step)
    should_move[
        src[
            has_conflict
            & np.where(
                dst_priority == src_priority,
                dst_id < src_id,
                dst_priority < src_priority,
            )
        ]
    ] = False

    degree, penalty, gain = (
        values[rows] for values in numbers(proposals, "degree", "penalty", "gain")
    )
    first_node, queued_volume = _lookup_totals(mail, tally_idx)
    should_move[
        rows[
            (first_node != block.nodes[rows])
            & (gain <= 2 * penalty * degree * (queued_volume - degree))
        ]
    ] = False
    community = pc.if_else(
        pa.array(should_move), proposals["offer"], proposals["community"]
    )
    return _emit_label_tallies(
        block,
        with_columns(proposals.drop_columns(PROPOSAL_COLUMNS), community=community),
    )


def _emit_part_labels(block: Block, labels: pa.Table) -> pa.Table:
    labels = labels.sort_by("node")
    node_attrs = np.column_stack(
        [labels["part"].to_numpy(), *_coalesce_with_node(labels, "community")]
    )
    return _build_messages(block, (labels, node_attrs), node_attrs)


def _aggregate_part_edges(inner: bool, block: Block, mail: pa.Table) -> pa.Table:
    ((labels, node_attrs), messages), (src, dst) = _read_messages(
        block, mail
    ), _get_edges(block)
    (part, has_community, community), (dst_part, dst_has_community, dst_community) = (
        node_attrs.T,
        block.at_ends(node_attrs, messages).T,
    )
    edge_filter = (
        (has_community[src] & dst_has_community[dst] == 1)
        & (community[src] == dst_community[dst])
        if inner
        else slice(None)
    )
    _, first_idx, src_part_idx = np.unique(part, return_index=True, return_inverse=True)
    dst_part_ids, dst_part_idx = np.unique(dst_part, return_inverse=True)
    pair_src, pair_dst, weight = _summed_pairs(
        src_part_idx[src[edge_filter]],
        dst_part_idx[dst[edge_filter]],
        len(dst_part_ids),
        _get_edge_weights(block, edge_filter),
    )
    src_labels = labels.select(["penalty", "community"]).take(first_idx[pair_src])
    return with_columns(
        src_labels,
        src=part[first_idx[pair_src]],
        dst=dst_part_ids[pair_dst],
        weight=weight,
    )


def _unpack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (pickle.loads(row["payload"]) for row in iter_rows(batches)):
        (src, dst), weights = _get_edges(block), _get_edge_weights(block)
        weights = np.ones_like(src) if weights is None else weights
        yield pa.record_batch(
            {"src": block.nodes[src], "dst": block.ends[dst], "weight": weights}
        )


def _compute_degrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (pickle.loads(row["payload"]) for row in iter_rows(batches)):
        degree = np.bincount(_get_edges(block)[0], _get_edge_weights(block)).astype(
            np.int64
        )
        yield pa.record_batch({"node": block.nodes, "degree": degree})
