"""A trie of shared conversation prefixes, used to estimate the savings from prefix caching or packing.

When conversations are sorted by their turns, those that share a prefix form a contiguous interval. It ends on each
side where the longest common prefix (LCP) of two adjacent conversations drops below the prefix's depth. Range minimum
queries on a sparse table of LCPs find both bounds by binary search, independently per prefix and without a stack.

The index has two levels. The sorted conversations are split into bounded blocks, each with its own sparse table, and
a top-level table with two entries per block extends searches across blocks. A *wide* node, which spans several blocks
(such as the root or a common system prompt), is aggregated from one partial result, or *piece*, per block.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
)

from cellweave.functions.arrays import flatten_list_array, to_list_array
from cellweave.functions.batches import slices
from cellweave.llm.arrays import segment_ids, concat_ranges, segment_offsets
from cellweave.llm.frames import sanitize_text
from cellweave.llm.sparse_table import SparseTable
from cellweave.operators.skew import salted_join
from cellweave.runtime import (
    collect_bounded,
    checkpoint_with_size,
    release,
    stage,
    stage_with_metrics,
)

BLOCK_TURNS = 250_000
# Three values per block are collected to the driver. This limit allows about 250 billion turns.
MAX_BLOCKS = 1_000_000

_DIGEST_BYTES = 16
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNBOUNDED = np.iinfo(np.int32).max
_BLOCKS_SCHEMA = (
    "block long, n_convs long, min_lcp int, first_key binary, last_key binary, "
    "ids array<long>, lengths array<int>, lcps array<int>, n_words array<int>"
)
_COUNT_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECES_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "first_position long, ends array<long>, wide_node long, wide_parent long"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored in ``pieces``, one row per node and block. ``wide_node`` identifies nodes that span blocks."""

    pieces: DataFrame
    n_pieces: int

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = BLOCK_TURNS,
    ) -> Self:
        """Build the trie from ``conv_id, turn, role, text`` rows. ``conversations`` may list ids that have no turns.

        Turns are ordered by ``turn``, nulls first, with ties broken deterministically by content. Duplicate rows
        count as repeated turns. Turns are compared by the first 128 bits of the SHA-256 of their role and full
        text, treating nulls as empty strings. Rows with a null ``conv_id`` are dropped and other columns are
        ignored. If there are no conversations, the trie has no nodes, not even a root.

        Text is never shuffled: each turn is reduced to 20 bytes. ``block_turns`` limits how much a task holds in
        memory, beyond a single conversation, and doesn't affect the result.
        """
        sorted_keys = _build_conversation_keys(turns, conversations).orderBy(
            "key", "conv_id"
        )
        blocks = stage(
            sorted_keys.mapInArrow(partial(_pack_blocks, block_turns), _BLOCKS_SCHEMA)
        )
        block_arrays = blocks.select("block", "ids", "lengths", "lcps", "n_words")
        pieces, metrics = stage_with_metrics(
            block_arrays.mapInArrow(_TopLevelIndex.of(blocks).pieces, _PIECES_SCHEMA),
            n_pieces="count(*)",
        )
        release(blocks)
        return cls(pieces, metrics["n_pieces"])

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix of ``depth`` turns, including the root at depth 0.

        A node's members are the ``n_convs`` conversations that start with its prefix. They occupy consecutive
        positions in :meth:`members`, starting at ``first_position``. ``conv_id`` is the smallest member id and
        forms the node's key together with ``depth``; the parent is ``parent_conv_id`` at ``depth - 1``.
        ``n_leaves`` and ``saved_tokens`` are subtree totals: each node saves the word count of its last turn for
        every member but one. ``ends_sha256`` is the hash of the ids of the members that end at the node, sorted
        ascending and comma-separated.
        """
        pieces = self.pieces.withColumn(
            "ends", array_join(col("ends").cast("array<string>"), ",")
        )
        single_block_nodes = (
            pieces.where("wide_node IS NULL")
            .withColumn("ends_sha256", sha2("ends", 256))
            .drop("ends")
        )
        wide_nodes = checkpoint_with_size(
            _merge_wide_node_pieces(pieces.where("wide_node IS NOT NULL"))
        )
        nodes = single_block_nodes.unionByName(
            wide_nodes.frame, allowMissingColumns=True
        )
        parent_lookup = wide_nodes.narrowed(
            wide_nodes.frame.selectExpr(
                "wide_node AS wide_parent", "conv_id AS wide_conv_id"
            )
        )
        if parent_lookup.broadcastable:
            nodes = nodes.join(parent_lookup.for_join(), "wide_parent", "left")
        else:
            nodes = salted_join(
                nodes.fillna(-1, ["wide_parent"]),
                parent_lookup.frame,
                "wide_parent",
                self.n_pieces,
                "left",
            )
        parent_id_expr = "coalesce(wide_conv_id, parent_conv_id) AS parent_conv_id"
        return nodes.selectExpr(
            "conv_id",
            "depth",
            parent_id_expr,
            *_COUNT_COLUMNS,
            "ends_sha256",
            "first_position",
        )

    def members(self) -> DataFrame:
        """Return each conversation's ``n_turns`` and its ``position`` in an order that groups shared prefixes."""
        exploded = self.pieces.selectExpr(
            "first_position", "depth", "posexplode(ends) AS (place, conv_id)"
        )
        return exploded.selectExpr(
            "conv_id", "first_position + place AS position", "depth AS n_turns"
        )


def _build_conversation_keys(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation, with its concatenated turn digests as ``key`` and per-turn ``n_words``."""
    role = sanitize_text("role")
    text = sanitize_text()
    digest = sha2(concat_ws(":", octet_length(role), role, text), 256).substr(
        1, 2 * _DIGEST_BYTES
    )
    turn = struct(
        "turn",
        digest.alias("digest"),
        regexp_count(text, lit(_WORD_PATTERN)).alias("n_words"),
    )
    conv_id = col("conv_id").cast("long").alias("conv_id")
    hashed_turns = turns.select(conv_id, turn.alias("turn"))
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    grouped_turns = (
        hashed_turns.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(turn)) AS turns"))
    )
    return grouped_turns.selectExpr(
        "conv_id", "unhex(array_join(turns.digest, '')) AS key", "turns.n_words"
    )


def _common_prefix_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the length, in turns, of the longest common prefix of each pair of keys."""
    lengths = [
        pc.binary_length(keys).to_numpy().astype(np.intp) // _DIGEST_BYTES
        for keys in (left, right)
    ]
    min_lengths = np.minimum(*lengths)
    left_digests, right_digests = (
        np.frombuffer(b"".join(keys.to_pylist()), f"V{_DIGEST_BYTES}")[
            concat_ranges(segment_offsets(n_turns), min_lengths)
        ]
        for keys, n_turns in zip((left, right), lengths)
    )
    mismatches = np.append(
        np.flatnonzero(left_digests != right_digests), len(left_digests)
    )
    starts = segment_offsets(min_lengths)
    return pa.array(
        np.minimum(
            mismatches[np.searchsorted(mismatches, starts)] - starts, min_lengths
        ),
        pa.int32(),
    )


def _pack_blocks(
    block_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's sorted conversations into blocks whose ``block`` ids preserve the sort order."""
    block_id = TaskContext.get().partitionId() << 32
    chunks = []
    n_turns = 0
    for chunk in slices(batches, block_turns * _DIGEST_BYTES // 4):
        chunks.append(chunk)
        n_turns += len(chunk) + len(chunk["n_words"].flatten())
        if n_turns >= block_turns:
            yield _pack_block(block_id, pa.concat_batches(chunks))
            block_id, chunks, n_turns = block_id + 1, [], 0
    if chunks:
        yield _pack_block(block_id, pa.concat_batches(chunks))


def _pack_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, (lengths, n_words) = batch["key"], flatten_list_array(batch["n_words"])
    lcps = _common_prefix_lengths(keys[:-1], keys[1:]).to_numpy()
    summary = {
        "block": [block_id],
        "n_convs": [len(batch)],
        "min_lcp": lcps.min(initial=_UNBOUNDED, keepdims=True),
    }
    arrays = {
        "ids": batch["conv_id"],
        "lengths": lengths,
        "lcps": lcps,
        "n_words": n_words,
    }
    list_columns = {
        name: to_list_array([len(values)], values) for name, values in arrays.items()
    }
    return pa.record_batch(
        summary | {"first_key": keys[:1], "last_key": keys[-1:]} | list_columns
    )


@dataclass(frozen=True)
class _TopLevelIndex:
    """Index over all blocks. ``lcps`` alternates between the LCP at a block boundary and a block's minimum LCP."""

    blocks: np.ndarray
    first_positions: np.ndarray
    lcps: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame) -> Self:
        block_stats = collect_bounded(
            blocks.select("block", "n_convs", "min_lcp"), MAX_BLOCKS, "blocks"
        ).sort_by("block")
        block_ids = block_stats["block"].to_numpy()
        lcps = np.full(2 * len(block_stats) + 1, -1, np.int32)
        lcps[1::2] = block_stats["min_lcp"]
        if len(block_ids) > 1:
            boundaries = blocks.sparkSession.createDataFrame(
                pa.table({"before": block_ids[:-1], "block": block_ids[1:]})
            )
            boundaries = boundaries.join(
                blocks.selectExpr("block AS before", "last_key").hint("merge"), "before"
            )
            boundaries = boundaries.join(
                blocks.select("block", "first_key").hint("merge"), "block"
            )
            boundary_lcps = boundaries.select(
                "block",
                arrow_udf(_common_prefix_lengths, "int")("last_key", "first_key").alias(
                    "lcp"
                ),
            )
            lcps[2:-1:2] = boundary_lcps.toArrow().sort_by("block")["lcp"]
        return cls(block_ids, segment_offsets(block_stats["n_convs"].to_numpy()), lcps)

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_level_table = SparseTable(self.lcps)
        for row in slices(batches, 0):
            block_index = int(np.searchsorted(self.blocks, row["block"][0].as_py()))
            ids, lengths, inner_lcps, n_words = (
                flatten_list_array(row[name])[1]
                for name in ("ids", "lengths", "lcps", "n_words")
            )
            lcps = np.r_[
                self.lcps[2 * block_index], inner_lcps, self.lcps[2 * block_index + 2]
            ]
            block = _Block(
                block_index,
                ids,
                lengths,
                lcps,
                np.r_[0, np.cumsum(n_words, dtype=np.int64)],
                top_level_table,
            )
            yield from slices([block.pieces(self.first_positions[block_index])])


@dataclass(frozen=True)
class _Block:
    """A block of sorted conversations.

    ``lcps[i]`` is the LCP of conversation ``i`` and its predecessor. The first and last entries cross block boundaries.
    """

    number: int
    ids: np.ndarray
    lengths: np.ndarray
    lcps: np.ndarray
    running_words: np.ndarray
    upper: SparseTable

    def pieces(self, first_position: int) -> pa.RecordBatch:
        """Compute the partial aggregates of each node that overlaps this block."""
        lcps = self.lcps
        lcp_table = SparseTable(self.lcps[1:-1])
        id_table = SparseTable(self.ids)
        # Each conversation emits the prefixes it doesn't share with its predecessor in the block.
        first_depths = np.r_[0, lcps[1:-1].astype(np.int64) + 1]
        n_prefixes = self.lengths + 1 - first_depths
        first_members = segment_ids(n_prefixes)
        depths = concat_ranges(first_depths, n_prefixes)
        row_offsets = segment_offsets(n_prefixes) - first_depths

        def find_intervals(
            members: np.ndarray, prefix_depths: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return (
                lcp_table.extend_left(members, prefix_depths),
                lcp_table.extend_right(members, prefix_depths) + 1,
            )

        def sum_ranges(
            values: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> np.ndarray:
            cumulative = np.r_[0, np.cumsum(values)]
            return cumulative[ends] - cumulative[starts]

        conv_indices = np.arange(len(self.ids))
        parent_depths = np.maximum(depths - 1, 0)
        (starts, ends), parent_intervals = find_intervals(
            first_members, depths
        ), find_intervals(first_members, parent_depths)
        is_root = depths == 0
        starts_in_block = lcps[starts] < depths
        terminal_rows = (
            row_offsets[lcp_table.extend_left(conv_indices, self.lengths)]
            + self.lengths
        )
        # Each member after a node's first saves the words shared with its predecessor, from the node's last turn on.
        shared_words = sum_ranges(
            self._words(conv_indices, np.maximum(lcps[:-1], 0)),
            starts + starts_in_block,
            ends,
        )
        return pa.record_batch(
            {
                "conv_id": id_table.minimum(starts, ends),
                "depth": depths,
                "parent_conv_id": pa.array(
                    id_table.minimum(*parent_intervals), mask=is_root
                ),
                "n_convs": ends - starts,
                "n_children": np.bincount(
                    (row_offsets[parent_intervals[0]] + parent_depths)[
                        starts_in_block & ~is_root
                    ],
                    minlength=len(depths),
                ),
                "n_leaves": sum_ranges(lcps[1:] < self.lengths, starts, ends),
                "saved_tokens": shared_words
                - (ends - starts - starts_in_block)
                * self._words(first_members, parent_depths),
                "first_position": first_position + starts,
                "ends": to_list_array(
                    np.bincount(terminal_rows, minlength=len(depths)), self.ids
                ),
                "wide_node": self._wide_numbers(starts, ends, depths),
                "wide_parent": pc.if_else(
                    is_root, None, self._wide_numbers(*parent_intervals, parent_depths)
                ),
            }
        )

    def _words(self, conv_indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Count the words in the first ``depths`` turns of the given conversations."""
        turn_offsets = segment_offsets(self.lengths)[conv_indices]
        return (
            self.running_words[turn_offsets + depths] - self.running_words[turn_offsets]
        )

    def _wide_numbers(
        self, starts: np.ndarray, ends: np.ndarray, depths: np.ndarray
    ) -> pa.Array:
        """Return an id for each wide node, derived from its first block and depth so it matches across blocks."""
        crosses_left = (starts == 0) & (self.lcps[0] >= depths)
        crosses_right = (ends == len(self.ids)) & (self.lcps[-1] >= depths)
        first_blocks = np.full(len(depths), self.number)
        left_bounds = self.upper.extend_left(
            np.full(crosses_left.sum(), 2 * self.number), depths[crosses_left]
        )
        first_blocks[crosses_left] = (left_bounds - 1) // 2
        return pa.array(
            first_blocks << 32 | depths, mask=~(crosses_left | crosses_right)
        )


def _merge_wide_node_pieces(pieces: DataFrame) -> DataFrame:
    """Aggregate per-block pieces into one row per wide node."""
    terminal_pieces = (
        pieces.where("ends != ''")
        .repartition("wide_node")
        .sortWithinPartitions("wide_node", "first_position")
    )
    digests = terminal_pieces.select("wide_node", "ends").mapInArrow(
        _hash_terminal_ids, "wide_node long, ends_sha256 string"
    )
    return (
        pieces.unionByName(digests, allowMissingColumns=True)
        .groupBy("wide_node")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("conv_id", "depth", "first_position", "wide_parent")
            ),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            expr("coalesce(max(ends_sha256), sha2('', 256)) AS ends_sha256"),
        )
    )


def _hash_terminal_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of the conversations that end at each wide node.

    SHA-256 can't be parallelized, so a node's ids are streamed through a single task, one block at a time.
    """
    pieces = (piece for chunk in slices(batches) for piece in chunk.to_pylist())
    for node_id, node_pieces in groupby(pieces, itemgetter("wide_node")):
        digest = hashlib.sha256(next(node_pieces)["ends"].encode())
        for piece in node_pieces:
            digest.update(f",{piece['ends']}".encode())
        yield pa.record_batch(
            {"wide_node": [node_id], "ends_sha256": [digest.hexdigest()]}
        )
