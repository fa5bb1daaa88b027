"""A symmetric cell graph partitioned into packed blocks, for iterative algorithms that repeatedly scan all edges.

A block holds the edges of consecutive tiles and is not reshuffled. Only the values of its boundary cells are
exchanged, in one message to each adjacent block. A join would shuffle a row per edge instead.
"""

import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from cellweave.functions.batches import changes
from cellweave.operators.tiling import MAX_TILES
from cellweave.runtime import collect_bounded, task_count

FEWEST_BLOCK_LINKS = 20_000
# A block only gets this large if a hub cell is in a large fraction of neighbour lists. Such graphs use salted joins.
MOST_BLOCK_LINKS = 5_000_000

# Takes each node's degree, the concatenated adjacency lists as indices into ``ends``, and optional edge weights.
LinkBuilder = Callable[[np.ndarray, np.ndarray, np.ndarray | None], Any]


@dataclass(frozen=True)
class Block:
    """A graph partition: sorted ``nodes`` and their ``links`` to the endpoints ``ends``, sorted by block and then id.

    ``borders`` maps each block, in ascending order, to the row indices of the nodes with an edge to it. As the graph
    is symmetric, those are exactly the other block's endpoints in this block.
    """

    number: int
    nodes: np.ndarray
    ends: np.ndarray
    borders: dict[int, np.ndarray]
    links: Any

    def letters(self, values: np.ndarray) -> dict[int, np.ndarray]:
        """Return the outgoing message for each adjacent block: the node ``values`` that it needs."""
        return {
            block_id: values[rows]
            for block_id, rows in self.borders.items()
            if block_id != self.number
        }

    def at_ends(
        self, values: np.ndarray, letters: Mapping[int, np.ndarray]
    ) -> np.ndarray:
        """Gather the endpoint values from the local node ``values`` and the incoming messages in ``letters``."""
        boundaries = self.borders.items()
        return np.concatenate(
            [
                values[rows] if block_id == self.number else letters[block_id]
                for block_id, rows in boundaries
            ]
        )


def assign_blocks(
    cells: DataFrame, n_links: int, links_per_block: int
) -> tuple[DataFrame, int]:
    """Assign ``cell_id, tile`` rows to blocks of about ``links_per_block`` edges.

    Return the ``node, block`` assignments and the number of blocks.
    """
    spark = cells.sparkSession
    tiles = collect_bounded(cells.groupBy("tile").count(), MAX_TILES, "tiles").sort_by(
        "tile"
    )
    sizes = tiles["count"].to_numpy()
    n_blocks = task_count(spark, n_links, FEWEST_BLOCK_LINKS, links_per_block)
    block_ids = (
        (np.cumsum(sizes) - sizes / 2) / max(sizes.sum(), 1) * n_blocks
    ).astype(np.int32)
    tile_to_block = broadcast(
        spark.createDataFrame(pa.table({"tile": tiles["tile"], "block": block_ids}))
    )
    return (
        cells.join(tile_to_block, "tile")
        .groupBy(expr("cell_id AS node"))
        .agg(F.min("block").alias("block")),
        n_blocks,
    )


def pack_blocks(
    links: DataFrame, n_blocks: int, build_links: LinkBuilder
) -> DataFrame | None:
    """Pack the edges into one row per ``block``, with its ``n_links`` and the pickled :class:`Block` as ``payload``.

    ``links`` has ``block, src, other_block, dst`` in both directions, and an optional ``weight``. Edges are
    deduplicated. Return ``None`` if there are no edges, or if a block would be too large for a task.
    """
    max_block_size = links.groupBy("block").count().agg(F.max("count")).first()[0]
    if max_block_size is None or max_block_size > MOST_BLOCK_LINKS:
        return None

    def pack(block_links: pa.Table) -> pa.Table:
        block, n_links = _build_block(block_links, build_links)
        return pa.table(
            {
                "block": block_links["block"][:1],
                "n_links": [n_links],
                "payload": [cloudpickle.dumps(block)],
            }
        )

    by_block = links.repartitionById(n_blocks, "block").groupBy("block")
    return by_block.applyInArrow(pack, "block int, n_links bigint, payload binary")


def unpacked(payload: pa.BinaryScalar) -> Any:
    return pickle.loads(payload.as_buffer())


def _build_block(links: pa.Table, build_links: LinkBuilder) -> tuple[Block, int]:
    (nodes, src), (endpoints, dst) = _factorize(links["src"]), _factorize(links["dst"])
    owners = np.empty(len(endpoints), np.int64)
    owners[dst] = links["other_block"].to_numpy()
    boundary_keys = np.sort(owners[dst] * len(nodes) + src)
    block_ids, rows = np.divmod(boundary_keys[changes(boundary_keys)], len(nodes))
    starts = np.flatnonzero(changes(block_ids))
    boundaries = dict(
        zip(block_ids[starts].tolist(), np.split(rows.astype(np.int32), starts[1:]))
    )

    owner_order = np.argsort(owners, kind="stable")
    dst = np.argsort(owner_order).astype(np.int32)[dst]
    order = np.argsort(src.astype(np.int64) * len(endpoints) + dst)
    order = order[changes(src[order], dst[order])]
    weights = (
        links["weight"].to_numpy()[order] if "weight" in links.column_names else None
    )
    adjacency = build_links(np.bincount(src[order]), dst[order], weights)
    return Block(
        links["block"][0].as_py(), nodes, endpoints[owner_order], boundaries, adjacency
    ), len(order)


def _factorize(ids: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, and each row's index into them."""
    encoded = ids.combine_chunks().dictionary_encode()
    distinct_ids, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return distinct_ids, inverse.astype(np.int32)[encoded.indices.to_numpy()]
