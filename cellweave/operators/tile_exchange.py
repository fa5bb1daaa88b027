"""Data exchange between tiles for exact and approximate nearest-neighbour search.

Consecutive tiles are spatially close and form a *shard*, which one task processes. The exchange has three stages, all
of which shuffle packed rows:

1. Compact codes of a tile's cells are sent to the shards that request them, once per shard rather than per cell.
2. Each shard uses the codes to prune candidates, and sends a cell's vector only to the few remaining tiles.
3. Those tiles compute exact distances, and the shard merges their results into the top k per cell.

The :class:`SearchPlanner` decides which codes to request and how to prune. Query cells come either from the indexed
tiles themselves or from an external table (``guests``) with its own tiles and shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, isnull, lit
from pyspark.sql.types import FloatType

from cellweave.functions.arrays import to_list_array, to_matrix
from cellweave.functions.batches import iter_rows
from cellweave.functions.geometry import find_nearest_neighbors
from cellweave.operators.skew import SaltBuckets
from cellweave.operators.tiling import (
    MAX_TASKS,
    apply_by_tile,
    repartition_by_tile,
    compute_tile_size,
)
from cellweave.runtime import checkpoint

# A task holds several copies of its shard's vectors and neighbour lists. This affects only the plan, not the results.
SHARD_CELLS = 16_384

# Maximum query cells that one task compares with a tile; a hot tile is replicated across salt buckets.
LANE_VISITORS = 200_000

# Maximum probe entries per packed row, and maximum new links that a shard buffers before pruning to the top k.
ROW_VISITS, LINKS_AT_ONCE = 16_384, 1 << 18

# A few vectors per tile are sent to every task. This many tiles hold about eight billion cells.
MAX_SEARCHED_TILES = 500_000

NEIGHBOR_LISTS_SCHEMA = (
    "cell_id bigint, tile int, neighbor_ids array<bigint>, distances array<double>"
)
TILE_SCHEMA = "tile int, cell_ids binary, cells binary, links binary"
LINK_DTYPE = np.dtype(
    [("cell_id", np.int64), ("neighbor_id", np.int64), ("distance", np.float64)]
)
_PROBE_SCHEMA = "target int, shard int, n_rows bigint, cells binary, pairs binary"


class Probe(NamedTuple):
    """Ascending ``rows`` of a shard to compare with a whole ``target`` tile, or pairwise with its given ``members``."""

    target: int
    rows: np.ndarray
    members: np.ndarray | None = None


class Tiles(NamedTuple):
    """Tiled ``rows`` with ``tile`` ids below ``n_tiles``, holding ``n_cells`` cells in total."""

    rows: DataFrame
    n_tiles: int
    n_cells: int


class SearchPlanner(Protocol):
    cell_type: np.dtype
    k: int

    def admit(self, guests: np.ndarray) -> np.ndarray:
        """Initialise external query cells, which have not been searched against any tile yet."""

    def wishes(self, cells: np.ndarray) -> dict[int, float]:
        """Score candidate tiles for one tile's cells. A tile's codes are sent if a shard's total score reaches 1."""

    def screen(
        self,
        cells: np.ndarray,
        links: np.ndarray,
        tile_codes: Iterable[tuple[int, bytes]],
    ) -> Iterator[Probe]:
        """Plan the probes for a shard's cells from candidate tile codes. May reduce the cells' ``radius``."""


def build_cell_dtype(vectors: DataFrame, n_dims: int) -> np.dtype:
    """Build the record dtype used to store and shuffle a cell. ``radius`` is an upper bound on neighbour distance."""
    float_type = (
        np.float32
        if vectors.schema["vec"].dataType.elementType == FloatType()
        else np.float64
    )
    return np.dtype(
        [
            ("cell_id", np.int64),
            ("tile", np.int32),
            ("radius", np.float64),
            ("vec", float_type, (n_dims,)),
        ]
    )


def pack_cells(tile: pa.Table, cell_type: np.dtype) -> np.ndarray:
    """Convert ``cell_id, tile, vec`` rows to a structured array sorted by cell id."""
    tile, cells = tile.sort_by("cell_id"), np.empty(tile.num_rows, cell_type)
    cells["cell_id"], cells["tile"] = (
        tile["cell_id"].to_numpy(),
        tile["tile"].to_numpy(),
    )
    cells["radius"], cells["vec"] = np.inf, to_matrix(tile["vec"])
    return cells


def build_tile_row(cells: np.ndarray, links: np.ndarray, **extra_columns) -> pa.Table:
    """Serialise a tile as one row of ``TILE_SCHEMA``, plus any ``extra_columns``."""
    packed = {
        "cell_ids": cells["cell_id"].tobytes(),
        "cells": cells.tobytes(),
        "links": links.tobytes(),
    }
    return pa.Table.from_pylist(
        [{"tile": int(cells["tile"][0]), **packed, **extra_columns}]
    )


def find_nearest_links(queries: np.ndarray, members: np.ndarray, k: int) -> np.ndarray:
    """Return links from each query cell to up to ``k`` nearest ``members`` within its radius."""
    query_args = (
        queries["cell_id"],
        queries["vec"].astype(np.float64),
        queries["radius"],
    )
    rows, neighbor_ids, distances = find_nearest_neighbors(
        *query_args, members["cell_id"], members["vec"].astype(np.float64), k
    )
    return np.rec.fromarrays(
        [queries["cell_id"][rows], neighbor_ids, distances], LINK_DTYPE
    )


@dataclass(frozen=True)
class Exchange:
    """A distributed neighbour search over indexed tiles.

    ``homes`` is materialised and has one row per tile: its ``cells``, their ``codes``, and any ``links`` found so far.
    """

    homes: DataFrame
    n_tiles: int
    n_cells: int
    scout: SearchPlanner
    guests: Tiles | None = None

    def for_guests(self, guests: Tiles) -> Self:
        """Return a search of the same tiles that uses another tiling's ``cell_id, vec, tile`` rows as queries."""
        packed = apply_by_tile(
            guests.rows,
            guests.n_tiles,
            partial(_pack_query_tile, self.scout),
            TILE_SCHEMA,
        )
        return replace(self, guests=guests._replace(rows=checkpoint(packed)))

    @property
    def askers(self) -> Tiles:
        return self.guests or Tiles(self.homes, self.n_tiles, self.n_cells)

    @property
    def shard_tiles(self) -> int:
        """Tiles per shard: as many as fit, but few enough to keep all cores busy. Does not affect the results."""
        cores = self.homes.sparkSession.sparkContext.defaultParallelism
        return max(
            1,
            min(
                -(-self.askers.n_tiles // cores),
                SHARD_CELLS // compute_tile_size(self.askers.n_cells),
            ),
        )

    def deliveries(self) -> DataFrame:
        """Return the ``codes`` of each ``tile``, once per ``shard`` whose total score for that tile is at least 1."""
        requests = self._own("cells").mapInArrow(
            partial(_request_candidate_tiles, self.scout),
            "tile int, shard int, worth double",
        )
        scores = (
            repartition_by_tile(requests, self.n_tiles)
            .groupBy("tile", "shard")
            .agg(F.sum("worth").alias("worth"))
        )
        tile_codes = repartition_by_tile(
            self.homes.select("tile", "codes"), self.n_tiles
        )
        return (
            scores.where("worth >= 1")
            .join(tile_codes.hint("merge"), "tile")
            .select("shard", "tile", "codes")
        )

    def visits(self) -> DataFrame:
        """Return probe rows, each with ``n_rows`` query ``cells`` that a ``shard`` sends to a ``target`` tile."""
        rows = self._own("tile", "cells", "links").unionByName(
            self.deliveries(), allowMissingColumns=True
        )
        # Process codes from nearby tiles first, so that most later candidates are pruned immediately.
        shard_distance = expr(f"abs(tile DIV {self.shard_tiles} - shard)")
        sorted_rows = self._by_shard(rows).sortWithinPartitions(
            "shard", isnull("cells"), shard_distance, "tile"
        )
        return sorted_rows.mapInArrow(partial(_plan_probes, self.scout), _PROBE_SCHEMA)

    def answers(self) -> DataFrame:
        """Execute the probes and return the ``links`` found for the query cells of each ``shard``."""
        targets = self.homes.selectExpr("tile AS target", "cells")
        probes = self.visits()
        if self.askers.n_cells > LANE_VISITORS:
            probes = checkpoint(probes)
            query_counts = probes.groupBy("target").agg(F.sum("n_rows").alias("n_rows"))
            buckets = SaltBuckets.for_counts(query_counts, ["target"], LANE_VISITORS)
            combined = buckets.copy(targets).unionByName(
                buckets.deal(probes, ["shard"]), allowMissingColumns=True
            )
        else:
            combined = targets.unionByName(probes, allowMissingColumns=True).withColumn(
                "lane", lit(0)
            )
        partitioned = repartition_by_tile(
            combined, max(self.n_tiles, self.askers.n_tiles), expr("int(target + lane)")
        )
        sorted_rows = partitioned.sortWithinPartitions(
            "target", "lane", asc_nulls_first("shard")
        )
        return sorted_rows.mapInArrow(
            partial(_execute_probes, self.scout.cell_type, self.scout.k),
            "shard int, links binary",
        )

    def lists(self) -> DataFrame:
        """Return each cell's ``tile``, ``neighbor_ids`` and exact ``distances``, breaking ties by the smaller id."""
        candidates = self._own("tile", "cell_ids", "links").unionByName(
            self.answers(), allowMissingColumns=True
        )
        sorted_rows = self._by_shard(candidates).sortWithinPartitions("shard")
        return sorted_rows.mapInArrow(
            partial(_merge_neighbor_lists, self.scout.k), NEIGHBOR_LISTS_SCHEMA
        )

    def _own(self, *columns: str) -> DataFrame:
        return self.askers.rows.selectExpr(
            f"int(tile DIV {self.shard_tiles}) AS shard", *columns
        )

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(
            min(-(-self.askers.n_tiles // self.shard_tiles), MAX_TASKS), "shard"
        )


def _pack_query_tile(scout: SearchPlanner, tile: pa.Table) -> pa.Table:
    return build_tile_row(
        scout.admit(pack_cells(tile, scout.cell_type)),
        np.empty(0, LINK_DTYPE),
        tile=tile["tile"][0].as_py(),
    )


def _request_candidate_tiles(
    scout: SearchPlanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_row in iter_rows(batches):
        if scores := scout.wishes(np.frombuffer(tile_row["cells"], scout.cell_type)):
            keys = {
                "tile": np.int32(list(scores)),
                "shard": np.full(len(scores), tile_row["shard"], np.int32),
            }
            yield pa.record_batch(keys | {"worth": np.float64(list(scores.values()))})


def _plan_probes(
    scout: SearchPlanner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
        groups = groupby(rows, lambda row: row["cells"] is None)
        tile_rows = list(next(groups)[1])
        cells = np.concatenate(
            [
                np.frombuffer(tile_row.pop("cells"), scout.cell_type)
                for tile_row in tile_rows
            ]
        )
        links = np.concatenate(
            [np.frombuffer(tile_row.pop("links"), LINK_DTYPE) for tile_row in tile_rows]
        )
        tile_codes = map(
            itemgetter("tile", "codes"),
            chain.from_iterable(code_rows for _, code_rows in groups),
        )
        for probe in scout.screen(cells, links, tile_codes):
            keys = {"target": np.int32([probe.target]), "shard": np.int32([shard])}
            for chunk in (
                slice(start, start + ROW_VISITS)
                for start in range(0, len(probe.rows), ROW_VISITS)
            ):
                unique_rows, query_indices = np.unique(
                    probe.rows[chunk], return_inverse=True
                )
                pairs = (
                    b""
                    if probe.members is None
                    else np.int32([query_indices, probe.members[chunk]]).tobytes()
                )
                payload = {
                    "n_rows": [len(unique_rows)],
                    "cells": [cells[unique_rows].tobytes()],
                    "pairs": [pairs],
                }
                yield pa.record_batch(keys | payload)


def _execute_probes(
    cell_type: np.dtype, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(iter_rows(batches), itemgetter("target", "lane")):
        members = np.frombuffer(next(group)["cells"], cell_type)
        for probe in group:
            queries = np.frombuffer(probe["cells"], cell_type)
            if probe["pairs"]:
                query_indices, member_indices = np.frombuffer(
                    probe["pairs"], np.int32
                ).reshape(2, -1)
                links = _select_top_k_links(
                    _compute_pair_distances(
                        queries[query_indices], members[member_indices]
                    ),
                    k,
                )
            else:
                links = find_nearest_links(queries, members, k)
            if len(links):
                yield pa.record_batch(
                    {"shard": np.int32([probe["shard"]]), "links": [links.tobytes()]}
                )


def _compute_pair_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    distances = np.sqrt(
        ((queries["vec"].astype(np.float64) - candidates["vec"]) ** 2).sum(axis=1)
    )
    links = np.rec.fromarrays(
        [queries["cell_id"], candidates["cell_id"], distances], LINK_DTYPE
    )
    return links[queries["cell_id"] != candidates["cell_id"]]


def _select_top_k_links(links: np.ndarray, k: int) -> np.ndarray:
    """Return each cell's ``k`` shortest links, sorted by cell id and then distance."""
    order = np.lexsort((links["neighbor_id"], links["distance"], links["cell_id"]))
    cell_ids = links["cell_id"][order]
    return links[order[np.arange(len(order)) - np.searchsorted(cell_ids, cell_ids) < k]]


def _merge_neighbor_lists(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(iter_rows(batches), itemgetter("shard")):
        ids_by_tile, link_buffer, n_new = {}, [], 0
        for row in rows:
            if row["cell_ids"] is not None:
                ids_by_tile[row["tile"]] = np.sort(
                    np.frombuffer(row["cell_ids"], np.int64)
                )
            link_buffer.append(np.frombuffer(row["links"], LINK_DTYPE))
            if (n_new := n_new + len(link_buffer[-1])) > LINKS_AT_ONCE:
                link_buffer = [_select_top_k_links(np.concatenate(link_buffer), k)]
                n_new = 0
        top_links, ids = _select_top_k_links(
            np.concatenate(link_buffer), k
        ), np.concatenate(list(ids_by_tile.values()))
        tiles = np.repeat(
            np.int32(list(ids_by_tile)), list(map(len, ids_by_tile.values()))
        )
        order = np.argsort(ids)
        lengths = np.bincount(
            np.searchsorted(ids[order], top_links["cell_id"]), minlength=len(ids)
        )
        list_arrays = [
            to_list_array(lengths, top_links[name].copy())
            for name in ("neighbor_id", "distance")
        ]
        yield pa.record_batch(
            [ids[order], tiles[order], *list_arrays],
            ["cell_id", "tile", "neighbor_ids", "distances"],
        )
