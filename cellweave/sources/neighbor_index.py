"""A persistent nearest-neighbour index that supports incremental appends.

Each batch of cells becomes a *segment* with its own tiles and inverted lists, encoded with the first segment's
codebooks. An append therefore rewrites nothing and reads only the ids of existing cells, and a new cell population gets
lists in its own part of the vector space. A search probes the lists of all segments as one inverted file.

A segment has three tables: ``tiles`` (packed cells and codes), ``lists`` (the list directory) and ``members`` (the
cells' other columns). It is visible only once marked as finished, so an interrupted append can be retried.
"""

import json
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellweave.functions.arrays import from_matrix, to_matrix
from cellweave.functions.batches import iter_rows
from cellweave.functions.quantization import ProductQuantizer
from cellweave.operators.inverted_file import InvertedFile
from cellweave.operators.neighbors import (
    DEFAULT_RECALL,
    RECALL_SAMPLE_CELLS,
    NeighborGraph,
    cap_duplicate_vectors,
    find_nearest_candidates,
)
from cellweave.operators.tile_exchange import (
    TILE_SCHEMA,
    NEIGHBOR_LISTS_SCHEMA,
    Exchange,
    Tiles,
    build_cell_dtype,
)
from cellweave.operators.tiling import Tiling
from cellweave.runtime import checkpoint, checkpoint_with_metrics, collect_bounded
from cellweave.sources.folders import (
    find_finished_attempt,
    run_stage_if_needed,
    read_text,
    write_text,
)
from cellweave.sources.sinks import write_tables
from cellweave.sources.tables import table_path

# The list directory is sent to every task. This limit allows for tens of billions of cells.
MAX_LISTS = 500_000

_SETTINGS_FILE = "index.json"
_TILES_SCHEMA = f"{TILE_SCHEMA}, codes binary"
_LISTS_SCHEMA = "tile int, list_no bigint, n_cells bigint, center array<double>"
_ENTRIES_SCHEMA = "cell_id bigint, vec array<double>, list_no bigint, center_distance double, code_error double"


class NeighborIndex:
    """A nearest-neighbour index stored in ``folder``, initially empty. Concurrent writers are not supported.

    A search can request up to ``max_k`` neighbours. The first batch fixes ``max_k`` and the vector dimension and
    precision. A cell id must identify the same cell across all batches and searches.
    """

    def __init__(self, spark: SparkSession, folder: str, max_k: int = 32):
        self.spark = spark
        self.folder = folder
        self.max_k = max_k
        self.segments: list[str] = []
        self.directory: InvertedFile | None = None
        self._open()

    def add(self, cells: DataFrame) -> int:
        """Index the ``cell_id, vec, ...`` rows with new ids and return their count. Input ids must be unique.

        Only the first ``max_k + 1`` copies of a vector go into the inverted lists, as later ones can never be neighbours.
        """
        new_cells, n_new = self._conforming(
            cells.join(self.members().select("cell_id"), "cell_id", "left_anti")
        )
        if n_new:
            run_stage_if_needed(
                self.spark, self._next_segment, partial(self._write_segment, new_cells)
            )
            self._open()
        return n_new

    def members(self) -> DataFrame:
        """Return every cell with its ``segment`` and metadata columns. Columns missing from its batch are null."""
        if not self.segments:
            return self.spark.createDataFrame([], "cell_id bigint, segment int")
        return self.spark.read.option("mergeSchema", True).parquet(
            *self._paths("members")
        )

    def entries(self) -> DataFrame:
        """Return each inverted list entry's ``vec``, ``list_no``, distance to the centroid and quantization error.

        A ``code_error`` close to ``center_distance`` means the codebooks fit that batch poorly. Searches then keep
        their recall but evaluate more candidates. To retrain the codebooks, add all entries to a new index.
        """
        if not self.segments:
            return self.spark.createDataFrame([], _ENTRIES_SCHEMA)
        return (
            self._tiles()
            .select("tile", "cells", "codes")
            .mapInArrow(partial(_unpack_tiles, self.directory), _ENTRIES_SCHEMA)
        )

    def search(
        self,
        vectors: DataFrame,
        k: int,
        recall: float = DEFAULT_RECALL,
        trial_cells: int = RECALL_SAMPLE_CELLS,
    ) -> NeighborGraph:
        """Find the ``k`` nearest indexed cells (or all, if fewer) for each ``cell_id, vec`` row, excluding itself.

        Probing is tuned to ``recall`` on a sample of ``trial_cells`` rows; a recall of 1 runs an exact search. Distances
        are always exact, and ties are broken by the smaller id. An empty index returns no neighbour lists.
        """
        if not 1 <= k <= self.max_k or not 0 < recall <= 1:
            raise ValueError(
                f"k must be from 1 to {self.max_k}, and recall above 0 and at most 1"
            )
        queries, n_queries = self._conforming(vectors.select("cell_id", "vec"))
        if not (self.segments and n_queries):
            return NeighborGraph(
                self.spark.createDataFrame([], NEIGHBOR_LISTS_SCHEMA), 0, 0, k + 1
            )
        if recall == 1:
            return find_nearest_candidates(queries, self.entries(), k)
        tiling, tiled = Tiling.cut(queries, n_queries)
        index_tiles = self._tiles()
        query_tiles = Tiles(tiled, tiling.n_tiles, n_queries)
        tuned_index = replace(self.directory, k=k).tuned(
            index_tiles, query_tiles, recall, trial_cells
        )
        neighbor_lists = (
            Exchange(index_tiles, self._n_tiles, tuned_index.n_cells, tuned_index)
            .for_guests(query_tiles)
            .lists()
        )
        return NeighborGraph(
            checkpoint(neighbor_lists), n_queries, query_tiles.n_tiles, k + 1
        )

    @property
    def _next_segment(self) -> str:
        return f"{self.folder}/segment-{len(self.segments)}"

    @property
    def _n_tiles(self) -> int:
        return int(self.directory.tiles[-1]) + 1 if self.directory else 0

    def _paths(self, table_name: str) -> list[str]:
        return [table_path(segment, table_name) for segment in self.segments]

    def _tiles(self) -> DataFrame:
        return self.spark.read.schema(_TILES_SCHEMA).parquet(*self._paths("tiles"))

    def _open(self) -> None:
        while segment := find_finished_attempt(self.spark, self._next_segment):
            self.segments.append(segment)
        if not self.segments:
            return
        settings = json.loads(
            read_text(self.spark, f"{self.segments[0]}/{_SETTINGS_FILE}")
        )
        self.max_k, self._vector_type, origin = (
            settings["max_k"],
            settings["vector_type"],
            np.array(settings["origin"]),
        )
        lists = collect_bounded(
            self.spark.read.schema(_LISTS_SCHEMA).parquet(*self._paths("lists")),
            MAX_LISTS,
            "lists",
        )
        lists = lists.sort_by("list_no")
        self.directory = InvertedFile(
            cell_type=build_cell_dtype(
                self.spark.createDataFrame([], f"vec {self._vector_type}"), len(origin)
            ),
            k=self.max_k,
            origin=origin,
            centers=to_matrix(lists["center"]),
            sizes=lists["n_cells"].to_numpy(),
            tiles=lists["tile"].to_numpy(),
            quantizer=ProductQuantizer(
                np.array(settings["axes"]), np.array(settings["codebooks"])
            ),
        )

    def _conforming(self, cells: DataFrame) -> tuple[DataFrame, int]:
        """Cast vectors to the index's type, validate their dimension, and return the checkpointed rows and row count."""
        cells = (
            cells.withColumn("vec", col("vec").cast(self._vector_type))
            if self.directory
            else cells
        )
        checkpointed, metrics = checkpoint_with_metrics(
            cells,
            n_cells="count(*)",
            shortest="min(size(vec))",
            longest="max(size(vec))",
        )
        n_dims = len(self.directory.origin) if self.directory else metrics["longest"]
        if (
            metrics["n_cells"]
            and not metrics["shortest"] == metrics["longest"] == n_dims
        ):
            raise ValueError(f"all vectors of this index must have {n_dims} dimensions")
        return checkpointed, metrics["n_cells"]

    def _write_segment(self, cells: DataFrame, folder: str) -> None:
        vectors, n_vectors, _ = cap_duplicate_vectors(
            cells.select("cell_id", "vec"), self.max_k
        )
        tiling, tiled = Tiling.cut(vectors, n_vectors)
        tiled = tiled.withColumn("tile", col("tile") + self._n_tiles)
        index_tiles, segment_index = InvertedFile.build(
            tiled, tiling, n_vectors, self.max_k, self.directory
        )
        list_ids = (len(self.directory.sizes) if self.directory else 0) + np.arange(
            len(segment_index.sizes)
        )
        if list_ids[-1] >= MAX_LISTS:
            raise ValueError(
                f"more than {MAX_LISTS} lists; add all cells to a new index in one delivery"
            )
        lists = {
            "tile": segment_index.tiles,
            "list_no": list_ids,
            "n_cells": segment_index.sizes,
            "center": from_matrix(segment_index.centers),
        }
        members = cells.drop("vec").withColumn("segment", lit(len(self.segments)))
        write_tables(
            folder, lists=self.spark.createDataFrame(pa.table(lists)), members=members
        )
        # Limit rows per file: a packed tile takes megabytes, and the Parquet reader loads thousands of rows per batch.
        index_tiles.write.option("maxRecordsPerFile", 8).parquet(
            table_path(folder, "tiles")
        )
        if not self.directory:
            arrays = {
                "origin": segment_index.origin,
                "axes": segment_index.quantizer.axes,
                "codebooks": segment_index.quantizer.codebooks,
            }
            settings = {
                "max_k": self.max_k,
                "vector_type": cells.schema["vec"].dataType.simpleString(),
                **arrays,
            }
            write_text(
                self.spark,
                f"{folder}/{_SETTINGS_FILE}",
                json.dumps(settings, default=np.ndarray.tolist),
            )


def _unpack_tiles(
    directory: InvertedFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile_row in iter_rows(batches):
        cells = np.frombuffer(tile_row["cells"], directory.cell_type)
        lists = directory.lists_of(tile_row["tile"])
        vectors = cells["vec"].astype(np.float64)
        list_ids = np.repeat(lists, directory.sizes[lists])
        residuals = vectors - directory.origin - directory.centers[list_ids]
        errors = residuals - directory.quantizer.decode(
            np.frombuffer(tile_row["codes"], directory.quantizer.code_type)
        )
        entry_columns = {
            "cell_id": cells["cell_id"].copy(),
            "vec": from_matrix(vectors),
            "list_no": list_ids,
        }
        norm_columns = {
            "center_distance": np.linalg.norm(residuals, axis=1),
            "code_error": np.linalg.norm(errors, axis=1),
        }
        yield pa.record_batch(entry_columns | norm_columns)
