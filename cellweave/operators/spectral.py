"""Spectral coordinates: the two lowest non-trivial eigenvectors of each connected component's normalised Laplacian.

Each small component is solved directly in one task. Large components are solved together on the edge table by
Chebyshev-filtered subspace iteration (Zhou and Saad 2007). A block of vectors is a DataFrame with one row per cell, so
multiplying it by the Laplacian is a join and a sum. A polynomial filter built from these products damps all but the
lowest eigenvalues. A small Gram matrix per component then gives the Ritz vectors, their residuals and the next filter.

If the cells have tiles, the edges are packed as in ``link_blocks``. The vectors are then co-partitioned with their
edges, and each product shuffles only the entries of boundary cells.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    sqrt,
    when,
)

from cellweave.functions.batches import iter_rows, numbers
from cellweave.functions.sparse import SlicedRows
from cellweave.operators.components import connected_components
from cellweave.operators.link_blocks import Block, assign_blocks, pack_blocks
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.skew import repeated_join, salted_join
from cellweave.runtime import release, stage, stage_with_metrics

# Maximum component size for the direct solver. Affects only the execution plan.
TASK_CELLS = 1024
# Number of large components solved per batch, which bounds the size of the collected Gram matrices.
PARTS_AT_ONCE = 1024

# Vectors per block. Convergence is fastest when this exceeds the number of weakly attached populations in a component.
BLOCK_WIDTH = 16
TOLERANCE = 3e-6
# Amplification of the lowest eigenvectors per filter pass. A larger value would let them dominate the block.
GROWTH = 300.0
# Products between materialisations; longer lineages take more time to plan than to materialise.
PRODUCTS_PER_STAGE = 4
MAX_PRODUCTS = 100_000

# Edges per packed block, and steps between checkpoints. These affect only the execution plan.
PACKED_LINKS = 2_500_000
STEPS_PER_CHECKPOINT = 8

_SCHEMA = "cell_id bigint, part_id bigint, map_x double, map_y double, eigen_x double, eigen_y double"


def compute_spectral_coordinates(
    links: DataFrame,
    cells: DataFrame,
    width: int = BLOCK_WIDTH,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``part_id``, eigenvector entries ``map_x, map_y`` and eigenvalues ``eigen_x, eigen_y`` per ``cell_id``.

    ``links`` has one ``cell_a, cell_b, weight`` row per pair, and each cell in it needs an edge of positive weight.
    Components are connected by edges of any weight, and ``part_id`` is the component's smallest cell id. The vectors
    have unit norm and residuals within ``tolerance``. If a component has too few cells for an eigenvalue, that
    eigenvalue is null and its entries are 0. An optional ``tile`` column in ``cells`` groups nearby cells and makes
    large components much cheaper to solve.
    """
    symmetric_edges = links.selectExpr(
        "stack(2, cell_a, cell_b, cell_b, cell_a) AS (src, dst)", "weight"
    )
    edges, metrics = stage_with_metrics(symmetric_edges, n_edges="count(*)")
    join = partial(salted_join, max_rows=metrics["n_edges"])
    roots = connected_components(edges.where("src < dst"))
    components = roots.groupBy("root").agg(
        F.min("node").alias("part_id"), count("*").alias("n_cells")
    )
    scales = edges.groupBy(col("src").alias("node")).agg(
        sqrt(F.sum("weight")).alias("scale")
    )
    nodes = join(roots, components, "root").drop("root").join(scales, "node")
    n_blocks = 0
    if "tile" in cells.columns:
        block_assignments, n_blocks = assign_blocks(
            cells, metrics["n_edges"], PACKED_LINKS
        )
        nodes = stage(
            nodes.join(block_assignments, "node", "left").fillna(0, ["block"])
        )
    else:
        nodes = stage(nodes.withColumn("block", lit(0)))
    enriched_edges = join(
        edges,
        nodes.selectExpr("node AS dst", "scale AS other_scale", "block AS other_block"),
        "dst",
    )
    enriched_edges = join(enriched_edges, nodes.withColumnRenamed("node", "src"), "src")
    common_cols = ["part_id", "n_cells", "block"]
    normalized_edges = stage(
        enriched_edges.selectExpr(
            *common_cols,
            "other_block",
            "src",
            "dst",
            "weight / (scale * other_scale) AS weight",
        )
    )
    release(edges)

    is_small = col("n_cells") <= max(TASK_CELLS, 4 * width)
    self_loops = nodes.selectExpr(
        *common_cols, "node AS src", "node AS dst", "0D AS weight", "scale"
    )
    matrix = self_loops.unionByName(normalized_edges, allowMissingColumns=True)
    coordinates = (
        matrix.where(is_small).groupBy("part_id").applyInArrow(_solve_directly, _SCHEMA)
    )
    for part_ids in _iter_part_id_batches(
        nodes.where(~is_small & (col("node") == col("part_id"))).select("part_id")
    ):
        part_lookup = pa.table(
            {"part_id": part_ids, "part_no": np.arange(len(part_ids), dtype=np.int32)}
        )
        entries = stage(
            matrix.join(
                broadcast(links.sparkSession.createDataFrame(part_lookup)), "part_id"
            )
        )
        coordinates = coordinates.unionByName(
            _solve_iteratively(
                entries, metrics["n_edges"], n_blocks, part_ids, width, tolerance
            )
        )
        release(entries)
    cell_coordinates = (
        cells.select("cell_id")
        .join(coordinates, "cell_id", "left")
        .fillna(0.0, ["map_x", "map_y"])
    )
    return cell_coordinates.withColumn("part_id", coalesce("part_id", "cell_id"))


def _iter_part_id_batches(components: DataFrame) -> Iterator[np.ndarray]:
    """Yield all ``part_id`` values in ascending order, collecting at most ``PARTS_AT_ONCE`` per batch."""
    remaining = components
    while len(
        part_ids := remaining.orderBy("part_id")
        .limit(PARTS_AT_ONCE)
        .toArrow()["part_id"]
        .to_numpy()
    ):
        yield part_ids
        remaining = components.where(col("part_id") > int(part_ids[-1]))


def _solve_directly(entries: pa.Table) -> pa.Table:
    self_loops = entries.filter(entries["scale"].is_valid()).sort_by("src")
    cell_ids = self_loops["src"].to_numpy()
    scales = self_loops["scale"].to_numpy()
    # Shift the trivial eigenvalue above all the others, which are at most 2.
    laplacian = np.eye(len(cell_ids)) + 3 * np.outer(scales, scales) / (scales @ scales)
    rows, columns = (
        np.searchsorted(cell_ids, entries[endpoint]) for endpoint in ("src", "dst")
    )
    laplacian[rows, columns] -= entries["weight"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(laplacian)
    columns = {"cell_id": cell_ids, "part_id": self_loops["part_id"]}
    for index, axis in enumerate("xy"):
        has_eigenpair = index < len(cell_ids) - 1
        columns[f"map_{axis}"] = (
            eigenvectors[:, index] if has_eigenpair else np.zeros(len(cell_ids))
        )
        columns[f"eigen_{axis}"] = pa.repeat(
            pa.scalar(eigenvalues[index] if has_eigenpair else None, pa.float64()),
            len(cell_ids),
        )
    return pa.table(columns)


def _solve_iteratively(
    entries: DataFrame,
    n_edges: int,
    n_blocks: int,
    part_ids: np.ndarray,
    width: int,
    tolerance: float,
) -> DataFrame:
    """Run subspace iteration on the components indexed by ``part_no``. Each cell's self-loop holds its ``scale``."""
    random_exprs = (
        f"xxhash64(src, {column}) / {2.0**63}D AS x{column}" for column in range(width)
    )
    initial_vectors = entries.where("src = dst").selectExpr(
        "src", "part_no", "scale", "block", *random_exprs
    )
    links = entries.where("src != dst").select(
        "block", "src", "other_block", "dst", "weight"
    )
    if (
        n_blocks
        and (packed_blocks := pack_blocks(links, n_blocks, SlicedRows.of)) is not None
    ):
        vectors = _PackedVectors(
            packed_blocks, n_blocks, initial_vectors, width, tolerance
        )
    else:
        vectors = _JoinedVectors(entries, n_edges, initial_vectors, width)
    cutoffs, degrees, n_products = (
        np.full(len(part_ids), 0.2),
        np.full(len(part_ids), 10),
        0,
    )
    while degrees.any():
        if (n_products := n_products + degrees.max() + 1) > MAX_PRODUCTS:
            raise RuntimeError(
                f"the eigenvectors did not converge in {MAX_PRODUCTS} products"
            )
        estimates = [
            _RitzEstimate.of(gram, width) for gram in vectors.filter(cutoffs, degrees)
        ]
        vectors.turn(np.array([estimate.turn for estimate in estimates]))
        cutoffs, degrees = map(
            np.array,
            zip(*(estimate.next_polynomial(tolerance) for estimate in estimates)),
        )

    eigenvalues = np.array([estimate.values[:2] for estimate in estimates])
    component_values = {
        "part_id": part_ids,
        "eigen_x": eigenvalues[:, 0],
        "eigen_y": eigenvalues[:, 1],
    }
    component_cols = (
        get(lit(values), "part_no").alias(name)
        for name, values in component_values.items()
    )
    return vectors.table().select(
        expr("src AS cell_id"),
        expr("x0 AS map_x"),
        expr("x1 AS map_y"),
        *component_cols,
    )


def _compute_chebyshev_factors(
    step: int, edges: np.ndarray, degrees: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-component recurrence coefficients for a cell's neighbouring, current and previous entries.

    ``edges`` holds each component's filter cutoff, above which eigenvalues are damped.
    """
    is_active = degrees > step
    factors = np.where(is_active, (2 if step else 1) / (2 - edges), 0)
    return (
        2 * factors,
        np.where(is_active, factors * edges, 1.0),
        is_active * float(step > 0),
    )


class _JoinedVectors:
    """A block of vectors stored as a materialised DataFrame with one row per cell."""

    def __init__(self, entries: DataFrame, n_edges: int, start: DataFrame, width: int):
        entries = entries.select("part_no", "src", "dst", "weight", "scale")
        self.product = _BlockProduct(repeated_join(entries, "dst", n_edges), width)
        self.width = width
        self.stored = stage(start.drop("scale", "block"))

    def filter(self, edges: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        """Apply each component's Chebyshev filter, with cutoffs ``edges``, and return the Gram matrices."""
        block = self.stored.selectExpr(
            "*", *(f"0D AS p{column}" for column in range(self.width))
        )
        for step in range(degrees.max()):
            block = self.product.chebyshev_step(block, step, edges, degrees)
            if (step + 1) % PRODUCTS_PER_STAGE == 0 and step + 1 < degrees.max():
                block = self._store(block)
        return _compute_inner_products(
            self._store(self.product.with_laplacian(block)), len(edges), self.width
        )

    def turn(self, turns: np.ndarray) -> None:
        schema = ", ".join(
            [
                "src bigint, part_no int",
                *(f"x{column} double" for column in range(self.width)),
            ]
        )
        self._store(self.stored.mapInArrow(partial(_rotate_vectors, turns), schema))

    def table(self) -> DataFrame:
        return self.stored

    def _store(self, block: DataFrame) -> DataFrame:
        previous, self.stored = self.stored, stage(block)
        release(previous)
        return self.stored


@dataclass(frozen=True)
class _VectorShard:
    """Current and previous (``last``) vector entries for one block's cells, with outgoing messages in ``letters``."""

    ids: np.ndarray
    part_no: np.ndarray
    scale: np.ndarray
    vectors: np.ndarray
    last: np.ndarray | float = 0.0
    letters: dict[int, np.ndarray] | None = None

    def by_part(self) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (part_no, self.part_no == part_no) for part_no in np.unique(self.part_no)
        )

    def turned(self, turns: np.ndarray) -> np.ndarray:
        vectors = np.empty((len(self.ids), turns.shape[2]))
        for part_no, mask in self.by_part():
            vectors[mask] = (
                np.column_stack([self.scale[mask], self.last[mask]]) @ turns[part_no]
            )
        return vectors

    def inner_products(self) -> Iterator[tuple[int, np.ndarray]]:
        for part_no, mask in self.by_part():
            values = np.column_stack(
                [self.scale[mask], self.last[mask], self.vectors[mask]]
            )
            yield part_no, values.T @ values


class _PackedVectors:
    """Equivalent of ``_JoinedVectors`` that co-partitions a cached :class:`_VectorShard` with each packed edge block.

    Uses pair RDDs because a DataFrame loses its partitioning after a grouped map, which would reshuffle the shards.
    """

    def __init__(
        self,
        packed_blocks: DataFrame,
        n_blocks: int,
        start: DataFrame,
        width: int,
        tolerance: float,
    ):
        def serialize_shard(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("src")
            vectors = np.column_stack(
                numbers(cells, *(f"x{column}" for column in range(width)))
            )
            shard = _VectorShard(*numbers(cells, "src", "part_no", "scale"), vectors)
            return pa.table(
                {"block": cells["block"][:1], "payload": [cloudpickle.dumps(shard)]}
            )

        def to_partitioned_rdd(df: DataFrame) -> RDD:
            return (
                df.select("block", "payload")
                .rdd.partitionBy(n_blocks)
                .mapValues(pickle.loads)
            )

        by_block = start.repartitionById(n_blocks, "block").groupBy("block")
        self.spark = start.sparkSession
        self.n_blocks = n_blocks
        self.tolerance = tolerance
        self.turns = None
        self.blocks = to_partitioned_rdd(packed_blocks).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self.shares = to_partitioned_rdd(
            by_block.applyInArrow(serialize_shard, "block int, payload binary")
        )
        self.cached = []

    def filter(self, edges: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        # Rounding a term only perturbs the filter. Products, and therefore residuals, always use double precision.
        use_float32 = degrees.max() * np.finfo(np.float32).eps / 4 <= self.tolerance
        self._step(
            partial(
                _restart_vectors, self.turns, np.float32 if use_float32 else np.float64
            ),
            with_letters=False,
        )
        for step in range(degrees.max()):
            self._step(
                partial(
                    _compute_next_term, _compute_chebyshev_factors(step, edges, degrees)
                )
            )
        self._step(_apply_laplacian)
        gram_matrices = {}
        for part_no, partial_gram in (
            self.shares.values().flatMap(_VectorShard.inner_products).collect()
        ):
            gram_matrices[part_no] = gram_matrices.get(part_no, 0) + partial_gram
        return np.array([gram_matrices[part_no] for part_no in range(len(edges))])

    def turn(self, turns: np.ndarray) -> None:
        self.turns = turns

    def table(self) -> DataFrame:
        def deserialize_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(pickle.loads(row["payload"]))
                for row in iter_rows(batches)
            )

        payloads = self.spark.createDataFrame(
            self.shares.values().map(partial(_extract_first_two_vectors, self.turns)),
            "payload binary",
        )
        vectors = stage(
            payloads.mapInArrow(
                deserialize_vectors, "src bigint, part_no int, x0 double, x1 double"
            )
        )
        for rdd in (self.blocks, *self.cached):
            rdd.unpersist()
        return vectors

    def _step(
        self,
        work: Callable[[Block, _VectorShard, dict], _VectorShard],
        with_letters: bool = True,
    ) -> None:
        inputs = self.blocks.union(self.shares)
        if with_letters:
            inputs = inputs.union(
                self.shares.flatMap(_emit_messages).partitionBy(self.n_blocks)
            )
        shards = inputs.partitionBy(self.n_blocks).mapPartitions(
            partial(_process_messages, work), preservesPartitioning=True
        )
        self.shares = shards.persist(StorageLevel.MEMORY_AND_DISK)
        if len(self.cached) == STEPS_PER_CHECKPOINT:
            shards.checkpoint()
            shards.count()
            while self.cached:
                self.cached.pop().unpersist()
        self.cached.append(shards)


def _emit_messages(
    held: tuple[int, _VectorShard],
) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
    return (
        (dst_block_id, (held[0], values))
        for dst_block_id, values in held[1].letters.items()
    )


def _process_messages(
    work: Callable[[Block, _VectorShard, dict], _VectorShard], pairs: Iterator[tuple]
) -> Iterator[tuple[int, _VectorShard]]:
    blocks, shards, messages = {}, {}, {}
    for block_id, value in pairs:
        if isinstance(value, tuple):
            messages.setdefault(block_id, []).append(value)
        else:
            (shards if isinstance(value, _VectorShard) else blocks)[block_id] = value
    return (
        (block_id, work(block, shards[block_id], dict(messages.get(block_id, ()))))
        for block_id, block in blocks.items()
    )


def _restart_vectors(
    turns: np.ndarray | None,
    precision: type,
    block: Block,
    share: _VectorShard,
    _: dict,
) -> _VectorShard:
    vectors = (share.vectors if turns is None else share.turned(turns)).astype(
        precision
    )
    return replace(share, vectors=vectors, last=0.0, letters=block.letters(vectors))


def _compute_next_term(
    factors: tuple[np.ndarray, ...], block: Block, share: _VectorShard, letters: dict
) -> _VectorShard:
    neighbor_factor, current_factor, previous_factor = (
        values[share.part_no, None] for values in factors
    )
    term = neighbor_factor * block.links.times(block.at_ends(share.vectors, letters))
    term += current_factor * share.vectors
    term -= previous_factor * share.last
    term = term.astype(share.vectors.dtype, copy=False)
    return replace(share, vectors=term, last=share.vectors, letters=block.letters(term))


def _apply_laplacian(block: Block, share: _VectorShard, letters: dict) -> _VectorShard:
    product = share.vectors - block.links.times(block.at_ends(share.vectors, letters))
    return replace(share, vectors=product, last=share.vectors, letters=None)


def _extract_first_two_vectors(turns: np.ndarray, share: _VectorShard) -> tuple[bytes]:
    x0, x1 = share.turned(turns[:, :, :2]).T
    return (
        pickle.dumps({"src": share.ids, "part_no": share.part_no, "x0": x0, "x1": x1}),
    )


@dataclass(frozen=True)
class _BlockProduct:
    """Matrix products on a block with current vectors in columns ``x0, x1, ...`` and previous ones in ``p0, p1, ...``."""

    join_entries: Callable[[DataFrame], DataFrame]
    width: int

    def chebyshev_step(
        self, block: DataFrame, step: int, edges: np.ndarray, degrees: np.ndarray
    ) -> DataFrame:
        """Compute the next term of the Chebyshev filters that damp ``[edges, 2]``. Each component stops at its degree."""
        # Only the values in these arrays change between steps, so Spark compiles the product once.
        factors = _compute_chebyshev_factors(step, edges, degrees)
        neighbor_factor, current_factor, previous_factor = (
            get(lit(values), "part_no") for values in factors
        )
        is_self_loop = col("src") == col("dst")
        factor = when(is_self_loop, current_factor).otherwise(
            neighbor_factor * col("weight")
        )
        return self._summed(
            block, factor, when(is_self_loop, previous_factor).otherwise(0.0)
        )

    def with_laplacian(self, block: DataFrame) -> DataFrame:
        """Multiply the block by the Laplacian, keeping the input as the previous vectors."""
        return self._summed(block, expr("if(src = dst, 1, -weight)"), lit(0.0))

    def _summed(
        self, block: DataFrame, factor: Column, last_factor: Column
    ) -> DataFrame:
        terms = self.join_entries(
            block.drop("part_no", "scale").withColumnRenamed("src", "dst").hint("merge")
        )
        agg_templates = [
            "sum(factor * x{0} - last_factor * p{0}) AS x{0}",
            "sum(if(src = dst, x{0}, 0)) AS p{0}",
        ]
        agg_sql = ", ".join(
            template.format(column)
            for template in agg_templates
            for column in range(self.width)
        )
        by_cell = terms.withColumns(
            {"factor": factor, "last_factor": last_factor}
        ).groupBy("src")
        aggregated = by_cell.agg(
            expr(f"(max(part_no) AS part_no, max(scale) AS scale, {agg_sql}) AS sums")
        )
        return aggregated.select("src", "sums.*")


def _group_by_part(
    batch: pa.RecordBatch, names: list[str]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    part_nos = batch["part_no"].to_numpy()
    values = np.column_stack(numbers(batch, *names))
    return (
        (part_no, part_nos == part_no, values[part_nos == part_no])
        for part_no in np.unique(part_nos)
    )


def _compute_inner_products(
    vectors: DataFrame, n_components: int, width: int
) -> np.ndarray:
    """Return each component's Gram matrix of the trivial eigenvector, the block and the Laplacian times the block."""
    vector_cols = [
        "scale",
        *(f"{prefix}{column}" for prefix in "px" for column in range(width)),
    ]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
        gram_matrices = np.zeros((n_components, len(vector_cols), len(vector_cols)))
        for batch in batches:
            for part_no, _, values in _group_by_part(batch, vector_cols):
                gram_matrices[part_no] += values.T @ values
        yield (gram_matrices,)

    return tree_reduce(
        vectors, summarize, add, 8 * n_components * len(vector_cols) ** 2
    )[0]


def _rotate_vectors(
    turns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    width = turns.shape[2]
    for batch in batches:
        block = np.empty((width, batch.num_rows))
        for part_no, mask, values in _group_by_part(
            batch, ["scale", *(f"p{column}" for column in range(width))]
        ):
            block[:, mask] = (values @ turns[part_no]).T
        vectors = {f"x{column}": values for column, values in enumerate(block)}
        yield pa.record_batch(
            {"src": batch["src"], "part_no": batch["part_no"], **vectors}
        )


@dataclass(frozen=True)
class _RitzEstimate:
    """A component's Ritz values (eigenvalue estimates) and the larger residual of its first two Ritz pairs.

    ``turn`` is the matrix that maps the trivial eigenvector and the block to the Ritz vectors.
    """

    values: np.ndarray
    residual: float
    turn: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray, width: int) -> Self:
        block_slice = slice(1, width + 1)
        product_slice = slice(width + 1, None)
        trivial_coeffs = gram[0, block_slice] / gram[0, 0]
        deflated_gram = gram[block_slice, block_slice] - np.outer(
            trivial_coeffs, gram[0, block_slice]
        )
        orthonormalizer = np.linalg.inv(np.linalg.cholesky(deflated_gram)).T
        eigenvalues, eigenvectors = np.linalg.eigh(
            orthonormalizer.T @ gram[block_slice, product_slice] @ orthonormalizer
        )
        rotation = orthonormalizer @ eigenvectors
        squared_residuals = (
            np.diag(rotation.T @ gram[product_slice, product_slice] @ rotation)
            - eigenvalues**2
        )
        return cls(
            eigenvalues,
            math.sqrt(max(*squared_residuals[:2], 0)),
            np.vstack([-trivial_coeffs @ rotation, rotation]),
        )

    def next_polynomial(self, tolerance: float) -> tuple[float, int]:
        """Return the next filter's cutoff and the degree expected to reach ``tolerance``, capped at a gain of ``GROWTH``."""
        target_eigenvalue = max(self.values[1], 0.0)
        cutoff = min(
            max(self.values[-1], 1.05 * target_eigenvalue, self.residual, tolerance),
            1.9,
        )
        if self.residual <= tolerance:
            return cutoff, 0
        max_growth_rate, min_growth_rate = (
            math.acosh((2 + cutoff - 2 * value) / (2 - cutoff))
            for value in (0, target_eigenvalue)
        )
        required_degree = math.acosh(3 * self.residual / tolerance) / min_growth_rate
        return cutoff, math.ceil(
            min(math.acosh(GROWTH) / max_growth_rate, required_degree)
        )
