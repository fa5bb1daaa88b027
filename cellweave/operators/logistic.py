"""Ridge-penalised multinomial logistic regression on a sparse matrix, for any number of classes.

The model minimises ``c`` times the summed log loss plus half the summed squared weights; intercepts are not penalised.
It is sharded by class, as is the history of its L-BFGS optimiser, which uses only inner products. Cell blocks are
cross-joined with the shards, as in a block matrix product, twice per step:

1. Each block-shard pair computes partial softmax normalisers over its classes, for several step lengths. These are
   merged per block, and the resulting losses determine the step length.
2. Given the normalisers, each pair computes a partial gradient. These are summed per shard.

A single-shard model needs no merge across shards. It is shipped with the tasks, and a step takes a single pass. Once
it is confident about most cells, which happens early for clusters, it switches to the Hessian at the class boundaries.

Spark ML fits the same model, but does not shard it, standardises the genes internally, which slows convergence with
this penalty, and tests convergence on the loss, which says little about the accuracy of the weights.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cellweave.functions.batches import iter_rows
from cellweave.functions.softmax_shard import (
    MEMORY,
    STEP_LENGTHS,
    SearchDirection,
    BoundaryHessian,
    ClassHessian,
    SearchLine,
    Shard,
    compute_lbfgs_coefficients,
    log_sum_exp,
)
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.operators.sparse import CellBlock, SparseMatrix
from cellweave.operators.tiling import repartition_by_tile
from cellweave.runtime import checkpoint, checkpoint_with_metrics

# With 2,000 genes, a shard's weights take 4 MB and its optimiser 60 MB. This affects only the execution plan.
SHARD_CLASSES = 256
# Cells are partitioned into at most this many salt buckets, and every shard is replicated to each bucket.
MAX_SALT_BUCKETS = 256

# Because of the penalty, the gradient norm bounds the combined error of all weights. The fit stops when that
# bound falls to this fraction of each class's largest weight; individual weights are then far more accurate.
ERROR_BOUND = 0.05
MAX_STEPS = 2000

# Switch to the boundary solver when less than this fraction of the cells is uncertain. Its Hessian covers at most
# BORDER_WEIGHTS weights (20 MB), which must allow at least FEWEST_BORDER_AXES axes per class.
BOUNDARY_UNCERTAINTY = 0.25
BORDER_WEIGHTS, FEWEST_BORDER_AXES = 1600, 8

_FULL_STEP_INDEX = STEP_LENGTHS.tolist().index(1)
_SHARD_SCHEMA = "shard int, payload binary"


def fit_logistic(
    matrix: SparseMatrix, classes: DataFrame, n_classes: int, c: float
) -> DataFrame:
    """Fit the model and return one row per ``shard``, with the pickled ``Shard`` as ``payload``.

    The cells of ``matrix`` have a ``label_no``, and ``classes`` gives the ``n_cells`` of each label.
    """
    solver = (_SingleShardSolver if n_classes <= SHARD_CLASSES else _MultiShardSolver)(
        matrix, classes, n_classes, c
    )
    direction, slope = None, 0.0
    for _ in range(MAX_STEPS):
        losses = solver.losses(direction)
        best_step = 0 if direction is None else 1 + int(np.argmin(losses[1:]))
        if not losses[best_step] <= losses[0] + 1e-4 * STEP_LENGTHS[
            best_step
        ] * slope + 1e-13 * abs(losses[0]):
            direction = SearchDirection(
                direction.multiples / 32, direction.class_mean / 32
            )
            slope = slope / 32
            continue
        inner_products, class_sums, squared_gradient_norm, min_peak_weight = (
            solver.advance(best_step)
        )
        if math.sqrt(squared_gradient_norm) <= max(ERROR_BOUND * min_peak_weight, 1e-6):
            return solver.table()
        coefficients = compute_lbfgs_coefficients(inner_products)
        direction = SearchDirection(coefficients, coefficients @ class_sums / n_classes)
        slope = coefficients @ inner_products[:, -1]
        if type(solver) is _SingleShardSolver and solver.has_borders():
            solver = _BoundarySolver(solver)
    raise RuntimeError(f"the fit did not converge in {MAX_STEPS} steps")


class _SingleShardSolver:
    def __init__(
        self, matrix: SparseMatrix, classes: DataFrame, n_classes: int, c: float
    ):
        class_sizes = (
            classes.select("label_no", "n_cells")
            .limit(n_classes)
            .toArrow()
            .sort_by("label_no")["n_cells"]
        )
        self.matrix, (self.mean, self.scatter), self.c = matrix, matrix.moments(), c
        self.shard = Shard.start(0, class_sizes.to_numpy(), matrix.width)

    def losses(self, aim: SearchDirection | None) -> np.ndarray:
        """Return the penalised loss at each step length along the search direction ``aim``."""
        self.line = self.shard.line(aim)
        n_values = len(STEP_LENGTHS) * self.line.start.size + self.line.axes.size
        losses, *self.sums = self.matrix.summed(
            partial(_evaluate_full_pass, self.line, self.mean), n_values
        )
        return self.c * losses + self.line.penalties()

    def advance(self, choice: int) -> Summary:
        """Take a step of length ``STEP_LENGTHS[choice]`` and return the shard summary for the optimiser."""
        gradients, *hessian_sums = (self.c * total for total in self.sums)
        hessian = ClassHessian.of(self.line.axes, *hessian_sums)
        self.shard = self.shard.advanced(
            self.line, STEP_LENGTHS[choice], gradients[choice], hessian
        )
        return self.shard.summary()

    def has_borders(self) -> bool:
        """Check if the boundary Hessian is worth using. With fewer cells than genes, any classes are well separated."""
        uncertainty = self.shard.curvature.doubt / self.c
        n_cells = self.matrix.n_cells
        within_size_limit = (
            len(uncertainty) * (FEWEST_BORDER_AXES + 1) <= BORDER_WEIGHTS
        )
        return (
            within_size_limit
            and n_cells > self.matrix.width
            and uncertainty.sum() < BOUNDARY_UNCERTAINTY * n_cells
        )

    def table(self) -> DataFrame:
        shard_row = _row(Shard(0, self.shard.point), shard=0)
        return self.matrix.rows.sparkSession.createDataFrame(
            pa.Table.from_batches([shard_row])
        )


def _evaluate_full_pass(
    line: SearchLine, mean: np.ndarray, cells: CellBlock
) -> Summary:
    labels = cells.columns["label_no"]
    scores = line.scores(cells.values, mean)
    scores -= log_sum_exp(scores)[:, :, None]
    return -scores[:, line.truth(labels)].sum(axis=1), *line.sums(
        cells.values, mean, labels, np.exp(scores)
    )


class _BoundarySolver(_SingleShardSolver):
    """Solver for later single-shard steps. A pass computes only the full step's gradient, as it is rarely rejected."""

    def __init__(self, solver: _SingleShardSolver):
        self.matrix = solver.matrix
        self.mean = solver.mean
        self.c = solver.c
        self.shard = solver.shard
        self.n_steps = 0
        subspace = self.shard.curvature.axes[
            :, : BORDER_WEIGHTS // self.shard.point.shape[1] - 1
        ]
        for _ in range(3):
            self.axes = np.linalg.qr(subspace)[0]
            (subspace,) = self.matrix.summed(
                partial(_multiply_scatter, self.axes, self.mean), subspace.size
            )
        explained_scatter = (self.axes @ (self.axes.T @ subspace) * self.axes).sum(
            axis=1
        )
        self.rest = (
            np.maximum(solver.scatter - explained_scatter, 0) / self.matrix.n_cells
        )

    def losses(self, aim: SearchDirection | None) -> np.ndarray:
        self.line = self.shard.line(aim)
        losses = self._pass(_FULL_STEP_INDEX) + self.line.penalties()
        return (
            np.where(np.isin(STEP_LENGTHS, [0, 1]), losses, np.inf)
            if losses[_FULL_STEP_INDEX] < losses[0]
            else losses
        )

    def advance(self, choice: int) -> Summary:
        if choice != _FULL_STEP_INDEX:
            self._pass(choice)
        gradient, *hessian_sums = self.sums
        hessian = (
            BoundaryHessian.of(self.axes, self.rest, *hessian_sums)
            if hessian_sums
            else self.shard.curvature
        )
        self.shard = self.shard.advanced(
            self.line, STEP_LENGTHS[choice], gradient, hessian
        )
        self.n_steps += 1
        return self.shard.summary()

    def _pass(self, choice: int) -> np.ndarray:
        # The class boundaries stabilise over time, so recompute the Hessian only at steps 0, 1, 3, 6, 10 and so on.
        refresh_hessian = math.sqrt(8 * self.n_steps + 1).is_integer()
        n_values = (
            self.line.start.size
            + refresh_hessian
            * (self.line.start.shape[1] * (self.axes.shape[1] + 1)) ** 2
            // 2
        )
        summarize = partial(
            _evaluate_boundary_pass,
            self.line,
            self.mean,
            choice,
            self.axes if refresh_hessian else None,
        )
        losses, *self.sums = (
            self.c * total for total in self.matrix.summed(summarize, n_values)
        )
        return losses


def _multiply_scatter(axes: np.ndarray, mean: np.ndarray, cells: CellBlock) -> Summary:
    return (cells.values.transposed_times(cells.values.times(axes, mean), mean),)


def _evaluate_boundary_pass(
    line: SearchLine,
    mean: np.ndarray,
    choice: int,
    axes: np.ndarray | None,
    cells: CellBlock,
) -> Summary:
    labels = cells.columns["label_no"]
    scores = line.scores(cells.values, mean)
    scores -= log_sum_exp(scores)[:, :, None]
    one_hot = line.truth(labels)
    probs = np.exp(scores[choice])
    gradient = np.vstack(
        [
            cells.values.transposed_times(probs - one_hot, mean),
            (probs - one_hot).sum(axis=0),
        ]
    )
    hessian_sums = (
        ()
        if axes is None
        else BoundaryHessian.sums(cells.values.times(axes, mean), labels, probs)
    )
    return -scores[:, one_hot].sum(axis=1), gradient, *hessian_sums


class _MultiShardSolver:
    """Runs the same steps as ``_SingleShardSolver``, with the shards in a checkpointed DataFrame."""

    def __init__(
        self, matrix: SparseMatrix, classes: DataFrame, n_classes: int, c: float
    ):
        self.n_shards = math.ceil(n_classes / SHARD_CLASSES)
        self.n_tasks = matrix.rows.rdd.getNumPartitions()
        # Each salt bucket (``lane``) needs a copy of the model, so use only enough to keep the cores busy.
        target_buckets = math.ceil(
            4 * matrix.rows.sparkSession.sparkContext.defaultParallelism / self.n_shards
        )
        self.n_lanes = min(self.n_tasks, target_buckets, MAX_SALT_BUCKETS)
        self.mean = matrix.moments()[0]
        self.c = c
        self.cells = matrix.rows.withColumnRenamed("cells", "payload")
        by_shard = classes.withColumn(
            "shard", expr(f"int(label_no DIV {SHARD_CLASSES})")
        ).groupBy("shard")
        n_genes = matrix.width

        def init_shard(shard_classes: pa.Table) -> pa.Table:
            shard_classes = shard_classes.sort_by("label_no")
            shard = Shard.start(
                shard_classes["label_no"][0].as_py(),
                shard_classes["n_cells"].to_numpy(),
                n_genes,
            )
            return pa.Table.from_batches(
                [_row(shard, shard=shard_classes["shard"][0].as_py())]
            )

        self.shards = checkpoint(
            repartition_by_tile(
                by_shard.applyInArrow(init_shard, _SHARD_SCHEMA), self.n_shards, "shard"
            )
        )

    def losses(self, aim: SearchDirection | None) -> np.ndarray:
        loss_aggs = {
            f"loss_{index}": f"sum(losses[{index}])"
            for index in range(len(STEP_LENGTHS))
        }
        lines = self.shards.mapInArrow(
            partial(_build_search_lines, aim), f"{_SHARD_SCHEMA}, losses array<double>"
        )
        self.lines, penalties = checkpoint_with_metrics(lines, **loss_aggs)
        partial_normalisers = self._meetings(
            [self.cells],
            partial(_compute_partial_normalisers, self.mean),
            f"task int, block int, {_SHARD_SCHEMA}",
        )
        by_block = repartition_by_tile(
            partial_normalisers, self.n_tasks, "task"
        ).sortWithinPartitions("task", "block", "shard")
        normalisers = by_block.mapInArrow(
            _merge_normalisers,
            "task int, block int, payload binary, losses array<double>",
        )
        self.normalisers, losses = checkpoint_with_metrics(normalisers, **loss_aggs)
        return np.array([self.c * losses[name] + penalties[name] for name in loss_aggs])

    def advance(self, choice: int) -> Summary:
        block_tables = [self.cells, self.normalisers.drop("losses")]
        partial_gradients = self._meetings(
            block_tables,
            partial(_compute_partial_gradients, self.mean, choice),
            f"lane int, {_SHARD_SCHEMA}",
        )
        previous_state = self.shards.withColumn("lane", lit(-2)).union(
            self.lines.selectExpr("shard", "payload", "-1")
        )
        by_shard = repartition_by_tile(
            previous_state.unionByName(partial_gradients), self.n_shards, "shard"
        ).sortWithinPartitions("shard", "lane")
        self.shards = checkpoint(
            by_shard.mapInArrow(partial(_update_shards, choice, self.c), _SHARD_SCHEMA)
        )

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            return (shard.summary() for shard in _load_payloads(iter_rows(batches)))

        def merge(left: Summary, right: Summary) -> Summary:
            return *add(left[:-1], right[:-1]), min(left[-1], right[-1])

        return tree_reduce(
            self.shards, summarize, merge, (2 * MEMORY + 1) * self.mean.nbytes
        )

    def table(self) -> DataFrame:
        return self.shards

    def _meetings(
        self, block_tables: list[DataFrame], map_fn: Callable, schema: str
    ) -> DataFrame:
        """Apply ``map_fn`` to every combination of shard and salt bucket.

        It receives the shard's search line, then the bucket's blocks, each as one row per table in ``block_tables``.
        """
        tagged_tables = (
            rows.withColumn("kind", lit(kind)) for kind, rows in enumerate(block_tables)
        )
        explode_shards, explode_salts = (
            f"explode(sequence(0, {count - 1}))"
            for count in (self.n_shards, self.n_lanes)
        )
        salt_expr = f"task % {self.n_lanes} AS lane"
        blocks = reduce(DataFrame.union, tagged_tables).selectExpr(
            "*", salt_expr, f"{explode_shards} AS shard"
        )
        lines = self.lines.selectExpr("shard", "payload", f"{explode_salts} AS lane")
        rows = blocks.unionByName(lines, allowMissingColumns=True)
        partition_key = expr(f"shard * {self.n_lanes} + lane")
        partitioned = repartition_by_tile(
            rows, self.n_shards * self.n_lanes, partition_key
        )
        return partitioned.sortWithinPartitions(
            "shard", "lane", "task", "block", "kind"
        ).mapInArrow(map_fn, schema)


def _build_search_lines(
    aim: SearchDirection | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        line = pickle.loads(row["payload"]).line(aim)
        yield _row(line, shard=row["shard"]).append_column(
            "losses", pa.array([line.penalties()])
        )


def _compute_partial_normalisers(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard, _), rows in groupby(iter_rows(batches), itemgetter("shard", "lane")):
        line = next(_load_payloads(rows))
        for row in rows:
            values, columns = pickle.loads(row["payload"])
            scores = line.scores(values, mean)
            partial_sums = log_sum_exp(scores), scores[
                :, line.truth(columns["label_no"])
            ].sum(axis=1)
            yield _row(partial_sums, task=row["task"], block=row["block"], shard=shard)


def _merge_normalisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (task, block), rows in groupby(iter_rows(batches), itemgetter("task", "block")):
        normalisers, true_class_scores = -np.inf, 0.0
        for partial_normalisers, partial_scores in _load_payloads(rows):
            normalisers = np.logaddexp(normalisers, partial_normalisers)
            true_class_scores = true_class_scores + partial_scores
        losses = normalisers.sum(axis=1) - true_class_scores
        yield _row(normalisers, task=task, block=block).append_column(
            "losses", pa.array([losses])
        )


def _compute_partial_gradients(
    mean: np.ndarray, choice: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def summarize_block(
        line: SearchLine, cells: CellBlock, normalisers: np.ndarray
    ) -> Summary:
        probs = np.exp(
            line.scores(cells.values, mean, STEP_LENGTHS[[choice]])
            - normalisers[choice, :, None]
        )
        return line.sums(cells.values, mean, cells.columns["label_no"], probs)

    for (shard, salt), rows in groupby(iter_rows(batches), itemgetter("shard", "lane")):
        payloads = _load_payloads(rows)
        yield _row(
            reduce(
                add, map(partial(summarize_block, next(payloads)), payloads, payloads)
            ),
            lane=salt,
            shard=shard,
        )


def _update_shards(
    choice: int, c: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_id, rows in groupby(iter_rows(batches), itemgetter("shard")):
        payloads = _load_payloads(rows)
        shard, line = next(payloads), next(payloads)
        (gradient,), *hessian_sums = (c * total for total in reduce(add, payloads))
        hessian = ClassHessian.of(line.axes, *hessian_sums)
        yield _row(
            shard.advanced(line, STEP_LENGTHS[choice], gradient, hessian),
            shard=shard_id,
        )


def _load_payloads(rows: Iterator[dict]) -> Iterator:
    return (pickle.loads(row["payload"]) for row in rows)


def _row(payload: object, **keys: int) -> pa.RecordBatch:
    key_columns = {name: np.int32([key]) for name, key in keys.items()}
    return pa.record_batch(key_columns | {"payload": [cloudpickle.dumps(payload)]})
