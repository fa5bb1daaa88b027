"""Learn a batch-aware latent space with a generative model of the raw counts.

Training is data-parallel. Cells are hash-partitioned into shards by ID. In each pass, every shard runs
a few dozen Adam steps on its own cells, and the resulting weights are averaged (local SGD, Stich 2019).
Only model state is transferred; its size depends on the number of genes and hidden units. Every cell
is trained on equally often, and results are independent of the number of cores or partitions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellweave.functions.batches import iter_groups
from cellweave.functions.count_autoencoder import (
    Weights,
    encode,
    gradients,
    init_weights,
)
from cellweave.operators.dense import DenseMatrix, squares
from cellweave.operators.labels import attach_label, index_batches
from cellweave.operators.normalization import Expression
from cellweave.operators.reduction import Summary, add, tree_reduce
from cellweave.runtime import checkpoint

MINIBATCH = 128
SHARD_CELLS = 1024
EPOCHS_PER_PASS = 4
LEARNING_RATE = 3e-3
ADAM_DECAYS = 0.9, 0.99


def compute_latent_vectors(
    expression: Expression,
    cells: DataFrame,
    batch_column: str,
    n_hidden: int = 128,
    n_latent: int = 40,
    epochs: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Train on the raw counts of the layer's cells and genes, and return each cell's posterior mean as ``vec``."""
    cell_batches, batches = index_batches(
        attach_label(expression.cells.frame.select("cell_id"), cells, batch_column)
    )
    counts = DenseMatrix.from_expression(expression, "umis", cell_batches)
    if counts.n_cells == 0 or counts.width == 0:
        return counts.then(
            lambda block, _: np.zeros((len(block), n_latent)), n_latent
        ).to_vectors()

    counts = _partition_by_shard(counts)
    counts_with_logs = counts.then(
        lambda block, _: np.hstack([block, np.log1p(block)]), 2 * counts.width
    )
    mean_counts, mean_logs = np.split(
        counts_with_logs.moments(squares).mean.astype(np.float32), 2
    )
    weights = init_weights(mean_counts, len(batches), n_hidden, n_latent, seed)
    weights = _Trainer(counts, mean_logs, epochs, seed).run(weights)

    def compute_posterior_mean(block: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        return encode(
            weights, np.log1p(block) - mean_logs, rows["label_no"].to_numpy()
        )[1]

    return counts.then(compute_posterior_mean, n_latent).to_vectors()


def _partition_by_shard(counts: DenseMatrix) -> DenseMatrix:
    """Repartition and sort the matrix by ``shard``. The partition count depends only on the number of cells."""
    n_shards = math.ceil(counts.n_cells / SHARD_CELLS)
    n_partitions = min(n_shards, math.ceil(8 * math.sqrt(n_shards)))
    sharded_df = counts.rows.withColumn(
        "shard", expr(f"int(pmod(xxhash64(cell_id), {n_shards}))")
    )
    sorted_df = sharded_df.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", "cell_id"
    )
    return replace(counts, rows=checkpoint(sorted_df))


@dataclass(frozen=True)
class _Trainer:
    """Runs local SGD passes over the shards of ``counts`` for a total of ``epochs`` epochs."""

    counts: DenseMatrix
    mean_logs: np.ndarray
    epochs: int
    seed: int

    def run(self, weights: Weights) -> Weights:
        second_moments = None
        for first_epoch in range(0, self.epochs, EPOCHS_PER_PASS):
            weights, second_moments = self._one_pass(
                weights, second_moments, first_epoch
            )
        return weights

    def _one_pass(
        self, weights: Weights, second_moments: Weights | None, first_epoch: int
    ) -> tuple[Weights, Weights]:
        """Train every shard from the same initial weights and average the results, weighted by shard size."""
        expand = self.counts.expand
        mean_logs = self.mean_logs
        seed = self.seed
        n_epochs = min(EPOCHS_PER_PASS, self.epochs - first_epoch)
        progress = first_epoch / self.epochs
        learning_rate = LEARNING_RATE * min(1.0, 2 * (1 - progress))
        # KL warm-up prevents posterior collapse, where the decoder learns to ignore the latent vector.
        kl_weight = min(1.0, 0.1 + 2 * progress)

        def train_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            for shard in iter_groups(partition, "shard"):
                rng = np.random.default_rng(
                    [seed, first_epoch, shard["shard"][0].as_py()]
                )
                counts, batches = (
                    expand(shard).astype(np.float32),
                    shard["label_no"].to_numpy(),
                )
                inputs = np.log1p(counts) - mean_logs
                optimizer = _Adam(weights, second_moments, learning_rate)
                for _ in range(n_epochs):
                    for indices in np.array_split(
                        rng.permutation(len(counts)), math.ceil(len(counts) / MINIBATCH)
                    ):
                        noise = rng.standard_normal(
                            (len(indices), len(weights["decode"])), np.float32
                        )
                        minibatch = counts[indices], inputs[indices], batches[indices]
                        optimizer.step(
                            gradients(optimizer.weights, *minibatch, noise, kl_weight)
                        )
                state = [
                    *map(optimizer.weights.get, weights),
                    *map(optimizer.energies.get, weights),
                ]
                yield len(counts), *(len(counts) * values for values in state)

        state_bytes = 2 * sum(values.nbytes for values in weights.values())
        n_cells, *sums = tree_reduce(
            self.counts.rows, train_partition, add, state_bytes
        )
        averages = [weighted_sum / n_cells for weighted_sum in sums]
        return dict(zip(weights, averages)), dict(
            zip(weights, averages[len(weights) :])
        )


class _Adam:
    """Adam optimiser that updates a copy of the weights. ``energies`` holds the gradients' second-moment estimates."""

    def __init__(
        self, weights: Weights, second_moments: Weights | None, learning_rate: float
    ):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.energies = {
            name: values.copy() for name, values in (second_moments or {}).items()
        }
        self.momenta = {name: np.zeros_like(values) for name, values in weights.items()}
        self.rate = learning_rate

    def step(self, grads: Weights) -> None:
        for name, grad in grads.items():
            squared_grad = grad * grad
            if name not in self.energies:
                self.energies[name] = squared_grad + squared_grad.mean()
            self.momenta[name] += (1 - ADAM_DECAYS[0]) * (grad - self.momenta[name])
            self.energies[name] += (1 - ADAM_DECAYS[1]) * (
                squared_grad - self.energies[name]
            )
            self.weights[name] -= (
                self.rate * self.momenta[name] / (np.sqrt(self.energies[name]) + 1e-4)
            )
