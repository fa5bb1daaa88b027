"""Model and optimiser state of a multinomial logistic regression, sharded by contiguous ranges of classes.

A *point* is a parameter matrix with one column per class, one row per gene and a final row of intercepts at the mean
cell. Classes are coupled only through each cell's softmax normaliser and the optimiser's inner products, both of which
are sums over shards.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

from cellweave.functions.sparse import SparseBlock

# Line search step lengths, all evaluated in a single pass.
STEP_LENGTHS = np.array([0, 0.25, 0.5, 1, 2, 4])
# The L-BFGS history size, and the number of axes in the low-rank Hessian approximation.
MEMORY, N_AXES = 6, 24


class SearchDirection(NamedTuple):
    """A search direction: a linear combination of each shard's ``basis``, minus its mean over all classes."""

    multiples: np.ndarray
    class_mean: np.ndarray


@dataclass(frozen=True)
class SearchLine:
    """The shard state needed to evaluate a block of cells: a start point, a direction and the ``axes`` to probe."""

    first_class: int
    start: np.ndarray
    direction: np.ndarray
    axes: np.ndarray

    def penalties(self) -> np.ndarray:
        candidates = (
            self.start[:-1] + step_length * self.direction[:-1]
            for step_length in STEP_LENGTHS
        )
        return np.array([np.square(weights).sum() / 2 for weights in candidates])

    def scores(
        self,
        cells: SparseBlock,
        mean: np.ndarray,
        step_lengths: np.ndarray = STEP_LENGTHS,
    ) -> np.ndarray:
        """Return the logits for each step length, cell and class."""
        stacked = np.hstack([self.start, self.direction])
        start_logits, slopes = np.hsplit(
            cells.times(stacked[:-1], mean) + stacked[-1], 2
        )
        return start_logits + step_lengths[:, None, None] * slopes

    def truth(self, labels: np.ndarray) -> np.ndarray:
        return labels[:, None] == self.first_class + np.arange(self.start.shape[1])

    def sums(
        self,
        cells: SparseBlock,
        mean: np.ndarray,
        labels: np.ndarray,
        probs: np.ndarray,
    ) -> tuple:
        """Return the log loss gradient for each matrix in ``probs``, and :class:`ClassHessian` inputs for the first."""
        variances = probs[0] * (1 - probs[0]) + 1e-12
        n_axes = self.axes.shape[1]
        weights = variances.sum(axis=1)
        projected = cells.times(self.axes, mean)
        columns = np.column_stack(
            [weights, weights[:, None] * projected, *(probs - self.truth(labels))]
        )
        products = np.vstack(
            [cells.transposed_times(columns, mean), columns.sum(axis=0)]
        )
        sq_sums = cells.weighted_squares(weights)
        sq_sums -= mean * (2 * products[:-1, 0] + mean * weights.sum())
        gradients = np.stack(np.hsplit(products[:, 1 + n_axes :], len(probs)))
        return (
            gradients,
            variances.sum(axis=0),
            products[:-1, 0],
            products[:-1, 1 : 1 + n_axes],
            sq_sums,
        )


@dataclass(frozen=True)
class ClassHessian:
    """An approximate per-class Hessian: the class's uncertainty, ``doubt``, times an uncertainty-weighted covariance.

    The covariance of the cells about ``center`` is modelled as low-rank ``factors`` (a Nyström approximation along
    the leading ``axes``) plus each gene's residual variance, ``rest``, which varies a hundredfold between genes.
    ``couplings`` holds the small per-class matrices that invert this sum using the Woodbury identity.
    """

    doubt: np.ndarray
    center: np.ndarray
    axes: np.ndarray
    factors: np.ndarray
    rest: np.ndarray
    couplings: np.ndarray

    @classmethod
    def of(
        cls,
        axes: np.ndarray,
        class_var: np.ndarray,
        sums: np.ndarray,
        sketch: np.ndarray,
        sq_sums: np.ndarray,
    ) -> Self:
        """Build the approximation. Each pass updates ``axes`` from their ``sketch`` to track the leading subspace."""
        center = sums / class_var.sum()
        sketch = sketch / class_var.sum() - np.outer(center, center @ axes)
        variances, rotation = np.linalg.eigh(axes.T @ sketch)
        factors = (
            sketch
            @ rotation
            / np.sqrt(np.maximum(variances, 1e-12 * variances.max(initial=1.0)))
        )
        resid_var = np.maximum(
            sq_sums / class_var.sum() - center**2 - np.square(factors).sum(axis=1), 0
        )
        # A class's weights only matter relative to the other classes, so shrink its variance halfway towards theirs.
        class_var = np.sqrt(class_var) * class_var.sum() / np.sqrt(class_var).sum()
        inner = (
            np.eye(len(rotation)) / v
            + factors.T @ (factors / (1 + v * resid_var[:, None]))
            for v in class_var
        )
        return cls(
            class_var,
            center,
            np.linalg.qr(sketch)[0],
            factors,
            resid_var,
            np.linalg.inv(list(inner)),
        )

    def solve(self, gradient: np.ndarray) -> np.ndarray:
        inv_diagonal = 1 / (1 + np.outer(self.rest, self.doubt))
        weights = inv_diagonal * (gradient[:-1] - np.outer(self.center, gradient[-1]))
        weights -= inv_diagonal * (
            self.factors
            @ np.einsum("cab,bc->ac", self.couplings, self.factors.T @ weights)
        )
        return np.vstack([weights, gradient[-1] / self.doubt - self.center @ weights])


@dataclass(frozen=True)
class BoundaryHessian:
    """An approximate Hessian for when most predictions are confident and uncertainty lies on pairwise class boundaries.

    Each decision boundary has its own location and shape, which a shared covariance cannot capture. All classes are
    therefore solved jointly along the leading ``axes`` and the intercept, using a single ``inverse``. Outside that
    subspace, each weight is scaled independently by the inverse diagonal, ``alone``.
    """

    axes: np.ndarray
    inverse: np.ndarray
    alone: np.ndarray

    @staticmethod
    def sums(
        projected: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each class's uncertainty, and weighted second moments of ``projected`` per (true, other) class pair."""
        projected = np.column_stack([projected, np.ones(len(projected))])
        n_classes = probs.shape[1]
        left, right = np.triu_indices(projected.shape[1])
        moments = np.zeros((n_classes, n_classes, len(left)))
        for label in np.unique(labels):
            cells = projected[labels == label]
            cell_probs = probs[labels == label]
            moments[label] = (cell_probs * (1 + cell_probs[:, [label]]) / 2).T @ (
                cells[:, left] * cells[:, right]
            )
            moments[label, label] = 0
        return (probs * (1 - probs) + 1e-12).sum(axis=0), moments

    @classmethod
    def of(
        cls,
        axes: np.ndarray,
        resid_var: np.ndarray,
        class_var: np.ndarray,
        moments: np.ndarray,
    ) -> Self:
        """Build the approximation. ``resid_var`` is the per-gene variance not explained by ``axes``."""
        size = axes.shape[1] + 1
        classes = np.arange(len(class_var))
        (left, right), blocks = np.triu_indices(size), np.zeros(
            (len(class_var), len(class_var), size, size)
        )
        blocks[:, :, left, right] = blocks[:, :, right, left] = (
            -moments - moments.transpose(1, 0, 2)
        )
        # Intercepts are not regularised, but a small penalty keeps the matrix invertible.
        blocks[classes, classes] = np.diag([*np.ones(size - 1), 1e-3]) - blocks.sum(
            axis=1
        )
        inverse = np.linalg.inv(
            blocks.transpose(2, 0, 3, 1).reshape(size * len(class_var), -1)
        )
        return cls(
            axes,
            inverse,
            1
            / (
                1
                + np.outer(
                    resid_var,
                    np.sqrt(class_var) * class_var.sum() / np.sqrt(class_var).sum(),
                )
            ),
        )

    def solve(self, gradient: np.ndarray) -> np.ndarray:
        projected = np.vstack([self.axes.T @ gradient[:-1], gradient[-1]])
        residual = self.alone * (gradient[:-1] - self.axes @ projected[:-1])
        projected = (self.inverse @ projected.ravel()).reshape(projected.shape)
        return np.vstack(
            [
                residual + self.axes @ (projected[:-1] - self.axes.T @ residual),
                projected[-1],
            ]
        )


@dataclass(frozen=True)
class Shard:
    """A class range's ``point`` and ``gradient``, with its L-BFGS history of ``steps`` and gradient ``changes``."""

    first_class: int
    point: np.ndarray
    curvature: ClassHessian | BoundaryHessian | None = None
    gradient: np.ndarray | None = None
    steps: tuple[np.ndarray, ...] = ()
    changes: tuple[np.ndarray, ...] = ()

    @classmethod
    def start(cls, first_class: int, class_counts: np.ndarray, n_genes: int) -> Self:
        """Initialise the shard with the optimal intercept-only model."""
        return cls(
            first_class,
            np.vstack([np.zeros((n_genes, len(class_counts))), np.log(class_counts)]),
        )

    def line(self, search_direction: SearchDirection | None) -> SearchLine:
        """Return the line along ``search_direction``. Before the first gradient, ``None`` gives a zero direction."""
        if search_direction is None:
            random_axes = np.random.default_rng(0).standard_normal(
                (len(self.point) - 1, N_AXES)
            )
            return SearchLine(
                self.first_class,
                self.point,
                np.zeros_like(self.point),
                np.linalg.qr(random_axes)[0],
            )
        step_coeffs, gradient_coeffs = np.split(
            search_direction.multiples, [len(self.steps)]
        )
        direction = self.curvature.solve(
            sum(map(np.multiply, gradient_coeffs, (*self.changes, self.gradient)))
        )
        direction += (
            sum(map(np.multiply, step_coeffs, self.steps))
            - search_direction.class_mean[:, None]
        )
        return SearchLine(self.first_class, self.point, direction, self.curvature.axes)

    def advanced(
        self,
        line: SearchLine,
        step_length: float,
        loss_gradient: np.ndarray,
        hessian: ClassHessian | BoundaryHessian,
    ) -> Self:
        step = step_length * line.direction
        gradient = loss_gradient.copy()
        gradient[:-1] += self.point[:-1] + step[:-1]
        updated = replace(
            self, point=self.point + step, gradient=gradient, curvature=hessian
        )
        if not step_length:
            return updated
        steps = (*self.steps, step)[-MEMORY:]
        changes = (*self.changes, gradient - self.gradient)[-MEMORY:]
        return replace(updated, steps=steps, changes=changes)

    def summary(self) -> tuple:
        """Return the statistics that the optimiser needs from this shard.

        The shard's *basis* consists of its steps and its preconditioned gradient changes and gradient. The result holds
        the inner products of the basis with the changes and the gradient, the basis summed over classes, the squared
        gradient norm, and the minimum over classes of the largest absolute weight.
        """
        gradients = np.stack([*self.changes, self.gradient])
        basis = np.stack([*self.steps, *map(self.curvature.solve, gradients)])
        products = np.einsum("agc,bgc->ab", basis, gradients)
        max_abs = np.abs(self.point[:-1]).max(axis=0, initial=0.0)
        return (
            products,
            basis.sum(axis=2),
            np.square(self.gradient).sum(),
            max_abs.min(),
        )


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp over the last (class) axis."""
    max_logits = logits.max(axis=-1)
    return max_logits + np.log(np.exp(logits - max_logits[..., None]).sum(axis=-1))


def compute_lbfgs_coefficients(products: np.ndarray) -> np.ndarray:
    """Return the basis coefficients of the L-BFGS direction, using only inner products (Chen et al. 2014)."""
    n_steps = len(products) // 2
    valid_steps = [step for step in range(n_steps) if products[step, step] > 0]
    alphas = np.zeros(n_steps)
    coeffs = np.eye(len(products))[-1]
    for step in reversed(valid_steps):
        alphas[step] = products[step] @ coeffs[n_steps:] / products[step, step]
        coeffs[n_steps + step] -= alphas[step]
    if valid_steps:
        coeffs *= (
            products[valid_steps[-1], valid_steps[-1]]
            / products[n_steps + valid_steps[-1], valid_steps[-1]]
        )
    for step in valid_steps:
        coeffs[step] += alphas[step] - coeffs @ products[:, step] / products[step, step]
    return -coeffs
