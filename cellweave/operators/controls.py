"""Centring and sphering (whitening) of embeddings relative to the control cells of a perturbation screen."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, lit, posexplode, zip_with

from cellweave.functions.arrays import affine_transform, from_matrix, to_matrix
from cellweave.operators.dense import DenseMatrix
from cellweave.operators.neighbors import NeighborGraph
from cellweave.operators.ranking import with_position
from cellweave.operators.skew import salted_join
from cellweave.runtime import checkpoint, collect_bounded

CONTROL_TARGET = "NTC"
IS_CONTROL = f"target_gene = '{CONTROL_TARGET}'"
MAX_DIMENSIONS = 4096
SHRINKAGE = 1e-3


def select_vectors(
    vectors: DataFrame, cells: DataFrame, condition: Column | str | None
) -> DataFrame:
    """Return the vectors of the ``cells`` matching ``condition``, or all vectors if it is ``None``."""
    return (
        vectors
        if condition is None
        else vectors.join(cells.where(condition), "cell_id", "semi")
    )


def compute_mean_vector(
    vectors: DataFrame, balance_by: str | None = None
) -> np.ndarray:
    """Return the mean of ``vec`` (empty if there are no rows). With ``balance_by``, average the group means."""
    if balance_by is None:
        values = vectors.selectExpr("posexplode(vec) AS (dim, value)")
    else:
        exploded = vectors.dropna(subset=[balance_by]).select(
            balance_by, posexplode("vec").alias("dim", "value")
        )
        values = exploded.groupBy(balance_by, "dim").agg(avg("value").alias("value"))
    means = collect_bounded(
        values.groupBy("dim").agg(avg("value").alias("mean")),
        MAX_DIMENSIONS,
        "dimensions",
    )
    return means.sort_by("dim")["mean"].to_numpy()


def center_on_controls(
    vectors: DataFrame,
    cells: DataFrame,
    condition: Column | str = IS_CONTROL,
    balance_by: str | None = None,
) -> DataFrame:
    """Subtract the control mean (see :func:`compute_mean_vector`) from each vector to produce ``centered``.

    The result is empty if there are no controls.
    """
    control_mean = compute_mean_vector(
        vectors.join(cells.where(condition), "cell_id"), balance_by
    )
    centered = zip_with(
        "vec", lit(control_mean), lambda value, mean: value.cast("double") - mean
    )
    return vectors.where(lit(len(control_mean) > 0)).select(
        "cell_id", centered.alias("centered")
    )


def center_on_neighbors(
    vectors: DataFrame, controls: DataFrame, graph: NeighborGraph
) -> DataFrame:
    """Subtract the mean of each cell's nearest ``controls`` in ``graph``, returning ``centered`` and ``n_controls``.

    Cells with no control neighbour are dropped. The join is salted to handle skew from controls that
    are neighbours of many cells.
    """
    edges = graph.ranked().drop("distance")
    control_vectors = controls.selectExpr("cell_id AS neighbor_id", "vec")
    joined = salted_join(
        edges, control_vectors, "neighbor_id", graph.n_cells * graph.n_neighbors
    )
    neighbor_vectors = joined.groupBy("cell_id").agg(
        expr("sort_array(collect_list((rank_no, vec))).vec AS near")
    )
    mean_sql = "aggregate(near, 0D, (total, other) -> total + other[dim]) / size(near)"
    centered_sql = f"transform(vec, (value, dim) -> value - {mean_sql}) AS centered"
    return vectors.join(neighbor_vectors, "cell_id").selectExpr(
        "cell_id", "size(near) AS n_controls", centered_sql
    )


@dataclass(frozen=True)
class Covariance:
    """The mean and sample covariance of ``count`` vectors."""

    count: int
    mean: np.ndarray
    matrix: np.ndarray

    @property
    def mean_variance(self) -> float:
        return float(np.trace(self.matrix)) / len(self.matrix)

    @property
    def shrinkage(self) -> float:
        """The oracle approximating shrinkage weight (Chen et al. 2010, equation 23)."""
        p = len(self.matrix)
        trace = float(np.trace(self.matrix))
        norm_sq = float(np.vdot(self.matrix, self.matrix))
        anisotropy = (self.count + 1 - 2 / p) * (norm_sq - trace**2 / p)
        return (
            min(1.0, ((1 - 2 / p) * norm_sq + trace**2) / anisotropy)
            if anisotropy > 0
            else 1.0
        )

    def shrunk(self, weight: float | None = None, flat: bool = False) -> Self:
        """Shrink towards a scaled identity matrix by ``weight``, which defaults to :attr:`shrinkage`.

        With ``flat``, the shrinkage target has the mean variance in every entry, not only on the diagonal.
        """
        weight = self.shrinkage if weight is None else weight
        target = np.ones_like(self.matrix) if flat else np.eye(len(self.matrix))
        return Covariance(
            self.count,
            self.mean,
            (1 - weight) * self.matrix + weight * self.mean_variance * target,
        )

    def ridged(self, ridge: float) -> Self:
        """Add ``ridge`` to the diagonal of the covariance matrix."""
        return Covariance(
            self.count, self.mean, self.matrix + ridge * np.eye(len(self.matrix))
        )


def covariance(vectors: DataFrame) -> Covariance | None:
    """Compute the covariance of ``vec`` in one distributed pass. Return ``None`` for fewer than two vectors."""
    matrix = DenseMatrix.from_vectors(vectors.select("vec"))
    if matrix.width > MAX_DIMENSIONS:
        raise ValueError(f"more than {MAX_DIMENSIONS} dimensions")
    if matrix.n_cells < 2:
        return None
    count, mean, scatter = matrix.moments()
    return Covariance(count, mean, scatter / (count - 1))


def build_dimension_pairs(
    spark: SparkSession, width: int, **values: np.ndarray | float
) -> DataFrame:
    """Build one row per ``(dim_i, dim_j)`` pair, expanding each value to the grid with NumPy broadcasting."""
    dim_i, dim_j = np.indices((width, width), dtype=np.int32)
    columns = {"dim_i": dim_i, "dim_j": dim_j, **values}
    return spark.createDataFrame(
        pa.table(
            {
                name: np.broadcast_to(grid, dim_i.shape).ravel()
                for name, grid in columns.items()
            }
        )
    )


@dataclass(frozen=True)
class Sphering:
    """An affine whitening transform that gives a set of vectors zero mean and identity covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def fit(cls, cov: Covariance, keep_axes: bool = True) -> Self:
        """Fit ZCA whitening, which minimises displacement, if ``keep_axes`` is set; otherwise fit PCA whitening."""
        eigenvalues, eigenvectors = np.linalg.eigh(cov.matrix)
        if eigenvalues[0] <= 0:
            raise ValueError("the covariance is singular; shrink it or add a ridge")
        pca_whitening = eigenvectors / np.sqrt(eigenvalues)
        return cls(
            cov.mean, pca_whitening @ eigenvectors.T if keep_axes else pca_whitening
        )

    def sphere(self, vector: Column | str) -> Column:
        return affine_transform(vector, self.whitening, before=-self.mean)

    def recolor(self, vector: Column | str) -> Column:
        """Invert :meth:`sphere`, giving whitened vectors the fitted mean and covariance."""
        return affine_transform(vector, np.linalg.inv(self.whitening), after=self.mean)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the transform to a DataFrame with one row per dimension."""
        dims = np.arange(len(self.mean), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {
                    "dim": dims,
                    "mean": self.mean,
                    "whitening": from_matrix(self.whitening),
                }
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        rows = collect_bounded(table, MAX_DIMENSIONS, "dimensions").sort_by("dim")
        return cls(rows["mean"].to_numpy(), to_matrix(rows["whitening"]))


def control_sphering(
    controls: DataFrame, extra_shrinkage: float = SHRINKAGE, shrink: bool = True
) -> Sphering | None:
    """Fit a sphering transform to the controls, using oracle approximating shrinkage if ``shrink`` is set.

    Return ``None`` if there are fewer than two controls or all are identical.

    ``extra_shrinkage`` further regularises the covariance, keeping the transform stable when there are so
    many controls that the estimated shrinkage approaches zero. At 1 the transform only centres and rescales.
    """
    cov = covariance(controls)
    if not cov or cov.mean_variance <= 0:
        return None
    return Sphering.fit((cov.shrunk() if shrink else cov).shrunk(extra_shrinkage))


def sphere_on_controls(
    vectors: DataFrame,
    cells: DataFrame,
    condition: Column | str | None = IS_CONTROL,
    extra_shrinkage: float = SHRINKAGE,
    shrink: bool = True,
) -> DataFrame:
    """Apply :func:`control_sphering` to each vector as ``sphered``. Return no rows if there is no transform."""
    sphering = control_sphering(
        select_vectors(vectors, cells, condition), extra_shrinkage, shrink
    )
    if sphering is None:
        return vectors.sparkSession.createDataFrame(
            [], "cell_id bigint, sphered array<double>"
        )
    return vectors.select("cell_id", sphering.sphere("vec").alias("sphered"))


def compute_effect_sizes(
    vectors: DataFrame, label: str, sphering: Sphering
) -> DataFrame:
    """Rank the ``label`` groups by the L2 norm of their mean sphered vector."""
    # Sphering is affine, so it is applied to each group's mean instead of to each cell.
    mean = expr(
        f"array({', '.join(f'avg(vec[{dim}])' for dim in range(len(sphering.mean)))})"
    )
    means = (
        vectors.dropna(subset=[label])
        .groupBy(label)
        .agg(F.count("*").alias("n_cells"), mean.alias("mean"))
    )
    norm = expr(
        "sqrt(aggregate(sphered, 0D, (total, value) -> total + value * value)) AS effect"
    )
    effects = checkpoint(
        means.withColumn("sphered", sphering.sphere("mean")).select(
            label, "n_cells", norm
        )
    )
    ranked = with_position(effects, [], [desc("effect"), label])
    return ranked.select(*effects.columns, expr("int(position + 1) AS rank_no"))
