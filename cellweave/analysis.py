"""Chainable API for the pipeline stages from raw counts to clusters and a 2D layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellweave.operators import controls, linear, normalization, qc
from cellweave.operators.batch_correction import correct_batches
from cellweave.operators.cell_cycle import PHASE_SCORES, cycle_scores
from cellweave.operators.communities import find_clusters
from cellweave.operators.connectivity import compute_connectivities
from cellweave.operators.dense import DenseMatrix
from cellweave.operators.latent import compute_latent_vectors
from cellweave.operators.layout import lay_out
from cellweave.operators.markers import rank_markers
from cellweave.operators.matrix import first_cells
from cellweave.operators.neighbors import NeighborGraph, nearest_neighbors
from cellweave.operators.sparse import SparseMatrix
from cellweave.operators.spectral import compute_spectral_coordinates
from cellweave.operators.variable_genes import N_VARIABLE_GENES, keep_variable_genes
from cellweave.runtime import checkpoint, checkpoint_with_size, run_concurrently
from cellweave.sources.container import Container
from cellweave.sources.sinks import write_tables
from cellweave.sources.tables import require_columns

Stage = TypeVar("Stage")


class MissingStageError(RuntimeError):
    """Raised when a required input or upstream stage result is missing."""


def _require_stage(result: Stage | None, hint: str) -> Stage:
    if result is None:
        raise MissingStageError(f"{hint} first")
    return result


def _cast_to_float32(vectors: DataFrame) -> DataFrame:
    """Cast to float32 so cells with identical counts get identical vectors, whichever block computed them."""
    return vectors.withColumn("vec", col("vec").cast("array<float>"))


@dataclass(frozen=True)
class Analysis:
    """Immutable analysis state. Each stage returns a new instance and never modifies the raw counts.

    >>> result = Analysis(counts).preprocess().scale().pca().find_neighbors(10, 30).cluster_and_map()
    >>> result.cell_map().show()
    """

    matrix: DataFrame
    cells: DataFrame | None = None
    genes: DataFrame | None = None
    quality_filtered: bool = False
    expression: normalization.Expression | None = None
    dense: DenseMatrix | None = None
    embeddings: Mapping[str, DataFrame] = field(default_factory=dict)
    graph: NeighborGraph | None = None
    graph_vectors: DataFrame | None = None
    clusters: DataFrame | None = None
    positions: DataFrame | None = None

    @classmethod
    def of(cls, data: Container) -> Self:
        return cls(data.matrix, data.cells, data.genes)

    @property
    def container(self) -> Container:
        return Container(
            self.matrix, self._cells(), _require_stage(self.genes, "give a gene table")
        )

    def first_cells(self, max_cells: int) -> Self:
        """Start a new analysis on the ``max_cells`` cells with the smallest ids, for a trial run."""
        return self.of(self.container.with_cells(first_cells(self._cells(), max_cells)))

    def filter_quality(self, rules: qc.QcRules = qc.QcRules()) -> Self:
        """Start a new analysis on the cells and genes that pass QC, with QC metrics added to the cell table."""
        return replace(
            self.of(qc.filter_container(self.container, rules)[0]),
            quality_filtered=True,
        )

    def normalize(self, target_sum: float | None = normalization.TARGET_SUM) -> Self:
        """Log-normalise all cells that have counts. With ``target_sum=None``, use the counts unchanged."""
        layer = normalization.normalize(self.matrix, target_sum)
        if self.quality_filtered:
            # Keep every cell and gene that passed QC, even those with no remaining matrix entries.
            cells = checkpoint_with_size(self.cells.select("cell_id"))
            genes = checkpoint_with_size(self.genes.select("gene_id"))
            layer = replace(layer, cells=cells, genes=genes)
        return replace(self, expression=layer, dense=None)

    def select_variable_genes(
        self, n_top: int | None = N_VARIABLE_GENES, method: str = "robust"
    ) -> Self:
        """Select highly variable genes using the ``robust``, ``top_z`` or ``cutoffs`` method."""
        return replace(
            self,
            expression=keep_variable_genes(self._expression(), n_top, method),
            dense=None,
        )

    def filter_depth(
        self,
        min_genes: int = 500,
        max_genes: int | None = None,
        min_cells: int = 3,
        target_sum: float | None = normalization.TARGET_SUM,
    ) -> Self:
        """Filter out low-depth cells and rarely detected genes, then normalise as in :meth:`normalize`."""
        layer = normalization.filter_and_normalize(
            self.matrix, min_genes, max_genes, min_cells, target_sum
        )
        return replace(self, expression=layer, dense=None)

    def preprocess(
        self,
        n_top: int | None = N_VARIABLE_GENES,
        min_genes: int = 500,
        max_genes: int | None = None,
        min_cells: int = 3,
        target_sum: float = normalization.TARGET_SUM,
    ) -> Self:
        """Run :meth:`filter_depth` and :meth:`select_variable_genes`, for counts that were not QC-filtered."""
        return self.filter_depth(
            min_genes, max_genes, min_cells, target_sum
        ).select_variable_genes(n_top)

    def score_cell_cycle(self, gene_sets: DataFrame) -> Self:
        """Add ``s_score``, ``g2m_score`` (0 where undefined) and ``phase`` to the cells. Run before gene selection."""
        scores = cycle_scores(
            self._expression(),
            _require_stage(self.genes, "give a gene table"),
            gene_sets,
        )
        return self.with_cell_columns(scores.fillna(0.0, list(PHASE_SCORES.values())))

    def with_cell_columns(self, columns: DataFrame) -> Self:
        """Add or replace cell table columns using a full outer join on ``cell_id``."""
        if self.cells is not None:
            replaced_names = [name for name in columns.columns if name != "cell_id"]
            columns = self.cells.drop(*replaced_names).join(columns, "cell_id", "full")
        return replace(self, cells=checkpoint(columns))

    def regress_out(self, covariates: Sequence[str] = ("total", "pct_mt")) -> Self:
        """Remove the linear effect of numeric cell columns from every gene."""
        require_columns(self._cells(), covariates, "the cell table")
        covariates_df = self.cells.select("cell_id", *covariates)
        if self.dense:
            dense = self.dense.with_cell_columns(covariates_df)
        else:
            dense = DenseMatrix.from_expression(
                self._expression(), per_cell=covariates_df
            )
        return replace(self, dense=linear.regress_out(dense, covariates))

    def scale(self, clip: float = linear.CLIP) -> Self:
        """Standardise each gene and clip the scaled values."""
        return replace(self, dense=linear.scale(self.dense_matrix(), clip))

    def pca(
        self, n_components: int = linear.N_COMPONENTS, whiten: bool = False
    ) -> Self:
        """Add the ``pca`` embedding, or ``pca_whitened`` if ``whiten`` is set."""
        dense = self.dense_matrix()
        scores = linear.fit_pca(dense, n_components).project(dense, whiten).to_vectors()
        return replace(self, dense=dense).with_embedding(
            "pca_whitened" if whiten else "pca", scores
        )

    def sparse_pca(
        self,
        n_components: int = linear.N_COMPONENTS,
        tolerance: float = linear.GOOD_TOLERANCE,
    ) -> Self:
        """Add the ``pca`` embedding of the sparse layer, without regression or scaling, for any number of genes."""
        matrix = SparseMatrix.from_expression(self._expression())
        model = linear.fit_sparse_pca(matrix, n_components, tolerance)
        axes = model.axes * (model.eigenvalues >= linear.MIN_VARIANCE)
        return self.with_embedding("pca", matrix.projected(axes, model.mean))

    def correct_batches(
        self, batch_column: str = "hashtag", embedding: str = "pca", **settings
    ) -> Self:
        """Add the ``<embedding>_corrected`` embedding, passing ``settings`` to ``batch_correction.correct_batches``."""
        vectors = _cast_to_float32(self.embedding(embedding))
        corrected = correct_batches(vectors, self._cells(), batch_column, **settings)
        return self.with_embedding(f"{embedding}_corrected", corrected)

    def learn_latent_space(
        self,
        batch_column: str = "hashtag",
        n_hidden: int = 128,
        n_latent: int = 40,
        seed: int = 0,
        epochs: int = 24,
    ) -> Self:
        """Train a variational autoencoder and add the ``latent`` embedding."""
        vectors = compute_latent_vectors(
            self._expression(),
            self._cells(),
            batch_column,
            n_hidden,
            n_latent,
            epochs,
            seed,
        )
        return self.with_embedding("latent", vectors)

    def center(
        self,
        embedding: str = "pca",
        condition: Column | str = controls.IS_CONTROL,
        balance_by: str | None = "guide",
    ) -> Self:
        """Add the ``<embedding>_centered`` embedding, centred on the control cells."""
        centered = controls.center_on_controls(
            self.embedding(embedding), self._cells(), condition, balance_by
        )
        return self.with_embedding(f"{embedding}_centered", centered)

    def sphere(
        self,
        embedding: str = "pca",
        condition: Column | str | None = controls.IS_CONTROL,
        blend: float = controls.SHRINKAGE,
        shrink: bool = True,
    ) -> Self:
        """Add the ``<embedding>_sphered`` embedding, whitened so the control cells have isotropic variance."""
        sphered = controls.sphere_on_controls(
            self.embedding(embedding), self._cells(), condition, blend, shrink
        )
        return self.with_embedding(f"{embedding}_sphered", sphered)

    def with_embedding(self, name: str, vectors: DataFrame) -> Self:
        """Checkpoint a DataFrame of cell ids and vectors and register it as the embedding ``name``."""
        embedding_df = checkpoint(
            vectors.toDF("cell_id", "vec").withColumn(
                "vec", col("vec").cast("array<double>")
            )
        )
        return replace(self, embeddings={**self.embeddings, name: embedding_df})

    def find_neighbors(
        self,
        n_neighbors: int = 15,
        n_dims: int = 50,
        embedding: str = "pca",
        recall: float = 1.0,
    ) -> Self:
        """Build the kNN graph, approximately if ``recall`` is below 1. ``n_neighbors`` includes the cell itself."""
        vectors = _cast_to_float32(self.embedding(embedding)).withColumn(
            "vec", F.slice("vec", 1, n_dims)
        )
        graph = nearest_neighbors(vectors, n_neighbors, recall=recall)
        return replace(
            self, graph=graph, graph_vectors=vectors, clusters=None, positions=None
        )

    def cluster(self, resolution: float = 1.0, connected: bool = True) -> Self:
        """Detect communities in the kNN graph: Leiden-style if ``connected`` is set, otherwise Louvain-style."""
        return replace(
            self,
            clusters=checkpoint(find_clusters(self._graph(), resolution, connected)),
        )

    def lay_out(
        self, min_dist: float = 0.3, spread: float = 1.0, spectral_start: bool = False
    ) -> Self:
        """Compute a 2D layout of the cells, initialised from principal components or spectral coordinates."""
        graph = self._graph()
        spectral = (
            compute_spectral_coordinates(compute_connectivities(graph), graph.lists)
            if spectral_start
            else None
        )
        return replace(
            self,
            positions=lay_out(
                graph, self.graph_vectors, min_dist, spread, spectral=spectral
            ),
        )

    def cluster_and_map(self, resolution: float = 1.0) -> Self:
        """Run :meth:`cluster` and :meth:`lay_out` concurrently."""
        clustered, mapped = run_concurrently(
            self.matrix.sparkSession, lambda: self.cluster(resolution), self.lay_out
        )
        return replace(clustered, positions=mapped.positions)

    def markers(
        self,
        label: str = "cluster",
        n_genes: int | None = 100,
        groups: Sequence | None = None,
        c: float = 1.0,
    ) -> DataFrame:
        """Rank marker genes per cluster or per group in a cell column. ``c`` is the inverse regularisation strength."""
        labels = (
            _require_stage(self.clusters, "run cluster")
            if label == "cluster"
            else self._cells()
        )
        return rank_markers(self._expression(), labels, label, groups, n_genes, c)

    def cell_map(self) -> DataFrame:
        """Return each cell's cluster and layout coordinates."""
        clusters = _require_stage(self.clusters, "run cluster").select(
            "cell_id", "cluster"
        )
        return clusters.join(_require_stage(self.positions, "run lay_out"), "cell_id")

    def write(self, folder: str, **extra_tables: DataFrame | None) -> None:
        """Write each embedding and extra table by name, plus ``neighbor_graph``, ``clusters`` and ``map`` if set."""
        graph = self.graph and compute_connectivities(self.graph)
        embeddings = _require_stage(self.embeddings or None, "compute an embedding")
        results = {
            "neighbor_graph": graph,
            "clusters": self.clusters,
            "map": self.positions,
        }
        write_tables(folder, **embeddings, **results, **extra_tables)

    def embedding(self, name: str) -> DataFrame:
        return _require_stage(
            self.embeddings.get(name), f"compute the embedding {name!r}"
        )

    def dense_matrix(self) -> DenseMatrix:
        """Return the dense matrix of the selected genes, after any regression and scaling."""
        return self.dense or DenseMatrix.from_expression(self._expression())

    def _cells(self) -> DataFrame:
        return _require_stage(self.cells, "give a cell table")

    def _expression(self) -> normalization.Expression:
        return _require_stage(self.expression, "run normalize or preprocess")

    def _graph(self) -> NeighborGraph:
        return _require_stage(self.graph, "run find_neighbors")
