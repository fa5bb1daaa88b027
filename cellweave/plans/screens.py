"""Perturbation screen jobs: hashtag and guide calling, and comparison of cells against controls.

``controls`` is a SQL predicate on the cell table; by default it selects cells with non-targeting guides.
``embedding`` is the name of any embedding stored in ``source``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cellweave.operators import controls as control_space
from cellweave.operators import tags
from cellweave.operators.controls import CONTROL_TARGET, IS_CONTROL, Sphering
from cellweave.operators.neighbors import NeighborGraph, find_nearest_candidates
from cellweave.operators.tags import MIN_MARGIN, MIN_UMIS
from cellweave.runtime import checkpoint, run_concurrently
from cellweave.sources.sinks import resolve_output_folder, write_tables
from cellweave.sources.tables import DEFAULT_EMBEDDING, read_embedding, read_table

__all__ = [
    "best_two_tags",
    "call_tags_by_margin",
    "tag_call_agreement",
    "guide_knockdown",
    "center_on_pooled_controls",
    "center_on_control_guides",
    "nearest_control_cells",
    "center_on_nearest_controls",
    "control_covariance",
    "control_covariance_shrunk",
    "sphere_on_controls",
    "sphere_and_recolor",
    "target_effect_sizes",
]


def _load_top_two_tags(
    spark: SparkSession, source: str, *cell_columns: str
) -> DataFrame:
    counts, library, cells = (
        read_table(spark, source, name)
        for name in ("tag_counts", "tag_library", "cells")
    )
    return tags.with_top_two_counts(
        counts, library, cells.select("cell_id", *cell_columns)
    )


def best_two_tags(spark: SparkSession, source: str) -> DataFrame:
    """Return each cell's top hashtag and top guide by UMI count, along with the second-highest counts."""
    return _load_top_two_tags(spark, source)


def call_tags_by_margin(
    spark: SparkSession,
    source: str,
    min_umis: int = MIN_UMIS,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Classify each cell as singlet, doublet or unknown based on the margin between its top two tags."""
    return tags.call_by_margin(_load_top_two_tags(spark, source), min_umis, min_margin)


def tag_call_agreement(
    spark: SparkSession,
    source: str,
    min_umis: int = MIN_UMIS,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Cross-tabulate the margin calls against the upstream calls in the cell table."""
    upstream_columns = [
        column for columns in tags.UPSTREAM_COLUMNS.values() for column in columns
    ]
    return tags.crosstab_calls(
        tags.call_by_margin(
            _load_top_two_tags(spark, source, *upstream_columns), min_umis, min_margin
        )
    )


def guide_knockdown(
    spark: SparkSession, source: str, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Assign guides by margin and compute each guide's target gene knockdown relative to the controls."""
    library = read_table(spark, source, "tag_library").where("assay = 'crispr'")
    top_tags = tags.get_top_tags(read_table(spark, source, "tag_counts"), library)
    guides = tags.call_by_margin(top_tags, min_margin=min_margin).where(
        "margin_call = 'singlet'"
    )
    return tags.compute_knockdown(
        guides,
        read_table(spark, source, "gene_counts"),
        read_table(spark, source, "genes"),
    )


def _read_vectors_and_cells(
    spark: SparkSession, source: str, embedding: str
) -> tuple[DataFrame, DataFrame]:
    return read_embedding(spark, source, embedding), read_table(spark, source, "cells")


def center_on_pooled_controls(
    spark: SparkSession,
    source: str,
    controls: Column | str = IS_CONTROL,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Center the embedding on the mean of all control cells."""
    return control_space.center_on_controls(
        *_read_vectors_and_cells(spark, source, embedding), controls
    )


def center_on_control_guides(
    spark: SparkSession,
    source: str,
    controls: Column | str = IS_CONTROL,
    guide: str = "guide",
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Center the embedding on the mean of the per-guide control means, so guides with many cells don't dominate."""
    return control_space.center_on_controls(
        *_read_vectors_and_cells(spark, source, embedding), controls, guide
    )


def _find_nearest_controls(
    vectors: DataFrame, controls: DataFrame, k: int, n_dims: int, recall: float
) -> NeighborGraph:
    truncated_dfs = (
        df.withColumn("vec", F.slice("vec", 1, n_dims)) for df in (vectors, controls)
    )
    return find_nearest_candidates(*truncated_dfs, k, recall)


def nearest_control_cells(
    spark: SparkSession,
    source: str,
    controls: Column | str = IS_CONTROL,
    n_controls: int = 20,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Find each cell's nearest control cells using the first ``n_dims`` dimensions.

    Self-matches are excluded and ties are broken by the smaller ID. A ``recall`` below 1 enables approximate search.
    """
    vectors, cells = _read_vectors_and_cells(spark, source, embedding)
    control_vectors = control_space.select_vectors(vectors, cells, controls)
    return _find_nearest_controls(
        vectors, control_vectors, n_controls, n_dims, recall
    ).ranked()


def center_on_nearest_controls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    controls: Column | str = IS_CONTROL,
    n_controls: int = 20,
    n_dims: int = 30,
    recall: float = 1.0,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Center each cell on its nearest controls to separate the perturbation effect from cell type and state.

    A pooled control mean can't do this in a screen with mixed cell types. Controls are matched as in
    ``nearest_control_cells``. The result is written as the embedding ``<embedding>_signature`` for downstream jobs.
    """
    vectors, cells = _read_vectors_and_cells(spark, source, embedding)
    control_vectors = checkpoint(control_space.select_vectors(vectors, cells, controls))
    neighbor_graph = _find_nearest_controls(
        vectors, control_vectors, n_controls, n_dims, recall
    )
    centered = checkpoint(
        control_space.center_on_neighbors(vectors, control_vectors, neighbor_graph)
    )
    signatures = {
        f"{embedding}_signature": centered.selectExpr("cell_id", "centered AS vec")
    }
    write_tables(resolve_output_folder(spark, output), **signatures)
    return centered


def _compute_control_covariance(
    spark: SparkSession, source: str, controls: Column | str | None, embedding: str
) -> control_space.Covariance | None:
    vectors, cells = _read_vectors_and_cells(spark, source, embedding)
    return control_space.covariance(
        control_space.select_vectors(vectors, cells, controls)
    )


def control_covariance(
    spark: SparkSession,
    source: str,
    controls: Column | str | None = IS_CONTROL,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Estimate the mean and covariance of the control vectors. Return no rows if there are fewer than two controls."""
    covariance = _compute_control_covariance(spark, source, controls, embedding)
    if covariance is None:
        return spark.createDataFrame(
            [],
            "dim_i int, dim_j int, n_controls bigint, mean_i double, covariance double",
        )
    values = {
        "n_controls": covariance.count,
        "mean_i": covariance.mean[:, None],
        "covariance": covariance.matrix,
    }
    return control_space.build_dimension_pairs(spark, len(covariance.mean), **values)


def control_covariance_shrunk(
    spark: SparkSession,
    source: str,
    controls: Column | str | None = IS_CONTROL,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Estimate control covariance using oracle approximating shrinkage, keeping it well conditioned with few cells."""
    covariance = _compute_control_covariance(spark, source, controls, embedding)
    if covariance is None:
        return spark.createDataFrame(
            [],
            "dim_i int, dim_j int, shrinkage double, covariance double, covariance_flat double",
        )
    values = {
        "shrinkage": covariance.shrinkage,
        "covariance": covariance.shrunk().matrix,
        "covariance_flat": covariance.shrunk(flat=True).matrix,
    }
    return control_space.build_dimension_pairs(spark, len(covariance.mean), **values)


def sphere_on_controls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    controls: Column | str | None = IS_CONTROL,
    blend: float = control_space.SHRINKAGE,
    shrink: bool = True,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Whiten the embedding using the control covariance to distinguish perturbations from baseline variation.

    A larger ``blend`` weakens the whitening. If ``shrink`` is false, the sample covariance is used. Writes
    ``<embedding>_sphered`` and a copy of the input embedding.
    """
    vectors, cells = _read_vectors_and_cells(spark, source, embedding)
    sphered = checkpoint(
        control_space.sphere_on_controls(vectors, cells, controls, blend, shrink)
    )
    write_tables(
        resolve_output_folder(spark, output),
        **{embedding: vectors, f"{embedding}_sphered": sphered},
    )
    return sphered


def sphere_and_recolor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    controls: Column | str = IS_CONTROL,
    ridge: float = 1e-6,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Whiten the embedding over all cells, then recolor it to match the mean and covariance of the control cells.

    The fitted transforms are saved as ``all_cells_sphering`` and ``control_sphering`` for ``Sphering.from_table``.
    """
    covariances = run_concurrently(
        spark,
        *(
            partial(_compute_control_covariance, spark, source, predicate, embedding)
            for predicate in (None, controls)
        ),
    )
    all_cells_sphering, control_sphering = (
        covariance and Sphering.fit(covariance.ridged(ridge))
        for covariance in covariances
    )
    if all_cells_sphering is None:
        return spark.createDataFrame(
            [], "cell_id bigint, sphered array<double>, recolored array<double>"
        )
    transforms = {
        "all_cells_sphering": all_cells_sphering,
        "control_sphering": control_sphering,
    }
    write_tables(
        resolve_output_folder(spark, output),
        **{
            name: sphering.to_table(spark)
            for name, sphering in transforms.items()
            if sphering
        },
    )
    sphered = read_embedding(spark, source, embedding).select(
        "cell_id", all_cells_sphering.sphere("vec").alias("sphered")
    )
    return sphered.withColumn(
        "recolored",
        (
            control_sphering.recolor("sphered")
            if control_sphering
            else lit(None).cast("array<double>")
        ),
    )


def target_effect_sizes(
    spark: SparkSession,
    source: str,
    label: str = "target_gene",
    control: str = CONTROL_TARGET,
    embedding: str = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Rank perturbed genes by the distance between their cells and the controls in the whitened embedding."""
    vectors, cells = _read_vectors_and_cells(spark, source, embedding)
    sphering = control_space.control_sphering(
        control_space.select_vectors(vectors, cells, col(label) == control)
    )
    if sphering is None:
        return spark.createDataFrame(
            [], f"`{label}` string, n_cells bigint, effect double, rank_no int"
        )
    return control_space.compute_effect_sizes(
        vectors.join(cells.where(col(label) != control), "cell_id"), label, sphering
    )
