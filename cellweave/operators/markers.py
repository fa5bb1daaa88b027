"""Marker genes: the weights of a ridge-penalised logistic regression of group on expression (Ntranos et al. 2019)."""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellweave.functions.batches import iter_rows
from cellweave.operators.labels import (
    attach_label,
    build_label_table,
    with_label_indices,
)
from cellweave.operators.logistic import fit_logistic
from cellweave.operators.normalization import Expression
from cellweave.operators.sparse import SparseMatrix


def rank_markers(
    expression: Expression,
    cells: DataFrame,
    label: str,
    groups: Sequence | None = None,
    n_genes: int | None = None,
    c: float = 1.0,
) -> DataFrame:
    """Return each group's top ``n_genes`` genes by weight in a multi-class model of ``groups`` (default: all).

    There may be any number of groups. A smaller ``c`` means stronger regularisation.
    """
    labelled = attach_label(expression.cells.frame.select("cell_id"), cells, label)
    labelled = labelled.where(
        col("label").isNotNull() if groups is None else col("label").isin(*groups)
    )
    classes = build_label_table(labelled)
    if groups and (
        missing := set(groups) - {row["label"] for row in classes.frame.collect()}
    ):
        raise ValueError(f"no cells have {label} {sorted(missing)}")
    if classes.n_rows < 2:
        raise ValueError(
            f"ranking markers takes at least two groups in {label}, not {classes.n_rows}"
        )

    indexed = with_label_indices(labelled, classes)
    matrix = SparseMatrix.from_expression(
        expression.with_cells(labelled), indexed.select("cell_id", "label_no")
    )
    model = fit_logistic(matrix, classes.frame, classes.n_rows, c)
    rank_fn = partial(_rank_genes, matrix.gene_ids, n_genes)
    ranked = model.mapInArrow(
        rank_fn, "label_no bigint, rank_no int, gene_id bigint, score double"
    )
    ranked_with_labels = ranked.join(classes.for_join(), "label_no")
    return ranked_with_labels.select(
        col("label").alias(label), "rank_no", "gene_id", "score"
    )


def rank_contrast(
    expression: Expression,
    cells: DataFrame,
    label: str,
    group: object,
    baseline: object,
    c: float = 1.0,
) -> DataFrame:
    """Rank all genes by their weight in a two-class model; a positive score favours ``group`` over ``baseline``."""
    # A multi-class model splits the two-class weight w into w/2 and -w/2, which halves the penalty.
    ranked = rank_markers(expression, cells, label, [group, baseline], c=c / 2)
    return ranked.where(ranked[label] == group).selectExpr(
        "gene_id", "2 * score AS score", "rank_no"
    )


def _rank_genes(
    gene_ids: np.ndarray, n_genes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_rows(batches):
        shard = pickle.loads(row["payload"])
        weights = shard.point[:-1].T
        top_indices = np.argsort(-weights, axis=1, kind="stable")[:, :n_genes]
        (class_indices, ranks), gene_indices = (
            np.indices(top_indices.shape).reshape(2, top_indices.size),
            top_indices.ravel(),
        )
        rank_columns = {
            "label_no": shard.first_class + class_indices,
            "rank_no": ranks.astype(np.int32) + 1,
        }
        yield pa.record_batch(
            rank_columns
            | {
                "gene_id": gene_ids[gene_indices],
                "score": weights[class_indices, gene_indices],
            }
        )
