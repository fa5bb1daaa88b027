"""Test the persisted neighbor index against brute force: appends, reruns, failed writes and label transfer."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cellweave.functions.arrays import from_matrix
from cellweave.plans import atlas
from cellweave.sources import neighbor_index
from cellweave.sources.neighbor_index import NeighborIndex
from cellweave.sources.tables import table_path
from tests.compare import rows


def _cells(spark, points, first_id=0):
    table = pa.table(
        {
            "cell_id": first_id + np.arange(len(points)),
            "vec": from_matrix(np.float32(points)),
        }
    )
    return spark.createDataFrame(table)


def _pairwise_distances(queries, references):
    return np.array(
        [np.linalg.norm(np.float64(references) - query, axis=1) for query in queries]
    )


def _collect_neighbor_lists(graph):
    neighbors_pdf = graph.lists.toPandas().sort_values("cell_id")
    return np.stack(neighbors_pdf.neighbor_ids), np.stack(neighbors_pdf.distances)


def _get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_appended_population_is_searchable_without_rewriting_existing_files(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    centroids = 3 * rng.normal(size=(3, 50))
    first_batch, second_batch, queries = (
        np.float32(
            centroids[rng.choice(population_ids, size)] + rng.normal(size=(size, 50))
        )
        for population_ids, size in [([0, 1], 2500), ([1, 2], 1500), ([0, 1, 2], 600)]
    )
    assert NeighborIndex(spark, str(tmp_path)).add(_cells(spark, first_batch)) == 2500
    mtimes_before = _get_file_mtimes(tmp_path)
    all_points = np.vstack([first_batch, second_batch])
    assert NeighborIndex(spark, str(tmp_path)).add(_cells(spark, all_points)) == 1500
    assert mtimes_before.items() < _get_file_mtimes(tmp_path).items()

    index = NeighborIndex(spark, str(tmp_path))
    assert index.add(_cells(spark, all_points)) == 0 and len(index.segments) == 2
    entries_pdf = index.entries().toPandas().sort_values("cell_id")
    assert_array_equal(np.stack(entries_pdf.vec), all_points)
    assert_array_equal(np.bincount(entries_pdf.list_no), index.directory.sizes)
    assert (entries_pdf.code_error <= entries_pdf.center_distance / 2).all()

    ids, distances = _collect_neighbor_lists(
        index.search(_cells(spark, queries, 10_000), 10, trial_cells=200)
    )
    exact_distances = _pairwise_distances(queries, all_points)
    assert_allclose(distances, np.take_along_axis(exact_distances, ids, axis=1))
    assert np.mean(distances <= np.sort(exact_distances)[:, [9]] + 1e-9) >= 0.9


def test_index_handles_duplicates_ties_and_interrupted_write(
    spark, tmp_path, monkeypatch
):
    points = np.vstack([np.ones((40, 4)), np.eye(4)])

    def raise_storage_error(*_):
        raise OSError("the storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(neighbor_index, "write_text", raise_storage_error)
        NeighborIndex(spark, str(tmp_path), max_k=3).add(_cells(spark, points))
    assert (
        NeighborIndex(spark, str(tmp_path))
        .search(_cells(spark, points), 3)
        .lists.isEmpty()
    )
    assert NeighborIndex(spark, str(tmp_path), max_k=3).add(_cells(spark, points)) == 44

    index = NeighborIndex(spark, str(tmp_path))
    assert index.members().count() == 44 and index.entries().count() == 8
    expected = np.argsort(
        _pairwise_distances(points, points) + np.diag(np.full(44, np.inf)),
        kind="stable",
    )[:, :3]
    for recall in (0.999, 1.0):
        assert_array_equal(
            _collect_neighbor_lists(index.search(_cells(spark, points), 3, recall))[0],
            expected,
        )
    with pytest.raises(ValueError, match="from 1 to 3"):
        index.search(_cells(spark, points), 4)
    with pytest.raises(ValueError, match="4 dimensions"):
        index.add(_cells(spark, np.ones((2, 5)), 100))


def test_labels_transfer_from_earlier_study_to_unlabeled_study(
    spark, medium, local, tmp_path
):
    cells = local(medium, "cells")
    vectors = local(medium, "cell_vectors").sort_values("cell_id")
    labels = cells.set_index("cell_id").cell_type.dropna()
    studies = {"old": vectors[::2], "new": vectors[1::2]}
    for name, study in studies.items():
        (tmp_path / name).mkdir()
        study.to_parquet(table_path(str(tmp_path / name), "cell_vectors"), index=False)
        cells[cells.cell_id.isin(studies["old"].cell_id)].to_parquet(
            table_path(str(tmp_path / name), "cells")
        )
        labeled_df = atlas.label_cells_from_atlas(
            spark, str(tmp_path / name), str(tmp_path / "atlas"), k=5, recall=0.9999
        )

    reference_cells = studies["old"][studies["old"].cell_id.isin(labels.index)]
    expected = []
    exact_distances = _pairwise_distances(
        np.stack(studies["new"].vec), np.stack(reference_cells.vec)
    )
    for cell_id, distances in zip(studies["new"].cell_id, exact_distances):
        nearest = np.argsort(distances, kind="stable")[:5]
        votes = Counter(labels[reference_cells.cell_id.iloc[nearest]])
        top_label = min(votes, key=lambda label: (-votes[label], label))
        expected.append(
            (
                cell_id,
                top_label,
                5,
                votes[top_label] / 5,
                pytest.approx(distances[nearest].mean()),
            )
        )
    assert rows(labeled_df) == expected

    indexed_df = atlas.add_cells_to_atlas(spark, medium, str(tmp_path / "atlas"))
    first_segment_ids = set(reference_cells.cell_id)
    assert rows(indexed_df, "cell_id", "segment") == [
        (cell, int(cell not in first_segment_ids)) for cell in vectors.cell_id
    ]
