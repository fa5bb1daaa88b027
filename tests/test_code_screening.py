"""Tests for batched candidate filtering against the int8-quantized vectors of a large tile."""

import numpy as np
from numpy.testing import assert_array_equal

from cellweave.functions.geometry import CHUNK_PAIRS, squared_norms
from cellweave.functions.quantization import quantize_to_int8, distance_bounds

QUERIES, MEMBERS = np.split(
    np.random.default_rng(0).normal(size=(6503, 30)) / 10, [1500]
)


def test_distance_bounds_uses_large_query_batches_without_dropping_pairs():
    exact_distances = np.sqrt(
        squared_norms(QUERIES)[:, None]
        + squared_norms(MEMBERS)
        - 2 * QUERIES @ MEMBERS.T
    )
    radii = np.partition(exact_distances, 3, axis=1)[:, 3]
    batches = list(distance_bounds(QUERIES, radii, quantize_to_int8(MEMBERS)))
    rows, columns, lower, upper = map(np.concatenate, zip(*batches))
    pair_indices = rows * len(MEMBERS) + columns
    assert (np.diff(pair_indices) > 0).all() and np.isin(
        np.flatnonzero(exact_distances <= radii[:, None]), pair_indices
    ).all()
    assert (lower <= exact_distances[rows, columns]).all() and (
        exact_distances[rows, columns] <= upper
    ).all()
    assert len(batches) == 2


def test_unpruned_batch_is_split_into_bounded_chunks_of_whole_rows():
    seen_rows = []
    for rows, *_ in distance_bounds(
        QUERIES[:400], np.full(400, np.inf), quantize_to_int8(MEMBERS)
    ):
        assert len(rows) <= CHUNK_PAIRS
        assert_array_equal(rows, np.repeat(np.unique(rows), len(MEMBERS)))
        seen_rows.extend(np.unique(rows))
    assert seen_rows == list(range(400))


def test_single_large_radius_does_not_inflate_batch_padding():
    radii = np.r_[np.inf, np.full(len(QUERIES) - 1, 0.45)]
    n_first_query_pairs = 0
    for rows, *_ in distance_bounds(QUERIES, radii, quantize_to_int8(MEMBERS)):
        counts = np.unique(rows, return_counts=True)[1]
        assert len(counts) * counts.max(initial=0) <= CHUNK_PAIRS
        n_first_query_pairs += np.count_nonzero(rows == 0)
    assert n_first_query_pairs == len(MEMBERS)
