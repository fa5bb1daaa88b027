"""Tests for the limit on cells held in memory per neighbour search task."""

import pytest

from cellweave.operators.tile_exchange import Exchange
from cellweave.operators.tiling import MAX_TILE_CELLS, compute_tile_size


@pytest.mark.parametrize("n_cells", [500_000, 3_000_000, 10**8])
def test_shard_does_not_exceed_max_tile_size(spark, n_cells):
    exchange = Exchange(
        spark.range(1), n_cells // compute_tile_size(n_cells), n_cells, None
    )
    assert exchange.shard_tiles * compute_tile_size(n_cells) <= MAX_TILE_CELLS
