"""Test that the QC filter and the exact search avoid redundant computation."""

import numpy as np
import pyarrow as pa
import pytest

from cellweave.functions.arrays import from_matrix
from cellweave.operators.exact_search import exact_search
from cellweave.operators.qc import QcRules, filter_container
from cellweave.operators.tile_exchange import LINK_DTYPE
from cellweave.operators.tiling import Tiling
from cellweave.sources.container import Container

RULES = QcRules(
    min_genes=2,
    max_genes=9,
    max_total=99,
    max_pct_mt=99,
    ribo_fences=False,
    singlet_calls=(),
)
COUNTS = [(cell, gene, cell + gene) for cell in (1, 2, 3) for gene in (1, 2)]
GENES = [(1, "MT-A"), (2, "B"), (3, "C")]


def _make_container(spark, counts, genes):
    return Container(
        spark.createDataFrame(counts, "cell_id bigint, gene_id bigint, umis int"),
        spark.range(1, 5).selectExpr("id AS cell_id", "'s' AS sample_id"),
        spark.createDataFrame(genes, "gene_id bigint, symbol string"),
    )


def _collect_filtered_cell_totals(data):
    cells = filter_container(data, RULES)[0].cells
    return sorted(
        map(tuple, cells.select("cell_id", "kept_genes", "kept_total").collect())
    )


def test_matrix_is_scanned_only_twice_when_no_gene_is_rare(spark):
    data = _make_container(spark, COUNTS, GENES)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matrix = data.matrix.mapInArrow(count_rows, data.matrix.schema)
    assert _collect_filtered_cell_totals(Container(matrix, data.cells, data.genes)) == [
        (1, 2, 5),
        (2, 2, 7),
        (3, 2, 9),
    ]
    assert rows_read.value == 2 * len(COUNTS)


@pytest.mark.parametrize("genes", [GENES, GENES + GENES])
def test_filtered_cell_totals_exclude_rare_genes_and_null_gene_ids(spark, genes):
    excluded_counts = [
        (1, 3, 7),
        (2, 3, 0),
        (3, 3, 1),
        (4, 3, 5),
        (1, None, 1),
        (2, None, 1),
        (3, None, 1),
    ]
    assert _collect_filtered_cell_totals(
        _make_container(spark, COUNTS + excluded_counts, genes)
    ) == [(1, 2, 5), (2, 2, 7), (3, 2, 9)]


def test_tiles_prefiltered_by_quantized_codes_skip_hyperplane_checks(
    spark, monkeypatch
):
    points = np.random.default_rng(0).normal(size=(900, 20))
    vectors = spark.createDataFrame(
        pa.table({"cell_id": np.arange(900), "vec": from_matrix(points)})
    )
    tiling, tiled_df = Tiling.cut(vectors, 900)
    search = exact_search(tiled_df, tiling, 900, 5)
    query_row, row_without_codes, *rows_with_codes = search.homes.collect()
    original_gaps, checked_tiles = Tiling.gaps, []
    monkeypatch.setattr(
        Tiling,
        "gaps",
        lambda *args: checked_tiles.append(args[-1]) or original_gaps(*args),
    )
    cells = np.frombuffer(query_row.cells, search.scout.cell_type).copy()
    links = np.frombuffer(query_row.links, LINK_DTYPE)
    visits = list(
        search.scout.screen(
            cells, links, [(row.tile, row.codes) for row in rows_with_codes]
        )
    )
    assert {visit.target for visit in visits} >= {
        row.tile for row in [row_without_codes, *rows_with_codes]
    }
    assert set(checked_tiles) - {query_row.tile} == {row_without_codes.tile}
