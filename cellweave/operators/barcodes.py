"""Cell calling: distinguish cells from empty droplets by the molecule count of each barcode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from cellweave.operators.counting import filter_tagged_records
from cellweave.operators.ranking import with_position
from cellweave.runtime import Measured, checkpoint, broadcast_if_small

EXPECTED_CELLS = 25_000

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_BITS = 14


def barcode_depths(records: DataFrame) -> DataFrame:
    """Count distinct ``molecules`` per sample and barcode. The count is 0 if the barcode is null or has no UMI."""
    umi = when(col("barcode").isNotNull(), col("umi"))
    return records.groupBy("sample_id", "barcode").agg(
        count_distinct(umi).alias("molecules")
    )


def barcode_ranks(
    records: DataFrame, expected_cells: int = EXPECTED_CELLS
) -> DataFrame:
    """Rank each sample's barcodes by molecule count, with the cumulative share of molecules at each rank."""
    depths = checkpoint(barcode_depths(filter_tagged_records(records)))
    # A sample with m molecules has at most sqrt(2m) distinct depths, so these windows stay small.
    cumulative_window = "OVER (PARTITION BY sample_id ORDER BY molecules DESC)"
    depth_totals = (
        depths.groupBy("sample_id", "molecules")
        .agg(count("*").alias("barcodes"))
        .selectExpr(
            "sample_id",
            "molecules",
            f"sum(barcodes) {cumulative_window} AS last_rank",
            f"sum(barcodes * molecules) {cumulative_window} AS up_to_last_rank",
            "sum(barcodes * molecules) OVER (PARTITION BY sample_id) AS in_sample",
        )
    )
    ranked = with_position(depths, ["sample_id"], [desc("molecules"), "barcode"])
    return ranked.join(
        broadcast_if_small(depth_totals), ["sample_id", "molecules"]
    ).selectExpr(
        "sample_id",
        "barcode",
        "molecules",
        "position + 1 AS rank_no",
        "(up_to_last_rank - molecules * (last_rank - position - 1)) / in_sample AS cumulative_share",
        f"position < {int(expected_cells)} AS kept",
    )


def get_top_barcodes(
    depths: Measured, expected_cells: int = EXPECTED_CELLS
) -> DataFrame:
    """Return each sample's top ``expected_cells`` barcodes by :func:`barcode_depths`, prepared for a join."""
    if depths.n_rows <= expected_cells:
        return depths.for_join("sample_id", "barcode")
    ranked = with_position(depths.frame, ["sample_id"], [desc("molecules"), "barcode"])
    return broadcast_if_small(
        ranked.where(col("position") < expected_cells).select("sample_id", "barcode")
    )


def estimate_library_saturation(records: DataFrame) -> DataFrame:
    """Estimate each sample's distinct barcodes, distinct molecules and saturation in one pass with fixed memory."""

    def build_approx_distinct_expr(columns: str) -> str:
        sketch = f"hll_sketch_agg(xxhash64({columns}), {SKETCH_BITS})"
        return f"greatest(1, least(count(*), hll_sketch_estimate({sketch})))"

    return (
        filter_tagged_records(records)
        .groupBy("sample_id")
        .agg(
            count("*").alias("records"),
            expr(f"{build_approx_distinct_expr('barcode')} AS n_barcodes"),
            expr(f"{build_approx_distinct_expr('barcode, umi')} AS molecules"),
        )
        .withColumn("saturation", expr("1 - molecules / records"))
    )
