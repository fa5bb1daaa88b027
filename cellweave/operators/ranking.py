"""Exact row positions and quantiles within groups of any size.

A window function or ``percentile`` processes an entire group in one task. This module range-partitions the rows
instead, so a large group spans many tasks and only its per-partition row counts go through a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from cellweave.runtime import checkpoint, broadcast_if_small


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, and ``group_size``. Null keys form a group."""
    ordered = checkpoint(
        df.orderBy(*group_cols, *order_cols).withColumn(
            "_row", monotonically_increasing_id()
        )
    )
    # monotonically_increasing_id stores the partition id in its upper 31 bits.
    return _add_run_offsets(
        ordered.withColumn("_range", shiftright("_row", 33)), group_cols, ["_range"]
    ).drop("_range")


def _add_run_offsets(
    df: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str]
) -> DataFrame:
    """Replace ``_row``, which must be consecutive within each run, with ``position`` and ``group_size``.

    Runs within a group are ordered by ``run_cols``.
    """
    group_window = Window.partitionBy(*group_cols)
    runs = df.groupBy(*group_cols, *run_cols).agg(
        F.min("_row").alias("first_row"), count("*").alias("length")
    )
    run_key = struct(*group_cols, *run_cols).alias("_run")
    offsets = runs.select(
        run_key,
        (
            F.sum("length").over(group_window.orderBy(*run_cols))
            - expr("length + first_row")
        ).alias("_shift"),
        F.sum("length").over(group_window).alias("group_size"),
    )
    with_offsets = df.select("*", run_key).join(broadcast_if_small(offsets), "_run")
    return with_offsets.withColumn("position", expr("_row + _shift")).drop(
        "_run", "_row", "_shift"
    )


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and a linearly interpolated quantile for each named probability, per group.

    Nulls and NaNs are ignored; a group with no other values gets null quantiles.
    """
    values = df.select(
        *group_cols, expr(f"nanvl(CAST({value_expr} AS DOUBLE), NULL) AS _value")
    )
    ranked = with_position(values.where("_value IS NOT NULL"), group_cols, ["_value"])
    all_rows = ranked.unionByName(
        values.where("_value IS NULL"), allowMissingColumns=True
    )
    return all_rows.groupBy(*group_cols).agg(
        count("_value").alias("n_values"),
        *(_interpolate_quantile(p).alias(name) for name, p in probabilities.items()),
    )


def _interpolate_quantile(probability: float) -> Column:
    fractional_index = f"({float(probability)}D * (group_size - 1))"
    lower, upper = (
        f"max(if(position = {round_fn}({fractional_index}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return expr(
        f"{lower} + max({fractional_index} - floor({fractional_index})) * ({upper} - {lower})"
    )
