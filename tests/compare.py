"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

import contextlib
import importlib.util
import io
import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from cellweave.sources.tables import SCHEMAS, table_path


def get_job_sql(job):
    """Return the job's SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{job.__module__}_sql"
    constants = (
        vars(importlib.import_module(module))
        if importlib.util.find_spec(module)
        else {}
    )
    return constants.get(f"{job.__name__.upper()}_SQL")


def run_sql(sql, data_dir):
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_columns_equal(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_columns_equal(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"{name} differs in its nulls"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} differs in its lengths"
        _assert_columns_equal(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    actual, expected = (
        column.drop_null().to_numpy(zero_copy_only=False)
        for column in (actual, expected)
    )
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)


def rows(frame, *columns):
    """Collect a small DataFrame as sorted tuples, nulls first."""
    collected = (frame.select(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def stored(spark, data_dir, name):
    """Read a Parquet table written by a job."""
    return spark.read.parquet(table_path(data_dir, name))


def read_part_lines(output_dir):
    """Concatenate the part files of a text output in order and return the lines."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def physical_plan(frame):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        frame.explain("formatted")
    return stdout.getvalue()


def shuffled_columns(frame):
    """Return the input column names of each shuffle exchange in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", physical_plan(frame))
    return [re.findall(r"(\w+)#", columns) for columns in inputs]
