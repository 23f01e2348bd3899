"""Helpers for comparing Spark and DuckDB results over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftsignal.schemas import INPUT_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each input table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in INPUT_SCHEMAS:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding error cannot change the order."""
    names = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in names])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 2e-9, equal_nan=True
            )
        else:
            both_null = pc.and_(left.is_null(), right.is_null())
            matches = pc.coalesce(pc.equal(left, right), both_null).to_numpy()
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.count_nonzero(~matches)} rows, first in\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()}, expected\n"
                f"{expected.slice(first_mismatch, 1).to_pylist()}"
            )
