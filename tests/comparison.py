"""Helpers for comparing query results with DuckDB's, ignoring row and column order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.catalog import with_trip_relations

TABLES = (
    "trip_records",
    "late_trip_records",
    "archive_trip_records",
    "taxi_zones",
    "zone_csv_lines",
    "payment_types",
    "rate_codes",
)


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def run_duckdb_query(folder: str | Path, statement: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. It may use the library's shared relations, such as ``rides``."""
    return connect(folder).sql(with_trip_relations(statement)).fetchall()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows. Only doubles are compared with a tolerance."""
    types = {field.name: field.type for field in actual.schema}
    assert types == {field.name: field.type for field in expected.schema}, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (name, "ascending")
        for name in sorted(types, key=lambda name: types[name] == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.select(list(types)).sort_by(
        sort_keys
    )
    for name, data_type in types.items():
        left, right = actual[name], expected[name]
        if data_type == pa.float64():
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | pc.xor(left.is_null(), right.is_null()).to_numpy()
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first: {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
