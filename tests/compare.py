"""Comparing results with their SQL statements."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climalake.sources.archive import ARCHIVE_SCHEMAS


def run_sql(archive_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ARCHIVE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that noise in the others cannot change the order."""
    names = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return table.sort_by([(name, "ascending") for name in names])


def assert_same_table(
    actual: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """The same columns with the same types in the same order, and the same rows in any order."""
    result = actual.toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert result.num_rows == expected.num_rows
    result, expected = _sort_table(result), _sort_table(expected)
    for field in result.schema:
        got = result[field.name]
        wanted = expected[field.name]
        if pa.types.is_floating(field.type):
            assert got.is_null().equals(wanted.is_null()), f"nulls of {field.name}"
            np.testing.assert_allclose(
                got.to_numpy(),
                wanted.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert got.equals(wanted), field.name
