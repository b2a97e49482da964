"""Holding a query's result against its SQL, run by DuckDB on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.catalog import prepend_shared_views


def create_duckdb_connection(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process database with one view per table of a dataset. It fails rather than spill to disk."""
    connection = duckdb.connect(
        config={"threads": 4, "memory_limit": "6GB", "temp_directory": ""}
    )
    for table in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
    return connection


def run_sql(folder: str | Path, statement: str, **tables: pa.Table) -> pd.DataFrame:
    """Run SQL over a dataset's tables, the library's shared views, and further `tables` by name."""
    connection = create_duckdb_connection(folder)
    for name, table in tables.items():
        connection.register(name, table)
    return pa.table(connection.sql(prepend_shared_views(statement))).to_pandas()


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Require the same columns, types and rows, in any row order. Only doubles may differ, by float error."""
    actual, expected = result.toArrow(), pa.table(connection.sql(statement))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    exact = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name not in exact:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row = next(
                i
                for i, (ours, theirs) in enumerate(zip(actual[name], expected[name]))
                if ours != theirs
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )
