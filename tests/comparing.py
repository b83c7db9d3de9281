"""Comparing results as unordered tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from siloscope.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """The result of DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Rows in pandas, with timestamps in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    utc = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc if pa.types.is_timestamp(f.type) else f.type) for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas(integer_object_nulls=True)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Equal columns, types and rows in any order; doubles may differ in their last digits."""
    close = {"rtol": tolerance / 100, "atol": tolerance}
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    if actual.empty:
        return
    nested = [name for name in actual if isinstance(actual[name].iloc[0], np.ndarray)]
    order = sorted(
        actual.columns.drop(nested), key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        rows.sort_values(order, ignore_index=True) for rows in (actual, expected)
    )
    for name in order:
        assert actual[name].dtype == expected[name].dtype, name
        if actual[name].dtype.kind == "f":
            np.testing.assert_allclose(
                actual[name], expected[name], err_msg=name, **close
            )
        else:
            assert actual[name].equals(expected[name]), actual[name].compare(
                expected[name]
            )
    for name in nested:
        cells = [
            [np.array(list(cell)) for cell in rows[name]] for rows in (actual, expected)
        ]
        np.testing.assert_allclose(*map(np.concatenate, cells), err_msg=name, **close)
