"""Helpers for comparing job results with reference SQL and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from daybeam.schema import TABLE_SCHEMAS

# Matches the names of physical plan operators that require Python workers.
PYTHON_NODE_PATTERN = "Python|Pandas|Arrow"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of input tables."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                scan = f"read_parquet('{files}', can_have_nan = true)"
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan}")
        return pa.table(conn.sql(query))


def as_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data if isinstance(data, pd.DataFrame) else data.to_pandas()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns in order and the same rows in any order."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert _count_nulls(actual) == _count_nulls(
            expected
        ), "null and NaN are not the same"
    actual = _sort_rows(as_pandas(actual))
    expected = _sort_rows(as_pandas(expected))
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for name in actual.columns:
        if actual[name].dtype.kind == "f":
            expected_values = expected[name].astype(float)
            np.testing.assert_allclose(
                actual[name], expected_values, tolerance, tolerance, err_msg=name
            )
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False
            )


def _count_nulls(table: pa.Table) -> dict[str, int]:
    return {name: table[name].null_count for name in table.column_names}


def _sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    timestamp_dtypes = dict.fromkeys(pdf.select_dtypes("datetime"), "datetime64[us]")
    pdf = pdf.reset_index(drop=True).astype(timestamp_dtypes)
    non_floats = pdf.select_dtypes(exclude="floating")
    floats = pdf.select_dtypes("floating")
    sort_keys = pd.concat([non_floats.astype(str), floats.round(6)], axis=1)
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )
