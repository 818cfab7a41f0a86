"""Helpers for comparing Spark, DuckDB and pandas tables, ignoring row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from daybreak.sources.tables import TABLE_SCHEMAS

Table = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query, registering a view for each standard table in `data_dir` that it references."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
                )
        return pa.table(connection.sql(sql))


def to_arrow(table: Table) -> pa.Table:
    """Convert to an Arrow table with normalized types and timezone-naive UTC timestamps."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(normalize_type(data_type.value_type))
            if pa.types.is_list(data_type)
            else data_type
        )

    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def to_pandas(table: Table, *sort_columns: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return (
        to_arrow(table).to_pandas().sort_values(list(sort_columns), ignore_index=True)
    )


def assert_same_rows(actual: Table, expected: Table) -> None:
    """Assert that schemas, nulls and values match. Floats must agree to about nine digits and must not be NaN."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_nested(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values, expected_values = (
                table[name].drop_null().to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=1e-9,
                atol=1e-11,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"
