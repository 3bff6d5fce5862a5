"""Order-insensitive result comparison. Types must match exactly; doubles use a tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicmart.schemas import INPUT_SCHEMAS
from civicmart.sql_definitions import load_definition


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table into pandas, casting decimals to doubles."""
    table = run_sql(f"FROM {name}", data_dir)
    decimal_columns = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_columns, float)).copy()


def read_credible_rows(data_dir: str) -> pd.DataFrame:
    """Read the survey responses that have no concern flag and pass the seriousness check."""
    survey = read_pandas(data_dir, "survey_responses")
    return survey.query("v200005 == 0 and v201650 in (-9, -5, 4, 5)")


def read_eligible_rows(data_dir: str) -> pd.DataFrame:
    """Return the rows from ``read_credible_rows`` with a valid answer to the trust question."""
    return read_credible_rows(data_dir).query("1 <= v201233 <= 5")


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the output of the named SQL definition."""
    assert_same_rows(result, run_sql(load_definition(name), data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    left = _canonicalise_table(actual)
    right = _canonicalise_table(expected)
    assert left.schema == right.schema, f"{left.schema}\n--\n{right.schema}"
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name, left_col, right_col in zip(
        left.column_names, left.columns, right.columns, strict=True
    ):
        assert left_col.is_null().equals(
            right_col.is_null()
        ), f"{name} is null in other rows"
        left_col = left_col.drop_null().to_numpy()
        right_col = right_col.drop_null().to_numpy()
        if left_col.dtype == np.float64:
            np.testing.assert_allclose(
                left_col, right_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left_col, right_col, err_msg=name)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _canonicalise_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = pa.table(
        list(map(_normalise_column, table.columns)), names=table.column_names
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalise_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
    if pa.types.is_timestamp(column.type):
        return pc.cast(column, pa.timestamp("us", "UTC"))
    if pa.types.is_list(column.type):
        return pa.array(map(repr, column.to_pylist()), pa.large_string())
    return column
