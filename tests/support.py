"""Helpers for building small tables and comparing results."""

import base64
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from margenta.schema import COST_ACCOUNT, LEDGER_SCHEMA, MONTH_COLUMNS, SALES_ACCOUNT
from margenta.sources.tables import TABLE_SCHEMAS, table_path

# Test-only keys. The sample archives are encrypted with the first.
KEY_BYTES = bytes(range(32))
OTHER_KEY_BYTES = bytes(range(32, 64))
KEY = base64.urlsafe_b64encode(KEY_BYTES).decode()
OTHER_KEY = base64.urlsafe_b64encode(OTHER_KEY_BYTES).decode()


def sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[dict], schema: StructType | str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema=LEDGER_SCHEMA
) -> DataFrame:
    """Build a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_table(data_dir: Path, name: str, rows: Iterable[dict]) -> None:
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(data_dir, name)
    )


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def entry(account: str, amounts: float | Sequence | None, **overrides) -> dict:
    """Build a ledger row for a valid company from 12 monthly amounts or one repeated amount."""
    months = amounts if isinstance(amounts, Sequence) else [amounts] * 12
    row = {
        "ano": 2024,
        "negocio": "0001",
        "linea": "001",
        "nombre_cia": "ACME",
        "nivel1": account,
    }
    return row | dict(zip(MONTH_COLUMNS, months, strict=True)) | overrides


def cost(amounts, **overrides) -> dict:
    return entry(COST_ACCOUNT, amounts, **overrides)


def sale(amounts, **overrides) -> dict:
    return entry(SALES_ACCOUNT, amounts, **overrides)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows (dicts or tuples) match, counting duplicates and ignoring order."""

    def sort_rows(rows) -> list[tuple]:
        rows = records(rows) if isinstance(rows, DataFrame) else rows
        values = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
        return sorted(
            values, key=lambda row: ([value is None for value in row], _sort_key(row))
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )
