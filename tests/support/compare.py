"""Helpers for creating and collecting DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import TABLE_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _columns_in_utc(table: pa.Table) -> list[pa.ChunkedArray]:
    return [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples, casting Spark and Arrow timestamp columns to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, pa.Table):
        return [tuple(row) for row in rows]
    return list(zip(*(column.to_pylist() for column in _columns_in_utc(rows))))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values before floats, so rounding errors cannot misalign two results."""
    exact_values = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in row
        if type(value) is not float
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if type(value) is float
    ]
    return list(map(str, exact_values)), float_keys


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (math.isnan(left) and math.isnan(right)) or math.isclose(
            left, right, rel_tol=1e-11, abs_tol=0
        )
    return type(left) is type(right) and left == right


def _sorted_columns(table: pa.Table) -> list[pa.ChunkedArray]:
    """Sort the table and return its columns, so large identical results can skip the row-by-row comparison."""
    return _columns_in_utc(
        table.sort_by([(name, "ascending") for name in table.column_names])
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        actual = actual.toArrow()
        if _sorted_columns(actual) == _sorted_columns(expected):
            return
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row!r} where {expected_row!r} was expected ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows where {len(expected_rows)} were expected"
