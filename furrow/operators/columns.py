"""Column and schema helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate expensive columns only once and place them last.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would decode a payload again for every field the filter references. Filters on generator output
    are not pushed down, so the columns are produced by a single-row generator.
    """
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(
        *passthrough_columns, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def format_schema(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in df.dtypes)
