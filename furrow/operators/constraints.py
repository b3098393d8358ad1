"""Cast rows to a table's column types and detect constraint violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType

from furrow.functions.conditions import any_of, first_matching_label, is_true
from furrow.functions.numbers import is_finite, round_to_int
from furrow.functions.times import SECOND, period_start
from furrow.operators.joins import join_lookup
from furrow.schemas import TableConstraints
from furrow.session import materialize


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(target_type, IntegerType):
        return round_to_int(value)
    if isinstance(source_type, FloatType):
        # Widen first so that rounding uses the float's exact value, not its shortest string representation.
        value = value.cast("double")
    return value.try_cast(target_type)


def conform_to_table(
    df: DataFrame, constraints: TableConstraints, load_time: Column | str | None = None
) -> DataFrame:
    """Cast columns to the table's types, rounding half away from zero. Values that cannot be cast become null.

    If the table's time column is missing, it is set to `load_time` (default: the current timestamp),
    truncated to the second.
    """
    if constraints.time_column not in df.columns:
        timestamp = F.current_timestamp() if load_time is None else load_time
        df = df.withColumn(constraints.time_column, period_start(timestamp, SECOND))
    casts = {
        name: _cast_value(F.col(name), source_type, target_type)
        for name, target_type in constraints.column_types.items()
        if (source_type := df.schema[name].dataType) != target_type
    }
    return df.withColumns(casts)


def _too_long(constraints: TableConstraints) -> dict[str, Column]:
    return {
        name: F.length(name) > limit for name, limit in constraints.max_lengths.items()
    }


def _build_invalid_value_checks(constraints: TableConstraints) -> dict[str, Column]:
    return {
        name: (
            ~is_true(is_finite(F.col(name)))
            if isinstance(data_type, FloatType | DoubleType)
            else F.isnull(name)
        )
        for name, data_type in constraints.column_types.items()
    }


def rejection_reason(constraints: TableConstraints) -> Column:
    """Return a conformed row's first violation, such as 'bad_price' or 'status_too_long', or null if none."""
    value_checks = {
        f"bad_{name}": check
        for name, check in _build_invalid_value_checks(constraints).items()
    }
    length_checks = {
        f"{name}_too_long": check for name, check in _too_long(constraints).items()
    }
    return first_matching_label(value_checks | length_checks)


def check_constraints(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Conform rows and flag each kind of violation independently; `loadable` marks rows with no violations.

    `has_null` marks nulls in the input, `bad_number` marks values that are non-finite or failed to
    cast, and `duplicate_key` marks all rows that share a fully non-null primary key. Keys are counted
    by an aggregation rather than a window to avoid shuffling all duplicates of a key to one task.
    """
    primary_key = constraints.primary_key
    key_counts = (
        df.dropna(subset=primary_key)
        .groupBy(*primary_key)
        .agg((F.count("*") > 1).alias("_is_repeated"))
    )
    joined = join_lookup(
        df, materialize(key_counts.filter("_is_repeated")), primary_key, "left"
    )

    conformed = conform_to_table(
        joined.withColumn("_given", F.struct(*constraints.column_types)), constraints
    )
    flags = {
        "has_null": any_of(
            F.isnull(f"_given.{name}") for name in constraints.column_types
        ),
        "too_long": is_true(any_of(_too_long(constraints).values())),
        "bad_number": any_of(
            F.isnotnull(f"_given.{name}") & check
            for name, check in _build_invalid_value_checks(constraints).items()
        ),
        "duplicate_key": F.isnotnull("_is_repeated"),
    }
    flagged = conformed.withColumns(flags).select(*df.columns, *flags)
    return flagged.withColumn("loadable", ~any_of(map(F.col, flags)))
