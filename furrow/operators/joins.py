"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from furrow.functions.conditions import all_of
from furrow.session import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, _VARIABLE_WIDTH
    ):
        content_bytes = _FIELD_BYTES * F.array_size(value)
    elif isinstance(data_type, _VARIABLE_WIDTH):
        content_bytes = F.octet_length(value.cast("string"))
    else:
        return F.lit(_FIELD_BYTES)
    return _FIELD_BYTES + F.zeroifnull(content_bytes)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` in bytes. Triggers a full scan."""
    field_sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    (total_bytes,) = df.agg(F.sum(sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES)))).first()
    return total_bytes or 0


def can_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether it is small enough to broadcast."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*keys).toDF(*(f"_other_{key}" for key in keys))
    return left.join(
        right_keys, all_of(F.equal_null(key, f"_other_{key}") for key in keys), how
    )


def semi_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with a matching key in `right`, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_semi")


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`, using null-safe equality."""
    return _filter_by_keys(left, right, keys, "left_anti")


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more rows than half an average shuffle partition (at most twice the partition count)."""
    threshold = df.count() / (2 * get_shuffle_partitions(df.sparkSession))
    return materialize(
        df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with a few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise only its rows for skewed keys are
    broadcast, so those facts avoid a shuffle and the rest use a balanced sort-merge join. The
    lookup is read more than once: materialize or cache it if it is expensive to compute.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    skewed_keys = F.broadcast(find_skewed_keys(facts, keys))
    broadcast_joined = semi_join_null_safe(facts, skewed_keys, keys).join(
        F.broadcast(semi_join_null_safe(lookup, skewed_keys, keys)), keys, how
    )
    merge_joined = anti_join_null_safe(facts, skewed_keys, keys).join(
        lookup.hint("merge"), keys, how
    )
    return broadcast_joined.unionByName(merge_joined)
