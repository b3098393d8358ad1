"""Domain-agnostic operations on topic records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from furrow.operators.columns import alias_columns, with_columns_once
from furrow.operators.ranking import get_latest_per_key
from furrow.schemas import ARRIVAL_ORDER


def drop_null_records(records: DataFrame) -> DataFrame:
    """Drop tombstones (records with a null payload)."""
    return records.filter(F.isnotnull("payload"))


def key_by_field(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Set `record_key` to a single column cast to string, or to a JSON object for a composite key."""
    if len(key_columns) == 1:
        return df.withColumn("record_key", F.col(key_columns[0]).cast("string"))
    return df.withColumn(
        "record_key", F.to_json(F.struct(*key_columns), {"timeZone": "UTC"})
    )


def resolve_topic_name(prefix: str, table: str, override: str | None = None) -> str:
    """Return a table's topic name: `override` if set, otherwise the prefix and table name with no separator."""
    return override or prefix + table


def parse_csv_records(records: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Split the string `payload` on commas and add a column for each named, 0-based position.

    Quoting is not supported and whitespace is not trimmed. Missing fields are null.
    """
    tokenized = records.withColumn(
        "_fields", F.split("payload", ",", max(positions.values()) + 2)
    )
    fields = {name: F.get("_fields", position) for name, position in positions.items()}
    return with_columns_once(tokenized, fields).drop("_fields")


def observe_records(
    df: DataFrame, observation: Observation | str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Collect named aggregate metrics during query execution, without an extra scan.

    Batch queries take an `Observation`; streaming queries take a name and report through progress events.
    """
    return df.observe(observation, *alias_columns(metrics))


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record per key, dropping null keys and keys whose latest record is a tombstone."""
    keyed = records.filter(F.isnotnull("record_key"))
    return drop_null_records(get_latest_per_key(keyed, ["record_key"], ARRIVAL_ORDER))
