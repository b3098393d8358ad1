"""Append, upsert and changelog sinks for streaming results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from furrow.functions.binary import bits_from_bytes, double_from_bits, double_to_bytes
from furrow.operators.columns import format_schema
from furrow.operators.records import key_by_field
from furrow.sources.keyed_tables import KeyedTable
from furrow.sources.tables import ParquetTable, Table
from furrow.sources.topics import Topic, get_header, make_headers
from furrow.streaming.runner import Job, LaunchConfig


def append_sink(
    stream: DataFrame, target: Table | Topic, launch: LaunchConfig, name: str
) -> Job:
    """Append every row of a stream to a table or a topic."""
    return Job([launch.start(name, stream, target.append)], target.read)


def upsert_sink(
    aggregate: DataFrame,
    keys: Sequence[str],
    output: ParquetTable,
    launch: LaunchConfig,
    name: str,
) -> Job:
    """Upsert a streaming aggregate into a table that holds the current row for each key."""
    table = KeyedTable(output, keys, format_schema(aggregate))
    return Job([launch.start(name, aggregate, table.upsert, "update")], table.read)


@dataclass(frozen=True)
class Changelog:
    """A changelog for one series of totals. A `series` header on each record lets several series share a topic.

    keys, values: DDL schemas of the key and value columns. A single double value is serialized as 8
    big-endian bytes; anything else as a JSON object.
    """

    topic: Topic
    series: str
    keys: str
    values: str = "total_revenue double"

    def publish(self, updates: DataFrame, label: str) -> None:
        """Publish updated totals as keyed records."""
        value_cols = [
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.values)
        ]
        payload = (
            double_to_bytes(value_cols[0])
            if self._is_one_double()
            else F.to_json(F.struct(*value_cols))
        )
        records = key_by_field(updates, StructType.fromDDL(self.keys).names)
        columns = {
            "payload": payload,
            "headers": make_headers(series=F.lit(self.series)),
        }
        self.topic.append(records.withColumns(columns), label)

    def follow(self, totals: DataFrame, launch: LaunchConfig, name: str) -> Job:
        """Start a job that publishes each update to a streaming aggregate."""
        return Job([launch.start(name, totals, self.publish, "update")], self.read)

    def read(self) -> DataFrame:
        """Return the latest published total for each key in this series."""
        key_schema = StructType.fromDDL(self.keys)
        value_schema = StructType.fromDDL(self.values)
        payload = F.col("payload")
        key = (
            F.struct("record_key").cast(key_schema)
            if len(key_schema) == 1
            else F.from_json("record_key", key_schema)
        )
        if self._is_one_double():
            payload = bits_from_bytes(payload)
            value = F.struct(double_from_bits(F.col("_last"))).cast(value_schema)
        else:
            value = F.from_json(F.col("_last").cast("string"), value_schema)
        series_records = self.topic.read().filter(get_header("series") == self.series)
        latest = series_records.groupBy("record_key").agg(
            F.max_by(payload, "record_offset").alias("_last")
        )
        return latest.select(key.alias("_key"), value.alias("_value")).select(
            "_key.*", "_value.*"
        )

    def _is_one_double(self) -> bool:
        return [field.dataType for field in StructType.fromDDL(self.values)] == [
            DoubleType()
        ]
