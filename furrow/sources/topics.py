"""Topics: append-only logs of keyed records, backed by Kafka or a directory.

Both backends return records with the columns `partition_id`, `record_offset`, `arrived_at`, `record_key`,
`payload`, `headers` and `topic`. Appending requires `record_key` and `payload`; `headers` is optional.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.schemas import POSITION_SCHEMA, RECORD_ID_COLUMNS
from furrow.sources.tables import ParquetTable

_HEADERS = "array<struct<key: string, value: binary>>"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_WRITE = 2**33


def make_headers(**values: Column) -> Column:
    """Build a `headers` column from the given values, encoded as strings."""
    entries = (
        F.struct(
            F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for key, value in values.items()
    )
    return F.array(*entries)


def get_header(key: str) -> Column:
    """Return a header's value as a string, or null if the header is missing."""
    return F.try_element_at(F.map_from_entries("headers"), F.lit(key)).cast("string")


def with_source_headers(records_df: DataFrame) -> DataFrame:
    """Store each record's partition and offset in its headers, before another topic assigns new ones."""
    return records_df.withColumn(
        "headers",
        make_headers(**{f"source_{name}": F.col(name) for name in RECORD_ID_COLUMNS}),
    )


def with_source_position(records_df: DataFrame) -> DataFrame:
    """Restore the partition and offset stored by `with_source_headers`."""
    return records_df.withColumns(
        {name: get_header(f"source_{name}").cast("long") for name in RECORD_ID_COLUMNS}
    )


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def create(self) -> None:
        """Initialise the topic so that it can be streamed before its first record is published."""

    def read(self) -> DataFrame:
        """Read all records published so far."""

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets."""

    def append(self, records_df: DataFrame, label: str) -> None:
        """Publish records. Retries of a write must pass the same `label`."""


class FolderTopic:
    """A topic backed by Parquet files. Each label is published exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, name: str, payload_type: str = "binary"
    ) -> None:
        schema = f"{POSITION_SCHEMA}, record_key string, payload {payload_type}, headers {_HEADERS}"
        self._table = ParquetTable(spark, path, schema)
        self._name = name
        self._payload_type = payload_type

    def create(self) -> None:
        self._table.folder.create()

    def read(self) -> DataFrame:
        return self._as_records(self._table.read())

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        return self._as_records(self._table.read_stream(options))

    def append(self, records_df: DataFrame, label: str) -> None:
        """Publish without a shuffle: each task writes one topic partition, at offsets above all earlier writes.

        An existing `arrived_at` column is preserved; otherwise it defaults to the write time.
        """
        base_offset = len(self._table.commits()) * _OFFSETS_PER_WRITE
        defaults = {
            "arrived_at": F.current_timestamp(),
            "headers": F.lit(None).cast(_HEADERS),
        }
        filled_df = records_df.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in records_df.columns
            }
        )
        output_df = filled_df.select(
            F.spark_partition_id().cast("long").alias("partition_id"),
            (F.monotonically_increasing_id() % _OFFSETS_PER_WRITE + base_offset).alias(
                "record_offset"
            ),
            "arrived_at",
            F.col("record_key").cast("string"),
            F.col("payload").cast(self._payload_type),
            "headers",
        )
        self._table.append(output_df, label)

    def _as_records(self, df: DataFrame) -> DataFrame:
        return df.withColumn("topic", F.lit(self._name))


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. The session requires the spark-sql-kafka package."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        payload_type: str = "binary",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._payload_type = payload_type
        kafka_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._reading = {
            "subscribe": name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **kafka_options,
        }
        self._writing = {"topic": name, **kafka_options}

    def create(self) -> None:
        """No-op: Kafka topics are created by the brokers or an administrator."""

    def read(self) -> DataFrame:
        return from_kafka(
            self._spark.read.format("kafka").options(**self._reading).load(),
            self._payload_type,
        )

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        reader = self._spark.readStream.format("kafka").options(
            **{**self._reading, **(options or {})}
        )
        return from_kafka(reader.load(), self._payload_type)

    def append(self, records_df: DataFrame, label: str) -> None:
        to_kafka(records_df).write.format("kafka").options(**self._writing).mode(
            "append"
        ).save()


def from_kafka(kafka_df: DataFrame, payload_type: str) -> DataFrame:
    """Convert rows from Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast(payload_type).alias("payload"),
        "headers",
        "topic",
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink."""
    return records_df.select(
        F.col("record_key").cast("string").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        *(["headers"] if "headers" in records_df.columns else []),
    )
