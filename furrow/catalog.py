"""Resolve a job's tables and topics by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from furrow import schemas
from furrow.operators.avro_records import layout_from_schema
from furrow.session import new_work_dir
from furrow.sources.cursors import TimestampCursor
from furrow.sources.files import Folder
from furrow.sources.jdbc import JdbcTable
from furrow.sources.plain_tables import PlainTable
from furrow.sources.tables import ParquetTable, Table
from furrow.sources.topics import FolderTopic, KafkaTopic, Topic
from furrow.streaming.runner import MAX_PARTITION_LAG, LaunchConfig

# Schemas of the input tables and payload types of the input topics.
INPUT_TABLES = {
    "sales_transactions": schemas.SALES_SCHEMA,
    "sensor_readings": schemas.READINGS_SCHEMA,
    "sensor_telemetry": schemas.TELEMETRY_SCHEMA,
    "price_overrides": schemas.PRICE_OVERRIDES_SCHEMA,
}
INPUT_TOPICS = {
    "transaction_records": "binary",
    "sales_json_records": "string",
    "sales_avro_records": "binary",
    "sales_csv_records": "string",
    "sensor_records": "binary",
}
_DEFAULT_LAYOUTS = {
    "transaction_records": schemas.TRANSACTION_LAYOUTS,
    "sales_avro_records": schemas.SALE_LAYOUTS,
    "sensor_records": schemas.READING_LAYOUTS,
}

_JDBC, _KAFKA = "jdbc:", "kafka://"

# Time column per schema, used to partition JDBC reads. It may be named 'timestamp' in the database.
_TIME_COLUMNS = {
    rules.schema: rules.time_column
    for rules in (schemas.SALES_CONSTRAINTS, schemas.READING_CONSTRAINTS)
}


@dataclass(frozen=True)
class Deployment:
    """Storage locations and runtime options for a job.

    work_dir: directory for outputs and checkpoints. Reusing it resumes the job; by default,
        each run gets a new directory under `spark.checkpoint.dir`.
    locations: location overrides for named inputs and outputs: a path, `jdbc:...#table`, or
        `kafka://servers/topic` with any Spark Kafka connector options as a query string.
    every: trigger interval for a long-running streaming job. By default, the job processes the
        available data and stops.
    stream_options: options for the streaming source, such as `maxFilesPerTrigger`.
    schemas: Avro schema definitions by input topic and schema id, replacing that topic's defaults.
    max_shard_lag: lag at which a job that waits for all topic partitions treats a partition as idle.
    """

    work_dir: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    every: timedelta | None = None
    stream_options: Mapping[str, str] = field(default_factory=dict)
    schemas: Mapping[str, Mapping[int, str]] = field(default_factory=dict)
    max_shard_lag: timedelta = MAX_PARTITION_LAG


class Catalog:
    """Resolves the inputs (`<data_dir>/<name>.parquet`) and outputs (`<work_dir>/<name>`) of a run."""

    def __init__(
        self, spark: SparkSession, data_dir: str, deployment: Deployment | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._deployment = deployment or Deployment()

    @cached_property
    def work_dir(self) -> str:
        """The output and checkpoint directory. Resolved lazily, since read-only runs never need it."""
        return self._deployment.work_dir or new_work_dir(self._spark)

    @property
    def is_resumable(self) -> bool:
        """Whether a later run can resume from this run's checkpoints or cursor."""
        return self._deployment.work_dir is not None or bool(
            {"checkpoints", "cursor"} & {*self._deployment.locations}
        )

    @property
    def launch(self) -> LaunchConfig:
        """The checkpoint location, trigger interval and maximum partition lag for streaming queries."""
        return LaunchConfig(
            self._location("checkpoints"),
            self._deployment.every,
            self._deployment.max_shard_lag,
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an input as a batch DataFrame."""
        if name in INPUT_TOPICS:
            return (
                self.topic(name, INPUT_TOPICS[name])
                .read()
                .select(*schemas.RECORD_COLUMNS)
            )
        return self.table(name, INPUT_TABLES[name]).read()

    def stream(self, name: str) -> DataFrame:
        """Read an input as a streaming DataFrame, starting from the earliest data."""
        options = self._deployment.stream_options
        if name in INPUT_TOPICS:
            return (
                self.topic(name, INPUT_TOPICS[name])
                .read_stream(options)
                .select(*schemas.RECORD_COLUMNS)
            )
        return self.folder(name, INPUT_TABLES[name]).read_stream(options)

    def layouts(self, topic: str) -> schemas.AvroLayouts:
        """Return the record layouts of an Avro input topic, keyed by schema id."""
        overrides = self._deployment.schemas.get(topic, {})
        return {
            schema_id: layout_from_schema(text) for schema_id, text in overrides.items()
        } or _DEFAULT_LAYOUTS[topic]

    def topic(self, name: str, payload_type: str = "binary") -> Topic:
        """Resolve a name to a file-backed or Kafka topic."""
        location = self._location(name)
        if location.startswith(_KAFKA):
            url = urlsplit(location)
            topic = url.path.lstrip("/") or name
            options = dict(parse_qsl(url.query))
            return KafkaTopic(self._spark, url.netloc, topic, payload_type, options)
        return FolderTopic(self._spark, location, name, payload_type)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Resolve a name to a Parquet or JDBC table."""
        location = self._location(name)
        if location.startswith(_JDBC):
            url, _, table = (
                location.rpartition("#") if "#" in location else (location, "", name)
            )
            time_column = _TIME_COLUMNS.get(schema)
            aliases = {"timestamp": time_column} if time_column else {}
            return JdbcTable(
                self._spark, url, table, split_by=time_column, aliases=aliases
            )
        return self.folder(name, schema)

    def folder(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> ParquetTable:
        """Resolve a name to a Parquet table. Raise ValueError if its location is not a filesystem path."""
        location = self._location(name)
        if not _is_path(location):
            raise ValueError(f"the location of {name} must be a folder")
        return ParquetTable(self._spark, location, schema, partition_by)

    def load_target(
        self,
        name: str,
        rules: schemas.TableConstraints,
        copy_of: str | None = None,
        divide_if_new: bool = True,
    ) -> Table:
        """Return the target table for a load, seeded from `copy_of` unless its location is overridden."""
        target = self.table(name, rules.schema)
        if isinstance(target, ParquetTable) and not target.commits():
            target = PlainTable(self._spark, target.path, rules, divide_if_new)
        if copy_of and name not in self._deployment.locations:
            target.create(self.read(copy_of))
        return target

    def cursor(self) -> TimestampCursor:
        """Return the cursor that tracks the run's incremental polling progress."""
        return TimestampCursor(self._spark, self._location("cursor"))

    def _location(self, name: str) -> str:
        override = self._deployment.locations.get(name)
        if name not in INPUT_TABLES and name not in INPUT_TOPICS:
            return override or f"{self.work_dir}/{name}"
        location = override or f"{self._data_dir}/{name}.parquet"
        # An output that does not exist yet reads as empty, but a missing input is an error.
        if _is_path(location) and not Folder(self._spark, location).exists():
            raise FileNotFoundError(f"the input {name} is not at {location}")
        return location


def _is_path(location: str) -> bool:
    return not location.startswith((_JDBC, _KAFKA))


def read_input(
    spark: SparkSession, data_dir: str, name: str, deployment: Deployment | None = None
) -> DataFrame:
    """Read an input table or topic from `data_dir` or the deployment's location override."""
    return Catalog(spark, data_dir, deployment).read(name)
