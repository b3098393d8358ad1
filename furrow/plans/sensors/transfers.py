"""Jobs that load and publish readings between the sensor topic and the archive."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import Catalog, Deployment
from furrow.functions.readings import MAX_TEMPERATURE, MIN_HUMIDITY, is_alert
from furrow.operators.avro_migration import migrate_avro_records
from furrow.operators.records import compact_records, drop_null_records
from furrow.operators.sensors.records import (
    FLOAT_HUMIDITY_SCHEMA_ID,
    decode_avro_readings,
)
from furrow.schemas import READING_COLUMNS, READING_CONSTRAINTS, RECORD_ID_COLUMNS
from furrow.streaming.flows import start_sensor_flow
from furrow.streaming.loading import InsertOnlyLoader, quarantine_schema
from furrow.streaming.publishing import start_frame_relay, start_reading_publisher
from furrow.streaming.recovery import load_and_recover
from furrow.streaming.sensors import ALERT_TOPIC

_TOPIC = "sensor_records"

# Default target schema for the sensor topic migration: widens measurements to double and adds a site field.
SITED_READING_SCHEMA = {
    "type": "record",
    "name": "SitedReading",
    "fields": [
        {"name": "timestamp", "type": "long"},
        {"name": "sensor_id", "type": "string"},
        {"name": "temperature", "type": "double"},
        {"name": "humidity", "type": "double"},
        {"name": "status", "type": "string"},
        {"name": "site", "type": "string", "default": "unknown"},
    ],
}


def _read_decoded_stream(catalog: Catalog) -> DataFrame:
    return decode_avro_readings(
        drop_null_records(catalog.stream(_TOPIC)), catalog.layouts(_TOPIC)
    )


def _to_hex_frames(records: DataFrame) -> DataFrame:
    return records.select(
        *RECORD_ID_COLUMNS, "record_key", F.hex("payload").alias("payload_hex")
    )


def sensor_avro_decode(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Decode the sensor topic into typed columns, with a failure reason for each undecodable frame."""
    catalog = Catalog(spark, data_dir, deployment)
    decoded = decode_avro_readings(catalog.read(_TOPIC), catalog.layouts(_TOPIC))
    return decoded.select(*RECORD_ID_COLUMNS, "outcome", "schema_id", *READING_COLUMNS)


def sensor_avro_publish(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    topic: str = "sensor-telemetry",
    schema_id: int = FLOAT_HUMIDITY_SCHEMA_ID,
) -> DataFrame:
    """Publish the telemetry as keyed Avro frames; incomplete readings go to 'rejects'.

    Subsequent runs in the same work directory publish only newly arrived files.
    """
    catalog = Catalog(spark, data_dir, deployment)
    readings = catalog.stream("sensor_telemetry")
    rejects_table = catalog.table("rejects")
    published = start_reading_publisher(
        readings, catalog.topic(topic), rejects_table, catalog.launch, schema_id
    ).result()
    return published.select(
        "topic", "record_key", "arrived_at", F.hex("payload").alias("payload_hex")
    )


def sensor_alerts_topic_to_topic(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Forward each Avro record that is too hot or too dry to 'sensor-alerts', with its key and frame unchanged.

    Nothing is archived. Unreadable frames go to 'set-aside'.
    """
    catalog = Catalog(spark, data_dir, deployment)
    decoded = _read_decoded_stream(catalog)
    alert_condition = is_alert(max_temperature, min_humidity)
    job = start_frame_relay(
        decoded,
        alert_condition,
        catalog.topic(ALERT_TOPIC),
        catalog.table("set-aside"),
        catalog.launch,
    )
    return _to_hex_frames(job.result())


def sensor_schema_migration(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    topic: str = "sensor-readings-migrated",
    schema: str | dict = SITED_READING_SCHEMA,
    schema_id: int = 101,
) -> DataFrame:
    """Republish the sensor topic with a new Avro schema, so that consumers only need to support one schema.

    Keys and tombstones are preserved, and undecodable frames go to 'set-aside'. `schema` is an Avro schema
    as a JSON string or dict. A schema incompatible with the input is rejected before anything is written.
    """
    catalog = Catalog(spark, data_dir, deployment)
    schema_json = schema if isinstance(schema, str) else json.dumps(schema)
    migrated = migrate_avro_records(
        catalog.stream(_TOPIC), catalog.layouts(_TOPIC), schema_json, schema_id
    )
    job = start_frame_relay(
        migrated,
        F.lit(True),
        catalog.topic(topic),
        catalog.table("set-aside"),
        catalog.launch,
    )
    return _to_hex_frames(job.result())


def sensor_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    first_schema_ids: Sequence[int] = (1,),
) -> DataFrame:
    """Load 'archive' using only `first_schema_ids`, then replay just the 'quarantine' records with all schemas.

    Each record with a payload is labeled 'loaded', 'recovered', 'unreadable', 'unstorable' or 'duplicate'.
    Only the last three remain in quarantine.
    """
    catalog = Catalog(spark, data_dir, deployment)
    records = catalog.stream(_TOPIC)
    layouts = catalog.layouts(_TOPIC)
    archive = catalog.load_target(
        "archive", READING_CONSTRAINTS, copy_of="sensor_readings"
    )
    quarantine = catalog.folder("quarantine", quarantine_schema(READING_CONSTRAINTS))
    initial_layouts = {schema_id: layouts[schema_id] for schema_id in first_schema_ids}
    return load_and_recover(
        records, archive, quarantine, initial_layouts, layouts, catalog.launch
    )


def sensor_topic_compaction(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Compact the sensor topic into 'compacted', keeping the latest record per key and dropping deleted keys."""
    catalog = Catalog(spark, data_dir, deployment)
    compacted_table = catalog.folder("compacted")
    compacted_table.replace(compact_records(catalog.read(_TOPIC)))
    return compacted_table.read().select(
        "record_key",
        *RECORD_ID_COLUMNS,
        "arrived_at",
        F.hex("payload").alias("payload_hex"),
    )


def sensor_topic_to_table(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Load the sensor topic into 'archive', a copy of the readings table; rejected records go to 'quarantine'.

    Implausible values are stored; only records that violate the table's type or key constraints are rejected.
    If a location is configured for 'archive', that table must already exist with the expected columns.
    """
    catalog = Catalog(spark, data_dir, deployment)
    decoded = _read_decoded_stream(catalog)
    archive = catalog.load_target(
        "archive", READING_CONSTRAINTS, copy_of="sensor_readings"
    )
    return (
        InsertOnlyLoader(archive, catalog.table("quarantine"), READING_CONSTRAINTS)
        .start(decoded, catalog.launch)
        .result()
    )


def sensor_archive_and_alerts(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Run the full sensor pipeline: decode the topic, load 'archive', publish alerts, and report record routing.

    A reading rejected by the archive goes to 'quarantine' but can still trigger an alert.
    """
    catalog = Catalog(spark, data_dir, deployment)
    job = start_sensor_flow(
        decoded=_read_decoded_stream(catalog),
        archive=catalog.load_target("archive", READING_CONSTRAINTS),
        alerts=catalog.topic(ALERT_TOPIC, "string"),
        quarantine=catalog.table("quarantine", quarantine_schema(READING_CONSTRAINTS)),
        launch=catalog.launch,
        max_temperature=max_temperature,
        min_humidity=min_humidity,
    )
    return job.result()
