"""Streaming jobs over individual readings: alerts, deduplication, latest state and baseline deviations."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.readings import (
    MAX_TEMPERATURE,
    MIN_HUMIDITY,
    is_alert,
    is_valid_reading,
)
from furrow.operators.ranking import get_latest_per_key
from furrow.operators.sensors.alerts import sensor_alerts
from furrow.operators.sensors.records import (
    drop_empty_readings,
    parse_json_readings,
    encode_json_readings,
)
from furrow.operators.sensors.rollups import (
    MEASURES,
    detect_baseline_deviations,
    compute_temperature_baselines,
)
from furrow.schemas import READING_COLUMNS
from furrow.sources.tables import ParquetTable, Table
from furrow.sources.topics import Topic
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.sinks import append_sink, upsert_sink

ALERT_TOPIC = "sensor-alerts"
DEVIATIONS_SCHEMA = "sensor_id string, ts_ms bigint, temperature float, z_score double"


def start_alerts(
    telemetry: DataFrame,
    topic: Topic,
    launch: LaunchConfig,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> Job:
    """Publish every reading that breaches the temperature or humidity threshold, keyed by sensor."""
    records = encode_json_readings(
        sensor_alerts(drop_empty_readings(telemetry), max_temperature, min_humidity)
    )
    return replace(
        append_sink(records, topic, launch, "alerts"),
        output=lambda: parse_json_readings(topic.read()),
    )


def start_dedup(telemetry: DataFrame, output: Table, launch: LaunchConfig) -> Job:
    """Deduplicate and append readings that have a sensor ID and timestamp, however late the duplicates arrive.

    `dropDuplicates` would shuffle all duplicates of a reading to one task. An aggregation combines them on
    the map side first; a reading is new if it was first and last seen in the same batch.
    """
    deduplicated = (
        telemetry.dropna(subset=["sensor_id", "ts_ms"])
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*READING_COLUMNS)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            # Grouping normalizes -0.0 to 0.0, so take the original values from one of the duplicates.
            *(F.min(measure).alias(f"_sent_{measure}") for measure in MEASURES),
        )
        .withColumns({measure: F.col(f"_sent_{measure}") for measure in MEASURES})
    )

    def append_new_readings(batch: DataFrame, label: str) -> None:
        output.append(batch.filter("_is_new").select(*READING_COLUMNS), label)

    return Job(
        [launch.start("dedup", deduplicated, append_new_readings, "update")],
        output.read,
    )


def start_latest_state(
    telemetry: DataFrame, output: ParquetTable, launch: LaunchConfig
) -> Job:
    """Maintain each sensor's latest valid reading by `ts_ms`, with an `in_alert` flag."""
    order_by = ["ts_ms", "arrived_at", *MEASURES]
    latest = get_latest_per_key(
        telemetry.filter(is_valid_reading()).select("sensor_id", *order_by),
        ["sensor_id"],
        order_by,
    )
    state = latest.drop("arrived_at").withColumn("in_alert", is_alert())
    return upsert_sink(state, ["sensor_id"], output, launch, "latest-state")


def start_baseline_deviations(
    telemetry: DataFrame,
    archive: DataFrame,
    output: Table,
    launch: LaunchConfig,
    max_z_score: float,
) -> Job:
    """Append readings that deviate from the temperature baseline for their sensor and hour of day.

    Baselines are computed from `archive` on the first run and persisted, so scoring is consistent across restarts.
    """
    baseline_table = launch.state(telemetry.sparkSession, "baselines")
    baseline_table.create(compute_temperature_baselines(archive))
    baselines = baseline_table.read()

    def append_deviations(batch: DataFrame, label: str) -> None:
        output.append(detect_baseline_deviations(batch, baselines, max_z_score), label)

    return Job(
        [
            launch.start(
                "deviations", telemetry.filter(is_valid_reading()), append_deviations
            )
        ],
        output.read,
    )
