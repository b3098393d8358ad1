"""Streaming jobs over sensor telemetry. None of them drops late readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Catalog, Deployment
from furrow.functions.readings import MAX_TEMPERATURE, MIN_HUMIDITY
from furrow.functions.times import HOUR, MINUTE
from furrow.schemas import RAW_READINGS_SCHEMA
from furrow.streaming import incidents, sensors

_INPUT = "sensor_telemetry"


def sensor_alert_stream(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Publish every reading that is too hot or too dry to 'sensor-alerts'.

    An alert is the reading itself, as JSON keyed by sensor. The device's own status plays no part.
    """
    catalog = Catalog(spark, data_dir, deployment)
    alert_topic = catalog.topic(sensors.ALERT_TOPIC, "string")
    return sensors.start_alerts(
        catalog.stream(_INPUT),
        alert_topic,
        catalog.launch,
        max_temperature,
        min_humidity,
    ).result()


def stream_sensor_dedup(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Deduplicate the telemetry stream, writing each reading to 'distinct-readings' once."""
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.table("distinct-readings", RAW_READINGS_SCHEMA)
    return sensors.start_dedup(catalog.stream(_INPUT), output, catalog.launch).result()


def stream_sensor_latest_state(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Maintain each sensor's latest reading and alert flag in 'latest-readings'."""
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.folder("latest-readings")
    return sensors.start_latest_state(
        catalog.stream(_INPUT), output, catalog.launch
    ).result()


def stream_baseline_deviation(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_z: float = 4.0,
) -> DataFrame:
    """Append temperature outliers to 'deviations', using a per-sensor, per-hour baseline from the archive."""
    catalog = Catalog(spark, data_dir, deployment)
    archive = catalog.read("sensor_readings")
    output = catalog.table("deviations", sensors.DEVIATIONS_SCHEMA)
    return sensors.start_baseline_deviations(
        catalog.stream(_INPUT), archive, output, catalog.launch, max_z
    ).result()


def stream_alert_sessions(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    gap: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Sessionize each sensor's alerts into 'sessions'. A session ends after `gap` without an alert."""
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.folder("sessions")
    return incidents.start_alert_sessions(
        catalog.stream(_INPUT), output, catalog.launch, gap
    ).result()


def stream_alert_cooldown(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    cooldown: timedelta = HOUR,
) -> DataFrame:
    """Maintain 'notifications', throttled to one per sensor per `cooldown`, with an alert count for each."""
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.folder("notifications")
    return incidents.start_alert_cooldown(
        catalog.stream(_INPUT), output, catalog.launch, cooldown
    ).result()


def stream_silent_sensors(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    silence: timedelta = 2 * HOUR,
) -> DataFrame:
    """Track sensors that were inactive for the `silence` timeout, and when they resumed, in 'silences'.

    The clock advances with fleet-wide arrival times, so a sensor that never reports again is still detected.
    """
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.folder("silences")
    return incidents.start_inactivity_detection(
        catalog.stream(_INPUT), output, catalog.launch, silence
    ).result()


def stream_alert_confirmation(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    within: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Maintain 'confirmations', matching each alert to the critical device status that confirms it, if any."""
    catalog = Catalog(spark, data_dir, deployment)
    output = catalog.folder("confirmations")
    return incidents.start_alert_confirmation(
        catalog.stream(_INPUT), output, catalog.launch, within
    ).result()
