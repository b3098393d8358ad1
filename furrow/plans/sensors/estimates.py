"""Models of the sensor fleet. Training and scoring use valid readings only."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Deployment, read_input
from furrow.models import climate, probe_health, sensor_classifiers

TRAIN_BEFORE = datetime(2026, 6, 6, tzinfo=UTC)


def _readings(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    return read_input(spark, data_dir, "sensor_readings", deployment)


def approx_similar_sensors(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Find each sensor's nearest neighbors by daily profile, for use as fallbacks if it fails."""
    return climate.find_similar_sensors(_readings(spark, data_dir, deployment), count)


def sensor_climate_clusters(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster sensors into climate zones so that alert thresholds can be set per zone."""
    return climate.cluster_sensors_by_climate(
        _readings(spark, data_dir, deployment), clusters, seed
    )


def sensor_drift_fit(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    min_hours: int = 48,
) -> DataFrame:
    """Estimate each sensor's drift from the fleet in degrees per day, using a fit that is robust to spikes."""
    return probe_health.fit_drift(_readings(spark, data_dir, deployment), min_hours)


def sensor_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    false_alarm_rate: float = 1e-4,
) -> DataFrame:
    """Score each valid new reading for anomalies, including those within the alert thresholds.

    `false_alarm_rate` is the expected fraction of readings flagged if they follow the archive's distribution.
    """
    telemetry = read_input(spark, data_dir, "sensor_telemetry", deployment)
    return probe_health.score_anomalies(
        _readings(spark, data_dir, deployment), telemetry, false_alarm_rate
    )


def alert_early_warning(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Return the predicted risk that a non-alerting sensor alerts within the next hour, with the actual outcome."""
    return sensor_classifiers.predict_alert_risk(
        _readings(spark, data_dir, deployment), train_before
    )


def sensor_status_model(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
    seed: int = 0,
) -> DataFrame:
    """Predict a reading's status from its measurements, to impute invalid statuses and flag inconsistent ones."""
    return sensor_classifiers.predict_status(
        _readings(spark, data_dir, deployment), train_before, seed
    )
