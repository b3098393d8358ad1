"""Batch reports on raw telemetry, including invalid and duplicate readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Deployment, read_input
from furrow.operators.constraints import check_constraints
from furrow.operators.sensors import alerts, quality, rollups
from furrow.schemas import READING_CONSTRAINTS


def _read_telemetry(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    return read_input(spark, data_dir, "sensor_telemetry", deployment)


def sensor_constraint_check(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Cast each reading to the archive schema and flag the table constraints it violates."""
    return check_constraints(
        _read_telemetry(spark, data_dir, deployment), READING_CONSTRAINTS
    )


def sensor_quality_profile(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Count missing and invalid values per field and day, to help detect faulty producers."""
    return quality.profile_data_quality(_read_telemetry(spark, data_dir, deployment))


def telemetry_lateness_profile(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Profile late and out-of-order arrivals to help choose a watermark."""
    return quality.profile_lateness(_read_telemetry(spark, data_dir, deployment))


def sensor_status_vs_alerts(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Compare the device-reported status with the alert rule, reporting matches and mismatches."""
    return alerts.compare_status_to_alerts(_read_telemetry(spark, data_dir, deployment))


def alert_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_temperatures: Sequence[float] = range(30, 41),
    min_humidities: Sequence[float] = (10, 15, 20, 25, 30),
) -> DataFrame:
    """Count alerts and alerting sensors over a grid of candidate thresholds, for tuning the alert rule."""
    return alerts.sweep_thresholds(
        _read_telemetry(spark, data_dir, deployment), max_temperatures, min_humidities
    )


def approx_sensor_quantiles(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Compute approximate quantiles of each sensor's measurements, for setting per-sensor thresholds."""
    return rollups.estimate_sensor_quantiles(
        _read_telemetry(spark, data_dir, deployment)
    )
