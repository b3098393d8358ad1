"""Analyses of archived readings. Readings with out-of-range values or invalid timestamps are ignored."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Catalog, Deployment, read_input
from furrow.functions.times import HOUR, MINUTE
from furrow.operators.sales.revenue import with_line_revenue
from furrow.operators.sensors import rollups, series


def _readings(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    return read_input(spark, data_dir, "sensor_readings", deployment)


def sensor_hourly_rollup(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Write 'hourly-readings', one row per sensor and hour, for reports that need no single readings."""
    catalog = Catalog(spark, data_dir, deployment)
    table = catalog.folder("hourly-readings")
    table.replace(rollups.compute_hourly_rollup(catalog.read("sensor_readings")))
    return table.read()


def alerts_and_sales_hourly(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Join heat and low-humidity alerts with sales by hour, to show whether weather affects sales."""
    sales = with_line_revenue(
        read_input(spark, data_dir, "sales_transactions", deployment)
    )
    return rollups.join_hourly_alerts_and_sales(
        _readings(spark, data_dir, deployment), sales
    )


def sensor_alert_episodes(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Group consecutive alerts into episodes, with their extreme values and recovery time.

    Only a non-alerting reading ends an episode; a reporting gap does not.
    """
    return series.detect_alert_episodes(_readings(spark, data_dir, deployment))


def sensor_daily_exposure(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    max_hold: timedelta = HOUR,
) -> DataFrame:
    """Compute each sensor's daily duration of high temperature or low humidity.

    Uses elapsed time rather than reading counts, so sensors with different reporting rates are comparable.
    """
    return series.compute_daily_exposure(
        _readings(spark, data_dir, deployment), max_hold
    )


def sensor_reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    factor: float = 3,
    min_gap: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Detect outages relative to each sensor's typical reporting interval."""
    return series.detect_reporting_gaps(
        _readings(spark, data_dir, deployment), factor, min_gap
    )


def sensor_stuck_probes(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    min_readings: int = 4,
    min_duration: timedelta = HOUR,
) -> DataFrame:
    """Detect periods in which a sensor was stuck at a constant temperature and could have missed alerts."""
    return series.detect_stuck_sensors(
        _readings(spark, data_dir, deployment), min_readings, min_duration
    )


def sensor_spikes(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    min_jump: float = 5.0,
) -> DataFrame:
    """Detect isolated temperature spikes and flag those that triggered a false heat alert."""
    return series.detect_spikes(_readings(spark, data_dir, deployment), min_jump)


def sensor_resample(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    step: timedelta = 15 * MINUTE,
    max_gap: timedelta = 2 * HOUR,
) -> DataFrame:
    """Resample all sensors to a common fixed-interval time grid so that they can be compared.

    Gaps of up to `max_gap` are linearly interpolated; longer gaps are left unfilled.
    """
    return series.resample(_readings(spark, data_dir, deployment), step, max_gap)


def sensor_smoothed_alerts(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    weight: float = 0.25,
) -> DataFrame:
    """Apply the alert rule to exponentially smoothed measurements to reduce alerts caused by noise."""
    return series.compute_smoothed_alerts(
        _readings(spark, data_dir, deployment), weight
    )
