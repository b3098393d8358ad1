"""Threshold alerts on raw telemetry, and reports for tuning the thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label
from furrow.functions.readings import (
    MAX_TEMPERATURE,
    MIN_HUMIDITY,
    is_alert,
    is_dry,
    is_hot,
)
from furrow.schemas import STATUSES


def sensor_alerts(
    readings: DataFrame,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> DataFrame:
    """Filter to readings above `max_temperature` or below `min_humidity`. Supports streaming DataFrames."""
    return readings.filter(is_alert(max_temperature, min_humidity))


def compare_status_to_alerts(telemetry: DataFrame) -> DataFrame:
    """Count readings and distinct sensors for each combination of device-reported status and alert kind."""
    status = F.col("status")
    too_hot = is_hot()
    too_dry = is_dry()
    status_group = (
        F.when(status.isNull(), "missing")
        .when(status.isin(*STATUSES), status)
        .otherwise("other")
    )
    alert_kind = first_matching_label(
        {"both": too_hot & too_dry, "hot": too_hot, "dry": too_dry}, otherwise="none"
    )
    return telemetry.groupBy(
        status_group.alias("status_group"), alert_kind.alias("alert_kind")
    ).agg(
        F.count("*").alias("readings"), F.count_distinct("sensor_id").alias("sensors")
    )


def _build_severity_histogram(
    telemetry: DataFrame,
    max_temperatures: Sequence[float],
    min_humidities: Sequence[float],
) -> DataFrame:
    """Count readings by severity and sensors by their maximum severity.

    Severity is the number of temperature (`heat`) and humidity (`drought`) thresholds breached.
    """
    severities = telemetry.select(
        "sensor_id",
        sum(is_hot(threshold).cast("int") for threshold in max_temperatures).alias(
            "_heat"
        ),
        sum(is_dry(threshold).cast("int") for threshold in min_humidities).alias(
            "_drought"
        ),
    )
    # Grouping sets produce the per-severity and per-sensor rows in a single pass.
    counts = severities.groupingSets(
        [["_heat", "_drought"], ["sensor_id"]], *severities.columns
    ).agg(
        F.max("_heat").alias("heat"),
        F.max("_drought").alias("drought"),
        F.count("*").alias("_readings"),
    )
    return counts.groupBy("heat", "drought").agg(
        F.sum(F.when(F.isnotnull("_heat"), F.col("_readings"))).alias("alerts"),
        F.count("sensor_id").alias("sensors"),
    )


def sweep_thresholds(
    telemetry: DataFrame,
    max_temperatures: Sequence[float],
    min_humidities: Sequence[float],
) -> DataFrame:
    """Count alerts and affected sensors for every pair of temperature and humidity thresholds.

    To avoid evaluating every reading against every pair, the counts are derived from a histogram
    whose size depends only on the number of thresholds.
    """
    temperature_thresholds = sorted(set(max_temperatures))
    humidity_thresholds = sorted(set(min_humidities), reverse=True)
    # Add an empty bin so that every threshold pair appears even if there are no readings.
    empty_bin = telemetry.sparkSession.range(1).select()
    is_breach = (F.col("heat") > F.col("_heat_allowed")) | (
        F.col("drought") > F.col("_drought_allowed")
    )
    return (
        _build_severity_histogram(
            telemetry, temperature_thresholds, humidity_thresholds
        )
        .unionByName(empty_bin, allowMissingColumns=True)
        .select(
            "*",
            F.posexplode(F.lit(temperature_thresholds)).alias(
                "_heat_allowed", "max_temperature"
            ),
        )
        .select(
            "*",
            F.posexplode(F.lit(humidity_thresholds)).alias(
                "_drought_allowed", "min_humidity"
            ),
        )
        .groupBy("max_temperature", "min_humidity")
        .agg(
            *(
                F.sum(F.when(is_breach, F.col(name))).alias(name)
                for name in ("alerts", "sensors")
            )
        )
        .fillna(0, ["alerts", "sensors"])
    )
