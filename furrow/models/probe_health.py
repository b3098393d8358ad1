"""Baseline models of probe behaviour for drift and anomaly detection."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label, is_true
from furrow.functions.readings import is_alert, is_valid_reading
from furrow.functions.times import DAY, HOUR, to_millis, part_of_day
from furrow.kernels.numeric import fit_huber_line
from furrow.operators.joins import join_lookup
from furrow.operators.sensors.rollups import MEASURES, with_hour_start
from furrow.session import materialize

# The anomaly model is fitted separately for each time-of-day bucket (phase) of this length.
_PHASE_DURATION = 3 * HOUR

# A sensor's covariance is shrunk toward a fleet prior weighted as this many readings, and the squared
# probe resolution is added to every variance. Both keep short or constant histories usable.
_FLEET_PRIOR_WEIGHT = 10
_MIN_VARIANCE = 0.25

_COVARIANCE_FIELDS = ("temperature_variance", "humidity_variance", "covariance")


def fit_drift(readings: DataFrame, min_hours: int) -> DataFrame:
    """Fit a robust linear trend to each sensor's hourly offset from the fleet's mean temperature.

    Each fit uses one point per hour, however many readings the sensor sends. Valid readings span at most
    100 years, so both the input to a fit and the broadcast fleet means stay under a million rows.
    """
    day_ms = to_millis(DAY)

    @F.pandas_udf("intercept double, drift_per_day double")
    def fit_line(times: pd.Series, offsets: pd.Series) -> pd.DataFrame:
        coefficients = [
            fit_huber_line((ms - ms[0]) / day_ms, offset)
            for ms, offset in zip(times, offsets)
        ]
        return pd.DataFrame(coefficients, columns=["intercept", "drift_per_day"])

    by_hour = with_hour_start(readings).groupBy(
        "sensor_id", F.unix_millis("hour_start").alias("ms")
    )
    sensor_means = materialize(by_hour.agg(F.mean("temperature").alias("_own")))
    fleet_means = sensor_means.groupBy("ms").agg(F.mean("_own").alias("_fleet"))
    point = F.struct("ms", (F.col("_own") - F.col("_fleet")).alias("offset"))
    return (
        sensor_means.join(F.broadcast(fleet_means), "ms")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("hour_count"),
            F.sort_array(F.collect_list(point)).alias("_points"),
        )
        .where(F.col("hour_count") >= min_hours)
        .withColumn("_line", fit_line("_points.ms", "_points.offset"))
        .select("sensor_id", "hour_count", "_line.*")
    )


def _with_phase(readings: DataFrame) -> DataFrame:
    return readings.where(is_valid_reading()).withColumn(
        "phase", part_of_day("ts_ms", _PHASE_DURATION)
    )


def _aggregate_moments() -> Column:
    return F.struct(
        F.count("*").alias("readings"),
        *(F.mean(measure).alias(measure) for measure in MEASURES),
        *(F.var_pop(measure).alias(f"{measure}_variance") for measure in MEASURES),
        F.covar_pop(*MEASURES).alias("covariance"),
    )


def _shrink_to_fleet(field: str) -> Column:
    count = F.col("_own.readings")
    estimate = F.col(f"_own.{field}")
    prior = F.col(f"_typical.{field}")
    return F.coalesce(
        (count * estimate + _FLEET_PRIOR_WEIGHT * prior)
        / (count + _FLEET_PRIOR_WEIGHT),
        f"_fleet.{field}",
    )


def _mahalanobis_distance() -> Column:
    temp_diff, humidity_diff = (
        F.col(measure) - F.coalesce(f"_own.{measure}", f"_fleet.{measure}")
        for measure in MEASURES
    )
    temp_var, humidity_var = (
        _shrink_to_fleet(f"{measure}_variance") + _MIN_VARIANCE for measure in MEASURES
    )
    covariance = _shrink_to_fleet("covariance")
    numerator = (
        humidity_var * temp_diff**2
        - 2 * covariance * temp_diff * humidity_diff
        + temp_var * humidity_diff**2
    )
    return F.sqrt(numerator / (temp_var * humidity_var - covariance**2))


def score_anomalies(
    archive: DataFrame, telemetry: DataFrame, false_alarm_rate: float
) -> DataFrame:
    """Score each valid new reading against its sensor's baseline joint distribution for that time of day.

    The model is a bivariate Gaussian per sensor and three-hour phase, and `score` is the
    Mahalanobis distance from it, so a pair of values can be anomalous although each alone is common.
    `model` is 'sensor', falling back to 'fleet' if the sensor has no history, or 'none' if no sensor has any.
    """
    history = _with_phase(archive)
    sensor_stats = materialize(
        history.groupBy("sensor_id", "phase").agg(_aggregate_moments().alias("_own"))
    )
    prior_covariance = F.struct(
        *(F.mean(f"_own.{field}").alias(field) for field in _COVARIANCE_FIELDS)
    )
    fleet_stats = (
        history.groupBy("phase")
        .agg(_aggregate_moments().alias("_fleet"))
        .join(
            sensor_stats.groupBy("phase").agg(prior_covariance.alias("_typical")),
            "phase",
        )
    )
    model = first_matching_label(
        {"sensor": F.isnotnull("_own"), "fleet": F.isnotnull("_fleet")},
        otherwise="none",
    )
    threshold = math.sqrt(-2 * math.log(false_alarm_rate))
    return (
        join_lookup(
            _with_phase(telemetry), sensor_stats, ["sensor_id", "phase"], "left"
        )
        # Safe to broadcast: there is only one row per phase of the day.
        .join(F.broadcast(fleet_stats), "phase", "left")
        .withColumns({"model": model, "score": _mahalanobis_distance()})
        .select("sensor_id", "ts_ms", "arrived_at", *MEASURES, "model", "score")
        .withColumns(
            {"is_anomaly": is_true(F.col("score") > threshold), "is_alert": is_alert()}
        )
    )
