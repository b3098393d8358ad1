"""Time series analysis of each sensor's valid readings. Assumes one reading per sensor and `ts_ms`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div, floor_to
from furrow.functions.readings import (
    MAX_TEMPERATURE,
    MIN_HUMIDITY,
    is_alert,
    is_dry,
    is_hot,
    is_valid_reading,
)
from furrow.functions.times import DAY, to_millis
from furrow.operators.joins import join_lookup
from furrow.operators.sensors.rollups import MEASURES
from furrow.operators.sequences import Sequences, compute_lower_median
from furrow.operators.smoothing import apply_ema
from furrow.session import materialize


def _build_sensor_sequences(readings: DataFrame, *columns: Column | str) -> Sequences:
    valid_readings = readings.filter(is_valid_reading()).select(
        "sensor_id", "ts_ms", *columns
    )
    return Sequences.of(valid_readings, ["sensor_id"], ["ts_ms"])


def _run_aggregates() -> dict[str, Column]:
    return {
        "start_ms": F.min("ts_ms"),
        "end_ms": F.max("ts_ms"),
        "readings": F.count("*"),
    }


def detect_alert_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive alerts, with their maximum temperature, minimum humidity and recovery timestamp."""
    aggregates = _run_aggregates() | {
        "max_temperature": F.max("temperature"),
        "min_humidity": F.min("humidity"),
    }
    runs = _build_sensor_sequences(
        readings, *MEASURES, is_alert().alias("_is_alert")
    ).runs("_is_alert", **aggregates)
    return runs.filter("_is_alert").select(
        "sensor_id", *aggregates, F.col("next_start").alias("recovered_ms")
    )


def detect_stuck_sensors(
    readings: DataFrame, min_readings: int, min_duration: timedelta
) -> DataFrame:
    """Find runs of identical temperatures that have at least `min_readings` and last at least `min_duration`."""
    aggregates = _run_aggregates()
    is_stuck = (F.col("readings") >= min_readings) & (
        F.col("end_ms") - F.col("start_ms") >= to_millis(min_duration)
    )
    runs = _build_sensor_sequences(readings, "temperature").runs(
        "temperature", **aggregates
    )
    return runs.filter(is_stuck).select("sensor_id", *aggregates, "temperature")


def detect_spikes(readings: DataFrame, threshold: float) -> DataFrame:
    """Find readings more than `threshold` degrees from the median of a centered five-reading window."""
    # Each row forms a window with the next four rows, and the middle reading is the one tested.
    lead_columns = {
        f"_temperature_{offset}": ("temperature", offset) for offset in range(5)
    }
    windows = (
        _build_sensor_sequences(readings, "temperature")
        .shifted(_middle_ms=("ts_ms", 2), **lead_columns)
        .rows
    )
    deviation = F.abs(
        F.col("temperature").cast("double") - F.col("median_temperature").cast("double")
    )
    return (
        windows.filter(F.isnotnull("_temperature_4"))
        .select(
            "sensor_id",
            F.col("_middle_ms").alias("ts_ms"),
            F.col("_temperature_2").alias("temperature"),
            F.get(F.sort_array(F.array(*lead_columns)), 2).alias("median_temperature"),
        )
        .filter(deviation > threshold)
        .withColumn("false_alert", is_hot() & ~is_hot(column="median_temperature"))
    )


def detect_reporting_gaps(
    readings: DataFrame, factor: float, min_gap: timedelta
) -> DataFrame:
    """Find gaps between readings longer than both `min_gap` and `factor` times the sensor's median interval."""
    interval_ms = F.col("_length")
    intervals = (
        _build_sensor_sequences(readings)
        .shifted(_next_ms=("ts_ms", 1))
        .rows.withColumn("_length", F.col("_next_ms") - F.col("ts_ms"))
        .filter(interval_ms.isNotNull())
    )
    # Short intervals are only needed for the median, so aggregate them by length before materializing.
    gap_start = F.when(interval_ms > to_millis(min_gap), F.col("ts_ms")).alias(
        "start_ms"
    )
    interval_counts = materialize(
        intervals.groupBy("sensor_id", "_length", gap_start).count()
    )
    medians = compute_lower_median(
        interval_counts, ["sensor_id"], "_length", weight="count"
    )
    median_intervals = materialize(
        medians.select("sensor_id", F.col("median").alias("usual_ms"))
    )
    return (
        join_lookup(
            interval_counts.filter(F.isnotnull("start_ms")),
            median_intervals,
            ["sensor_id"],
        )
        .filter(interval_ms > factor * F.col("usual_ms"))
        .select(
            "sensor_id",
            "start_ms",
            (F.col("start_ms") + interval_ms).alias("end_ms"),
            "usual_ms",
        )
    )


def compute_daily_exposure(readings: DataFrame, max_hold: timedelta) -> DataFrame:
    """Compute the time covered by readings and the time spent too hot or too dry, per sensor and UTC date.

    Each reading is carried forward until the next one, for at most `max_hold`.
    """
    day_ms = to_millis(DAY)
    start_ms = F.col("ts_ms")
    end_ms = F.col("_end_ms")
    epoch_day = F.col("_day_no")
    duration_ms = F.col("_held_ms")
    series = _build_sensor_sequences(
        readings, is_hot().alias("_is_hot"), is_dry().alias("_is_dry")
    ).shifted(_next_ms=("ts_ms", 1))
    return (
        series.rows.withColumn(
            "_end_ms", F.least("_next_ms", start_ms + to_millis(max_hold))
        )
        .withColumn(
            "_day_no",
            F.explode(
                F.sequence(floor_div(start_ms, day_ms), floor_div(end_ms - 1, day_ms))
            ),
        )
        .withColumn(
            "_held_ms",
            F.least(end_ms, (epoch_day + 1) * day_ms)
            - F.greatest(start_ms, epoch_day * day_ms),
        )
        .filter(duration_ms > 0)
        .groupBy(
            "sensor_id",
            F.date_from_unix_date(epoch_day.cast("int")).alias("reading_date"),
        )
        .agg(
            F.sum(duration_ms).alias("covered_ms"),
            F.sum(F.when(F.col("_is_hot"), duration_ms).otherwise(0)).alias("hot_ms"),
            F.sum(F.when(F.col("_is_dry"), duration_ms).otherwise(0)).alias("dry_ms"),
        )
    )


def resample(readings: DataFrame, step: timedelta, max_gap: timedelta) -> DataFrame:
    """Resample measures at multiples of `step`, interpolating linearly between readings at most `max_gap` apart."""
    current_ms = F.col("ts_ms")
    next_ms = F.col("_next_ts_ms")
    grid_ms = F.col("grid_ms")
    series = _build_sensor_sequences(
        readings, *(F.col(measure).cast("double") for measure in MEASURES)
    )
    pairs = series.shifted(
        **{f"_next_{name}": (name, 1) for name in ("ts_ms", *MEASURES)}
    ).rows

    # Each reading generates the grid points from its own timestamp (inclusive) to the next reading's (exclusive).
    range_start_ms = floor_to(current_ms + (to_millis(step) - 1), to_millis(step))
    range_end_ms = F.when(
        next_ms - current_ms <= to_millis(max_gap), next_ms - 1
    ).otherwise(current_ms)
    is_interpolated = grid_ms != current_ms
    fraction = (grid_ms - current_ms) / (next_ms - current_ms)

    def interpolate(measure: str) -> Column:
        value = F.col(measure)
        next_value = F.col(f"_next_{measure}")
        return (
            F.when(is_interpolated, value + (next_value - value) * fraction)
            .otherwise(value)
            .alias(measure)
        )

    return (
        pairs.filter(range_start_ms <= range_end_ms)
        .withColumn(
            "grid_ms",
            F.explode(F.sequence(range_start_ms, range_end_ms, F.lit(to_millis(step)))),
        )
        .select(
            "sensor_id",
            "grid_ms",
            *map(interpolate, MEASURES),
            is_interpolated.alias("interpolated"),
        )
    )


def compute_smoothed_alerts(readings: DataFrame, weight: float) -> DataFrame:
    """Smooth the measures with an exponential moving average and apply the alert thresholds to the result.

    `weight` is the smoothing factor, i.e. the weight of the latest reading.
    """
    series = _build_sensor_sequences(
        readings,
        *(
            F.col(measure).cast("double").alias(f"smooth_{measure}")
            for measure in MEASURES
        ),
    )
    smoothed = apply_ema(series, ["smooth_temperature", "smooth_humidity"], weight)
    # Round so that floating-point error cannot trigger an alert for a series exactly at a threshold.
    is_breach = (F.round("smooth_temperature", 6) > MAX_TEMPERATURE) | (
        F.round("smooth_humidity", 6) < MIN_HUMIDITY
    )
    return smoothed.withColumn("smooth_alert", is_breach)
