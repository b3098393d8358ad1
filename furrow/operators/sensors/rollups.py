"""Aggregations of valid readings by sensor and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_to
from furrow.functions.readings import is_alert, is_dry, is_hot, is_valid_reading
from furrow.functions.times import HOUR, to_millis, part_of_day, period_start
from furrow.operators.joins import join_lookup

MEASURES = ("temperature", "humidity")

# An accuracy of 1000 bounds each estimate's rank error at 0.1%.
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_PERCENTILE_ACCURACY = 1000


def with_hour_start(readings: DataFrame) -> DataFrame:
    """Filter to valid readings and add `hour_start`, the timestamp truncated to the UTC hour."""
    hour_start = F.timestamp_millis(floor_to(F.col("ts_ms"), to_millis(HOUR)))
    return readings.filter(is_valid_reading()).withColumn("hour_start", hour_start)


def compute_hourly_rollup(readings: DataFrame) -> DataFrame:
    """Compute reading and alert counts and the min, max and mean of each measure per sensor and hour."""
    aggregates = (
        agg_func(measure).alias(f"{name}_{measure}")
        for measure in MEASURES
        for name, agg_func in (("min", F.min), ("max", F.max), ("mean", F.mean))
    )
    return (
        with_hour_start(readings)
        .groupBy("sensor_id", "hour_start")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_alert()).alias("alerts"),
            *aggregates,
        )
    )


def join_hourly_alerts_and_sales(readings: DataFrame, sales: DataFrame) -> DataFrame:
    """Combine hourly counts of reporting, hot and dry sensors with hourly sale counts and `revenue`."""
    hourly_sensor_flags = (
        with_hour_start(readings)
        .groupBy("hour_start", "sensor_id")
        .agg(
            F.bool_or(is_hot()).alias("_was_hot"), F.bool_or(is_dry()).alias("_was_dry")
        )
    )
    sales_with_hour = sales.select(
        period_start("ts", HOUR).alias("hour_start"), "revenue"
    )
    return (
        hourly_sensor_flags.unionByName(sales_with_hour, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.count("sensor_id").alias("sensors"),
            F.count_if("_was_hot").alias("hot_sensors"),
            F.count_if("_was_dry").alias("dry_sensors"),
            F.count("revenue").alias("sale_count"),
            F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        )
    )


def estimate_sensor_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of temperature and humidity from each sensor's valid readings."""
    probabilities = list(_PERCENTILES.values())
    aggregates = (
        F.percentile_approx(
            F.col(measure).cast("float"), probabilities, _PERCENTILE_ACCURACY
        ).alias(measure)
        for measure in MEASURES
    )
    percentile_columns = (
        F.get("_estimates", index).alias(name)
        for index, name in enumerate(_PERCENTILES)
    )
    return (
        telemetry.filter(is_valid_reading())
        .groupBy("sensor_id")
        .agg(F.count("*").alias("readings"), *aggregates)
        .unpivot(["sensor_id", "readings"], list(MEASURES), "measure", "_estimates")
        .select("sensor_id", "measure", "readings", *percentile_columns)
    )


def _with_hour_of_day(readings: DataFrame) -> DataFrame:
    return readings.filter(is_valid_reading()).withColumn(
        "hour_of_day", part_of_day("ts_ms", HOUR)
    )


def compute_temperature_baselines(
    readings: DataFrame, min_readings: int = 5
) -> DataFrame:
    """Compute the mean and sample standard deviation of temperature per sensor and hour of day.

    Groups with fewer than `min_readings` readings or zero variance are excluded.
    """
    is_valid_baseline = (F.count("*") >= min_readings) & (
        F.min("temperature") < F.max("temperature")
    )
    return (
        _with_hour_of_day(readings)
        .groupBy("sensor_id", "hour_of_day")
        .agg(
            F.mean("temperature").alias("usual"),
            F.stddev_samp("temperature").alias("deviation"),
            is_valid_baseline.alias("_is_sound"),
        )
        .filter("_is_sound")
        .drop("_is_sound")
    )


def detect_baseline_deviations(
    telemetry: DataFrame, baselines: DataFrame, max_z_score: float
) -> DataFrame:
    """Return valid readings whose temperature is more than `max_z_score` standard deviations from the baseline."""
    z_score = (F.col("temperature") - F.col("usual")) / F.col("deviation")
    return (
        join_lookup(
            _with_hour_of_day(telemetry), baselines, ["sensor_id", "hour_of_day"]
        )
        .select("sensor_id", "ts_ms", "temperature", z_score.alias("z_score"))
        .filter(F.abs("z_score") > max_z_score)
    )
