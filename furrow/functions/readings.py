"""Validation and alert predicates for sensor readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.times import is_plausible_ms

# Alert thresholds: maximum temperature in degrees Celsius and minimum humidity in percent.
MAX_TEMPERATURE = 35.0
MIN_HUMIDITY = 20.0

# Sensor measurement ranges (inclusive).
TEMPERATURE_RANGE = (-10, 50)
HUMIDITY_RANGE = (10, 90)


def is_hot(threshold: float = MAX_TEMPERATURE, column: str = "temperature") -> Column:
    """Check `column` > `threshold` as 32-bit floats. False for null and for NaN, which Spark orders highest."""
    exceeds_threshold = F.col(column).cast("float") > F.lit(threshold).cast("float")
    return F.isnotnull(column) & exceeds_threshold & ~F.isnan(column)


def is_dry(threshold: float = MIN_HUMIDITY, column: str = "humidity") -> Column:
    """Check `column` < `threshold` as 32-bit floats. False for null and NaN."""
    return F.isnotnull(column) & (
        F.col(column).cast("float") < F.lit(threshold).cast("float")
    )


def is_alert(
    max_temperature: float = MAX_TEMPERATURE, min_humidity: float = MIN_HUMIDITY
) -> Column:
    """Check whether a reading breaches the temperature or humidity threshold; never null."""
    return is_hot(max_temperature) | is_dry(min_humidity)


def is_valid_reading() -> Column:
    """Check whether a reading has a sensor id, in-range measurements and a plausible timestamp."""
    return (
        F.isnotnull("sensor_id")
        & F.col("temperature").between(*TEMPERATURE_RANGE)
        & F.col("humidity").between(*HUMIDITY_RANGE)
        & is_plausible_ms(F.col("ts_ms"))
    )
