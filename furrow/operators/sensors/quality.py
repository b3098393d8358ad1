"""Data quality and lateness reports for incoming telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label, matches
from furrow.functions.readings import HUMIDITY_RANGE, TEMPERATURE_RANGE
from furrow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    is_plausible_ms,
    to_micros,
    to_plausible_timestamp,
    utc_date,
)
from furrow.operators.sequences import Sequences
from furrow.schemas import STATUSES
from furrow.session import materialize

_SENSOR_ID_PATTERN = "sensor_[1-9]{3,}"

# Inclusive upper bound of each delay bucket.
_DELAY_BUCKETS = {
    "to_1s": SECOND,
    "to_1m": MINUTE,
    "to_2m": 2 * MINUTE,
    "to_1h": HOUR,
    "to_1d": DAY,
}


def _domain_checks() -> dict[str, Column]:
    """Return the validation predicate for each field of a reading."""
    return {
        "sensor_id": matches(F.col("sensor_id"), _SENSOR_ID_PATTERN),
        "temperature": F.col("temperature").between(*TEMPERATURE_RANGE),
        "humidity": F.col("humidity").between(*HUMIDITY_RANGE),
        "status": F.col("status").isin(*STATUSES),
        "ts_ms": is_plausible_ms(F.col("ts_ms")),
    }


def profile_data_quality(telemetry: DataFrame) -> DataFrame:
    """Count null and invalid values per arrival date and field."""

    def count_violations(field: str, is_valid: Column) -> Column:
        null_count = F.count_if(F.isnull(field))
        invalid_count = F.count_if(~is_valid)
        return F.struct(
            null_count.alias("null_count"), invalid_count.alias("invalid_count")
        ).alias(field)

    checks = _domain_checks()
    return (
        telemetry.groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("readings"),
            *(count_violations(*check) for check in checks.items()),
        )
        .unpivot(["arrival_date", "readings"], list(checks), "field", "_faults")
        .select("arrival_date", "field", "readings", "_faults.*")
    )


def _with_delay(telemetry: DataFrame) -> DataFrame:
    """Add `_delay`, the microseconds from event time to arrival; null if the device timestamp is implausible."""
    return telemetry.withColumn(
        "_delay",
        F.unix_micros("arrived_at")
        - F.unix_micros(to_plausible_timestamp(F.col("ts_ms"))),
    )


def _find_out_of_order_arrivals(telemetry: DataFrame) -> DataFrame:
    """Return distinct arrivals that came after a newer reading from the same sensor, with row counts in `copies`."""
    valid_arrivals = _with_delay(telemetry).filter(
        F.isnotnull("sensor_id") & (F.col("_delay") >= 0)
    )
    deduplicated = materialize(
        valid_arrivals.groupBy("sensor_id", "arrived_at", "ts_ms").agg(
            F.count("*").alias("copies")
        )
    )
    # Break ties by event time so that simultaneous arrivals are never out of order relative to each other.
    arrivals = Sequences.of(
        deduplicated, ["sensor_id"], ["arrived_at", "ts_ms"]
    ).running_max("_newest_ms", "ts_ms")
    return arrivals.rows.filter(F.col("_newest_ms") > F.col("ts_ms"))


def profile_lateness(telemetry: DataFrame) -> DataFrame:
    """Count readings per delay bucket, and how many arrived after a newer reading from the same sensor."""
    delay = F.col("_delay")
    bucket_conditions = {"no_time": delay.isNull(), "ahead": delay < 0}
    bucket_conditions |= {
        bucket: delay <= to_micros(max_delay)
        for bucket, max_delay in _DELAY_BUCKETS.items()
    }

    received = _with_delay(telemetry).select(
        delay, F.lit(1).alias("readings"), F.lit(0).alias("copies")
    )
    out_of_order = _with_delay(_find_out_of_order_arrivals(telemetry)).select(
        delay, F.lit(0).alias("readings"), "copies"
    )
    return (
        received.unionByName(out_of_order)
        .groupBy(
            first_matching_label(bucket_conditions, otherwise="over_1d").alias("band")
        )
        .agg(F.sum("readings").alias("readings"), F.sum("copies").alias("out_of_order"))
    )
