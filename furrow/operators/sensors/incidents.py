"""Sessionization of sensor events into activity spans, inactivity detection and alert confirmation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_to
from furrow.functions.readings import is_alert, is_valid_reading
from furrow.operators.sequences import Sequences

# A span covers the events from `first` to `last`, both numeric timestamps in the same unit as the events.
SPANS_SCHEMA = "sensor_id string, first bigint, last bigint, events bigint"

# A confirmation event is either an alert (`is_alert` is true) or a critical status (false).
CONFIRMATION_EVENTS_SCHEMA = "sensor_id string, ts_ms bigint, is_alert boolean"


def _merge_spans_by_group(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge spans into one per sensor and `group_key`."""
    return (
        spans.withColumn("_group", group_key)
        .groupBy("sensor_id", "_group")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_group")
    )


def build_event_spans(events: DataFrame, time_column: str, max_gap: int) -> DataFrame:
    """Pre-aggregate events into at most one span per sensor and time bucket.

    Events in the same bucket are at most `max_gap` apart, so they always belong to the same span.
    """
    event_time = F.col(time_column)
    single_event_spans = events.withColumns(
        {"first": event_time, "last": event_time, "events": F.lit(1)}
    )
    return _merge_spans_by_group(single_event_spans, floor_to(event_time, max_gap + 1))


def merge_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge each sensor's spans that are at most `max_gap` apart.

    The number of spans per sensor from `build_event_spans` is bounded by the time range, regardless of event volume.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "_is_apart", F.col("first") - max_previous_end > max_gap
    )
    return _merge_spans_by_group(
        flagged_spans, F.count_if("_is_apart").over(sensor_window)
    )


def with_next_start(spans: DataFrame) -> DataFrame:
    """Add `next`, the start of the sensor's next span, or null if there is none."""
    return spans.withColumn(
        "next", F.lead("first").over(Window.partitionBy("sensor_id").orderBy("first"))
    )


def silences(spans: DataFrame, max_gap: int) -> DataFrame:
    """Return each sensor's periods of inactivity as `last_seen` and `resumed_at`.

    Expects merged spans in epoch microseconds with a `next` column. The period after a sensor's last
    span is reported once the maximum event time across all spans is more than `max_gap` past its end.
    Spans with a null `sensor_id` only advance the maximum event time.
    """
    max_event_time = spans.agg(F.max("last")).scalar()
    gaps = spans.filter(
        F.isnotnull("sensor_id")
        & (F.isnotnull("next") | (F.col("last") + max_gap < max_event_time))
    )
    timestamps = F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros(
        "next"
    ).alias("resumed_at")
    return gaps.select("sensor_id", *timestamps)


def extract_confirmation_events(telemetry: DataFrame) -> DataFrame:
    """Emit one event per alert and one per critical status in the valid readings. Supports streaming DataFrames."""
    alert_flags = F.array(
        F.when(is_alert(), True), F.when(F.col("status") == "CRITICAL", False)
    )
    alert_flag = F.explode(F.array_compact(alert_flags)).alias("is_alert")
    return telemetry.filter(is_valid_reading()).select("sensor_id", "ts_ms", alert_flag)


def confirm_alerts(events: DataFrame, within_ms: int) -> DataFrame:
    """Return each alert with the time of the sensor's first critical status up to `within_ms` later, or null.

    Expects distinct rows matching CONFIRMATION_EVENTS_SCHEMA. Each row holds a single event, and a
    high-volume sensor's events are split across tasks.
    """
    event_time = F.col("ts_ms")
    next_critical_ms = F.col("_upcoming")
    newest_first = Sequences.of(
        events.withColumn("_backwards", -event_time),
        ["sensor_id"],
        ["_backwards", "is_alert"],
    )
    alerts = newest_first.running_min(
        "_upcoming", F.when(~F.col("is_alert"), event_time)
    ).rows.filter("is_alert")
    return alerts.select(
        "sensor_id",
        "ts_ms",
        F.when(next_critical_ms - event_time <= within_ms, next_critical_ms).alias(
            "confirmed_ms"
        ),
    )
