"""Streaming jobs that correlate each sensor's readings over time.

A late reading can change earlier results: merge two sessions, end an inactivity period, or confirm an
alert. The outputs are therefore keyed tables that get updated, and their final content does not
depend on how the input is batched or ordered. A batch reads only the stored rows near its time
range; the time columns are part of the keys, so those filters can be pushed down to the file scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.readings import is_valid_reading
from furrow.functions.times import (
    from_micros,
    timestamp_lit,
    is_plausible_ms,
    to_micros,
    to_millis,
)
from furrow.operators.joins import join_lookup, semi_join_null_safe
from furrow.operators.sensors import incidents
from furrow.operators.sensors.alerts import sensor_alerts
from furrow.operators.sensors.throttling import throttle
from furrow.operators.time_ranges import TimeCoverage, get_time_range
from furrow.session import cached
from furrow.sources.keyed_tables import KeyedTable
from furrow.sources.tables import ParquetTable
from furrow.streaming.runner import Job, LaunchConfig

SESSIONS_SCHEMA = "sensor_id string, start_ms bigint, end_ms bigint, alerts bigint"
INACTIVITY_SCHEMA = "sensor_id string, last_seen timestamp, resumed_at timestamp"
CONFIRMATIONS_SCHEMA = "sensor_id string, ts_ms bigint, confirmed_ms bigint"
NOTIFICATIONS_SCHEMA = "sensor_id string, notified_at timestamp, alerts bigint"

_ALERT_LOG_SCHEMA = (
    "sensor_id string, arrived_at timestamp, events bigint, batch string"
)


def start_alert_sessions(
    telemetry: DataFrame, output: ParquetTable, launch: LaunchConfig, gap: timedelta
) -> Job:
    """Group each sensor's alerts into sessions, which end when more than `gap` passes without an alert.

    `session_window` is not used: without a watermark it can only rewrite all sessions in every batch.
    """
    sessions = KeyedTable(output, ["sensor_id", "start_ms", "end_ms"], SESSIONS_SCHEMA)

    def update_sessions(alerts: DataFrame, label: str) -> None:
        with cached(
            incidents.build_event_spans(alerts, "ts_ms", to_millis(gap))
        ) as new_spans:
            is_in_range = TimeCoverage.of(new_spans, "first").reaches(
                "start_ms", "end_ms", to_millis(gap), 2 * to_millis(gap)
            )
            existing = semi_join_null_safe(
                sessions.read().filter(is_in_range), new_spans, ["sensor_id"]
            )
            merged = incidents.merge_spans(new_spans.union(existing), to_millis(gap))
            sessions.revise(existing, merged.toDF(*existing.columns), label)

    valid_alerts = sensor_alerts(telemetry).filter(
        F.isnotnull("sensor_id") & is_plausible_ms(F.col("ts_ms"))
    )
    return Job(
        [
            launch.start(
                "alert-sessions",
                valid_alerts.select("sensor_id", "ts_ms"),
                update_sessions,
            )
        ],
        sessions.read,
    )


def start_inactivity_detection(
    telemetry: DataFrame, output: ParquetTable, launch: LaunchConfig, timeout: timedelta
) -> Job:
    """Record each period longer than `timeout` without a valid reading from a sensor, and when readings resume."""
    gap_micros = to_micros(timeout)
    activity_log = launch.state(telemetry.sparkSession, "activity")
    activity = KeyedTable(
        activity_log,
        ["sensor_id", "first", "next"],
        f"{incidents.SPANS_SCHEMA}, next bigint",
    )
    inactivity = KeyedTable(
        output, ["sensor_id", "last_seen", "resumed_at"], INACTIVITY_SCHEMA
    )

    def update_inactivity(batch: DataFrame, label: str) -> None:
        with cached(
            incidents.build_event_spans(batch, "time", gap_micros)
        ) as new_spans:
            (earliest,) = new_spans.agg(F.min("first")).first()
            if earliest is None:
                return
            # Select each sensor's last span before the batch, and all later spans.
            is_open = F.isnull("next") | (F.col("next") >= earliest)
            existing = activity.read().filter(is_open)
            merged = incidents.merge_spans(
                new_spans.unionByName(existing.drop("next")), gap_micros
            )
            activity.revise(existing, incidents.with_next_start(merged), label)
        is_recent = F.isnull("resumed_at") | (
            F.col("resumed_at") >= timestamp_lit(from_micros(earliest))
        )
        inactivity.revise(
            inactivity.read().filter(is_recent),
            incidents.silences(activity.read().filter(is_open), gap_micros),
            label,
        )

    # An invalid reading does not count as activity for any sensor, but it still advances stream time.
    heartbeats = telemetry.select(
        F.when(is_valid_reading(), F.col("sensor_id")).alias("sensor_id"),
        F.unix_micros("arrived_at").alias("time"),
    )
    return Job(
        [launch.start("silence-notices", heartbeats, update_inactivity)],
        inactivity.read,
    )


def start_alert_confirmation(
    telemetry: DataFrame,
    output: ParquetTable,
    launch: LaunchConfig,
    max_delay: timedelta,
) -> Job:
    """Match each alert with the same sensor's next critical status, if it occurs within `max_delay`.

    A stream-stream join would pair every alert of a high-volume sensor with every nearby critical status.
    """
    confirmations = KeyedTable(output, ["sensor_id", "ts_ms"], CONFIRMATIONS_SCHEMA)
    max_delay_ms = to_millis(max_delay)
    events = incidents.extract_confirmation_events(telemetry)
    event_log = KeyedTable(
        launch.state(telemetry.sparkSession, "marks"),
        events.columns,
        incidents.CONFIRMATION_EVENTS_SCHEMA,
    )

    def update_confirmations(batch: DataFrame, label: str) -> None:
        with cached(batch.distinct()) as new_events:
            event_log.upsert(new_events, label)
            coverage = TimeCoverage.of(new_events, "ts_ms")
            sensors = new_events.select("sensor_id").distinct()
            is_affected, is_in_range = (
                coverage.reaches("ts_ms", before=max_delay_ms, after=after)
                for after in (0, max_delay_ms)
            )
            existing = semi_join_null_safe(
                confirmations.read().filter(is_affected), sensors, ["sensor_id"]
            )
            with cached(
                semi_join_null_safe(
                    event_log.read().filter(is_in_range), sensors, ["sensor_id"]
                )
            ) as nearby_events:
                confirmations.revise(
                    existing,
                    incidents.confirm_alerts(nearby_events, max_delay_ms).filter(
                        is_affected
                    ),
                    label,
                )

    return Job(
        [launch.start("alert-confirmation", events, update_confirmations)],
        confirmations.read,
    )


def _get_pending_alerts(
    alert_log: DataFrame, finalized: DataFrame, cutoff: datetime, cooldown: timedelta
) -> DataFrame:
    """Count logged alerts after `cutoff` per sensor and `time`, excluding those covered by a finalized notification."""
    cooldown_ends = finalized.select(
        "sensor_id",
        (F.unix_micros("notified_at") + to_micros(cooldown)).alias("_free_at"),
    )
    recent = alert_log.filter(F.col("arrived_at") > timestamp_lit(cutoff)).withColumn(
        "time", F.unix_micros("arrived_at")
    )
    return (
        join_lookup(recent, cooldown_ends, ["sensor_id"], "left")
        .filter(F.isnull("_free_at") | (F.col("time") >= F.col("_free_at")))
        .groupBy("sensor_id", "time")
        .agg(F.sum("events").alias("events"))
    )


def start_alert_cooldown(
    telemetry: DataFrame,
    output: ParquetTable,
    launch: LaunchConfig,
    cooldown: timedelta,
) -> Job:
    """Emit at most one notification per sensor per `cooldown` of arrival time, with the number of alerts it covers.

    A batch cannot change cooldown periods that ended before its first alert. Only later periods are
    recomputed, and the alert log is read only from that point on.
    """
    log_keys = ["sensor_id", "arrived_at", "batch"]
    alert_log = KeyedTable(
        launch.state(telemetry.sparkSession, "alert-times"), log_keys, _ALERT_LOG_SCHEMA
    )
    notifications = KeyedTable(
        output, ["sensor_id", "notified_at"], NOTIFICATIONS_SCHEMA
    )

    def update_notifications(batch: DataFrame, label: str) -> None:
        with cached(
            batch.groupBy("sensor_id", "arrived_at").agg(F.count("*").alias("events"))
        ) as alert_counts:
            alert_log.upsert(alert_counts.withColumn("batch", F.lit(label)), label)
            earliest, _ = get_time_range(alert_counts, "arrived_at")
        if earliest is None:
            return
        cutoff = earliest - cooldown
        recent = notifications.read().filter(
            F.col("notified_at") > timestamp_lit(cutoff - cooldown)
        )
        is_finalized = F.col("notified_at") <= timestamp_lit(cutoff)
        with cached(
            _get_pending_alerts(
                alert_log.read(), recent.filter(is_finalized), cutoff, cooldown
            )
        ) as pending:
            throttled = throttle(pending, to_micros(cooldown)).select(
                "sensor_id", F.timestamp_micros("time"), "events"
            )
            notifications.revise(
                recent.filter(~is_finalized), throttled.toDF(*recent.columns), label
            )

    valid_alerts = (
        sensor_alerts(telemetry)
        .filter(F.isnotnull("sensor_id"))
        .select("sensor_id", "arrived_at")
    )
    return Job(
        [launch.start("alert-cooldown", valid_alerts, update_notifications)],
        notifications.read,
    )
