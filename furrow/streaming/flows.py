"""Entry points for the end-to-end sales and sensor pipelines."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.readings import MAX_TEMPERATURE, MIN_HUMIDITY
from furrow.operators.columns import create_empty_df
from furrow.operators.sensors.alerts import sensor_alerts
from furrow.operators.sensors.records import encode_json_readings
from furrow.schemas import (
    READING_CONSTRAINTS,
    READINGS_SCHEMA,
    RECORD_ID_COLUMNS,
    SALES_CONSTRAINTS,
)
from furrow.session import cached
from furrow.sources.tables import Table
from furrow.sources.topics import Topic, with_source_headers, with_source_position
from furrow.streaming.loading import InsertOnlyLoader, validate_records
from furrow.streaming.publishing import SalesPublisher, clock_cutoff
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.staging import ReorderBuffer


def start_sales_flow(
    transactions_df: DataFrame,
    publisher: SalesPublisher,
    quarantine: Table,
    start_aggregation: Callable[[DataFrame], Job],
    launch: LaunchConfig,
    delay: timedelta | None,
) -> Job:
    """Load decoded transactions into the publisher's table, publish its rows, and aggregate the resulting topic.

    The table is polled after each loaded batch, up to the current time minus `delay`, or with no cutoff if
    `delay` is None. Sales inserted behind the cursor are published by the loader itself, so none are missed.
    Each stage tracks its own progress.
    """

    def poll_table() -> None:
        publisher.poll(None if delay is None else clock_cutoff(delay))

    loader = InsertOnlyLoader(
        publisher.table,
        quarantine,
        SALES_CONSTRAINTS,
        before_insert=publisher.publish_passed,
    )
    publisher.topic.create()
    publisher.finish_poll()
    load_job = loader.start(transactions_df, launch, poll_table)
    with load_job.stopped_on_error():
        return start_aggregation(publisher.topic.read_stream()).together_with(load_job)


def _get_delivery_status(
    processed_df: DataFrame, alerts: Topic, quarantine: Table
) -> DataFrame:
    """Return `archived` and `alerted` flags for each parseable record that the loader has processed."""
    parsed_df = processed_df.filter(F.isnotnull("sensor_id")).select(
        *RECORD_ID_COLUMNS, *READING_CONSTRAINTS.primary_key
    )
    rejected_df = quarantine.read().select(
        *RECORD_ID_COLUMNS, F.lit(False).alias("archived")
    )
    alerted_df = with_source_position(alerts.read()).select(
        *RECORD_ID_COLUMNS, F.lit(True).alias("alerted")
    )
    status_df = parsed_df.join(rejected_df, list(RECORD_ID_COLUMNS), "left").join(
        alerted_df, list(RECORD_ID_COLUMNS), "left"
    )
    return status_df.fillna({"archived": True, "alerted": False})


def start_sensor_flow(
    decoded: DataFrame,
    archive: Table,
    alerts: Topic,
    quarantine: Table,
    launch: LaunchConfig,
    max_temperature: float = MAX_TEMPERATURE,
    min_humidity: float = MIN_HUMIDITY,
) -> Job:
    """Archive every valid reading from the decoded sensor topic, and publish alerts for anomalous readings.

    Alerts neither wait for nor depend on archiving. The job's output reports whether each
    parseable record was archived and whether it triggered an alert.
    """
    archive.create(create_empty_df(decoded.sparkSession, READINGS_SCHEMA))
    loader = InsertOnlyLoader(archive, quarantine, READING_CONSTRAINTS)
    reorder_buffer = ReorderBuffer(
        validate_records(decoded, READING_CONSTRAINTS), launch, loader.insert
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as readings_df:
            alerts_df = sensor_alerts(readings_df, max_temperature, min_humidity)
            alerts.append(with_source_headers(encode_json_readings(alerts_df)), label)
            reorder_buffer.add(
                validate_records(readings_df, READING_CONSTRAINTS), label
            )

    queries = reorder_buffer.start("sensor-flow", decoded, process_batch)
    return Job(
        queries,
        lambda: _get_delivery_status(reorder_buffer.applied(), alerts, quarantine),
    )
