"""Publish table rows to topics and relay records between topics."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import all_of
from furrow.functions.times import timestamp_lit, utc_date
from furrow.operators.avro_records import is_readable
from furrow.operators.sales.records import rekey_by_transaction
from furrow.operators.sensors.records import encode_avro_readings
from furrow.operators.time_ranges import incremental_scan, get_time_range
from furrow.schemas import READING_COLUMNS, RECORD_COLUMNS
from furrow.session import cached
from furrow.sources.cursors import TimestampCursor, poll
from furrow.sources.tables import ParquetTable, Table
from furrow.sources.topics import (
    Topic,
    get_header,
    make_headers,
    with_source_headers,
    with_source_position,
)
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.sinks import append_sink


def take_snapshot(
    sales: DataFrame, snapshot: ParquetTable, cursor: TimestampCursor
) -> None:
    """Overwrite `snapshot` with the sales plus `sale_date`, and set the cursor to the latest timestamp copied."""
    snapshot.replace(sales.withColumn("sale_date", utc_date("ts")))
    _, max_ts = get_time_range(snapshot.read(), "ts")
    if max_ts is not None:
        cursor.save(max_ts)


def _now() -> datetime:
    return datetime.now(UTC)


def clock_cutoff(delay: timedelta) -> datetime:
    """Return the current time minus `delay`, truncated to the second. The delay gives writers time to commit."""
    return (_now() - delay).replace(microsecond=0)


def clock_cutoffs(every: timedelta, delay: timedelta) -> Iterator[datetime]:
    """Yield polling cutoffs indefinitely, sleeping for `every` between them."""
    while True:
        yield clock_cutoff(delay)
        time.sleep(every.total_seconds())


def backlog_cutoffs(
    sales: DataFrame, num_polls: int, before: datetime | None
) -> list[datetime]:
    """Return evenly spaced cutoffs, ending just after the latest sale that is earlier than `before`."""
    min_ts, max_ts = get_time_range(incremental_scan(sales, "ts", None, before), "ts")
    if min_ts is None:
        return []
    return [
        min_ts + (max_ts - min_ts) * step // num_polls + timedelta.resolution
        for step in range(1, num_polls + 1)
    ]


@dataclass(frozen=True)
class SalesPublisher:
    """Publishes a sales table incrementally using a saved cursor. Headers carry each row's primary key."""

    table: Table
    topic: Topic
    cursor: TimestampCursor
    encode: Callable[[DataFrame], DataFrame]

    def poll(self, cutoff: datetime | None) -> None:
        """Publish the rows between the cursor and `cutoff`. None means unbounded, for a table with no further writes."""
        poll(
            self.table.read_after("ts", self.cursor.saved),
            "ts",
            self.cursor,
            cutoff,
            self._publish,
        )

    def finish_poll(self) -> None:
        """Complete an interrupted poll without publishing past its cutoff."""
        if self.cursor.unfinished is not None:
            self.poll(self.cursor.unfinished)

    def publish_passed(self, sales: DataFrame, label: str) -> None:
        """Publish late rows about to be inserted at or behind the cursor, which polling would miss."""
        if self.cursor.saved is not None:
            self._publish(
                sales.filter(F.col("ts") <= timestamp_lit(self.cursor.saved)),
                f"passed-{label}",
            )

    def _publish(self, sales: DataFrame, label: str) -> None:
        headers = make_headers(
            transaction_id=F.col("transaction_id"), ts_micros=F.unix_micros("ts")
        )
        self.topic.append(self.encode(sales).withColumn("headers", headers), label)


def with_sale_key(records: DataFrame) -> DataFrame:
    """Add the source row's `transaction_id` and `ts` from the headers of records written by `publish_sales`."""
    ts = F.timestamp_micros(get_header("ts_micros").cast("long"))
    return records.withColumns(
        {"transaction_id": get_header("transaction_id"), "ts": ts}
    )


def start_reading_publisher(
    readings: DataFrame,
    topic: Topic,
    quarantine: Table,
    launch: LaunchConfig,
    schema_id: int,
) -> Job:
    """Publish a stream of readings as Avro frames. No field is nullable, so readings with nulls go to `quarantine`."""
    is_complete = all_of(map(F.isnotnull, READING_COLUMNS))

    def publish_batch(batch: DataFrame, label: str) -> None:
        quarantine.append(batch.filter(~is_complete), label)
        topic.append(encode_avro_readings(batch.filter(is_complete), schema_id), label)

    return Job([launch.start("publish-readings", readings, publish_batch)], topic.read)


def start_frame_relay(
    decoded: DataFrame,
    predicate: Column,
    topic: Topic,
    quarantine: Table,
    launch: LaunchConfig,
) -> Job:
    """Forward Avro records matching `predicate` with their source position in headers; quarantine unreadable frames.

    `decoded` is a stream of records with their `outcome`. The job's output reports the source positions.
    """
    is_unreadable = F.isnotnull("payload") & ~is_readable()

    def relay_batch(batch: DataFrame, label: str) -> None:
        with cached(batch) as records:
            quarantine.append(
                records.filter(is_unreadable).withColumnRenamed("outcome", "reason"),
                label,
            )
            topic.append(with_source_headers(records.filter(~is_unreadable)), label)

    stream = decoded.filter(is_unreadable | predicate).select(
        *RECORD_COLUMNS, "outcome"
    )
    return Job(
        [launch.start("relay", stream, relay_batch)],
        lambda: with_source_position(topic.read()),
    )


def start_rekey(records: DataFrame, topic: Topic, launch: LaunchConfig) -> Job:
    """Republish JSON sales keyed by transaction. Headers carry each record's source position."""
    return append_sink(
        with_source_headers(rekey_by_transaction(records)), topic, launch, "rekey"
    )
