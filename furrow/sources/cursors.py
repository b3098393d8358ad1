"""Incremental table reads using a persisted timestamp cursor."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.times import from_micros, timestamp_lit, to_micros
from furrow.operators.time_ranges import incremental_scan, get_time_range
from furrow.sources.files import Folder


class TimestampCursor:
    """Track the committed high-water mark (`saved`) and the upper bound of any uncommitted write (`unfinished`).

    Both are encoded in the name of an empty marker file, which is renamed atomically on each update.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._mark = max(self._folder.names(), default=None)
        _, committed, _, pending = (self._mark or "saved__begun_").split("_")
        self.saved: datetime | None = from_micros(int(committed)) if committed else None
        self.unfinished: datetime | None = (
            from_micros(int(pending)) if pending else None
        )

    def begin(self, end_ts: datetime) -> None:
        """Record the upper bound of a pending write, so that a restart replays exactly the same range."""
        self._move(self.saved, end_ts)

    def save(self, end_ts: datetime) -> None:
        """Commit the cursor, marking all rows up to and including `end_ts` as written."""
        self._move(end_ts, None)

    def advance(
        self,
        get_latest_ts: Callable[[], datetime | None],
        write: Callable[[datetime, str], None],
    ) -> None:
        """Replay any uncommitted write with its original bound and label, then write up to `get_latest_ts()`, if any."""

        def write_and_commit(end_ts: datetime) -> None:
            write(end_ts, f"upto-{to_micros(end_ts)}")
            self.save(end_ts)

        if self.unfinished is not None:
            write_and_commit(self.unfinished)
        if (end_ts := get_latest_ts()) is not None:
            self.begin(end_ts)
            write_and_commit(end_ts)

    def _move(self, committed: datetime | None, pending: datetime | None) -> None:
        marker_name = "saved_{}_begun_{}".format(
            *("" if ts is None else to_micros(ts) for ts in (committed, pending))
        )
        if self._mark is None:
            self._folder.touch(marker_name)
        elif marker_name != self._mark:
            self._folder.rename(self._mark, marker_name)
        self._mark, self.saved, self.unfinished = marker_name, committed, pending


def poll(
    df: DataFrame,
    time_column: str,
    cursor: TimestampCursor,
    cutoff: datetime | None,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Write the rows between the cursor and `cutoff`, then advance the cursor to the latest timestamp written.

    An empty poll is a no-op. Any uncommitted write from a previous run is replayed first with the same
    rows and label, so a sink that deduplicates by label gets exactly-once delivery.
    """

    def write_batch(end_ts: datetime, label: str) -> None:
        write(
            incremental_scan(df, time_column, cursor.saved, None).filter(
                F.col(time_column) <= timestamp_lit(end_ts)
            ),
            label,
        )

    cursor.advance(
        lambda: get_time_range(
            incremental_scan(df, time_column, cursor.saved, cutoff), time_column
        )[1],
        write_batch,
    )
