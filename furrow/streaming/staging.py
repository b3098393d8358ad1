"""Buffer records until no earlier record can arrive, since a topic's partitions are consumed at different rates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.times import from_micros, timestamp_lit, to_micros
from furrow.operators.columns import create_empty_df, format_schema
from furrow.operators.ranking import get_latest_per_key
from furrow.schemas import ARRIVAL_ORDER, POSITION_SCHEMA, RECORD_ID_COLUMNS
from furrow.session import cached
from furrow.sources.cursors import TimestampCursor
from furrow.streaming.runner import LaunchConfig


class RecordPosition(NamedTuple):
    """A record's position in arrival order."""

    arrived_at: datetime
    partition_id: int
    record_offset: int


class PartitionProgress:
    """Tracks the last record read from each partition. Assumes records arrive in order within a partition."""

    def __init__(self, spark: SparkSession, launch: LaunchConfig) -> None:
        self._table = launch.state(spark, "shard-clocks", POSITION_SCHEMA)
        self._max_lag = launch.max_shard_lag

    def is_started(self) -> bool:
        """Return whether any batch has been recorded."""
        return self._table.exists()

    def advance(self, records: DataFrame, label: str) -> None:
        """Update the partition positions from a batch. Idempotent per label."""
        positions = self._table.read_last().unionByName(records.select(*ARRIVAL_ORDER))
        self._table.append(
            get_latest_per_key(
                positions, ["partition_id"], ["arrived_at", "record_offset"]
            ),
            label,
        )

    def slowest(self) -> RecordPosition | None:
        """Return the low watermark: the position all non-idle partitions have reached. Collects one row per partition."""
        rows = (
            self._table.read_last()
            .select(F.unix_micros("arrived_at"), *RECORD_ID_COLUMNS)
            .collect()
        )
        positions = sorted(
            RecordPosition(from_micros(micros), *record_id)
            for micros, *record_id in rows
        )
        return next(
            (
                pos
                for pos in positions
                if positions[-1].arrived_at - pos.arrived_at <= self._max_lag
            ),
            None,
        )


class ReorderBuffer:
    """Passes records to `apply_batch` in batches that follow arrival order, regardless of how the input was batched.

    A backlog is applied as one batch. After that, a running job buffers records ahead of the slowest partition.
    An interrupted batch is retried with the same rows and label before any other batch is applied.
    """

    def __init__(
        self,
        like: DataFrame,
        launch: LaunchConfig,
        apply_batch: Callable[[DataFrame, str], None],
    ) -> None:
        self._spark = like.sparkSession
        self._schema = format_schema(like)
        self._launch = launch
        self._apply = apply_batch
        self._staged = launch.state(
            self._spark, "staged", f"{self._schema}, is_held boolean"
        )
        self._clocks = PartitionProgress(self._spark, launch)
        self._applied = TimestampCursor(self._spark, f"{launch.checkpoint}/applied")

    def start(
        self,
        name: str,
        stream: DataFrame,
        stage_batch: Callable[[DataFrame, str], None] | None = None,
        after_portion: Callable[[], None] = lambda: None,
    ) -> list[StreamingQuery]:
        """Start consuming a stream. A custom `stage_batch` callback must forward each batch to `add`."""

        def flush(is_drained: bool) -> None:
            if is_drained and self._clocks.is_started() and not self._held().isEmpty():
                label = f"drained-{self._staged.commits()[-1].time}"
                self._stage(
                    create_empty_df(self._spark, self._schema), F.lit(False), label
                )
            self.settle()
            after_portion()

        return self._launch.catch_up_and_start(
            name, stream, stage_batch or self.add, flush
        )

    def add(self, records: DataFrame, label: str) -> None:
        """Stage a batch. Idempotent per label."""
        if self._launch.every is None:
            self._stage(records, F.lit(False), label)
            return
        with cached(records):
            self._clocks.advance(records, label)
            if watermark := self._clocks.slowest():
                bounds = timestamp_lit(watermark.arrived_at), *(
                    F.lit(value).cast("long") for value in watermark[1:]
                )
                watermark_col = F.struct(
                    *(bound.alias(name) for bound, name in zip(bounds, ARRIVAL_ORDER))
                )
                self._stage(records, F.struct(*ARRIVAL_ORDER) > watermark_col, label)

    def settle(self) -> None:
        """Apply all staged records that are not held back."""

        def get_latest_pending_commit_time() -> datetime | None:
            commit_times = [
                from_micros(commit.time) for commit in self._staged.commits()[-1:]
            ]
            return (
                None if commit_times in ([], [self._applied.saved]) else commit_times[0]
            )

        self._applied.advance(
            get_latest_pending_commit_time,
            lambda end, label: self._apply(
                self._released(self._applied.saved, end), label
            ),
        )

    def applied(self) -> DataFrame:
        """Return all records applied so far."""
        return self._released(None, self._applied.saved)

    def _held(self) -> DataFrame:
        return self._staged.read_last().filter("is_held").drop("is_held")

    def _stage(self, records: DataFrame, is_held: Column, label: str) -> None:
        self._staged.append(
            records.unionByName(self._held()).withColumn("is_held", is_held), label
        )

    def _released(self, start: datetime | None, end: datetime | None) -> DataFrame:
        low, high = (to_micros(time) if time else 0 for time in (start, end))
        staged_df = self._staged.read_commits(
            [commit for commit in self._staged.commits() if low < commit.time <= high]
        )
        return staged_df.filter(~F.col("is_held")).drop("is_held", "committed_at")
