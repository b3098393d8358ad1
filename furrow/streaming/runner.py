"""Start, resume and await streaming queries."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.times import HOUR, format_interval
from furrow.session import (
    SHUFFLE_PARTITIONS,
    overriding,
    use_default_conf,
    get_shuffle_partitions,
)
from furrow.sources.tables import ParquetTable

MAX_PARTITION_LAG = HOUR

# Late records are never dropped, so state never expires and must be able to outgrow the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so a concurrent start must not change it in the meantime.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LaunchConfig:
    """The checkpoint location that identifies a job, and its trigger settings.

    If `every` is set, the job keeps running at that trigger interval. Otherwise, it processes the
    available input and stops.
    """

    checkpoint: str
    every: timedelta | None = None
    max_shard_lag: timedelta = MAX_PARTITION_LAG
    has_few_keys: bool = False

    def for_few_keys(self) -> LaunchConfig:
        """Return a copy that uses fewer state partitions, for a low-cardinality aggregate.

        Every partition writes a checkpoint in every batch, even if it is empty.
        """
        return replace(self, has_few_keys=True)

    def anew(self) -> LaunchConfig:
        """Return a copy with a fresh checkpoint location, so the job reads its input from the beginning."""
        return replace(self, checkpoint=f"{self.checkpoint}/launch-{uuid.uuid4().hex}")

    def state(
        self, spark: SparkSession, name: str, schema: str | None = None
    ) -> ParquetTable:
        """Return an internal state table stored under the job's checkpoint location."""
        return ParquetTable(spark, f"{self.checkpoint}/tables/{name}", schema)

    def start(
        self,
        name: str,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: Literal["append", "update"] = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to `write_batch` with a unique label that is stable on replay."""
        # The query ID is persisted in the checkpoint, and is available only once the query has started.
        query_id: Future[str] = Future()
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        spark = stream.sparkSession
        with _QUERY_START_LOCK, use_default_conf(spark, _STATE_SETTINGS), overriding(
            spark, self._partitioning(spark)
        ):
            query = (
                stream.writeStream.outputMode(output_mode)
                .foreachBatch(
                    lambda batch, batch_id: write_batch(
                        batch, f"{query_id.result()}-{batch_id}"
                    )
                )
                .option("checkpointLocation", f"{self.checkpoint}/{name}")
                .trigger(**trigger)
                .start()
            )
        query_id.set_result(query.id)
        return query

    def catch_up_and_start(
        self,
        name: str,
        stream: DataFrame,
        stage: Callable[[DataFrame, str], None],
        flush: Callable[[bool], None],
    ) -> list[StreamingQuery]:
        """Stage the entire backlog before flushing any of it, for outputs that cannot be retracted.

        `flush` receives whether the input is drained, and is called with True before this returns. If `every`
        is set, a long-running query is then started that stages and flushes each batch.
        """

        def stage_and_flush(batch: DataFrame, label: str) -> None:
            stage(batch, label)
            flush(False)

        Job(
            [replace(self, every=None).start(name, stream, stage)], lambda: stream
        ).wait()
        flush(True)
        return [] if self.every is None else [self.start(name, stream, stage_and_flush)]

    def _partitioning(self, spark: SparkSession) -> dict[str, str]:
        # The square root reduces the shuffle partition count but still scales with the cluster.
        return (
            {SHUFFLE_PARTITIONS: str(math.isqrt(get_shuffle_partitions(spark)))}
            if self.has_few_keys
            else {}
        )


@dataclass(frozen=True)
class Job:
    """The running queries of one job. `output()` reads what it has written so far."""

    queries: Sequence[StreamingQuery]
    output: Callable[[], DataFrame]

    def together_with(self, other: Job) -> Job:
        """Combine two jobs, keeping this job's output. The result ends when both end, and fails if either fails."""
        return replace(self, queries=[*self.queries, *other.queries])

    @contextmanager
    def stopped_on_error(self) -> Iterator[None]:
        """Stop this job if the enclosed block raises, so a failed startup does not leave it orphaned."""
        try:
            yield
        except BaseException:
            self.stop()
            raise

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, stop the others and raise its error."""
        try:
            for query in self.queries:
                while not query.awaitTermination(1):
                    self._raise_any_failure()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to finish and return its output."""
        self.wait()
        return self.output()

    def _raise_any_failure(self) -> None:
        for query in self.queries:
            if not query.isActive:
                query.awaitTermination()
