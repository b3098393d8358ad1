"""Windowed revenue totals, published once when each window closes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label
from furrow.functions.times import timestamp_lit, to_micros, period_start
from furrow.operators.sales.records import parse_json_sales_strict
from furrow.operators.sales.revenue import (
    with_line_revenue,
    merge_totals,
    aggregate_revenue_by_window,
)
from furrow.schemas import ARRIVAL_ORDER, MONEY_TYPE
from furrow.session import cached
from furrow.sources.cursors import TimestampCursor, poll
from furrow.sources.tables import Table
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.staging import PartitionProgress

WINDOW_TOTALS_SCHEMA = f"window_start timestamp, window_end timestamp, category string, sale_count bigint, total_revenue {MONEY_TYPE}"

# After this many batches, the partial totals of published windows are evicted from the state.
BATCHES_PER_CLEANUP = 100


class ClosedWindowAggregator:
    """Appends a window's totals once the slowest partition is `grace` past its end, and never updates them.

    A sale is counted if it arrives between its window's start and the end of the grace period; all others
    are written to `set_aside` with a rejection reason. A Spark watermark would instead drop sales silently,
    make lateness depend on micro-batch boundaries, and leave the final windows unpublished.
    """

    def __init__(
        self,
        spark: SparkSession,
        totals: Table,
        set_aside: Table,
        launch: LaunchConfig,
        size: timedelta,
        grace: timedelta,
    ) -> None:
        self._totals = totals
        self._set_aside = set_aside
        self._launch = launch
        self._size = size
        self._grace = grace
        self._partial_totals = launch.state(
            spark, "partial-totals", WINDOW_TOTALS_SCHEMA
        )
        self._clocks = PartitionProgress(spark, launch)
        self._published = TimestampCursor(
            spark, f"{launch.checkpoint}/published-windows"
        )

    def start(self, records: DataFrame) -> Job:
        """Start aggregating a stream of JSON sales records, skipping incomplete or invalid ones."""
        sales_df = with_line_revenue(parse_json_sales_strict(records)).select(
            *ARRIVAL_ORDER, "category", "ts", "revenue"
        )
        queries = self._launch.catch_up_and_start(
            "closed-windows", sales_df.dropna(), self._add_batch, self._close_due
        )
        return Job(queries, self._totals.read)

    def close_all(self) -> None:
        """Publish all open windows. Call this only at the end of the input, not when pausing the job."""
        self._publish_windows_ending_before(None)

    def _add_batch(self, batch: DataFrame, label: str) -> None:
        with cached(
            batch.withColumn("reason", self._reason_to_set_aside())
        ) as sales_df:
            self._set_aside.append(sales_df.filter(F.isnotnull("reason")), label)
            self._partial_totals.append(
                aggregate_revenue_by_window(
                    sales_df.filter(F.isnull("reason")), self._size
                ),
                label,
            )
            self._clocks.advance(sales_df, label)

    def _close_due(self, _is_drained: bool) -> None:
        if slowest_partition := self._clocks.slowest():
            self._publish_windows_ending_before(
                slowest_partition.arrived_at - self._grace + timedelta.resolution
            )
        if len(self._partial_totals.live_commits()) > BATCHES_PER_CLEANUP:
            self._partial_totals.replace(
                self._partial_totals.read_after("window_end", self._published.saved)
            )

    def _reason_to_set_aside(self) -> Column:
        elapsed_micros = F.unix_micros("arrived_at") - F.unix_micros(
            period_start("ts", self._size)
        )
        reasons = {
            "too_early": elapsed_micros < 0,
            "too_late": elapsed_micros >= to_micros(self._size + self._grace),
        }
        # Catch records that are read after all non-idle partitions have advanced past their arrival time.
        if closed_until := self._published.unfinished or self._published.saved:
            reasons["window_closed"] = F.col("ts") < timestamp_lit(closed_until)
        return first_matching_label(reasons)

    def _publish_windows_ending_before(self, cutoff: datetime | None) -> None:
        def publish(partial_totals_df: DataFrame, label: str) -> None:
            self._totals.append(
                merge_totals(
                    partial_totals_df, "window_start", "window_end", "category"
                ),
                label,
            )

        poll(
            self._partial_totals.read(), "window_end", self._published, cutoff, publish
        )
