"""A dry run of the two ways to recover running totals after a stop: checkpoint resume and full backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import timestamp_lit
from furrow.streaming.revenue_views import start_category_totals
from furrow.streaming.runner import Job, LaunchConfig


def _build_launch_report(
    launch_name: str, totals_df: DataFrame, records_read: Column
) -> DataFrame:
    return totals_df.select(
        F.lit(launch_name).alias("launch"),
        "category",
        records_read.alias("records_read"),
        "total_revenue",
    )


def verify_backfill(
    sales_df: DataFrame, checkpoint: str, stop_at: datetime
) -> DataFrame:
    """Report resumed and rebuilt totals so they can be compared before relying on either recovery method.

    Launch 'first' processes the sales before `stop_at`. Once the rest have arrived, 'resumed' continues from
    the same checkpoint and 'fresh' reprocesses everything with a new one. The result contains each launch's
    totals and the number of records it read.
    """
    base_launch = LaunchConfig(checkpoint).anew()
    input_table = base_launch.state(sales_df.sparkSession, "inbox")

    def start_job(launch: LaunchConfig) -> Job:
        return start_category_totals(
            input_table.read_stream(), launch.state(input_table.spark, "totals"), launch
        )

    def append_sales(label: str, condition: Column) -> None:
        input_table.append(
            sales_df.filter(condition).select("category", "price", "quantity"), label
        )

    is_before_stop = F.col("ts") < timestamp_lit(stop_at)
    append_sales("early", is_before_stop)
    first_df = start_job(base_launch).result()

    append_sales("late", ~is_before_stop)
    resumed_job = start_job(base_launch)
    backfill_job = start_job(base_launch.anew())
    resumed_job.together_with(backfill_job).wait()

    sale_count = F.col("sale_count")
    resumed_df = resumed_job.output().join(
        first_df.select("category", sale_count.alias("_counted_before")),
        "category",
        "left",
    )
    return (
        _build_launch_report("first", first_df, sale_count)
        .unionByName(
            _build_launch_report(
                "resumed",
                resumed_df,
                sale_count - F.coalesce("_counted_before", F.lit(0)),
            )
        )
        .unionByName(_build_launch_report("fresh", backfill_job.output(), sale_count))
    )
