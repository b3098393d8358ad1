"""Streaming revenue summaries published to the summary topic.

Totals are stored as exact decimals and cast to doubles only when published. Every record is
counted, including late and duplicate records. Hot categories are aggregated map-side, so only one
row per category and task is shuffled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.columns import format_schema
from furrow.operators.json_records import is_corrupt
from furrow.operators.sales.records import PriceMode, with_json_revenue
from furrow.operators.sales.revenue import (
    revenue_by_category,
    aggregate_revenue_by_window,
)
from furrow.schemas import MONEY_TYPE
from furrow.session import cached
from furrow.sources.tables import Table
from furrow.sources.topics import Topic
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.sinks import Changelog

SUMMARY_TOPIC = "sales-summary"

_CATEGORY_SCHEMA = "category string"


def start_revenue_totals(
    sales: DataFrame, topic: Topic, series: str, launch: LaunchConfig
) -> Job:
    """Maintain the running total of `revenue` per category and publish each total that changes."""
    return Changelog(topic, series, _CATEGORY_SCHEMA).follow(
        revenue_by_category(sales), launch.for_few_keys(), "totals"
    )


def start_window_totals(
    sales: DataFrame,
    topic: Topic,
    series: str,
    launch: LaunchConfig,
    window_size: timedelta,
) -> Job:
    """Maintain total `revenue` per category and `ts` window, and publish each total that changes."""
    changelog = Changelog(
        topic,
        series,
        f"window_start timestamp, window_end timestamp, {_CATEGORY_SCHEMA}",
    )
    return changelog.follow(
        aggregate_revenue_by_window(sales, window_size).drop("sale_count"),
        launch,
        "window-totals",
    )


def start_exact_window_totals(
    sales: DataFrame,
    topic: Topic,
    series: str,
    launch: LaunchConfig,
    window_size: timedelta,
) -> Job:
    """Like `start_window_totals`, but publish the sale count and exact revenue as JSON."""
    value_schema = f"sale_count bigint, total_revenue {MONEY_TYPE}"
    changelog = Changelog(
        topic, series, f"window_start timestamp, {_CATEGORY_SCHEMA}", value_schema
    )
    return changelog.follow(
        aggregate_revenue_by_window(sales, window_size), launch, "window-totals"
    )


def parse_sales_with_rejects(records: DataFrame, price_mode: PriceMode) -> DataFrame:
    """Parse JSON sales into `category` and `revenue` in one pass. Corrupt records are also preserved in `reject`."""
    reject = F.when(
        is_corrupt(), F.struct(*records.columns, F.col("payload_kind").alias("reason"))
    )
    return with_json_revenue(records, price_mode).select(
        "category", "revenue", reject.alias("reject")
    )


def aggregate_sales_with_rejects(sales: DataFrame) -> DataFrame:
    """Aggregate the output of `parse_sales_with_rejects` into one total per category and one row per reject."""
    return sales.groupBy("category", "reject").agg(
        F.sum("revenue").alias("total_revenue")
    )


def start_json_summary(
    records: DataFrame,
    topic: Topic,
    rejects: Table,
    launch: LaunchConfig,
    price_mode: PriceMode = "exact",
) -> Job:
    """Aggregate JSON sales revenue by category. Null and malformed payloads are also written to `rejects` unchanged.

    A streaming aggregation has only one sink, so the small set of totals is stored in a job-managed state table.
    Parsing is part of the streaming plan to avoid rebuilding its large expressions for every batch.
    """
    changelog = Changelog(topic, f"json-{price_mode}", _CATEGORY_SCHEMA)
    sales = parse_sales_with_rejects(records, price_mode)
    schema = format_schema(aggregate_sales_with_rejects(sales).drop("reject"))
    totals = launch.state(
        records.sparkSession, "totals", f"{schema}, is_changed boolean"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(aggregate_sales_with_rejects(batch)) as batch_totals:
            rejects.append(
                batch_totals.filter(F.isnotnull("reject")).select("reject.*"), label
            )
            previous_totals = totals.read_last().withColumn("is_changed", F.lit(False))
            combined = previous_totals.unionByName(
                batch_totals.drop("reject").withColumn("is_changed", F.lit(True))
            )
            agg_exprs = F.sum("total_revenue").alias("total_revenue"), F.bool_or(
                "is_changed"
            ).alias("is_changed")
            totals.append(combined.groupBy("category").agg(*agg_exprs), label)
        changelog.publish(totals.read_last().filter("is_changed"), label)

    return Job(
        [launch.for_few_keys().start("totals", sales, process_batch)], changelog.read
    )
