"""Streaming jobs that incrementally aggregate sales revenue."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Catalog, Deployment
from furrow.functions.times import MINUTE
from furrow.operators.sales.prices import CONSTANT_PRICE
from furrow.operators.sales.records import (
    PriceMode,
    compute_avro_revenue,
    with_csv_revenue,
)
from furrow.streaming import revenue_views, summaries
from furrow.streaming.backfill import verify_backfill
from furrow.streaming.closed_windows import WINDOW_TOTALS_SCHEMA, ClosedWindowAggregator
from furrow.streaming.summaries import SUMMARY_TOPIC


def sales_summary_stream(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    price_mode: PriceMode = "exact",
) -> DataFrame:
    """The main job: follow the JSON topic and publish each category's revenue to 'sales-summary'.

    No record can stop it. An unreadable price gives way to the category's stand-in, and a payload that
    cannot be parsed counts 0 under 'error' and is kept in 'rejects'. The result is the value last
    published for each category.
    """
    catalog = Catalog(spark, data_dir, deployment)
    records = catalog.stream("sales_json_records")
    summary_topic = catalog.topic(SUMMARY_TOPIC)
    job = summaries.start_json_summary(
        records, summary_topic, catalog.table("rejects"), catalog.launch, price_mode
    )
    return job.result()


def sales_summary_heuristic_stream(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Publish the summary for legacy consumers, using heuristic prices and reprocessing all input on each launch.

    Each launch stores its rejected records alongside its own checkpoint.
    """
    catalog = Catalog(spark, data_dir, deployment)
    records = catalog.stream("sales_json_records")
    summary_topic = catalog.topic(SUMMARY_TOPIC)
    launch = catalog.launch.anew()
    return summaries.start_json_summary(
        records, summary_topic, launch.state(spark, "rejects"), launch, "heuristic"
    ).result()


def sales_summary_minute_stream(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: timedelta = MINUTE,
    default_price: float = CONSTANT_PRICE,
) -> DataFrame:
    """Publish revenue per category and minute from the Avro topic, using a constant fallback price.

    `default_price` replaces any price that is not a number or a numeric string, including all prices
    encoded as bytes. A window's total is republished whenever a late sale changes it.
    """
    catalog = Catalog(spark, data_dir, deployment)
    sales = compute_avro_revenue(
        catalog.stream("sales_avro_records"),
        default_price,
        catalog.layouts("sales_avro_records"),
    )
    summary_topic = catalog.topic(SUMMARY_TOPIC)
    return summaries.start_window_totals(
        sales, summary_topic, "avro-windows", catalog.launch, size
    ).result()


def sales_summary_csv_stream(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    category_at: int = 2,
    price_at: int = 3,
    quantity_at: int = 4,
) -> DataFrame:
    """Publish revenue per category from the CSV topic.

    `category_at`, `price_at` and `quantity_at` are zero-based field indexes. A line without a valid
    price and quantity at those indexes counts as 0.
    """
    catalog = Catalog(spark, data_dir, deployment)
    sales = with_csv_revenue(
        catalog.stream("sales_csv_records"), category_at, price_at, quantity_at
    )
    return summaries.start_revenue_totals(
        sales, catalog.topic(SUMMARY_TOPIC), "csv", catalog.launch
    ).result()


def sales_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    stop_at: datetime = datetime(2026, 6, 8, tzinfo=UTC),
) -> DataFrame:
    """Verify that a stopped and resumed stream produces the same category totals as a full backfill."""
    catalog = Catalog(spark, data_dir, deployment)
    return verify_backfill(
        catalog.read("sales_transactions"), catalog.launch.checkpoint, stop_at
    )


def stream_revenue_closed_windows(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: timedelta = MINUTE,
    grace: timedelta = 2 * MINUTE,
    end_of_input: bool = False,
) -> DataFrame:
    """Append each minute's final revenue to 'window-totals' once; sales not on time go to 'set-aside'.

    Intended for consumers that cannot handle updates. A resumable run leaves the trailing windows
    open for the next run, unless `end_of_input` is set.
    """
    catalog = Catalog(spark, data_dir, deployment)
    totals_table = catalog.table("window-totals", WINDOW_TOTALS_SCHEMA)
    aggregator = ClosedWindowAggregator(
        spark, totals_table, catalog.table("set-aside"), catalog.launch, size, grace
    )
    aggregator.start(catalog.stream("sales_json_records")).wait()
    if end_of_input or not catalog.is_resumable:
        aggregator.close_all()
    return totals_table.read()


def stream_revenue_corrected(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Maintain revenue per category in 'totals', deduplicating resent sales and applying corrections as upserts."""
    catalog = Catalog(spark, data_dir, deployment)
    records = catalog.stream("sales_json_records")
    return revenue_views.start_corrected_totals(
        records, catalog.folder("totals"), catalog.launch
    ).result()


def stream_revenue_sliding(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> DataFrame:
    """Maintain revenue per category in 'window-totals', over sliding windows of `size` that advance by `slide`."""
    catalog = Catalog(spark, data_dir, deployment)
    sales = catalog.stream("sales_transactions")
    totals_table = catalog.folder("window-totals")
    return revenue_views.start_revenue_windows(
        sales, totals_table, catalog.launch, size, slide
    ).result()


def stream_revenue_watermarked(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: timedelta = MINUTE,
    watermark: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Maintain revenue per minute with bounded state, evicting each window once the watermark passes it.

    Late sales for an evicted window go to 'set-aside', so this suits long-running jobs with little late data.
    """
    catalog = Catalog(spark, data_dir, deployment)
    sales = catalog.stream("sales_transactions")
    totals_table = catalog.folder("window-totals")
    late_table = catalog.table("set-aside")
    return revenue_views.start_watermarked_windows(
        sales, totals_table, late_table, catalog.launch, size, watermark
    ).result()


def stream_top_products_hourly(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Maintain each hour's best-selling products in 'top-products'."""
    catalog = Catalog(spark, data_dir, deployment)
    sales = catalog.stream("sales_transactions")
    rankings_table = catalog.folder("top-products")
    return revenue_views.start_top_products(
        sales, rankings_table, catalog.launch, count
    ).result()
