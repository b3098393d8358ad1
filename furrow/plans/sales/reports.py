"""Revenue reports over the sales table. All rows are counted, including refunds and reused transaction ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import Catalog, Deployment, read_input
from furrow.functions.times import MINUTE
from furrow.operators.ranking import preview_table
from furrow.operators.sales import audits, reports, revenue
from furrow.schemas import SALES_CONSTRAINTS


def _sales(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    return revenue.with_line_revenue(
        read_input(spark, data_dir, "sales_transactions", deployment)
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return exact all-time revenue per category, the baseline for validating the streaming summary."""
    return revenue.revenue_by_category(_sales(spark, data_dir, deployment))


def revenue_by_amount(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    amount: str = "revenue",
) -> DataFrame:
    """Aggregate sale counts and revenue by sale amount.

    `amount` is the SQL expression to group by, for example 'round(revenue, -2)' for buckets of 100.
    """
    return revenue.aggregate_revenue_by_key(
        _sales(spark, data_dir, deployment), F.expr(amount).alias("amount")
    )


def revenue_per_minute(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: timedelta = MINUTE,
) -> DataFrame:
    """Aggregate revenue by category and time window (one minute by default), omitting windows without sales."""
    return revenue.aggregate_revenue_by_window(
        _sales(spark, data_dir, deployment), size
    ).drop("sale_count")


def running_revenue(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return each sale with its category's running total, covering every value the summary can report."""
    return reports.running_revenue(_sales(spark, data_dir, deployment))


def revenue_subtotals(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Aggregate sales, units, products and revenue by day and category, with subtotals and a grand total."""
    return reports.compute_revenue_subtotals(_sales(spark, data_dir, deployment))


def revenue_minute_series(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return a gap-filled, per-minute time series for dashboards, with revenue over the trailing hour."""
    return reports.revenue_minute_series(_sales(spark, data_dir, deployment))


def category_daily_trend(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return each category's share of daily revenue and its day-over-day change."""
    return reports.compute_category_daily_trend(_sales(spark, data_dir, deployment))


def top_products_by_category(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """Return the top `count` products by revenue in each category."""
    return reports.top_products_by_category(_sales(spark, data_dir, deployment), count)


def transaction_id_reuse(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Find transaction ids shared by multiple sales, which a topic keyed by id alone would collapse."""
    return audits.find_reused_transaction_ids(_sales(spark, data_dir, deployment))


def sales_table_preview(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """Return the first `count` rows of the sales table in primary key order, to spot-check a load."""
    sales_df = Catalog(spark, data_dir, deployment).read("sales_transactions")
    return preview_table(sales_df, SALES_CONSTRAINTS.primary_key, count)
