"""Sketches, samples and models built from the sales table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from furrow.catalog import Deployment, read_input
from furrow.models import sales_estimates
from furrow.operators.sales import sketches

TRAIN_BEFORE = datetime(2026, 6, 12, tzinfo=UTC)


def _sales(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    return read_input(spark, data_dir, "sales_transactions", deployment)


def approx_distinct_sales(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Estimate each category's distinct transaction ids and products per day, and distinct products per week."""
    return sketches.estimate_distinct_counts(_sales(spark, data_dir, deployment))


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    report_share: float = 0.005,
    ignore_share: float = 0.004,
    max_error: float = 0.001,
) -> DataFrame:
    """Find frequently sold products (heavy hitters) and their approximate sale counts.

    Products with at least `report_share` of all sales are always included, and those below `ignore_share`
    are always excluded. `max_error` bounds the error of each count, as a fraction of all sales.
    """
    return sketches.estimate_frequent_products(
        _sales(spark, data_dir, deployment), report_share, ignore_share, max_error
    )


def sales_sample_by_category(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible sample stratified by category, so manual checks also cover rare categories."""
    return sketches.sample_by_category(_sales(spark, data_dir, deployment), size, seed)


def price_imputation_model(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Train a model to impute unreadable prices and return predicted and actual prices for a holdout period."""
    return sales_estimates.impute_prices(
        _sales(spark, data_dir, deployment), train_before
    )


def revenue_forecast_hourly(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    train_before: datetime = TRAIN_BEFORE,
    hours: int = 72,
) -> DataFrame:
    """Forecast each main category's hourly revenue, for three days by default, alongside the actual values."""
    return sales_estimates.forecast_revenue(
        _sales(spark, data_dir, deployment), train_before, hours
    )
