"""Per-sale revenue and revenue aggregations. Amounts are summed as decimals, so results do not depend on row order.

All functions also support streaming DataFrames.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import format_interval
from furrow.schemas import MONEY_TYPE

# Decimal type used to sum revenue derived from floating-point prices.
ROUNDED_MONEY_TYPE = "decimal(28,6)"


def with_line_revenue(sales: DataFrame) -> DataFrame:
    """Add `revenue`, the exact product of a decimal `price` and `quantity`, regardless of sign."""
    return sales.withColumn(
        "revenue", (F.col("price") * F.col("quantity")).cast(MONEY_TYPE)
    )


def with_rounded_revenue(sales: DataFrame) -> DataFrame:
    """Add `revenue` for a double `price`, rounded to six decimal places; null if non-finite or on overflow."""
    return sales.withColumn(
        "revenue", (F.col("price") * F.col("quantity")).try_cast(ROUNDED_MONEY_TYPE)
    )


def assign_error_category(sales: DataFrame) -> DataFrame:
    """Assign category 'error' and revenue 0 to sales with null revenue, so they do not affect other totals."""
    category = F.when(F.isnull("revenue"), "error").otherwise(F.col("category"))
    return sales.withColumns(
        {"category": category, "revenue": F.coalesce("revenue", F.lit(0))}
    )


def aggregate_revenue_by_key(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Count sales and sum `revenue`, grouped by the given column names or expressions."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sale_count"), F.sum("revenue").alias("total_revenue")
    )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates produced by `aggregate_revenue_by_key`."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("sale_count", "total_revenue"))
    )


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Sum `revenue` per category. Map-side partial aggregation keeps skewed categories from adding shuffle cost."""
    return sales.groupBy("category").agg(F.sum("revenue").alias("total_revenue"))


def aggregate_revenue_by_window(
    sales: DataFrame,
    size: timedelta,
    slide: timedelta | None = None,
    watermark: timedelta | None = None,
) -> DataFrame:
    """Count sales and sum `revenue` per category and event-time window on `ts`; empty windows are omitted.

    When streaming, window state is retained indefinitely unless `watermark` bounds the allowed lateness.
    """
    if watermark is not None:
        sales = sales.withWatermark("ts", format_interval(watermark))
    totals = aggregate_revenue_by_key(
        sales,
        F.window("ts", format_interval(size), format_interval(slide or size)),
        "category",
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "category",
        "sale_count",
        "total_revenue",
    )
