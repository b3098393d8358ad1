"""Approximate aggregations and sampling with bounded state per group, regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.times import utc_date
from furrow.operators.ranking import get_top_n_per_group
from furrow.schemas import SALES_CONSTRAINTS

# 2**14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch with m counters has a count error of at most (this factor / m) * total rows.
_FREQUENT_ITEMS_ERROR = 3.5
_SKETCH_MERGE_GROUPS = 512


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because HLL sketches ignore the empty string, which is a valid id.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_LOG_REGISTERS)


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct transaction ids and products per category and day, plus rolling 7-day distinct products.

    The 7-day estimate merges the daily sketches, so the sales are scanned only once.
    """
    daily_sketches = sales.groupBy(utc_date("ts").alias("sale_date"), "category").agg(
        F.count("*").alias("sale_count"),
        F.hll_sketch_estimate(_distinct_sketch("transaction_id")).alias(
            "transaction_ids"
        ),
        _distinct_sketch("product_id").alias("_products"),
    )
    trailing_week_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, 0)
    )
    estimates = {
        "products": F.hll_sketch_estimate("_products"),
        "products_7d": F.hll_sketch_estimate(
            F.hll_union_agg("_products").over(trailing_week_window)
        ),
    }
    return daily_sketches.withColumns(estimates).drop("_products")


def estimate_frequent_products(
    sales: DataFrame, report_share: float, ignore_share: float, max_error: float
) -> DataFrame:
    """Return the most frequently sold products (heavy hitters) with estimated sale counts.

    Includes every product with at least `report_share` of all sales and none below `ignore_share`.
    Each input partition is aggregated into one frequent-items sketch, so the long tail of products is
    never shuffled. The sketches are merged in two stages so that no single task receives all of them.
    """
    if not 0 < ignore_share < report_share:
        raise ValueError("ignore_share must lie between 0 and report_share")
    max_products = math.ceil(1 / ignore_share)
    error_bound = min(max_error, (report_share - ignore_share) / 2)
    max_items_tracked = F.lit(
        max(max_products, math.ceil(_FREQUENT_ITEMS_ERROR / error_bound))
    )

    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "product_id", max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "_sketch", max_items_tracked
    )
    top_products = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_products)
    )
    return (
        sales.withColumn("_merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(F.count("*").alias("_sales"), partial_sketch.alias("_sketch"))
        # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
        .groupBy(F.lit("all"))
        .agg(F.sum("_sales").alias("_sales"), top_products.alias("_top"))
        .select("_sales", F.inline("_top").alias("product_id", "sale_count"))
        .filter(
            F.col("sale_count") >= F.col("_sales") * (report_share + ignore_share) / 2
        )
        .drop("_sales")
    )


def sample_by_category(sales: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to `size` sales per category by taking the lowest seeded hashes of the primary key."""
    primary_key = SALES_CONSTRAINTS.primary_key
    sampled = get_top_n_per_group(
        sales,
        ["category"],
        [F.xxhash64(F.lit(seed).cast("long"), *primary_key), *primary_key],
        size,
    )
    category_counts = sales.groupBy("category").agg(F.count("*").alias("category_rows"))
    return (
        sampled.withColumnRenamed("rank_no", "draw_no")
        .join(category_counts, "category")
        .select(
            "category",
            "draw_no",
            "category_rows",
            "transaction_id",
            "product_id",
            "quantity",
            "price",
            "ts",
        )
    )
