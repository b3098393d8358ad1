"""Product price history and price analysis derived from the sales table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.binary import decimal_to_bytes
from furrow.operators.joins import join_lookup
from furrow.operators.json_records import parse_json_records
from furrow.operators.sales import fields
from furrow.operators.sales.prices import CONSTANT_PRICE, infer_price_from_bytes
from furrow.operators.sales.revenue import ROUNDED_MONEY_TYPE
from furrow.operators.sequences import Sequences, compute_lower_median
from furrow.schemas import MONEY_TYPE, RECORD_ID_COLUMNS
from furrow.session import materialize

_HALF_CENT = 0.005


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a product's sales at the same price, with its validity period."""
    order_by = ["ts", "transaction_id"]
    history = Sequences.of(
        sales.select("product_id", *order_by, "price"), ["product_id"], order_by
    )
    return (
        history.runs("price", valid_from=F.min("ts"), sale_count=F.count("*"))
        .withColumnsRenamed({"run_no": "version_no", "next_start": "valid_to"})
        .select(
            "product_id", "version_no", "price", "valid_from", "valid_to", "sale_count"
        )
    )


def price_outliers(sales: DataFrame, factor: float, min_sales: int) -> DataFrame:
    """Return sales priced more than `factor` times above or below their product's median price.

    Products with fewer than `min_sales` sales, or without a positive median, are skipped.
    """
    price = F.col("price")
    median = F.col("median_price")
    decimal_factor = Decimal(str(factor))
    medians = compute_lower_median(sales, ["product_id"], "price").withColumnRenamed(
        "median", "median_price"
    )
    eligible_medians = materialize(
        medians.filter((F.col("row_count") >= min_sales) & (median > 0)).drop(
            "row_count"
        )
    )
    return (
        join_lookup(sales, eligible_medians, ["product_id"])
        .filter((price > median * decimal_factor) | (price * decimal_factor < median))
        .select("transaction_id", "ts", "product_id", "price", "median_price")
    )


def find_unpriced_json_sales(records: DataFrame) -> DataFrame:
    """Return the record id, product id and timestamp of JSON sales whose price is missing or null."""
    return (
        parse_json_records(records, [fields.PRODUCT_ID, fields.PRICE, fields.TIMESTAMP])
        .filter(fields.PRICE.is_kind("missing", "null"))
        .select(
            *RECORD_ID_COLUMNS,
            fields.PRODUCT_ID.string.alias("product_id"),
            fields.sale_time().alias("ts"),
        )
        .dropna()
    )


def with_last_known_price(unpriced_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `price` and `price_ts` from the product's latest sale with a positive price at or before `ts`.

    This as-of join unions both sides into one sequence per product and forward-fills the latest sale,
    so its cost scales with the sum of the input sizes rather than their product.
    """
    requests = materialize(unpriced_sales).withColumn("_is_request", F.lit(True))
    known_prices = sales.filter(F.col("price") > 0).select(
        "product_id", "ts", "transaction_id", "price", F.lit(False).alias("_is_request")
    )
    combined = requests.unionByName(known_prices, allowMissingColumns=True)
    timeline = Sequences.of(
        combined,
        ["product_id"],
        ["ts", "_is_request", "transaction_id", *RECORD_ID_COLUMNS],
    )
    price_struct = F.when(
        ~F.col("_is_request"), F.struct("ts", "transaction_id", "price")
    )
    filled = timeline.running_max("_quote", price_struct).rows.filter("_is_request")
    return filled.select(
        *unpriced_sales.columns, "_quote.price", F.col("_quote.ts").alias("price_ts")
    )


def compare_price_modes(sales: DataFrame) -> DataFrame:
    """Compare exact revenue per category with the revenue under the constant and heuristic price modes."""
    price, quantity, inferred_price, row_count = map(
        F.col, ("price", "quantity", "guess", "count")
    )
    is_misread = F.abs(inferred_price - price.cast("double")) > _HALF_CENT
    return (
        # Prices and quantities have low cardinality, so pre-aggregate to decode each combination once.
        infer_price_from_bytes(
            sales.groupBy("category", "price", "quantity").count(),
            decimal_to_bytes(price, 2),
        )
        .groupBy("category")
        .agg(
            F.sum(row_count).alias("sale_count"),
            F.sum(F.when(is_misread, row_count).otherwise(0)).alias("misread_count"),
            F.sum(price * quantity * row_count).cast(MONEY_TYPE).alias("exact_revenue"),
            F.sum(quantity * Decimal(CONSTANT_PRICE) * row_count)
            .cast(MONEY_TYPE)
            .alias("constant_revenue"),
            F.sum((inferred_price * quantity).cast(ROUNDED_MONEY_TYPE) * row_count)
            .cast("double")
            .alias("heuristic_revenue"),
        )
    )
