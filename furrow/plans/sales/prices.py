"""Plans for decoding, repairing and auditing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import Deployment, read_input
from furrow.operators.json_records import is_object, parse_json_records
from furrow.operators.sales import fields, price_history, prices
from furrow.schemas import RECORD_ID_COLUMNS


def _read_categorised_prices(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> DataFrame:
    raw_df = read_input(spark, data_dir, "sales_json_records", deployment)
    parsed_df = parse_json_records(raw_df, [fields.PRICE, fields.CATEGORY])
    return parsed_df.filter(is_object()).withColumn("category", fields.CATEGORY.string)


def price_decode_exact(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return the exact price and its source encoding for each JSON sale with a price field.

    No heuristics are applied: a price is null if it cannot be decoded or stored in the sales table.
    """
    parsed_df = parse_json_records(
        read_input(spark, data_dir, "sales_json_records", deployment), [fields.PRICE]
    )
    decoded_df = prices.decode_json_price(
        parsed_df.filter(~fields.PRICE.is_kind("missing"))
    )
    return decoded_df.select(
        *RECORD_ID_COLUMNS, prices.price_encoding().alias("encoding"), "price"
    )


def price_repair_heuristic(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return each JSON sale's price under the legacy heuristics, and the rule that matched.

    The heuristics decode cents in the wrong byte order. Use this to explain historical totals, not for billing.
    """
    categorised_df = _read_categorised_prices(spark, data_dir, deployment)
    return prices.repair_price_heuristic(categorised_df).select(
        *RECORD_ID_COLUMNS, "price_rule", "price"
    )


def price_fill_from_lookups(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Decode each JSON price that is present, falling back to the override table and then the category default."""
    priced_df = _read_categorised_prices(spark, data_dir, deployment).filter(
        ~fields.PRICE.is_kind("missing")
    )
    decoded_df = prices.decode_json_price(priced_df).withColumn(
        "price_source", F.lit("decoded")
    )
    overridden_df = prices.apply_price_overrides(
        decoded_df, read_input(spark, data_dir, "price_overrides", deployment)
    )
    return prices.impute_category_price(overridden_df).select(
        *RECORD_ID_COLUMNS, "price_source", "price"
    )


def price_fill_last_known(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Look up the product's last known price as of the sale time for JSON sales without a price."""
    unpriced_df = price_history.find_unpriced_json_sales(
        read_input(spark, data_dir, "sales_json_records", deployment)
    )
    return price_history.with_last_known_price(
        unpriced_df, read_input(spark, data_dir, "sales_transactions", deployment)
    )


def price_mode_comparison(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Compare each category's revenue under the constant and heuristic price modes with its exact revenue."""
    return price_history.compare_price_modes(
        read_input(spark, data_dir, "sales_transactions", deployment)
    )


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    factor: float = 3,
    min_sales: int = 5,
) -> DataFrame:
    """Find stored sales priced far from their product's median, which suggests a scaling or decoding error."""
    sales_df = read_input(spark, data_dir, "sales_transactions", deployment)
    return price_history.price_outliers(sales_df, factor, min_sales)


def product_price_history(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Return each product's price history, with the validity period of each price."""
    return price_history.build_price_history(
        read_input(spark, data_dir, "sales_transactions", deployment)
    )
