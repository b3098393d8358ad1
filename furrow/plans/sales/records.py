"""Batch jobs over the raw sales topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import Catalog, Deployment, read_input
from furrow.functions.times import SECOND
from furrow.operators.avro_records import is_readable
from furrow.operators.json_records import profile_json_fields
from furrow.operators.sales import audits, records, revenue
from furrow.schemas import ARRIVAL_ORDER, RECORD_ID_COLUMNS, SALE_COLUMNS
from furrow.session import cached


def sales_summary_batch(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    price_mode: records.PriceMode = "exact",
    window: timedelta | None = None,
) -> DataFrame:
    """Aggregate JSON topic revenue by category in one stateless pass, optionally per arrival-time `window`."""
    sales_df = records.with_json_revenue(
        read_input(spark, data_dir, "sales_json_records", deployment), price_mode
    )
    if window is None:
        totals_df = revenue.revenue_by_category(sales_df)
    else:
        totals_df = revenue.aggregate_revenue_by_window(
            sales_df.withColumn("ts", F.col("arrived_at")), window
        ).drop("sale_count")
    return totals_df.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def sales_json_parse(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Parse the JSON topic into typed columns with defaults. Malformed records keep their raw text."""
    return records.to_typed_json_sales(
        read_input(spark, data_dir, "sales_json_records", deployment)
    )


def sales_json_field_profile(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Profile the JSON topic's fields, their types and when they first appeared, to detect schema drift."""
    return profile_json_fields(
        read_input(spark, data_dir, "sales_json_records", deployment)
    )


def sales_csv_parse(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Parse the CSV topic into typed columns, including lines with quantity and price swapped."""
    sales_df = revenue.with_line_revenue(
        records.parse_csv_sales(
            read_input(spark, data_dir, "sales_csv_records", deployment)
        )
    )
    revenue_or_zero = F.coalesce("revenue", F.lit(0)).alias("revenue")
    return sales_df.select(
        *RECORD_ID_COLUMNS, "layout", *SALE_COLUMNS, revenue_or_zero
    ).drop("ts")


def sales_avro_decode(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Decode the Avro topic into one typed table with exact prices.

    Output goes to 'decoded-sales', partitioned by outcome to isolate undecodable records in the same pass.
    """
    catalog = Catalog(spark, data_dir, deployment)
    columns = (*RECORD_ID_COLUMNS, "schema_id", *SALE_COLUMNS)
    unreadable_payload = F.when(~is_readable(), F.col("payload")).alias("payload")
    decoded_df = records.decode_avro_sales(
        catalog.read("sales_avro_records"), catalog.layouts("sales_avro_records")
    )
    table = catalog.folder("decoded-sales", partition_by=["outcome"])
    table.replace(decoded_df.select(*columns, unreadable_payload, "outcome"))
    return table.read().filter(is_readable()).select(*columns)


def sales_formats_unify(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Union all three sales topics into 'unified-sales' and write invalid records to 'quarantine'.

    Sales are deduplicated by transaction id and timestamp, keeping the last record to arrive in any format.
    """
    catalog = Catalog(spark, data_dir, deployment)
    topic_dfs = map(
        catalog.read, ("sales_json_records", "sales_avro_records", "sales_csv_records")
    )
    unified_table = catalog.folder("unified-sales")
    with cached(
        audits.union_and_validate_sales(
            *topic_dfs, catalog.layouts("sales_avro_records")
        )
    ) as validated_df:
        invalid_df = validated_df.filter(F.isnotnull("reason"))
        catalog.folder("quarantine").replace(
            invalid_df.select("source_format", *ARRIVAL_ORDER, "reason", "payload")
        )
        unified_table.replace(audits.deduplicate_sales(validated_df))
    return unified_table.read()


def sales_topic_table_reconcile(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Reconcile the JSON topic with the sales table, reporting whether each sale is missing, duplicated or changed."""
    catalog = Catalog(spark, data_dir, deployment)
    return audits.reconcile_sales(
        catalog.read("sales_json_records"), catalog.read("sales_transactions")
    )


def cursor_loss_audit(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    poll_every: timedelta = SECOND,
) -> DataFrame:
    """Find late-arriving sales that a poller with a timestamp cursor would miss.

    Their count shows whether publishing by sale time is safe or needs a longer delay.
    """
    return audits.find_sales_missed_by_cursor(
        read_input(spark, data_dir, "sales_json_records", deployment), poll_every
    )
