"""Jobs that load and publish sales between tables and topics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import Catalog, Deployment
from furrow.functions.times import MINUTE, SECOND
from furrow.operators.columns import create_empty_df
from furrow.operators.records import drop_null_records, resolve_topic_name
from furrow.operators.sales import records as sales_records
from furrow.schemas import RECORD_ID_COLUMNS, SALES_SCHEMA, SALES_CONSTRAINTS
from furrow.sources.tables import Table
from furrow.sources.topics import Topic, with_source_position
from furrow.streaming import loading, monitoring, publishing, summaries
from furrow.streaming.flows import start_sales_flow
from furrow.streaming.runner import Job
from furrow.streaming.summaries import SUMMARY_TOPIC

_TABLE = "sales_transactions"
_JSON_PREFIX = "sales-json-"


def _decode_transactions(catalog: Catalog) -> DataFrame:
    records = drop_null_records(catalog.stream("transaction_records"))
    return sales_records.decode_avro_transactions(
        records, catalog.layouts("transaction_records")
    )


def transactions_topic_to_table(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Load the transaction topic into 'sales', a copy of the sales table; rejected records go to 'quarantine'.

    Prices are rounded to cents and each sale is timestamped with its arrival time at second precision.
    To load into an existing table instead of a copy, configure its location for 'sales'.
    """
    catalog = Catalog(spark, data_dir, deployment)
    decoded = _decode_transactions(catalog)
    target = catalog.load_target("sales", SALES_CONSTRAINTS, copy_of=_TABLE)
    return (
        loading.InsertOnlyLoader(target, catalog.table("quarantine"), SALES_CONSTRAINTS)
        .start(decoded, catalog.launch)
        .result()
    )


def sales_upsert_from_topic(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Upsert new and corrected sales from the Avro topic into 'sales', a copy of the sales table.

    Keeps the latest version of each sale by arrival order. Records that violate table constraints go to 'quarantine'.
    """
    catalog = Catalog(spark, data_dir, deployment)
    target = loading.open_sales_upsert_table(
        catalog.folder("sales"), initial=catalog.read(_TABLE)
    )
    records = drop_null_records(catalog.stream("sales_avro_records"))
    decoded = sales_records.decode_avro_sales(
        records, catalog.layouts("sales_avro_records")
    )
    return loading.start_sales_upsert(
        decoded, target, catalog.table("quarantine"), catalog.launch
    ).result()


def sales_table_snapshot(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Copy the sales table to 'snapshot', partitioned by date, and set the 'cursor' that polling resumes from."""
    catalog = Catalog(spark, data_dir, deployment)
    snapshot = catalog.folder("snapshot", partition_by=["sale_date"])
    publishing.take_snapshot(catalog.read(_TABLE), snapshot, catalog.cursor())
    return snapshot.read()


def _publish(
    catalog: Catalog,
    topic: Topic,
    encode: Callable[[DataFrame], DataFrame],
    num_polls: int,
    delay: timedelta,
) -> DataFrame:
    table = catalog.table(_TABLE, SALES_SCHEMA)
    cursor = catalog.cursor()
    poll_interval = catalog.launch.every
    if poll_interval is None:
        upper_bound = publishing.clock_cutoff(delay) if catalog.is_resumable else None
        cutoffs = publishing.backlog_cutoffs(table.read(), num_polls, upper_bound)
    else:
        cutoffs = publishing.clock_cutoffs(poll_interval, delay)
    publisher = publishing.SalesPublisher(table, topic, cursor, encode)
    for cutoff in cutoffs:
        publisher.poll(cutoff)
    return publishing.with_sale_key(topic.read())


def sales_table_to_json_topic(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    prefix: str = _JSON_PREFIX,
    key_field: str | None = None,
    polls: int = 2,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Poll the sales table and publish new rows as JSON to the topic named `prefix` plus the table name.

    Rows after the saved 'cursor' are published in `polls` batches, or continuously if the deployment
    sets a polling interval. A resumable run reads only up to the current time minus `delay`, so that
    future-dated rows and slow commits do not make the next run skip rows. Records are unkeyed unless
    `key_field` names a column, and prices are serialized as base64-encoded cents.
    """
    catalog = Catalog(spark, data_dir, deployment)
    encode = partial(sales_records.sales_as_json_records, key_field=key_field)
    published = _publish(
        catalog,
        catalog.topic(resolve_topic_name(prefix, _TABLE), "string"),
        encode,
        polls,
        delay,
    )
    return published.select("transaction_id", "ts", "topic", "record_key", "payload")


def sales_table_to_avro_topic(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    prefix: str = "sales-",
    topic: str | None = "sales-transactions",
    schema_id: int = sales_records.BYTES_PRICE_SCHEMA_ID,
    polls: int = 2,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Poll the sales table and publish new rows as Avro frames keyed by transaction ID.

    Polls like `sales_table_to_json_topic`. If `topic` is None, the topic name is `prefix` plus the table name.
    """
    catalog = Catalog(spark, data_dir, deployment)
    encode = partial(sales_records.sales_as_avro_records, schema_id=schema_id)
    published = _publish(
        catalog,
        catalog.topic(resolve_topic_name(prefix, _TABLE, topic)),
        encode,
        polls,
        delay,
    )
    return published.select(
        "record_key", "ts", "topic", F.hex("payload").alias("payload_hex")
    )


def sales_topic_rekey(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    prefix: str = "sales-",
    table: str = _TABLE,
) -> DataFrame:
    """Republish the JSON topic keyed by transaction ID, so that consumers can group and compact it."""
    catalog = Catalog(spark, data_dir, deployment)
    topic = catalog.topic(resolve_topic_name(prefix, table), "string")
    published = publishing.start_rekey(
        catalog.stream("sales_json_records"), topic, catalog.launch
    ).result()
    return with_source_position(published).select(
        *RECORD_ID_COLUMNS, "topic", "record_key", "payload"
    )


def sales_flow_metrics(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Forward the JSON topic to 'delivered', write per-batch error counts to 'metrics', and return the totals."""
    catalog = Catalog(spark, data_dir, deployment)
    delivered_table = catalog.table("delivered")
    metrics_table = catalog.table("metrics", monitoring.FLOW_METRICS_SCHEMA)
    records = catalog.stream("sales_json_records")
    return monitoring.start_flow_metrics(
        records, delivered_table, metrics_table, catalog.launch
    ).result()


def _run_flow(
    catalog: Catalog,
    table: Table,
    key_field: str | None,
    delay: timedelta,
    start_summary: Callable[[DataFrame], Job],
) -> DataFrame:
    topic = catalog.topic(resolve_topic_name(_JSON_PREFIX, _TABLE), "string")
    encode = partial(sales_records.sales_as_json_records, key_field=key_field)
    publisher = publishing.SalesPublisher(table, topic, catalog.cursor(), encode)
    quarantine = catalog.table("quarantine")
    cutoff_delay = delay if catalog.is_resumable or catalog.launch.every else None
    return start_sales_flow(
        _decode_transactions(catalog),
        publisher,
        quarantine,
        start_summary,
        catalog.launch,
        cutoff_delay,
    ).result()


def sales_end_to_end(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    key_field: str | None = None,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Run the full sales pipeline: transaction topic -> 'sales' table -> JSON topic -> revenue per category.

    The table is created if it does not exist, and rejected records go to 'quarantine'. The published
    totals match the table regardless of where the pipeline was interrupted. See
    `sales_table_to_json_topic` for `key_field` and `delay`.
    """
    catalog = Catalog(spark, data_dir, deployment)

    def start_summary(records: DataFrame) -> Job:
        sales = sales_records.with_json_revenue(records, price_mode="base64")
        return summaries.start_revenue_totals(
            sales, catalog.topic(SUMMARY_TOPIC), "table", catalog.launch
        )

    table = catalog.load_target("sales", SALES_CONSTRAINTS)
    table.create(create_empty_df(spark, SALES_SCHEMA))
    return _run_flow(catalog, table, key_field, delay, start_summary)


def sales_existing_table_flow(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    key_field: str | None = "transaction_id",
    size: timedelta = MINUTE,
    delay: timedelta = SECOND,
) -> DataFrame:
    """Load transactions into an existing sales table, publish its old and new rows, and aggregate per minute.

    'sales' can be any Parquet directory or database table with the six sales columns, and defaults to an
    unpartitioned copy of the sales table. Each row is counted once, even if inserted out of order. Rejected
    records go to 'quarantine'; counts and exact totals go to 'sales-summary'.
    """
    catalog = Catalog(spark, data_dir, deployment)

    def start_summary(records: DataFrame) -> Job:
        sales = sales_records.with_json_revenue(
            publishing.with_sale_key(records), price_mode="base64"
        )
        summary_topic = catalog.topic(SUMMARY_TOPIC)
        return summaries.start_exact_window_totals(
            sales, summary_topic, "table-windows", catalog.launch, size
        )

    table = catalog.load_target(
        "sales", SALES_CONSTRAINTS, copy_of=_TABLE, divide_if_new=False
    )
    return _run_flow(catalog, table, key_field, delay, start_summary)
