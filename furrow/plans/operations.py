"""Operational plans for topic monitoring and load test data generation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.catalog import INPUT_TOPICS, Catalog, Deployment, read_input
from furrow.functions.conditions import first_matching_label
from furrow.functions.times import MINUTE
from furrow.operators import topic_reports
from furrow.operators.avro_records import decode_avro_records
from furrow.operators.json_records import is_object, parse_json_records
from furrow.operators.sales.records import parse_csv_sales
from furrow.sources import synthetic


def _read_topics(
    spark: SparkSession, data_dir: str, deployment: Deployment | None
) -> dict[str, DataFrame]:
    return {
        name: read_input(spark, data_dir, name, deployment) for name in INPUT_TOPICS
    }


def topic_offset_summary(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Summarise volume, offset ranges, offset gaps and null keys for every input topic partition."""
    return topic_reports.summarise_offsets(_read_topics(spark, data_dir, deployment))


def topic_hot_keys(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int = 10,
) -> DataFrame:
    """Find each topic's most frequent keys, which would overload a consumer partitioned by key.

    A key that spans multiple partitions also has no ordering guarantee.
    """
    return topic_reports.find_hot_keys(_read_topics(spark, data_dir, deployment), count)


def topic_peak_load(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    period: timedelta = MINUTE,
) -> DataFrame:
    """Report each topic's daily volume and busiest `period`, for sizing streaming micro-batches."""
    return topic_reports.compute_peak_load(
        _read_topics(spark, data_dir, deployment), period
    )


def topic_decoding_health(
    spark: SparkSession, data_dir: str, deployment: Deployment | None = None
) -> DataFrame:
    """Count records per topic and day by decoding outcome and schema id.

    Use this to detect broken producers and track migration to a new schema version.
    """
    catalog = Catalog(spark, data_dir, deployment)
    topics = _read_topics(spark, data_dir, deployment)
    avro_topics = [
        name for name, payload_type in INPUT_TOPICS.items() if payload_type == "binary"
    ]
    json_outcome = F.when(is_object(), "ok").otherwise(
        F.concat("payload_kind", F.lit("_payload"))
    )
    csv_outcome = first_matching_label(
        {"null_payload": F.isnull("payload"), "bad_line": F.col("layout") == "bad"},
        "ok",
    )
    decoded_topics = {
        **{
            name: decode_avro_records(topics[name], catalog.layouts(name))
            for name in avro_topics
        },
        "sales_json_records": parse_json_records(
            topics["sales_json_records"]
        ).withColumn("outcome", json_outcome),
        "sales_csv_records": parse_csv_sales(topics["sales_csv_records"]).withColumn(
            "outcome", csv_outcome
        ),
    }
    return topic_reports.count_daily_outcomes(decoded_topics)


def bulk_sales_from_rules(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic sales for load testing. `count` defaults to the sales table's row count."""
    if count is None:
        count = read_input(spark, data_dir, "sales_transactions", deployment).count()
    return synthetic.generate_sales(spark, count, seed)


def bulk_readings_from_rules(
    spark: SparkSession,
    data_dir: str,
    deployment: Deployment | None = None,
    *,
    count: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate load test readings over the telemetry's time range. `count` defaults to its record count."""
    telemetry_df = read_input(spark, data_dir, "sensor_telemetry", deployment)
    arrival_ms = F.unix_millis("arrived_at")
    record_count, first_ms, last_ms = telemetry_df.agg(
        F.count("*"), F.min(arrival_ms), F.max(arrival_ms)
    ).first()
    return synthetic.generate_readings(
        spark,
        record_count if count is None else count,
        first_ms or 0,
        last_ms or 0,
        seed,
    )
