"""Traffic reports across multiple topics. Each takes a mapping of topic name to records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.times import period_start, utc_date
from furrow.operators.ranking import get_top_n_per_group
from furrow.schemas import RECORD_ID_COLUMNS


def _union_topics(topics: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    topic_dfs = (
        df.select(F.lit(name).alias("topic"), *columns) for name, df in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)


def summarise_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the volume, offset range, skipped offsets and null counts for each topic partition."""
    record_count = F.count("*")
    first_offset = F.min("record_offset")
    last_offset = F.max("record_offset")
    return (
        _union_topics(
            topics,
            *RECORD_ID_COLUMNS,
            "arrived_at",
            "record_key",
            F.octet_length("payload").alias("_bytes"),
        )
        .groupBy("topic", "partition_id")
        .agg(
            record_count.alias("records"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - (record_count - 1) - first_offset).alias("skipped_offsets"),
            F.count_if(F.isnull("record_key")).alias("null_keys"),
            F.count_if(F.isnull("_bytes")).alias("null_payloads"),
            F.coalesce(F.sum("_bytes"), F.lit(0)).alias("payload_bytes"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def find_hot_keys(topics: Mapping[str, DataFrame], count: int) -> DataFrame:
    """Return each topic's `count` most frequent keys, with their share of keyed records and partition count."""
    keyed_df = _union_topics(topics, "record_key", "partition_id").filter(
        F.isnotnull("record_key")
    )
    key_counts_df = keyed_df.groupBy("topic", "record_key").agg(
        F.count("*").alias("records"), F.count_distinct("partition_id").alias("shards")
    )
    topic_counts_df = keyed_df.groupBy("topic").agg(
        F.count("*").alias("_keyed_records")
    )
    return (
        get_top_n_per_group(
            key_counts_df, ["topic"], [F.desc("records"), "record_key"], count
        )
        .join(topic_counts_df, "topic")
        .withColumn("record_share", F.col("records") / F.col("_keyed_records"))
        .select("topic", "rank_no", "record_key", "records", "record_share", "shards")
    )


def compute_peak_load(topics: Mapping[str, DataFrame], period: timedelta) -> DataFrame:
    """Return the record count and busiest period per topic and UTC arrival date. Ties go to the earliest period."""
    start = F.col("_start")
    return (
        _union_topics(topics, "arrived_at")
        .groupBy("topic", period_start("arrived_at", period).alias("_start"))
        .count()
        .groupBy("topic", utc_date(start).alias("arrival_date"))
        .agg(
            F.sum("count").alias("records"),
            F.min_by(start, F.struct(-F.col("count"), start)).alias("peak_start"),
            F.max("count").alias("peak_records"),
        )
    )


def count_daily_outcomes(decoded_topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count decoded records by topic, UTC arrival date, `outcome` and, where present, `schema_id`."""
    aligned_topics = {
        name: (
            df
            if "schema_id" in df.columns
            else df.withColumn("schema_id", F.lit(None).cast("int"))
        )
        for name, df in decoded_topics.items()
    }
    return (
        _union_topics(
            aligned_topics,
            utc_date("arrived_at").alias("arrival_date"),
            "outcome",
            "schema_id",
        )
        # Unrecognised payloads can contain arbitrary schema ids, so keep the id only if decoding succeeded.
        .withColumn("schema_id", F.when(F.col("outcome") == "ok", F.col("schema_id")))
        .groupBy("topic", "arrival_date", "outcome", "schema_id")
        .agg(F.count("*").alias("records"))
    )
