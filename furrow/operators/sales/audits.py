"""Audits for missing, corrupt and duplicate sales between the point of sale, the sales table and the topics."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.binary import decimal_to_bytes
from furrow.functions.conditions import first_matching_label
from furrow.functions.numbers import floor_div
from furrow.functions.times import to_micros
from furrow.operators.avro_records import is_readable
from furrow.operators.constraints import rejection_reason
from furrow.operators.joins import join_lookup
from furrow.operators.json_records import is_object, parse_json_records
from furrow.operators.records import drop_null_records
from furrow.operators.sales import fields
from furrow.operators.sales.records import (
    decode_avro_sales,
    parse_csv_sales,
    parse_json_sales_strict,
)
from furrow.operators.sequences import Sequences
from furrow.schemas import (
    ARRIVAL_ORDER,
    RECORD_ID_COLUMNS,
    SALE_COLUMNS,
    SALE_LAYOUTS,
    SALES_CONSTRAINTS,
    AvroLayouts,
)
from furrow.session import materialize

_TEXT_FIELDS = (fields.TRANSACTION_ID, fields.PRODUCT_ID, fields.CATEGORY)


def find_reused_transaction_ids(sales: DataFrame) -> DataFrame:
    """Return transaction ids shared by multiple sales, with their counts, time range and total `revenue`."""
    return (
        sales.groupBy("transaction_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("revenue").alias("revenue"),
        )
        .filter(F.col("sale_count") > 1)
    )


def _encode_composite_key(*columns: str) -> Column:
    """Encode the columns as a collision-free string key with null-safe equality."""
    values = [F.col(column).cast("string") for column in columns]
    lengths = (
        F.coalesce(F.octet_length(value), F.lit(-1)).cast("string") for value in values
    )
    return F.concat_ws(",", F.concat_ws("", *values), *lengths)


def reconcile_sales(records: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile the JSON topic with the sales table, returning one row per sale found in either.

    Both sides are normalized to the published format, unioned and aggregated once. All copies of a sale
    match if and only if their min equals their max, so no pairwise comparison is needed. The min and max
    are shuffled for every sale, and as strings they are about half the size of structs.
    """
    topic_sales = parse_json_records(records, list(fields.TABLE_COLUMNS)).select(
        *(field.string.alias(field.name) for field in (*_TEXT_FIELDS, fields.PRICE)),
        fields.QUANTITY.integer.alias("quantity"),
        fields.sale_time().alias("ts"),
        F.lit(False).alias("_is_stored"),
    )
    table_sales = sales.withColumns(
        {
            "price": F.base64(decimal_to_bytes(F.col("price"), 2)),
            "_is_stored": F.lit(True),
        }
    )

    topic_count = F.count_if(~F.col("_is_stored"))
    outcomes = {
        "table_only": topic_count == 0,
        "topic_only": ~F.bool_or("_is_stored"),
        "differs": F.min("_content") != F.max("_content"),
        "repeated": topic_count > 1,
    }
    return (
        topic_sales.dropna(subset=SALES_CONSTRAINTS.primary_key)
        .unionByName(table_sales.select(*topic_sales.columns))
        .withColumn(
            "_content",
            _encode_composite_key("price", "quantity", "product_id", "category"),
        )
        # The aggregation sorts by its grouping keys, and timestamps sort faster than ids.
        .groupBy("ts", "transaction_id")
        .agg(
            topic_count.alias("topic_records"),
            first_matching_label(outcomes, otherwise="matched").alias("outcome"),
        )
        .select(*SALES_CONSTRAINTS.primary_key, "topic_records", "outcome")
    )


def find_sales_missed_by_cursor(
    records: DataFrame, poll_interval: timedelta
) -> DataFrame:
    """Return the JSON sales that timestamp-cursor polling would miss, with the cursor value that skips them.

    A sale can only be read by the first poll at or after its arrival and after its event time. A missed
    sale never exceeds the cursor, so the cursor at any poll is the max timestamp of all sales assigned
    to earlier polls. This is a running maximum over polls, which avoids sorting the sales.
    """
    poll_no = floor_div(
        F.greatest(F.unix_micros("arrived_at") - 1, F.unix_micros("ts")),
        to_micros(poll_interval),
    )
    sales = materialize(
        parse_json_records(records, [fields.TIMESTAMP])
        .withColumn("ts", fields.sale_time())
        .filter(F.isnotnull("ts"))
        .select(*RECORD_ID_COLUMNS, "ts", poll_no.alias("_poll_no"))
    )
    polls = materialize(
        sales.groupBy("_poll_no").agg(
            F.min("ts").alias("_oldest"), F.max("ts").alias("_newest")
        )
    )
    # All shards share one cursor, so the polls form a single sequence, partitioned like any other large one.
    poll_sequence = Sequences.of(
        polls.withColumn("_cursor_no", F.lit(0)), ["_cursor_no"], ["_poll_no"]
    )
    cursors = poll_sequence.running_max("cursor_ts", "_newest", upto=-1).rows
    cursor_ts = F.col("cursor_ts")
    lossy_polls = materialize(
        cursors.filter(F.col("_oldest") <= cursor_ts).select("_poll_no", "cursor_ts")
    )
    missed_sales = join_lookup(sales, lossy_polls, ["_poll_no"]).filter(
        F.col("ts") <= cursor_ts
    )
    return missed_sales.select(*RECORD_ID_COLUMNS, "ts", "cursor_ts")


def union_and_validate_sales(
    json_records: DataFrame,
    avro_records: DataFrame,
    csv_records: DataFrame,
    layouts: AvroLayouts = SALE_LAYOUTS,
) -> DataFrame:
    """Union the three sales topics into a common schema. Invalid records get a `reason` and keep their payload."""
    parsed_by_format = {
        "json": (parse_json_sales_strict(json_records, _TEXT_FIELDS), is_object()),
        "avro": (decode_avro_sales(avro_records, layouts), is_readable()),
        "csv": (parse_csv_sales(csv_records), F.col("layout") != "bad"),
    }
    normalized_dfs = (
        drop_null_records(sales).select(
            F.lit(source_format).alias("source_format"),
            *ARRIVAL_ORDER,
            *SALE_COLUMNS,
            F.when(~is_parseable, "unreadable").alias("reason"),
            F.col("payload").cast("binary"),
        )
        for source_format, (sales, is_parseable) in parsed_by_format.items()
    )
    return (
        reduce(DataFrame.unionByName, normalized_dfs)
        .withColumn("reason", F.coalesce("reason", rejection_reason(SALES_CONSTRAINTS)))
        .withColumn("payload", F.when(F.isnotnull("reason"), F.col("payload")))
    )


def deduplicate_sales(validated_sales: DataFrame) -> DataFrame:
    """Return the latest version of each valid sale by arrival order, with its source format and record count."""
    version = F.struct(
        *ARRIVAL_ORDER, "source_format", "product_id", "category", "quantity", "price"
    )
    return (
        validated_sales.filter(F.isnull("reason"))
        .groupBy(*SALES_CONSTRAINTS.primary_key)
        .agg(F.max(version).alias("_last"), F.count("*").alias("records"))
        .select("*", "_last.*")
        .select(*SALE_COLUMNS, "source_format", "records")
    )
