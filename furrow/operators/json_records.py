"""Parse schemaless JSON payloads into columns and serialize columns to JSON.

Payloads are parsed as variants because `from_json` cannot distinguish a missing field from a null
one, or a number from a quoted number.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampType

from furrow.functions.binary import decimal_to_bytes
from furrow.functions.conditions import first_matching_label, matches
from furrow.functions.json_fields import JsonField
from furrow.operators.columns import with_columns_once

# Randomly generated per process so that it cannot collide with payload content.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def _with_parsed_object(records: DataFrame, object_type: str) -> DataFrame:
    """Add `payload_kind` and `_object`, the payload cast to `object_type` (null unless it is a JSON object).

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the payload
    is wrapped in an array with a sentinel, and is well-formed only if the sentinel is the second element.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(f',{{"{_END_SENTINEL}":{{}}}}]'))
    )
    is_well_formed = F.isnotnull(
        F.try_variant_get("_pair", f"$[1].{_END_SENTINEL}", "struct<>")
    )
    kind_conditions = {
        "object": F.isnotnull("_object"),
        "other": is_well_formed,
        "null": F.isnull("payload"),
        "blank": matches(F.col("payload"), r"\s*"),
    }
    return (
        records.withColumn("_pair", wrapped_payload)
        .withColumn(
            "_object",
            F.when(is_well_formed, F.try_variant_get("_pair", "$[0]", object_type)),
        )
        .withColumn(
            "payload_kind", first_matching_label(kind_conditions, otherwise="malformed")
        )
        .drop("_pair")
    )


def parse_json_records(
    records: DataFrame, fields: Sequence[JsonField] = ()
) -> DataFrame:
    """Parse the string `payload` once and extract the given top-level fields.

    Adds `payload_kind` ('null', 'blank', 'malformed', 'object' or 'other') and the columns of each
    field. Only objects have fields. Duplicate keys resolve to the last value; as a side effect, this
    enables `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    fields_ddl = ", ".join(f"`{field.name}` variant" for field in fields)
    columns = {"payload_kind": F.col("payload_kind")}
    for field in fields:
        columns |= field.columns_from(F.col(f"_object.`{field.name}`"))
    return with_columns_once(
        _with_parsed_object(records, f"struct<{fields_ddl}>"), columns
    ).drop("_object")


def is_object() -> Column:
    """Return whether a payload parsed by `parse_json_records` is a JSON object."""
    return F.col("payload_kind") == "object"


def is_corrupt() -> Column:
    """Return whether a payload parsed by `parse_json_records` is null or malformed."""
    return F.col("payload_kind").isin("null", "malformed")


def filter_corrupt_records(records: DataFrame) -> DataFrame:
    """Return the records with a null or malformed payload, unchanged except for an added `reason` column."""
    return (
        parse_json_records(records)
        .filter(is_corrupt())
        .withColumnRenamed("payload_kind", "reason")
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Count records per top-level field name and JSON type, with their first and last arrival times."""
    value_field = JsonField("value")
    json_type = value_field.kind_among(
        "string", "number", "null", "boolean", "object", "array"
    )
    return (
        _with_parsed_object(records, "map<string, variant>")
        # Unlike `explode`, `explode_outer` adds no inferred filter that would parse the payload again.
        .select("arrived_at", F.explode_outer("_object").alias("field_name", "value"))
        .filter(F.isnotnull("field_name"))
        .withColumns(value_field.columns_from(F.col("value")))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def encode_json_records(
    df: DataFrame,
    fields: Mapping[str, str],
    decimal_format: Literal["base64", "numeric"] = "base64",
) -> DataFrame:
    """Add `payload`, a compact JSON object; `fields` maps JSON field names to column names.

    Timestamps are encoded as epoch milliseconds. Decimals are encoded as the base64 of their unscaled
    value in big-endian two's complement, or as plain numbers if `decimal_format` is 'numeric'.
    """
    if decimal_format not in ("base64", "numeric"):
        raise ValueError(
            f"decimal_format must be 'base64' or 'numeric', not {decimal_format!r}"
        )

    def encode_column(column: str) -> Column:
        data_type = df.schema[column].dataType
        if isinstance(data_type, TimestampType):
            return F.unix_millis(column)
        if isinstance(data_type, DecimalType) and decimal_format == "base64":
            return F.base64(decimal_to_bytes(F.col(column), data_type.scale))
        return F.col(column)

    payload_struct = F.struct(
        *(encode_column(column).alias(name) for name, column in fields.items())
    )
    return df.withColumn(
        "payload", F.to_json(payload_struct, {"ignoreNullFields": "false"})
    )
