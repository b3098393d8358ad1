"""Encode and decode framed Avro payloads.

A frame is a zero magic byte, a four-byte big-endian schema id and one flat Avro record. Spark's `from_avro`
is not used: it needs an extra jar, takes one schema version at a time, and accepts records with trailing
bytes or invalid UTF-8, which are exactly the ones that must be quarantined.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.binary import signed_big_endian
from furrow.functions.conditions import all_of, first_matching_label
from furrow.kernels.avro import decode_bodies, encode_records
from furrow.operators.columns import with_columns_once
from furrow.schemas import AvroLayout, AvroLayouts

_MAGIC = b"\0"
_SCHEMA_ID_BYTES = 4
_HEADER_BYTES = len(_MAGIC) + _SCHEMA_ID_BYTES

# The Spark type that each supported Avro type is decoded to. Strings are validated afterwards.
_RAW_TYPES = {
    "string": "binary",
    "bytes": "binary",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
}


def layout_from_schema(schema: str) -> AvroLayout:
    """Parse the JSON Avro schema of a flat record into a mapping of field names to types."""
    layout = {}
    for field in json.loads(schema)["fields"]:
        avro_type = (
            field["type"]["type"] if isinstance(field["type"], dict) else field["type"]
        )
        if not isinstance(avro_type, str) or avro_type not in _RAW_TYPES:
            raise ValueError(
                f"field {field['name']!r} has the unsupported type {avro_type!r}"
            )
        layout[field["name"]] = avro_type
    return layout


def encode_avro_records(df: DataFrame, layout: AvroLayout, schema_id: int) -> DataFrame:
    """Encode the layout's columns as a framed Avro `payload`, which is null if any of them is null."""
    header = _MAGIC + schema_id.to_bytes(_SCHEMA_ID_BYTES, "big", signed=True)

    @F.arrow_udf("binary")
    def encode_avro(fields: pa.Array) -> pa.Array:
        return encode_records(header, fields, layout)

    is_complete = all_of(map(F.isnotnull, layout))
    return df.withColumn("payload", F.when(is_complete, encode_avro(F.struct(*layout))))


def decode_avro_records(records: DataFrame, layouts: AvroLayouts) -> DataFrame:
    """Decode the binary `payload`, adding `outcome`, `schema_id` and one column per field.

    The outcome is 'null_payload', 'bad_header', 'unknown_schema', 'bad_body' or 'ok'; fields are null
    unless it is 'ok'. A field whose type differs between layouts gets one column per type, named
    `<field>_<type>`.
    """
    layouts = _disambiguate_field_names(layouts)
    types = {
        name: avro_type
        for layout in layouts.values()
        for name, avro_type in layout.items()
    }

    @F.arrow_udf(
        ", ".join(
            f"`{name}` {_RAW_TYPES[avro_type]}" for name, avro_type in types.items()
        )
    )
    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return decode_bodies(schema_ids, bodies, layouts, list(types))

    raw_fields = {name: F.col(f"_record.`{name}`") for name in types}
    string_fields = {
        name: value.cast("string")
        for name, value in raw_fields.items()
        if types[name] == "string"
    }
    error_checks = {
        "null_payload": F.isnull("payload"),
        "bad_header": F.isnull("schema_id"),
        "unknown_schema": ~F.col("schema_id").isin(list(layouts)),
        "bad_body": F.isnull("_record")
        | ~all_of(map(F.is_valid_utf8, string_fields.values())),
    }
    validated = (
        records.withColumn("schema_id", _extract_schema_id(F.col("payload")))
        .withColumn(
            "_record",
            decode_avro("schema_id", F.substr("payload", F.lit(_HEADER_BYTES + 1))),
        )
        .withColumn("outcome", first_matching_label(error_checks, otherwise="ok"))
    )
    is_ok = is_readable()
    fields = {
        name: F.when(is_ok, value)
        for name, value in (raw_fields | string_fields).items()
    }
    columns = {"outcome": F.col("outcome"), "schema_id": F.col("schema_id"), **fields}
    return with_columns_once(validated, columns).drop("_record")


def get_field_versions(layouts: AvroLayouts, name: str) -> dict[str, Column]:
    """Return a field's `decode_avro_records` columns, keyed by Avro type. At most one is non-null per row."""
    types = sorted({layout[name] for layout in layouts.values() if name in layout})
    return {
        avro_type: F.col(name if len(types) == 1 else f"{name}_{avro_type}")
        for avro_type in types
    }


def get_field_as(layouts: AvroLayouts, name: str, sql_type: str) -> Column:
    """Cast a decoded field from any schema version to `sql_type`; null if the cast fails or the field is absent."""
    versions = get_field_versions(layouts, name).values()
    if not versions:
        raise ValueError(f"no schema has the field {name!r}")
    return F.coalesce(*(version.try_cast(sql_type) for version in versions))


def is_readable() -> Column:
    """Return whether `decode_avro_records` decoded the payload as one complete record of a known schema."""
    return F.col("outcome") == "ok"


def _extract_schema_id(payload: Column) -> Column:
    has_header = (F.length(payload) >= _HEADER_BYTES) & (
        F.substring(payload, 1, 1) == _MAGIC
    )
    return F.when(
        has_header,
        signed_big_endian(F.substring(payload, 2, _SCHEMA_ID_BYTES)).cast("int"),
    )


def _disambiguate_field_names(layouts: AvroLayouts) -> dict[int, AvroLayout]:
    typed_fields = {field for layout in layouts.values() for field in layout.items()}
    type_counts = Counter(name for name, _ in typed_fields)
    return {
        schema_id: {
            name if type_counts[name] == 1 else f"{name}_{avro_type}": avro_type
            for name, avro_type in layout.items()
        }
        for schema_id, layout in layouts.items()
    }
