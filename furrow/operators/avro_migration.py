"""Migrate Avro frames from multiple schema versions to a single target schema."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.operators.avro_records import (
    decode_avro_records,
    encode_avro_records,
    get_field_versions,
    is_readable,
    layout_from_schema,
)
from furrow.schemas import AvroLayouts

# Maps each Avro type to its Spark type and the Avro types that can be losslessly promoted to it.
_TYPE_PROMOTIONS = {
    "string": ("string", {"string"}),
    "bytes": ("binary", {"bytes", "string"}),
    "int": ("int", {"int"}),
    "long": ("bigint", {"long", "int"}),
    "float": ("float", {"float"}),
    "double": ("double", {"double", "float", "int"}),
}


def _filled(field: dict, avro_type: str, layouts: AvroLayouts) -> Column:
    """Resolve a target field from the source field of the same name, falling back to its default."""
    name, default, (sql_type, promotable_types) = (
        field["name"],
        field.get("default"),
        _TYPE_PROMOTIONS[avro_type],
    )
    for schema_id, layout in layouts.items():
        if not (
            layout[name] in promotable_types if name in layout else default is not None
        ):
            raise ValueError(
                f"schema {schema_id} cannot fill the {avro_type} field {name!r}"
            )
    if avro_type == "bytes" and default is not None:
        default = default.encode("latin-1")
    return F.coalesce(
        *(
            value.cast(sql_type)
            for value in (*get_field_versions(layouts, name).values(), F.lit(default))
        )
    )


def migrate_avro_records(
    records: DataFrame, layouts: AvroLayouts, schema: str, schema_id: int
) -> DataFrame:
    """Re-encode each readable `payload` with the given schema and add `outcome`. Other payloads are unchanged.

    Fields are matched by name and numeric types are widened losslessly. Fails fast if any source layout
    is incompatible with the schema. Supports streaming DataFrames.
    """
    target = layout_from_schema(schema)
    fields = {
        field["name"]: _filled(field, target[field["name"]], layouts)
        for field in json.loads(schema)["fields"]
    }
    decoded = decode_avro_records(records, layouts)
    record = F.struct(*records.columns, "outcome").alias("_record")
    resolved = decoded.select(
        record,
        *(F.when(is_readable(), value).alias(name) for name, value in fields.items()),
    )
    payload = F.coalesce("payload", "_record.payload")
    encoded = encode_avro_records(resolved, target, schema_id)
    return encoded.select(
        F.col("_record").withField("payload", payload).alias("_record")
    ).select("_record.*")
