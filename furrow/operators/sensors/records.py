"""Serialization of sensor readings to and from topic records. All functions also support streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.avro_records import (
    decode_avro_records,
    encode_avro_records,
    get_field_as,
)
from furrow.operators.json_records import encode_json_records
from furrow.operators.records import key_by_field
from furrow.schemas import (
    RAW_READINGS_SCHEMA,
    READING_COLUMNS,
    READING_LAYOUTS,
    AvroLayouts,
)

FLOAT_HUMIDITY_SCHEMA_ID = 1


def drop_empty_readings(readings: DataFrame) -> DataFrame:
    """Drop rows in which every reading column other than `sensor_id` is null."""
    return readings.dropna(
        how="all", subset=[name for name in READING_COLUMNS if name != "sensor_id"]
    )


def decode_avro_readings(
    records: DataFrame, layouts: AvroLayouts = READING_LAYOUTS
) -> DataFrame:
    """Decode Avro readings of all schema versions. Humidity is losslessly widened from float or int to double."""
    field_types = {
        "sensor_id": "string",
        "temperature": "float",
        "humidity": "double",
        "status": "string",
    }
    fields = [
        get_field_as(layouts, name, sql_type).alias(name)
        for name, sql_type in field_types.items()
    ]
    ts_ms = get_field_as(layouts, "timestamp", "bigint").alias("ts_ms")
    return decode_avro_records(records, layouts).select(
        *records.columns, "outcome", "schema_id", *fields, ts_ms
    )


def encode_avro_readings(
    readings: DataFrame, schema_id: int = FLOAT_HUMIDITY_SCHEMA_ID
) -> DataFrame:
    """Add the sensor id as `record_key` and an Avro `payload`, which is null if any field of the reading is null."""
    with_timestamp = readings.withColumn("timestamp", F.col("ts_ms"))
    encoded = encode_avro_records(
        with_timestamp, READING_LAYOUTS[FLOAT_HUMIDITY_SCHEMA_ID], schema_id
    )
    return key_by_field(encoded.drop("timestamp"), ["sensor_id"])


def encode_json_readings(readings: DataFrame) -> DataFrame:
    """Add the sensor id as `record_key` and a JSON `payload`, which unlike the Avro payload allows null fields."""
    return key_by_field(
        encode_json_records(readings, {name: name for name in READING_COLUMNS}),
        ["sensor_id"],
    )


def parse_json_readings(records: DataFrame) -> DataFrame:
    """Parse records produced by `encode_json_readings` into readings, keeping `arrived_at`."""
    return records.withColumn(
        "_reading", F.from_json("payload", RAW_READINGS_SCHEMA)
    ).select("_reading.*", "arrived_at")
