"""Table schemas, constraints and Avro layouts for sales and sensor data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import DataType, StructType

PRICE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(38,2)"

SALES_SCHEMA = f"transaction_id string, product_id string, category string, quantity int, price {PRICE_TYPE}, ts timestamp"
SALE_COLUMNS = ("transaction_id", "product_id", "category", "quantity", "price", "ts")
PRICE_OVERRIDES_SCHEMA = f"price_text string, price {PRICE_TYPE}"

# The archive stores humidity as an integer; devices send it as a float.
READINGS_SCHEMA = (
    "sensor_id string, temperature float, humidity int, status string, ts_ms bigint"
)
RAW_READINGS_SCHEMA = (
    "sensor_id string, temperature float, humidity float, status string, ts_ms bigint"
)
READING_COLUMNS = ("sensor_id", "temperature", "humidity", "status", "ts_ms")
TELEMETRY_SCHEMA = f"{RAW_READINGS_SCHEMA}, arrived_at timestamp"

# A record's topic position (partition and offset), and the sort key that defines arrival order.
POSITION_SCHEMA = "partition_id bigint, record_offset bigint, arrived_at timestamp"
RECORD_ID_COLUMNS = ("partition_id", "record_offset")
ARRIVAL_ORDER = ("arrived_at", *RECORD_ID_COLUMNS)
RECORD_COLUMNS = (*RECORD_ID_COLUMNS, "arrived_at", "record_key", "payload")

# The main product categories and the valid device statuses.
CATEGORIES = ("fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil")
STATUSES = ("OK", "WARNING", "CRITICAL")


@dataclass(frozen=True)
class TableConstraints:
    """Schema and constraints of a database table. Every column is NOT NULL; lengths are in code points."""

    schema: str
    id_column: str
    time_column: str
    max_lengths: Mapping[str, int]

    @property
    def primary_key(self) -> list[str]:
        return [self.id_column, self.time_column]

    @cached_property
    def column_types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in StructType.fromDDL(self.schema)}


SALES_CONSTRAINTS = TableConstraints(
    SALES_SCHEMA,
    "transaction_id",
    "ts",
    {"transaction_id": 50, "product_id": 50, "category": 100},
)
READING_CONSTRAINTS = TableConstraints(
    READINGS_SCHEMA, "sensor_id", "ts_ms", {"sensor_id": 50, "status": 20}
)

# A layout maps the fields of a flat Avro record, in order, to their primitive types.
AvroLayout = Mapping[str, str]
AvroLayouts = Mapping[int, AvroLayout]

_SALE_FIELDS = {
    "transaction_id": "string",
    "product_id": "string",
    "category": "string",
    "quantity": "int",
}

# Default layouts for each topic, keyed by schema ID. A deployment can override them with its own schemas.
READING_LAYOUTS: AvroLayouts = {
    1: {
        "sensor_id": "string",
        "temperature": "float",
        "humidity": "float",
        "status": "string",
        "timestamp": "long",
    },
    2: {
        "sensor_id": "string",
        "temperature": "float",
        "humidity": "int",
        "status": "string",
        "timestamp": "long",
    },
}
TRANSACTION_LAYOUTS: AvroLayouts = {3: {**_SALE_FIELDS, "price": "float"}}
SALE_LAYOUTS: AvroLayouts = {
    4: {**_SALE_FIELDS, "price": "bytes", "timestamp": "long"},
    5: {**_SALE_FIELDS, "price": "double", "timestamp": "long"},
    6: {**_SALE_FIELDS, "price": "string", "timestamp": "long"},
}
