"""Helpers for reading and writing input tables without Spark."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 6, 1, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_PRICE_TYPE = pa.decimal128(10, 2)


def _topic_schema(payload_type: pa.DataType) -> dict[str, pa.DataType]:
    metadata_fields = {
        "partition_id": pa.int64(),
        "record_offset": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
    }
    return {**metadata_fields, "record_key": pa.string(), "payload": payload_type}


def _reading(humidity_type: pa.DataType) -> dict[str, pa.DataType]:
    measurement_fields = {"temperature": pa.float32(), "humidity": humidity_type}
    return {
        "sensor_id": pa.string(),
        **measurement_fields,
        "status": pa.string(),
        "ts_ms": pa.int64(),
    }


TABLE_SCHEMAS = {
    "sales_transactions": {
        **dict.fromkeys(("transaction_id", "product_id", "category"), pa.string()),
        **{"quantity": pa.int32(), "price": _PRICE_TYPE, "ts": _TIMESTAMP_TYPE},
    },
    "sensor_readings": _reading(pa.int32()),
    "sensor_telemetry": {**_reading(pa.float32()), "arrived_at": _TIMESTAMP_TYPE},
    "price_overrides": {"price_text": pa.string(), "price": _PRICE_TYPE},
    "transaction_records": _topic_schema(pa.binary()),
    "sales_avro_records": _topic_schema(pa.binary()),
    "sensor_records": _topic_schema(pa.binary()),
    "sales_json_records": _topic_schema(pa.string()),
    "sales_csv_records": _topic_schema(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from START."""
    return START + timedelta(**offset)


def to_topic_records(payloads: Iterable[str | bytes | None]) -> list[tuple]:
    """Build topic records with null keys in a single partition, arriving one second apart."""
    return [
        (0, offset, at(seconds=offset), None, payload)
        for offset, payload in enumerate(payloads)
    ]


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows],
        pa.schema(TABLE_SCHEMAS[name]),
    )


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all input tables to `data_dir`. Tables that are not specified are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_input_file(data_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append rows to an input table directory as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(data_dir: str, name: str) -> list:
    """Read an input table as named tuples. Topic records are returned in arrival order."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    if "payload" in table.column_names:
        table = table.sort_by(
            [
                (column, "ascending")
                for column in ("arrived_at", "partition_id", "record_offset")
            ]
        )
    row_type = namedtuple("Row", table.column_names)
    return [row_type(**row) for row in table.to_pylist()]
