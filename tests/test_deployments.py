"""Tests for jobs that run against user-provided tables and schemas."""

from __future__ import annotations

import json

import duckdb
import pytest

from furrow import cli
from furrow.catalog import Deployment
from furrow.plans.sensors.transfers import SITED_READING_SCHEMA
from furrow.schemas import (
    READING_CONSTRAINTS,
    READINGS_SCHEMA,
    SALE_LAYOUTS,
    TRANSACTION_LAYOUTS,
)
from furrow.sources.plain_tables import PlainTable
from tests.support.compare import assert_same_rows, create_df, to_tuples
from tests.support.expected import PLANS, expected_rows
from tests.support.formats import encode_frame, to_ms
from tests.support.tables import (
    append_input_file,
    to_topic_records,
    at,
    read_rows,
    write_tables,
)


def schema_text(field_types: dict[str, str]) -> str:
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return json.dumps({"type": "record", "name": "Test", "fields": fields})


def with_schema_id_101(payload: bytes) -> bytes:
    return bytes([0, 0, 0, 0, 101]) + payload[5:]


def test_sales_flow_output_is_readable_as_plain_parquet(spark, awkward, tmp_path):
    append_input_file(
        tmp_path, "sales_transactions", read_rows(awkward, "sales_transactions")
    )
    path = f"{tmp_path}/sales_transactions.parquet"
    for _ in range(2):
        totals = PLANS["sales_existing_table_flow"](
            spark, awkward, Deployment(f"{tmp_path}/work", {"sales": path})
        )
    assert_same_rows(totals, expected_rows("sales_existing_table_flow", awkward))
    stored = duckdb.sql(f"FROM '{path}/*.parquet'").to_arrow_table()
    assert_same_rows(
        to_tuples(stored), expected_rows("transactions_topic_to_table", awkward)
    )
    keys = spark.read.parquet(f"{tmp_path}/work/sales-json-sales_transactions").select(
        "record_key"
    )
    assert_same_rows(keys, stored.select(["transaction_id"]))


def test_sensor_flow_supports_five_column_archive(spark, awkward, tmp_path):
    append_input_file(
        tmp_path, "sensor_readings", [("older sensor", 20.0, 50, "OK", 1)]
    )
    deployment = Deployment(
        locations={"archive": f"{tmp_path}/sensor_readings.parquet"}
    )
    plan_name = "sensor_archive_and_alerts"
    assert_same_rows(
        PLANS[plan_name](spark, awkward, deployment), expected_rows(plan_name, awkward)
    )
    archived = [row[2:4] for row in expected_rows(plan_name, awkward) if row[4]]
    stored = spark.read.parquet(deployment.locations["archive"]).select(
        "sensor_id", "ts_ms"
    )
    assert_same_rows(stored, [("older sensor", 1), *archived])


def test_rejects_non_appendable_target_before_writing(spark, awkward, tmp_path):
    (tmp_path / "divided" / "region=north").mkdir(parents=True)
    for location in (f"{tmp_path}/divided", f"{awkward}/sensor_readings.parquet"):
        with pytest.raises(ValueError, match="must be a folder"):
            PLANS["sensor_topic_to_table"](
                spark, awkward, Deployment(f"{tmp_path}/work", {"archive": location})
            )
    assert not (tmp_path / "work").exists()


def test_batch_with_out_of_range_timestamps_reads_only_affected_partitions(
    spark, tmp_path
):
    archive = PlainTable(spark, str(tmp_path / "archive"), READING_CONSTRAINTS)
    stored = [
        ("s", 20.0, 50, "OK", ts_ms)
        for ts_ms in (-5, *(to_ms(at(days=day)) for day in range(4)))
    ]
    archive.create(create_df(spark, READINGS_SCHEMA, stored))
    # Corrupt a file in an unaffected partition so that the job fails if it reads that partition.
    next((tmp_path / "archive" / "utc_day=2026-06-02").glob("*.parquet")).write_text(
        "not Parquet"
    )

    new_rows = [
        ("s", 21.0, 50, "OK", ts_ms)
        for ts_ms in (-(2**63), 2**63 - 1, to_ms(at(days=3, hours=1)))
    ]
    records = to_topic_records(
        encode_frame(2, *reading) for reading in (*new_rows, stored[0], stored[-1])
    )
    data_dir = write_tables(tmp_path / "data", sensor_records=records)
    PLANS["sensor_topic_to_table"](
        spark, data_dir, Deployment(locations={"archive": str(tmp_path / "archive")})
    )
    assert_same_rows(
        archive.read_days(["implausible", "2026-06-04"]),
        [*new_rows, stored[0], stored[-1]],
    )


def test_table_load_and_minute_summary_accept_custom_schemas(
    spark, tmp_path, monkeypatch
):
    sale = ("tx1", "prod_1", "soil", 2, 12.5)
    data_dir = write_tables(
        tmp_path / "data",
        transaction_records=to_topic_records(
            [with_schema_id_101(encode_frame(3, *sale)), encode_frame(3, *sale)]
        ),
        sales_avro_records=to_topic_records(
            [with_schema_id_101(encode_frame(5, *sale, to_ms(at())))]
        ),
    )
    deployment = Deployment(
        schemas={"sales_avro_records": {101: schema_text(SALE_LAYOUTS[5])}}
    )
    totals = PLANS["sales_summary_minute_stream"](spark, data_dir, deployment)
    assert to_tuples(totals) == [(at(), at(minutes=1), "soil", 25.0)]

    (tmp_path / "transaction.avsc").write_text(schema_text(TRANSACTION_LAYOUTS[3]))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = [
        "--schema",
        f"transaction_records:101={tmp_path}/transaction.avsc",
        "--output",
        f"{tmp_path}/result",
    ]
    cli.main(["run", "transactions_topic_to_table", "--data", data_dir, *options])
    assert to_tuples(spark.read.parquet(f"{tmp_path}/result")) == [(*sale, at())]


def test_alert_job_consumes_published_telemetry_and_its_own_output(
    spark, awkward, tmp_path
):
    PLANS["sensor_avro_publish"](spark, awkward, Deployment(f"{tmp_path}/0"))
    non_null_rows = [
        row for row in read_rows(awkward, "sensor_telemetry") if None not in row
    ]
    alerts = [row for row in non_null_rows if row.temperature > 35 or row.humidity < 20]
    expected = [
        (row.sensor_id, encode_frame(1, *row[:5]).hex().upper()) for row in alerts
    ]
    for step, topic in enumerate(("sensor-telemetry", "sensor-alerts")):
        deployment = Deployment(
            f"{tmp_path}/{step + 1}", {"sensor_records": f"{tmp_path}/{step}/{topic}"}
        )
        forwarded = PLANS["sensor_alerts_topic_to_topic"](spark, awkward, deployment)
        assert_same_rows(forwarded.select("record_key", "payload_hex"), expected)


def test_schema_migration_is_idempotent_and_loses_no_records(spark, awkward, tmp_path):
    migrate = PLANS["sensor_schema_migration"]
    migrated = to_tuples(
        migrate(spark, awkward, Deployment(str(tmp_path))).select(
            "record_key", "payload_hex"
        )
    )
    assert len(migrated) + spark.read.parquet(f"{tmp_path}/set-aside").count() == len(
        read_rows(awkward, "sensor_records")
    )
    locations = {"sensor_records": f"{tmp_path}/sensor-readings-migrated"}
    deployment = Deployment(
        locations=locations,
        schemas={"sensor_records": {101: json.dumps(SITED_READING_SCHEMA)}},
    )
    assert_same_rows(
        migrate(spark, awkward, deployment).select("record_key", "payload_hex"),
        migrated,
    )


@pytest.mark.parametrize(
    "layout", [{"site": "string"}, {"humidity": "float"}, {"timestamp": "int"}]
)
def test_rejects_incompatible_schema_before_writing(spark, awkward, tmp_path, layout):
    with pytest.raises(ValueError, match="cannot fill"):
        PLANS["sensor_schema_migration"](
            spark, awkward, Deployment(f"{tmp_path}/work"), schema=schema_text(layout)
        )
    assert not (tmp_path / "work").exists()


def test_quarantine_replay_is_idempotent(spark, awkward, tmp_path):
    expected = expected_rows("sensor_quarantine_replay", awkward)
    for _ in range(2):
        assert_same_rows(
            PLANS["sensor_quarantine_replay"](
                spark, awkward, Deployment(str(tmp_path))
            ),
            expected,
        )
    rejected = [row[:2] for row in expected if row[2] not in ("loaded", "recovered")]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select(
            "partition_id", "record_offset"
        ),
        rejected,
    )
    inserted_count = spark.read.parquet(f"{tmp_path}/archive").count() - len(
        read_rows(awkward, "sensor_readings")
    )
    assert inserted_count == len(expected) - len(rejected)
