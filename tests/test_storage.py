"""Tests for tables, topics, cursors and the shared directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from furrow.catalog import Catalog, Deployment
from furrow.session import materialize, new_work_dir, get_shared_dir
from furrow.sources.cursors import TimestampCursor, poll
from furrow.sources.files import Folder
from furrow.sources.jdbc import JdbcTable
from furrow.sources.keyed_tables import KeyedTable
from furrow.sources.tables import ParquetTable
from furrow.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    get_header,
    make_headers,
    to_kafka,
)
from furrow.streaming.sinks import Changelog
from tests.support.compare import assert_same_rows, create_df, to_tuples
from tests.support.tables import at

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "a table"), KEY_VALUE_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, KEY_VALUE_SCHEMA, rows)


def test_append_is_idempotent_per_label(table, pairs):
    assert not table.exists() and to_tuples(table.read()) == []
    table.append(pairs(("a", 1)), "batch_1")
    snapshot_df = table.read()
    table.append(pairs(("b", 2)), "batch_1")
    table.append(pairs(("c", 3)), "batch_11")
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, pairs):
    table.create(pairs())
    range_df = spark.range(0, 8, numPartitions=8)
    failing_df = range_df.selectExpr(
        "'x' AS key", "int(IF(id = 7, raise_error('no'), id)) AS value"
    )
    with pytest.raises(Exception, match="no"):
        table.append(failing_df, "retried")
    assert to_tuples(table.read()) == []
    table.append(pairs(("a", 1)), "retried")
    assert_same_rows(spark.read.parquet(table.path).drop("commit"), [("a", 1)])


def test_replace_hides_old_rows_without_deleting_files(table, pairs):
    table.create(pairs(("a", 1)))
    table.create(pairs(("ignored", 0)))
    original_files = {path.name for path in Path(table.path).rglob("*")}
    table.replace(pairs(("b", 2)))
    table.append(pairs(("c", 3)), "more")
    assert_same_rows(table.read(), [("b", 2), ("c", 3)])
    assert_same_rows(
        table.spark.read.parquet(table.path).drop("commit"), [("b", 2), ("c", 3)]
    )
    assert original_files < {path.name for path in Path(table.path).rglob("*")}


def test_writer_lists_directory_only_once(table, pairs, monkeypatch):
    table.append(pairs(("a", 1)), "first")
    monkeypatch.setattr(
        Folder, "names", lambda folder: pytest.fail(f"{folder.path} was listed")
    )
    for label in ("second", "first"):
        table.append(pairs(("b", 2)), label)
    assert len(table.commits()) == 2 and to_tuples(table.read_last()) == [("b", 2)]


def test_compaction_does_not_rewrite_unchanged_rows(table, pairs):
    keyed_table = KeyedTable(table, ["key"], KEY_VALUE_SCHEMA, compact_every=2)
    keyed_table.create(pairs(*((f"key {index}", 0) for index in range(100))))
    for batch_id in range(1, 5):
        keyed_table.upsert(pairs(("key 1", batch_id)), f"batch {batch_id}")
    assert (
        len(keyed_table.live_commits()) == 2 and table.read().count() == 100 + 4 + 2 + 1
    )
    assert to_tuples(keyed_table.read().agg(F.count("*"), F.sum("value"))) == [(100, 4)]


def test_plain_parquet_directory_is_read_only(table, pairs):
    pairs(("a", 1)).write.parquet(table.path)
    assert_same_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError, match="other files"):
        table.append(pairs(("b", 2)), "more")


@pytest.mark.parametrize("compact_every", [2, 100])
def test_keyed_table_updates_deletes_and_reinserts(table, pairs, compact_every):
    keyed_table = KeyedTable(table, ["key"], KEY_VALUE_SCHEMA, compact_every)
    keyed_table.upsert(pairs(("a", 1), ("b", 1), (None, 1)), "one")
    keyed_table.upsert(pairs(("b", 2), ("c", 2)), "two")
    keyed_table.revise(
        keyed_table.read(), pairs(("b", 2), (None, None), ("d", 3)), "three"
    )
    assert_same_rows(keyed_table.read(), [("b", 2), (None, None), ("d", 3)])
    keyed_table.upsert(pairs(("a", 4)), "four")
    keyed_table.upsert(pairs(("c", 2)), "two")
    assert_same_rows(keyed_table.read(), [("a", 4), ("b", 2), (None, None), ("d", 3)])
    assert len(keyed_table.live_commits()) == {2: 3, 100: 4}[compact_every]


def test_changelog_returns_latest_value_per_key(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), "totals")
    changelog = Changelog(topic, "test", "name string", "total double")
    for label, values in {"z": {"a": 9.0, "": 1.0}, "y": {"a": -0.5}}.items():
        changelog.publish(
            create_df(spark, "name string, total double", values.items()).repartition(
                3
            ),
            label,
        )
    assert_same_rows(changelog.read(), [("a", -0.5), ("", 1.0)])
    assert (
        len(
            set(
                to_tuples(topic.read().select("topic", "partition_id", "record_offset"))
            )
        )
        == 3
    )


def test_records_round_trip_through_kafka_schema(spark):
    records_df = create_df(
        spark, "record_key string, payload string", [("é", "{}"), (None, None)]
    )
    sent_df = to_kafka(records_df.withColumn("headers", make_headers(origin=F.lit(7))))
    assert sent_df.dtypes[:2] == [("key", "binary"), ("value", "binary")]
    stored_df = sent_df.selectExpr(
        "*", "'t' AS topic", "2 AS partition", "5L AS offset", "now() AS timestamp"
    )
    received_df = from_kafka(stored_df, "string").select(
        "record_key", "payload", get_header("origin"), "record_offset"
    )
    assert to_tuples(received_df) == [("é", "{}", "7", 5), (None, None, "7", 5)]


def test_poll_bounds_are_exclusive_and_empty_poll_is_noop(spark, tmp_path):
    source_df = create_df(
        spark,
        "n int, ts timestamp",
        [(1, at(hours=1)), (2, at(hours=2)), (3, at(hours=2)), (4, None)],
    )
    batches, cursor_positions = [], []
    for hour in (1, 2, 5, 9):
        cursor = TimestampCursor(spark, str(tmp_path / "cursor"))
        poll(
            source_df,
            "ts",
            cursor,
            at(hours=hour),
            lambda df, _: batches.append([row.n for row in df.collect()]),
        )
        cursor_positions.append(cursor.saved)
    assert batches == [[1], [2, 3]]
    assert cursor_positions == [None, at(hours=1), at(hours=2), at(hours=2)]
    assert len(Folder(spark, str(tmp_path / "cursor")).names()) == 1


def test_location_determines_storage_backend(spark, empty, tmp_path):
    locations = {
        "alerts": "kafka://one:9092,two:9092/alerts-v2",
        "sales": "jdbc:example://host/shop#sales_2026",
    }
    catalog = Catalog(spark, empty, Deployment(str(tmp_path), locations))
    assert isinstance(catalog.topic("alerts"), KafkaTopic)
    assert isinstance(catalog.table("sales"), JdbcTable)
    assert catalog.folder("other").path == f"{tmp_path}/other"
    assert catalog.folder("sensor_readings").path == f"{empty}/sensor_readings.parquet"
    with pytest.raises(ValueError, match="must be a folder"):
        catalog.folder("sales")


def test_missing_input_raises_but_empty_directory_returns_no_rows(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="sales_transactions"):
        catalog.read("sales_transactions")
    (tmp_path / "sales_transactions.parquet").mkdir()
    assert to_tuples(catalog.read("sales_transactions")) == []


def test_checkpoints_and_work_dirs_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
        and materialized_df.count() == 3
    )
    assert Path(new_work_dir(spark)).parent == checkpoint_dir and new_work_dir(
        spark
    ) != new_work_dir(spark)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
