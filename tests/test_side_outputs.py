"""Tests for side outputs and the behaviour of continuously running jobs."""

from __future__ import annotations

import json
import struct
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from furrow.catalog import Catalog, Deployment
from furrow.schemas import RAW_READINGS_SCHEMA, READING_CONSTRAINTS, SALES_SCHEMA
from furrow.sources.tables import ParquetTable
from furrow.streaming import closed_windows, publishing
from furrow.streaming.loading import InsertOnlyLoader
from furrow.streaming.revenue_views import start_category_totals
from furrow.streaming.runner import Job, LaunchConfig
from tests.support import formats
from tests.support.compare import assert_same_rows, create_df, to_tuples
from tests.support.expected import PLANS, expected_rows
from tests.support.tables import append_input_file, to_topic_records, at, read_rows

SHORT_INTERVAL = timedelta(milliseconds=100)


class PlanWorkspace:
    """A work directory for running plans and inspecting their outputs."""

    def __init__(self, spark, root_dir: Path) -> None:
        self.spark = spark
        self.inputs = root_dir / "inputs"
        self.work = root_dir / "work"

    def run(
        self,
        name: str,
        data_dir: str | None = None,
        deployment: dict | None = None,
        **settings,
    ):
        deployment_config = Deployment(str(self.work), **(deployment or {}))
        return PLANS[name](
            self.spark, data_dir or str(self.inputs), deployment_config, **settings
        )

    def output(self, name: str, *columns: str) -> list[tuple]:
        return to_tuples(
            ParquetTable(self.spark, str(self.work / name)).read().selectExpr(*columns)
        )


@pytest.fixture
def site(spark, tmp_path) -> PlanWorkspace:
    return PlanWorkspace(spark, tmp_path)


def wait_for_available_input(query) -> None:
    """Wait twice, since the first wait can end on a source listing that began before the latest file arrived."""
    query.processAllAvailable()
    query.processAllAvailable()


def sale(revenue: int, **time_offset: float) -> tuple:
    return (f"tx{revenue}", "prod_1", "soil", 1, Decimal(revenue), at(**time_offset))


def make_json_sale_record(
    offset: int, revenue: int, sold: float, arrived: float
) -> tuple:
    fields = {
        "category": "soil",
        "quantity": 1,
        "price": revenue,
        "timestamp": formats.to_ms(at(minutes=sold)),
    }
    return (0, offset, at(minutes=arrived), None, json.dumps(fields))


def test_summary_publishes_doubles_and_reports_corrupt_payloads(site, awkward):
    site.run("sales_summary_stream", awkward)
    summary = site.output("sales-summary", "record_key", "payload")
    records = read_rows(awkward, "sales_json_records")
    published_totals = [(key, *struct.unpack(">d", value)) for key, value in summary]
    corrupt_records = [
        record
        for record in records
        if formats.parse_json(record.payload) is formats.MALFORMED
    ]
    assert_same_rows(published_totals, expected_rows("sales_summary_stream", awkward))
    assert_same_rows(
        site.output("rejects", *corrupt_records[0]._fields), corrupt_records
    )


@pytest.mark.parametrize(
    ("name", "published"),
    [("sales_summary_stream", "aab"), ("sales_summary_heuristic_stream", "aabb")],
)
def test_resumed_summary_publishes_only_changes_and_fresh_summary_publishes_all(
    site, name, published
):
    first, second, third = to_topic_records(
        [f'{{"category":"{category}","quantity":1,"price":2}}' for category in "aba"]
    )
    append_input_file(site.inputs, "sales_json_records", [first, second])
    site.run(name)
    append_input_file(site.inputs, "sales_json_records", [third])
    assert_same_rows(site.run(name), [("a", 4.0), ("b", 2.0)])
    assert sorted(site.output("sales-summary", "record_key")) == [
        (key,) for key in published
    ]


def test_every_non_tombstone_transaction_is_inserted_or_quarantined(site, awkward):
    inserted_count = site.run("transactions_topic_to_table", awkward).count() - len(
        read_rows(awkward, "sales_transactions")
    )
    records = [
        record
        for record in read_rows(awkward, "transaction_records")
        if record.payload is not None
    ]
    quarantined = site.output("quarantine", *records[0]._fields, "reason")
    assert inserted_count + len(quarantined) == len(records)
    assert {row[:-1] for row in quarantined} < set(records)
    reasons = {
        "bad_header",
        "unknown_schema",
        "bad_body",
        "bad_price",
        "category_too_long",
        "duplicate_key",
    }
    assert reasons < {row[-1] for row in quarantined}


def test_loader_requires_existing_target_with_matching_schema(spark, awkward, tmp_path):
    catalog = Catalog(spark, awkward, Deployment(str(tmp_path)))
    loader_args = (
        catalog.table("target"),
        catalog.table("quarantine"),
        READING_CONSTRAINTS,
    )
    with pytest.raises(LookupError, match="does not exist"):
        InsertOnlyLoader(*loader_args)
    catalog.table("target").create(create_df(spark, RAW_READINGS_SCHEMA, []))
    with pytest.raises(ValueError, match="has the columns"):
        InsertOnlyLoader(*loader_args)


def test_missing_target_at_explicit_location_is_not_created(site, awkward, tmp_path):
    with pytest.raises(LookupError, match="does not exist"):
        site.run(
            "sensor_topic_to_table",
            awkward,
            {"locations": {"archive": str(tmp_path / "misspelt")}},
        )
    assert not (tmp_path / "misspelt").exists()


def test_undecodable_sales_frames_are_recorded_with_partition_and_offset(site, awkward):
    site.run("sales_avro_decode", awkward)
    records = read_rows(awkward, "sales_avro_records")
    outcomes = [
        (*record[:2], formats.decode_frame(record.payload, (4, 5, 6))[0])
        for record in records
    ]
    assert_same_rows(
        site.output("decoded-sales", "partition_id", "record_offset", "outcome"),
        outcomes,
    )


def test_format_unification_accounts_for_every_record(site, awkward):
    merged_count = sum(
        row.records
        for row in site.run("sales_formats_unify", awkward).select("records").collect()
    )
    quarantine_counts = Counter(site.output("quarantine", "source_format"))
    records = [
        row
        for fmt in ("json", "avro", "csv")
        for row in read_rows(awkward, f"sales_{fmt}_records")
    ]
    assert merged_count + quarantine_counts.total() == sum(
        record.payload is not None for record in records
    )
    assert set(quarantine_counts) == {("json",), ("avro",), ("csv",)}


def test_readings_with_nulls_are_rejected_instead_of_published(site, awkward):
    site.run("sensor_avro_publish", awkward)
    assert_same_rows(
        site.output("rejects", "*"),
        [row for row in read_rows(awkward, "sensor_telemetry") if None in row],
    )


OVERWRITTEN_OUTPUTS = {
    "sales_table_snapshot": "snapshot",
    "sensor_hourly_rollup": "hourly-readings",
    "sensor_topic_compaction": "compacted",
}


@pytest.mark.parametrize("name", OVERWRITTEN_OUTPUTS)
def test_rerun_overwrites_output_for_all_readers(spark, site, typical, awkward, name):
    site.run(name, typical)
    assert_same_rows(site.run(name, awkward), expected_rows(name, awkward))
    assert spark.read.parquet(
        str(site.work / OVERWRITTEN_OUTPUTS[name])
    ).count() == len(expected_rows(name, awkward))


def test_summaries_sharing_a_topic_return_their_own_totals(spark, awkward, tmp_path):
    names = [
        "sales_summary_stream",
        "sales_summary_minute_stream",
        "sales_summary_csv_stream",
        "sales_summary_stream",
    ]
    for name in names:
        deployment = Deployment(
            f"{tmp_path}/{name}", {"sales-summary": f"{tmp_path}/shared"}
        )
        assert_same_rows(
            PLANS[name](spark, awkward, deployment), expected_rows(name, awkward)
        )


def test_resumable_poll_stops_at_current_time_and_one_off_run_reads_all_rows(
    spark, site, monkeypatch
):
    def publish_and_get_keys() -> list[str]:
        records_df = site.run(
            "sales_table_to_json_topic",
            key_field="transaction_id",
            delay=timedelta(seconds=5),
        )
        return sorted(row.record_key for row in records_df.collect())

    append_input_file(
        site.inputs,
        "sales_transactions",
        [sale(1), sale(2, days=100, seconds=-3), sale(9, days=20_000)],
    )
    assert publish_and_get_keys() == ["tx1"]
    append_input_file(
        site.inputs,
        "sales_transactions",
        [sale(3, days=100, seconds=-3), sale(4, days=101)],
    )
    monkeypatch.setattr(publishing, "_now", lambda: at(days=102))
    assert publish_and_get_keys() == ["tx1", "tx2", "tx3", "tx4"]
    assert PLANS["sales_table_to_json_topic"](spark, str(site.inputs)).count() == 5


def test_polling_resumes_from_end_of_snapshot(site):
    append_input_file(
        site.inputs, "sales_transactions", [sale(1, days=0), sale(2, days=1)]
    )
    site.run("sales_table_snapshot")
    partition_dirs = {path.name for path in site.work.glob("snapshot/*/sale_date=*")}
    assert partition_dirs == {"sale_date=2026-06-01", "sale_date=2026-06-02"}
    append_input_file(site.inputs, "sales_transactions", [sale(3, days=2)])
    assert to_tuples(
        site.run("sales_table_to_json_topic").select("transaction_id")
    ) == [("tx3",)]


def test_flow_metrics_job_delivers_all_records_and_reports_each_batch(site, awkward):
    records = read_rows(awkward, "sales_json_records")
    append_input_file(site.inputs, "sales_json_records", records[:100])
    append_input_file(site.inputs, "sales_json_records", records[100:])
    site.run(
        "sales_flow_metrics", deployment={"stream_options": {"maxFilesPerTrigger": "1"}}
    )
    assert_same_rows(site.output("delivered", "*"), records)
    assert sorted(site.output("metrics", "records")) == [(100,), (len(records) - 100,)]


@pytest.mark.parametrize(
    ("batches_per_cleanup", "partial_totals_left"), [(100, 3), (1, 1)]
)
def test_windows_close_by_arrival_time_without_data_loss(
    site, monkeypatch, batches_per_cleanup, partial_totals_left
):
    monkeypatch.setattr(closed_windows, "BATCHES_PER_CLEANUP", batches_per_cleanup)

    def run_batch(*records: tuple, end_of_input: bool = False) -> list[tuple]:
        append_input_file(site.inputs, "sales_json_records", records)
        totals_df = site.run("stream_revenue_closed_windows", end_of_input=end_of_input)
        return sorted(to_tuples(totals_df.select("window_start", "total_revenue")))

    assert (
        run_batch(
            make_json_sale_record(0, 1, sold=0.5, arrived=0.5),
            make_json_sale_record(1, 2, sold=9, arrived=2.9),
        )
        == []
    )
    assert run_batch(
        make_json_sale_record(2, 4, sold=0, arrived=2.95),
        make_json_sale_record(3, 8, sold=0, arrived=3),
    ) == [(at(), 5)]
    final_batch = make_json_sale_record(
        4, 16, sold=0, arrived=1
    ), make_json_sale_record(5, 32, sold=3, arrived=3)
    assert run_batch(*final_batch, end_of_input=True) == [
        (at(), 5),
        (at(minutes=3), 32),
    ]
    rejected_rows = sorted(site.output("set-aside", "revenue", "reason"))
    assert rejected_rows == [(2, "too_early"), (8, "too_late"), (16, "window_closed")]
    assert (
        len(site.output("checkpoints/tables/partial-totals", "window_end"))
        == partial_totals_left
    )


def test_watermark_evicts_old_windows_and_routes_late_sales_to_side_output(site):
    for batch in (
        [sale(1, seconds=5), sale(8, minutes=10)],
        [sale(32, seconds=30), sale(16, minutes=9)],
    ):
        append_input_file(site.inputs, "sales_transactions", batch)
        totals_df = site.run("stream_revenue_watermarked")
    assert sorted(to_tuples(totals_df.select("total_revenue"))) == [(1,), (8,), (16,)]
    assert site.output("set-aside", "*") == [sale(32, seconds=30)]


def test_running_job_picks_up_new_files(spark, site):
    append_input_file(site.inputs, "sales_transactions", [sale(1)])
    catalog = Catalog(
        spark, str(site.inputs), Deployment(str(site.work), every=SHORT_INTERVAL)
    )
    job = start_category_totals(
        catalog.stream("sales_transactions"), catalog.folder("totals"), catalog.launch
    )
    try:
        wait_for_available_input(job.queries[0])
        append_input_file(site.inputs, "sales_transactions", [sale(2)])
        wait_for_available_input(job.queries[0])
    finally:
        job.stop()
    assert to_tuples(job.result()) == [("soil", 2, 3)]


def test_state_store_settings_apply_to_query_without_changing_session_conf(
    spark, awkward, tmp_path
):
    original_conf = spark.conf.getAll
    catalog = Catalog(spark, awkward, Deployment(str(tmp_path)))
    job = start_category_totals(
        catalog.stream("sales_transactions"), catalog.folder("totals"), catalog.launch
    )
    job.wait()
    (state_operator,) = job.queries[0].lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_entire_job(spark, awkward, tmp_path):
    stream_df = ParquetTable(
        spark, f"{awkward}/sales_transactions.parquet", SALES_SCHEMA
    ).read_stream()
    config = LaunchConfig(str(tmp_path), SHORT_INTERVAL)
    queries = [
        config.start("sound", stream_df, lambda *_: None),
        config.start("broken", stream_df, lambda *_: 1 / 0),
    ]
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        Job(queries, lambda: stream_df).wait()
    assert not queries[0].isActive


def test_query_startup_failure_leaves_no_active_queries(spark, site, awkward):
    (site.work / "checkpoints").mkdir(parents=True)
    (site.work / "checkpoints" / "totals").touch()
    with pytest.raises(Exception, match="totals"):
        site.run("sales_end_to_end", awkward, {"every": SHORT_INTERVAL})
    assert not spark.streams.active


def run_with_incremental_batches(
    site, monkeypatch, name: str, source: str, backlog: list, *batches: list
):
    """Run a plan on its backlog, then keep it running and feed it each of `batches` as a separate micro-batch."""
    original_wait = Job.wait

    def feed_batches(job: Job) -> None:
        if all(
            "AvailableNow" in str(query._jsq.streamingQuery().trigger())
            for query in job.queries
        ):
            original_wait(job)
            return
        try:
            for records in batches:
                append_input_file(site.inputs, source, records)
                for query in reversed(job.queries):
                    wait_for_available_input(query)
        finally:
            job.stop()

    append_input_file(site.inputs, source, backlog)
    monkeypatch.setattr(Job, "wait", feed_batches)
    return site.run(name, deployment={"every": SHORT_INTERVAL})


def transaction(
    partition_id: int, offset: int, name: str, price: float, **time_offset: float
) -> tuple:
    return (
        partition_id,
        offset,
        at(**time_offset),
        None,
        formats.encode_frame(3, name, "prod_1", "soil", 1, price),
    )


def test_running_sales_pipeline_delivers_out_of_order_sale(spark, site, monkeypatch):
    newer = transaction(0, 0, "tx1", 10.0)
    older = transaction(0, 1, "tx1", -26588.24, hours=-1)
    totals_df = run_with_incremental_batches(
        site,
        monkeypatch,
        "sales_end_to_end",
        "transaction_records",
        [],
        [newer],
        [older],
    )
    assert not spark.streams.active
    assert_same_rows(totals_df, [("soil", -26578.24)])


def test_running_load_waits_for_slowest_partition_and_next_run_flushes_pending_records(
    site, monkeypatch
):
    backlog = [transaction(0, 0, "a", 1.0), transaction(1, 0, "b", 2.0)]
    leading_batch = [
        transaction(0, 1, "same", 4.0, seconds=5.9),
        transaction(0, 2, "last", 8.0, seconds=30),
    ]
    lagging_batch = [
        transaction(1, 1, "same", 16.0, seconds=5.1),
        transaction(1, 2, "c", 32.0, seconds=9),
    ]
    totals_df = run_with_incremental_batches(
        site,
        monkeypatch,
        "sales_end_to_end",
        "transaction_records",
        backlog,
        leading_batch,
        lagging_batch,
    )
    assert_same_rows(totals_df, [("soil", 1.0 + 2 + 16 + 32)])
    assert_same_rows(site.run("sales_end_to_end"), [("soil", 1.0 + 2 + 16 + 32 + 8)])


def test_streaming_windows_wait_for_lagging_but_not_idle_partitions(site, monkeypatch):
    def make_record(
        partition_id: int, offset: int, revenue: int, minute: float
    ) -> tuple:
        return (
            partition_id,
            *make_json_sale_record(offset, revenue, sold=minute, arrived=minute)[1:],
        )

    backlog = [make_record(0, 0, 1, 0), make_record(1, 0, 2, 0)]
    batches = (
        [make_record(0, 1, 4, 30)],
        [make_record(1, 1, 8, 0.5)],
        [make_record(0, 2, 16, 120)],
    )
    totals_df = run_with_incremental_batches(
        site,
        monkeypatch,
        "stream_revenue_closed_windows",
        "sales_json_records",
        backlog,
        *batches,
    )
    assert sorted(to_tuples(totals_df.select("window_start", "total_revenue"))) == [
        (at(), 11),
        (at(minutes=30), 4),
    ]
