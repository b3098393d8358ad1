"""Tests that checkpointed jobs give the same result regardless of batching, input order or restarts."""

from __future__ import annotations

import random
import shutil
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from furrow.catalog import Deployment
from furrow.sources.files import Folder
from tests.support.compare import assert_same_rows
from tests.support.expected import PLANS, expected_rows
from tests.support.tables import append_input_file, read_rows

# Maps plan name to streaming source. These plans accept input in any order.
ORDER_INDEPENDENT_SOURCES = {
    "sales_summary_stream": "sales_json_records",
    "sales_topic_rekey": "sales_json_records",
    "sales_flow_metrics": "sales_json_records",
    "stream_revenue_corrected": "sales_json_records",
    "sales_summary_minute_stream": "sales_avro_records",
    "sales_upsert_from_topic": "sales_avro_records",
    "sales_summary_csv_stream": "sales_csv_records",
    "stream_revenue_sliding": "sales_transactions",
    "stream_top_products_hourly": "sales_transactions",
    "sensor_alerts_topic_to_topic": "sensor_records",
    "sensor_schema_migration": "sensor_records",
    "sensor_avro_publish": "sensor_telemetry",
    "sensor_alert_stream": "sensor_telemetry",
    "stream_sensor_dedup": "sensor_telemetry",
    "stream_sensor_latest_state": "sensor_telemetry",
    "stream_baseline_deviation": "sensor_telemetry",
    "stream_alert_sessions": "sensor_telemetry",
    "stream_alert_cooldown": "sensor_telemetry",
    "stream_alert_confirmation": "sensor_telemetry",
    "stream_silent_sensors": "sensor_telemetry",
}

# These plans never retract output, so a run must not receive records older than those of an earlier run.
ORDER_DEPENDENT_SOURCES = {
    "stream_revenue_closed_windows": "sales_json_records",
    "transactions_topic_to_table": "transaction_records",
    "sales_end_to_end": "transaction_records",
    "sales_existing_table_flow": "transaction_records",
    "sensor_topic_to_table": "sensor_records",
    "sensor_archive_and_alerts": "sensor_records",
}

STREAMING_SOURCES = ORDER_INDEPENDENT_SOURCES | ORDER_DEPENDENT_SOURCES
LAST_RUN_SETTINGS = {"stream_revenue_closed_windows": {"end_of_input": True}}

# These plans reuse a cached micro-batch for several writes.
CACHING_PLANS = [
    "sales_upsert_from_topic",
    "sensor_archive_and_alerts",
    "stream_alert_cooldown",
    "stream_revenue_closed_windows",
    "stream_revenue_corrected",
    "stream_top_products_hourly",
]


def copy_tables_except(data_dir: str, excluded_table: str, target_dir: Path) -> Path:
    return shutil.copytree(
        data_dir, target_dir, ignore=shutil.ignore_patterns(f"{excluded_table}.parquet")
    )


class CrashInjector:
    """Injects a failure right after each durable write under the selected work directories."""

    MESSAGE = "the test cut the power"

    def __init__(self) -> None:
        self._unlucky_folders: set[str] = set()

    def after(self, operation: Callable) -> Callable:
        def wrapper(folder: Folder, *names: str) -> None:
            operation(folder, *names)
            if folder.path.startswith(tuple(self._unlucky_folders)):
                raise OSError(self.MESSAGE)

        return wrapper

    def run_until_through(self, work_dir: str, run_job: Callable[[], object]) -> None:
        """Restart the job after each injected crash until it completes with no writes remaining."""
        self._unlucky_folders.add(work_dir)
        for crash_count in range(20):
            try:
                run_job()
            except (OSError, StreamingQueryException) as error:
                assert self.MESSAGE in str(error)
            else:
                assert crash_count > 0
                self._unlucky_folders.remove(work_dir)
                return
        pytest.fail("the job repeats writes that it has already made")


@pytest.fixture
def cuts(monkeypatch) -> CrashInjector:
    injector = CrashInjector()
    monkeypatch.setattr(Folder, "rename", injector.after(Folder.rename))
    monkeypatch.setattr(Folder, "touch", injector.after(Folder.touch))
    return injector


@pytest.fixture
def check_interrupted_run(spark, awkward, tmp_path, cuts) -> Callable:
    """Return a helper that runs a plan on three batches, injects crashes in the second and checks the final result."""

    def check(name: str, source: str, batches: list[list]) -> None:
        data_dir = copy_tables_except(awkward, source, tmp_path / name / "data")
        work_dir = str(tmp_path / name / "work")
        run_job = partial(PLANS[name], spark, str(data_dir), Deployment(work_dir))

        append_input_file(data_dir, source, batches[0])
        run_job()
        append_input_file(data_dir, source, batches[1])
        cuts.run_until_through(work_dir, run_job)
        append_input_file(data_dir, source, batches[2])
        assert_same_rows(
            run_job(**LAST_RUN_SETTINGS.get(name, {})), expected_rows(name, awkward)
        )

    return check


def split_into_thirds(rows: list) -> list[list]:
    return [
        rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
        for index in range(3)
    ]


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", ORDER_INDEPENDENT_SOURCES)
def test_recovers_from_crashes_with_out_of_order_batches(
    check_interrupted_run, awkward, name
):
    rows = read_rows(awkward, STREAMING_SOURCES[name])
    random.Random(1).shuffle(rows)
    check_interrupted_run(name, STREAMING_SOURCES[name], split_into_thirds(rows))


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", [*ORDER_DEPENDENT_SOURCES, "stream_alert_cooldown"])
def test_recovers_from_crashes_with_ordered_batches(
    check_interrupted_run, awkward, name
):
    rows = sorted(
        read_rows(awkward, STREAMING_SOURCES[name]), key=lambda row: row.arrived_at
    )
    check_interrupted_run(name, STREAMING_SOURCES[name], split_into_thirds(rows))


SHARD_ORDERED_SOURCES = ORDER_DEPENDENT_SOURCES | {
    "sensor_quarantine_replay": "sensor_records"
}


@pytest.mark.side_by_side("case")
@pytest.mark.parametrize(
    "case",
    [
        f"{name} {order}"
        for order in ("falling", "rising")
        for name in SHARD_ORDERED_SOURCES
    ],
)
def test_result_is_independent_of_partition_read_order(
    spark, awkward, tmp_path, cuts, case
):
    name, order = case.split()
    source = SHARD_ORDERED_SOURCES[name]
    work_dir = str(tmp_path / name / order / "work")
    data_dir = copy_tables_except(awkward, source, tmp_path / name / order / "data")
    rows = read_rows(awkward, source)
    for partition_id in sorted(
        {row.partition_id for row in rows}, reverse=order == "falling"
    ):
        append_input_file(
            data_dir, source, [row for row in rows if row.partition_id == partition_id]
        )
    deployment = Deployment(work_dir, stream_options={"maxFilesPerTrigger": "1"})
    run_job = partial(
        PLANS[name], spark, str(data_dir), deployment, **LAST_RUN_SETTINGS.get(name, {})
    )
    if order == "falling":
        cuts.run_until_through(work_dir, run_job)
    assert_same_rows(run_job(), expected_rows(name, awkward))


@pytest.fixture
def lost_caches(spark, monkeypatch) -> None:
    """Disable persist() so that each use recomputes the DataFrame, after any intervening writes."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)


@pytest.mark.usefixtures("lost_caches")
@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CACHING_PLANS)
def test_executor_cache_loss_does_not_change_result(spark, awkward, tmp_path, name):
    source = STREAMING_SOURCES[name]
    data_dir = copy_tables_except(awkward, source, tmp_path / name / "data")
    rows = sorted(
        read_rows(awkward, source), key=lambda row: getattr(row, "arrived_at", 0)
    )
    run_job = partial(
        PLANS[name], spark, str(data_dir), Deployment(str(tmp_path / name / "work"))
    )
    append_input_file(data_dir, source, rows[: len(rows) // 2])
    run_job()
    append_input_file(data_dir, source, rows[len(rows) // 2 :])
    assert_same_rows(
        run_job(**LAST_RUN_SETTINGS.get(name, {})), expected_rows(name, awkward)
    )
