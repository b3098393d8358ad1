from __future__ import annotations

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from furrow.operators import joins, slicing
from furrow.operators.sensors import throttling
from furrow.session import build_session
from furrow.streaming import publishing
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import at, write_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# These settings only reduce the startup overhead of running hundreds of tiny jobs on one machine.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_MAX_CONCURRENT_CASES = 6
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run the selected cases of a `side_by_side` test in a thread pool, since one tiny job leaves most cores idle.

    All cases share the first case's fixtures, but each passes or fails independently.
    """
    marker = pyfuncitem.get_closest_marker("side_by_side")
    if marker is None:
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        (param_name,), test_fn = marker.args, pyfuncitem.function
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        shared_params = pyfuncitem.callspec.params | {param_name: None}
        with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
            for item in pyfuncitem.session.items:
                if (
                    item.function is test_fn
                    and item.callspec.params | {param_name: None} == shared_params
                ):
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        test_fn,
                        **kwargs | {param_name: item.callspec.params[param_name]},
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a fractional-hour UTC offset to expose any dependence on local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            **_FAST_STARTUP_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def fixed_clock(monkeypatch: pytest.MonkeyPatch) -> None:
    """Freeze the clock at a time after the sample data, since polling only reads up to the current time."""
    monkeypatch.setattr(publishing, "_now", lambda: at(days=100))


@pytest.fixture(scope="session")
def typical(data_root: Path) -> str:
    """Directory of realistic tables with a few thousand rows each."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables: mostly ties, boundary values and malformed records."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small tables exercise the code paths for very large tables."""
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(throttling, "MAX_WALKED_EVENTS", 40)
