"""Check that skew-aware operators return exact results and distribute hot keys across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.operators import joins
from furrow.operators.nearest import find_nearest_neighbours
from furrow.operators.sensors.incidents import (
    CONFIRMATION_EVENTS_SCHEMA,
    confirm_alerts,
)
from furrow.operators.sensors.throttling import throttle
from furrow.operators.sequences import Sequences, compute_lower_median
from tests.support.compare import assert_same_rows, create_df, to_tuples

pytestmark = pytest.mark.usefixtures("as_if_huge")

SCHEMA = "key string, time int, tie int, value int"


@pytest.fixture(scope="module")
def sequences() -> dict[str, list[tuple]]:
    """Return ordered rows for each key. The hot key has most of the rows, and most of those share a timestamp."""
    rng = random.Random(0)
    return {
        key: [
            (key, min(i, 100), i, 7 if 300 < i < 900 else rng.randint(-2, 2))
            for i in range(count)
        ]
        for key, count in {"hot": 1500, "": 40, "single": 1}.items()
    }


@pytest.fixture
def rows(spark, sequences):
    all_rows = [row for sequence in sequences.values() for row in sequence]
    return create_df(spark, SCHEMA, random.Random(1).sample(all_rows, len(all_rows)))


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in to_tuples(df.selectExpr("spark_partition_id()", "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("fixed_partitions")
def test_running_sum_is_exact_and_avoids_skew(rows, sequences):
    result = (
        Sequences.of(rows, ["key"], ["time", "tie"]).running_sum("total", "value").rows
    )
    expected = [
        (*row, total)
        for sequence in sequences.values()
        for row, total in zip(sequence, accumulate(row[3] for row in sequence))
    ]
    assert_same_rows(result, expected)
    assert largest_task_share(result) < 1 / 3


def test_partitioning_preserves_column_order(rows):
    sequences = Sequences.of(rows.select("value", "tie", "key"), ["key"], ["tie"])
    assert sequences.running_sum("total", "value").rows.columns == [
        "value",
        "tie",
        "key",
        "total",
    ]


def test_running_max_can_exclude_current_row(rows, sequences):
    result = (
        Sequences.of(rows, ["key"], ["time", "tie"])
        .running_max("before", "tie", upto=-1)
        .rows
    )
    expected = [
        (*row, row[2] - 1 if row[2] else None)
        for sequence in sequences.values()
        for row in sequence
    ]
    assert_same_rows(result, expected)


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.side_by_side("offsets")
@pytest.mark.parametrize("offsets", [(-3, 2), (1,), (-1,), (0, 16)])
def test_lag_and_lead_cross_partition_boundaries(rows, sequences, offsets):
    columns = {
        f"shift_{index}": ("tie", offset) for index, offset in enumerate(offsets)
    }
    result = Sequences.of(rows, ["key"], ["time", "tie"]).shifted(**columns).rows
    expected = [
        (
            *row,
            *(
                row[2] + offset if 0 <= row[2] + offset < len(sequence) else None
                for offset in offsets
            ),
        )
        for sequence in sequences.values()
        for row in sequence
    ]
    assert_same_rows(result, expected)
    assert largest_task_share(result) < 1 / 3


def test_runs_can_span_multiple_partitions(rows, sequences):
    expected = []
    for key, sequence in sequences.items():
        runs = [list(run) for _, run in groupby(sequence, key=lambda row: row[3])]
        starts = [run[0][2] for run in runs] + [None]
        expected += [
            (key, run_no, run[0][3], len(run), starts[run_no])
            for run_no, run in enumerate(runs, 1)
        ]
    assert_same_rows(
        Sequences.of(rows, ["key"], ["tie"]).runs("value", length=F.count("*")),
        expected,
    )


@pytest.mark.parametrize(("column", "index"), [("time", 1), ("tie", 2)])
def test_lower_median_handles_duplicate_and_distinct_values(
    rows, sequences, column, index
):
    expected = [
        (
            key,
            len(sequence),
            sorted(row[index] for row in sequence)[(len(sequence) - 1) // 2],
        )
        for key, sequence in sequences.items()
    ]
    assert_same_rows(compute_lower_median(rows, ["key"], column), expected)


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_avoids_skew_on_hot_and_null_keys(spark, how):
    keys = [(0, None, i)[i % 3] for i in range(3000)]
    facts = create_df(spark, "key int", [(key,) for key in keys]).repartition(8)
    lookup = {key: f"name {key}" for key in range(2000)}
    joined = joins.join_lookup(
        facts, create_df(spark, "key int, name string", lookup.items()), ["key"], how
    )
    assert_same_rows(
        joined,
        [(key, lookup.get(key)) for key in keys if how == "left" or key in lookup],
    )
    assert largest_task_share(joined) < 0.15


def test_can_broadcast_measures_strings_in_bytes(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.can_broadcast(create_df(spark, "text string", [("short",), (None,)]))
    assert not joins.can_broadcast(create_df(spark, "text string", [("é" * 500,)]))


@pytest.mark.side_by_side("cooldown")
@pytest.mark.parametrize("cooldown", [7, 25, 10_000])
def test_throttle_is_consistent_for_low_and_high_volume_sensors(spark, cooldown):
    rng = random.Random(cooldown)
    events = [
        (sensor_id, ts, rng.randint(1, 3))
        for sensor_id, count in {
            "large": 300,
            "also large": 41,
            "small": 40,
            "single": 1,
        }.items()
        for ts in sorted(rng.sample(range(-200, 200), count))
    ]
    expected = []
    for sensor_id, ts, count in events:
        if (
            not expected
            or expected[-1][0] != sensor_id
            or ts >= expected[-1][1] + cooldown
        ):
            expected.append([sensor_id, ts, 0])
        expected[-1][2] += count
    df = create_df(spark, "sensor_id string, time bigint, events bigint", events)
    assert_same_rows(throttle(df, cooldown), expected)


@pytest.mark.usefixtures("fixed_partitions")
def test_confirm_alerts_distributes_hot_key_across_partitions(spark):
    events = [("busy", ts, True) for ts in range(6000)] + [
        ("busy", ts, False) for ts in (2500, 5000)
    ]
    confirmed = confirm_alerts(
        create_df(spark, CONFIRMATION_EVENTS_SCHEMA, events), within_ms=2000
    )
    expected = [
        ("busy", t, next((c for c in (2500, 5000) if 0 <= c - t <= 2000), None))
        for t in range(6000)
    ]
    assert_same_rows(confirmed, expected)
    assert largest_task_share(confirmed) < 0.5


def test_nearest_neighbours_are_exact_with_duplicates_outliers_and_small_cells(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(200, 3)), np.zeros((100, 3)), [[1e6, 0, 0], [0, -1e6, 1]]]
    )
    points = create_df(
        spark, "id int, vector array<double>", enumerate(vectors.tolist())
    )
    result = sorted(
        to_tuples(find_nearest_neighbours(points, dimensions=3, count=5, cell_size=6))
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [np.inf] * len(vectors)
    )
    assert [row[3] for row in result] == pytest.approx(
        np.sort(distances)[:, :5].ravel()
    )
    assert [row[3] for row in result] == pytest.approx(
        [distances[row[0], row[2]] for row in result]
    )
    assert len({(row[0], row[2]) for row in result}) == len(result)
