"""Check the guarantees of plans with no reference output against exact or held-out values."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import cache

import numpy as np
import pandas as pd
import pytest

from furrow.catalog import read_input
from furrow.models.climate import cluster_sensors_by_climate
from furrow.operators.sales.sketches import sample_by_category
from furrow.schemas import CATEGORIES, STATUSES
from furrow.sources import synthetic
from tests.support.brute_force import DEFAULT_PRICES, load_valid_readings
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.expected import PLANS, PLANS_WITH_BRUTE_FORCE, PLANS_WITH_SQL
from tests.support.formats import to_ms
from tests.support.tables import at, read_rows, write_tables

PLANS_WITHOUT_REFERENCE = sorted(
    PLANS.keys() - {*PLANS_WITH_SQL, *PLANS_WITH_BRUTE_FORCE}
)
HOUR_MS = 3_600_000
READINGS_SPLIT = at(days=5)
SALES_SPLIT = at(days=11)


@pytest.fixture(params=["typical", "awkward"])
def filled(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def run(spark, name: str, data_dir: str, **settings) -> pd.DataFrame:
    result = PLANS[name](spark, data_dir, **settings)
    return pd.DataFrame(to_tuples(result), columns=result.columns)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", PLANS_WITHOUT_REFERENCE)
def test_empty_input_returns_empty_or_zero_result(spark, empty, name):
    rows = to_tuples(PLANS[name](spark, empty))
    assert [row[2:] for row in rows] == [(0, 0)] * (
        432 if name == "revenue_forecast_hourly" else 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, filled):
    groups = defaultdict(list)
    for sale in read_rows(filled, "sales_transactions"):
        groups[sale.ts.date(), sale.category].append(sale)
    result = to_tuples(PLANS["approx_distinct_sales"](spark, filled))
    assert {row[:2]: row[2] for row in result} == {
        key: len(sales) for key, sales in groups.items()
    }
    for date, category, _, *estimates in result:
        week_sales = [
            sale
            for lag in range(7)
            for sale in groups.get((date - timedelta(lag), category), [])
        ]
        day_sales = groups[date, category]
        exact = (
            {sale[0] for sale in day_sales},
            {sale[1] for sale in day_sales},
            {sale[1] for sale in week_sales},
        )
        assert estimates == [
            pytest.approx(len(values), rel=0.05, abs=2) for values in exact
        ]


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = {"": 20_000, "just_in": 300, "just_out": 239} | {
        f"rare_{i}": 1 for i in range(39_461)
    }
    products = list(Counter(counts).elements())
    random.Random(0).shuffle(products)
    sales = [
        (f"tx{i}", product, "soil", 1, Decimal(1), at())
        for i, product in enumerate(products)
    ]
    result = dict(
        to_tuples(
            PLANS["approx_frequent_products"](
                spark, write_tables(tmp_path, sales_transactions=sales)
            )
        )
    )
    assert result == {
        "": pytest.approx(20_000, abs=60),
        "just_in": pytest.approx(300, abs=60),
    }


def test_approx_quantiles_are_within_rank_error(spark, filled):
    values = defaultdict(list)
    for reading in load_valid_readings(filled, "sensor_telemetry"):
        values[reading.sensor_id, "temperature"].append(reading.temperature)
        values[reading.sensor_id, "humidity"].append(reading.humidity)
    result = to_tuples(PLANS["approx_sensor_quantiles"](spark, filled))
    assert {row[:2]: row[2] for row in result} == {
        key: len(group) for key, group in values.items()
    }
    for sensor_id, measure, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                rank
                for rank, value in enumerate(sorted(values[sensor_id, measure]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


@pytest.mark.parametrize("size", [100, 1500])
def test_stratified_sample_returns_unmodified_sales_from_every_category(
    spark, typical, size
):
    sales = read_rows(typical, "sales_transactions")
    category_counts = Counter(sale.category for sale in sales)
    sample = to_tuples(PLANS["sales_sample_by_category"](spark, typical, size=size))
    expected = [
        (name, i + 1, count)
        for name, count in category_counts.items()
        for i in range(min(size, count))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected)
    assert len({(*row[3:5], row[0], *row[5:]) for row in sample} & set(sales)) == len(
        sample
    )
    median_ts = sorted(sale.ts for sale in sales)[len(sales) // 2]
    assert np.mean([row[-1] < median_ts for row in sample]) == pytest.approx(
        0.5, abs=0.06
    )


def test_sample_depends_on_seed_not_partitioning(spark, typical):
    sales = read_input(spark, typical, "sales_transactions")
    sample = set(to_tuples(sample_by_category(sales, size=100, seed=1)))
    assert (
        set(
            to_tuples(
                sample_by_category(sales.repartition(5, "price"), size=100, seed=1)
            )
        )
        == sample
    )
    assert set(to_tuples(sample_by_category(sales, size=100, seed=2))) != sample


def assert_uniform_and_independent(columns: dict[str, pd.Series]) -> None:
    for name, values in columns.items():
        counts = values.value_counts()
        assert (abs(counts - counts.mean()) < 5 * math.sqrt(counts.mean())).all(), name
    correlations = pd.DataFrame(
        {name: values.rank() for name, values in columns.items()}
    ).corr()
    assert abs(correlations - np.eye(len(columns))).max(axis=None) < 0.04


def test_generated_sales_match_expected_formats_and_distributions(spark, typical):
    sales = run(spark, "bulk_sales_from_rules", typical)
    assert sorted(sales.row_no) == list(
        range(len(read_rows(typical, "sales_transactions")))
    )
    assert sales.transaction_id.str.fullmatch("tx[1-9]{5}").all()
    assert sales.product_id.str.fullmatch("prod_[1-9]{3}").all()
    assert (set(sales.category), set(sales.quantity)) == (
        set(CATEGORIES),
        set(range(1, 10)),
    )
    assert set(sales.price // 10) == set(range(1, 20))
    digits = {
        f"digit {index}": (sales.transaction_id + sales.product_id).str[index]
        for index in (2, 6, 12, 14)
    }
    values = {
        "kind": sales.category,
        "units": sales.quantity,
        "tens": sales.price // 10,
    }
    assert_uniform_and_independent(digits | values)


def test_generated_readings_match_expected_formats_and_distributions(spark, typical):
    readings = run(spark, "bulk_readings_from_rules", typical)
    arrivals = [to_ms(row.arrived_at) for row in read_rows(typical, "sensor_telemetry")]
    time_buckets = (
        (readings.ts_ms - min(arrivals)) * 10 // (max(arrivals) - min(arrivals) + 1)
    )
    assert sorted(readings.row_no) == list(range(len(arrivals)))
    assert readings.sensor_id.str.fullmatch("sensor_[1-9]{3}").all()
    assert (set(readings.temperature // 1), set(readings.humidity)) == (
        set(range(-10, 50)),
        set(range(10, 90)),
    )
    assert (set(readings.status), set(time_buckets)) == (set(STATUSES), set(range(10)))
    discrete_columns = {
        name: readings[name] for name in ("sensor_id", "humidity", "status")
    }
    assert_uniform_and_independent(
        discrete_columns | {"degrees": readings.temperature // 1, "time": time_buckets}
    )


def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    rows = to_tuples(synthetic.generate_sales(spark, 200, seed=3))
    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 7)
    assert to_tuples(synthetic.generate_sales(spark, 200, seed=3)) == rows
    assert not set(to_tuples(synthetic.generate_sales(spark, 200, seed=-4))) & set(rows)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_similar_sensors_match_exact_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings = pd.DataFrame(load_valid_readings(data_dir))
    grouped = readings.groupby(["sensor_id", readings.ts_ms // (6 * HOUR_MS) % 4])[
        ["temperature", "humidity"]
    ]
    profiles = grouped.mean().unstack().dropna()
    result = run(spark, "approx_similar_sensors", data_dir).sort_values("rank_no")
    assert set(result.sensor_id) == set(profiles.index)
    for sensor_id, neighbours in result.groupby("sensor_id"):
        distances = np.sqrt(
            ((profiles.drop(sensor_id) - profiles.loc[sensor_id]) ** 2).sum(axis=1)
        )
        assert list(neighbours.rank_no) == list(
            range(1, neighbours.neighbour_id.nunique() + 1)
        )
        assert list(neighbours.distance) == pytest.approx(sorted(distances)[:5])
        assert list(neighbours.distance) == pytest.approx(
            list(distances[neighbours.neighbour_id])
        )


@pytest.mark.parametrize("tables", ["large", "typical", "awkward"])
def test_climate_clusters_converge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    means = (
        pd.DataFrame(load_valid_readings(data_dir))
        .groupby("sensor_id")[["temperature", "humidity"]]
        .mean()
    )
    result = (
        run(spark, "sensor_climate_clusters", data_dir)
        .set_index("sensor_id")
        .sort_index()
    )
    points = result[["mean_temperature", "mean_humidity"]]
    centroids = points.groupby(result.cluster_no).mean()
    assert points.to_numpy() == pytest.approx(means.to_numpy())
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert result.filter(like="centre").to_numpy() == pytest.approx(
        centroids.loc[result.cluster_no].to_numpy()
    )
    nearest = (
        np.linalg.norm(
            points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (nearest == result.cluster_no).mean() >= 0.99


def test_climate_clusters_are_independent_of_partitioning(spark, typical):
    readings = read_input(spark, typical, "sensor_readings")
    expected = to_tuples(cluster_sensors_by_climate(readings, clusters=5, seed=0))
    assert_same_rows(
        cluster_sensors_by_climate(
            readings.repartition(7, "ts_ms"), clusters=5, seed=0
        ),
        expected,
    )


def test_cluster_count_does_not_exceed_distinct_points(spark, tmp_path):
    readings = [(f"sensor_{i}", 20.1 + i % 2, 50, "OK", to_ms(at())) for i in range(9)]
    result = run(
        spark,
        "sensor_climate_clusters",
        write_tables(tmp_path, sensor_readings=readings),
    )
    assert dict(result.cluster_no.value_counts()) in ({1: 4, 2: 5}, {1: 5, 2: 4})


def test_drift_fit_minimises_huber_loss(spark, filled):
    readings = pd.DataFrame(load_valid_readings(filled))
    hourly = readings.groupby(
        ["sensor_id", readings.ts_ms // HOUR_MS]
    ).temperature.mean()
    offsets = hourly - hourly.groupby("ts_ms").transform("mean")
    result = to_tuples(PLANS["sensor_drift_fit"](spark, filled))
    assert {row[:2] for row in result} == {
        item for item in hourly.groupby("sensor_id").size().items() if item[1] >= 48
    }
    for sensor_id, _, intercept, drift in result:
        y = offsets[sensor_id]
        x = (y.index - y.index[0]).to_numpy() / 24
        perturbations = (
            np.random.default_rng(0).normal(size=(500, 2))
            * np.logspace(-4, 0, 500)[:, None]
        )
        coefficients = np.vstack([[0, 0], perturbations]) + [intercept, drift]
        residuals = abs(y.to_numpy() - coefficients[:, :1] - coefficients[:, 1:] * x)
        losses = np.where(residuals <= 1, residuals**2 / 2, residuals - 0.5).sum(axis=1)
        assert losses[0] <= losses.min() * 1.00001


def test_anomaly_model_flags_multivariate_outlier(spark, tmp_path):
    rng = random.Random(0)
    temperatures = [rng.uniform(15, 30) for _ in range(300)]
    archive = [
        ("known", t, round(110 - 2.5 * t), "OK", to_ms(at(seconds=i)))
        for i, t in enumerate(temperatures)
    ]
    cases = {
        ("known", 16.0, 70.0, 0): ("sensor", False),
        ("known", 29.0, 38.0, 0): ("sensor", False),
        ("known", 29.0, 70.0, 0): ("sensor", True),
        ("new", 22.0, 55.0, 0): ("fleet", False),
        ("known", 22.0, 55.0, 12): ("none", False),
    }
    telemetry = [
        (*case[:3], "OK", to_ms(at(days=9, hours=case[3])), at(days=10))
        for case in cases
    ]
    invalid_rows = [
        ("known", math.nan, 50.0, "OK", to_ms(at()), at()),
        (None, None, None, None, None, at()),
    ]
    data_dir = write_tables(
        tmp_path, sensor_readings=archive, sensor_telemetry=telemetry + invalid_rows
    )
    result = run(spark, "sensor_anomaly_model", data_dir)
    predictions = {
        (row.sensor_id, row.temperature, row.humidity, row.ts_ms // HOUR_MS % 24): (
            row.model,
            row.is_anomaly,
        )
        for row in result.itertuples()
    }
    assert predictions == cases
    assert not result.is_alert.any()


def test_anomaly_model_scores_all_valid_readings_with_low_anomaly_rate(spark, filled):
    result = run(spark, "sensor_anomaly_model", filled)
    assert len(result) == len(load_valid_readings(filled, "sensor_telemetry"))
    assert np.isfinite(result.score).all()
    assert result.is_anomaly.mean() < 0.05


def test_early_warning_scores_all_non_alert_hours_with_next_hour_data(spark, filled):
    alerts = defaultdict(bool)
    for reading in load_valid_readings(filled):
        alerts[reading.sensor_id, reading.ts_ms // HOUR_MS] |= (
            reading.temperature > 35 or reading.humidity < 20
        )
    expected = [
        (sensor_id, hour, alerts[sensor_id, hour + 1])
        for (sensor_id, hour), alerted in alerts.items()
        if not alerted
        and (sensor_id, hour + 1) in alerts
        and hour * HOUR_MS >= to_ms(READINGS_SPLIT)
    ]
    result = to_tuples(PLANS["alert_early_warning"](spark, filled))
    assert_same_rows(
        [
            (sensor_id, to_ms(start) // HOUR_MS, label)
            for sensor_id, start, label, _ in result
        ],
        expected,
    )
    assert all(0 <= row[3] <= 1 for row in result)


@pytest.mark.parametrize(
    ("tables", "train_before", "least_area"),
    [
        ("large", READINGS_SPLIT, 0.9),
        ("typical", READINGS_SPLIT, 0.75),
        ("typical", at(), 0.75),
    ],
    ids=[
        "many cases",
        "few cases, a fifth of them random spikes",
        "nothing to train on",
    ],
)
def test_early_warning_meets_minimum_holdout_auc(
    spark, request, tables, train_before, least_area
):
    result = run(
        spark,
        "alert_early_warning",
        request.getfixturevalue(tables),
        train_before=train_before,
    )
    positives, negatives = (
        result.risk[result.alert_next == label].to_numpy() for label in (True, False)
    )
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= least_area


def test_early_warning_does_not_leak_future_data(spark, typical, tmp_path):
    cutoff = READINGS_SPLIT + timedelta(hours=12)
    altered = [
        (
            reading._replace(temperature=-5.0)
            if reading.ts_ms >= to_ms(cutoff)
            else reading
        )
        for reading in load_valid_readings(typical)
    ]
    risks = [
        [
            (*row[:2], row[3])
            for row in to_tuples(PLANS["alert_early_warning"](spark, data_dir))
            if row[1] < cutoff
        ]
        for data_dir in (typical, write_tables(tmp_path, sensor_readings=altered))
    ]
    assert risks[0]
    assert_same_rows(*risks)


def test_status_model_classifies_all_holdout_readings_from_measurements_only(
    spark, filled
):
    holdout = [
        reading
        for reading in load_valid_readings(filled)
        if reading.ts_ms >= to_ms(READINGS_SPLIT)
    ]
    result = run(spark, "sensor_status_model", filled).merge(
        pd.DataFrame(holdout), "outer"
    )
    assert len(result) == len(holdout) and result.predicted_status.isin(STATUSES).all()
    assert (
        result.groupby(["temperature", "humidity"]).predicted_status.nunique().max()
        == 1
    )


def test_status_model_beats_majority_class_baseline(spark, typical):
    labelled = run(spark, "sensor_status_model", typical).query("status in @STATUSES")
    assert (labelled.predicted_status != labelled.status).sum() <= 0.5 * (
        labelled.status != "OK"
    ).sum()


def test_price_model_predicts_price_for_all_holdout_sales(spark, filled):
    holdout = [
        sale
        for sale in read_rows(filled, "sales_transactions")
        if sale.ts >= SALES_SPLIT and sale.price > 0
    ]
    result = to_tuples(PLANS["price_imputation_model"](spark, filled))
    assert_same_rows(
        [row[:3] for row in result],
        [(sale.transaction_id, sale.ts, sale.price) for sale in holdout],
    )
    assert all(0 < row[3] < math.inf for row in result)


def test_price_model_beats_default_price_baseline(spark, typical):
    result = run(spark, "price_imputation_model", typical).merge(
        pd.DataFrame(read_rows(typical, "sales_transactions"))
    )
    actual = result.price.astype(float)
    baseline = result.category.map(DEFAULT_PRICES).astype(float).fillna(0)
    assert (result.predicted_price - actual).abs().median() <= 0.25 * (
        baseline - actual
    ).abs().median()


def test_price_model_falls_back_for_unseen_products_and_categories(spark, tmp_path):
    training = [
        (f"old{i}", "spade", "tools", 1, Decimal(price), at(days=i))
        for i, price in enumerate((8, 9, 9, 12))
    ]
    holdout = [
        ("spade", "tools"),
        ("rake", "tools"),
        ("peat", "soil"),
        ("hat", "clothes"),
    ]
    sales = training + [
        (product, product, category, 1, Decimal(777), SALES_SPLIT)
        for product, category in holdout
    ]
    result = run(
        spark,
        "price_imputation_model",
        write_tables(tmp_path, sales_transactions=sales),
    )
    predicted = dict(zip(result.transaction_id, result.predicted_price))
    assert predicted == {"spade": 12, "rake": 9, "peat": 19.99, "hat": 50}


def test_forecast_covers_every_hour_and_includes_actual_revenue(spark, filled):
    actual = {
        (name, SALES_SPLIT + timedelta(hours=hour)): 0
        for name in CATEGORIES
        for hour in range(72)
    }
    for sale in read_rows(filled, "sales_transactions"):
        if (
            key := (sale.category, sale.ts.replace(minute=0, second=0, microsecond=0))
        ) in actual:
            actual[key] += sale.price * sale.quantity
    result = to_tuples(PLANS["revenue_forecast_hourly"](spark, filled))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, revenue) for key, revenue in actual.items()
    )
    assert all(math.isfinite(row[3]) for row in result)


@pytest.mark.parametrize(
    "largest",
    [math.inf, 100_000],
    ids=["all sales", "no outlier to spoil the flat one"],
)
def test_forecast_beats_historical_mean_baseline(spark, typical, tmp_path, largest):
    sales = [
        sale
        for sale in read_rows(typical, "sales_transactions")
        if abs(sale.price * sale.quantity) < largest
    ]
    baseline = Counter()
    for sale in sales:
        baseline[sale.category] += (
            (sale.ts < SALES_SPLIT) * float(sale.price * sale.quantity) / (11 * 24)
        )
    result = run(
        spark,
        "revenue_forecast_hourly",
        write_tables(tmp_path, sales_transactions=sales),
    )
    actual = result.actual_revenue.astype(float)
    assert (result.forecast_revenue - actual).abs().sum() <= 0.6 * (
        result.category.map(baseline) - actual
    ).abs().sum()


def test_forecast_does_not_leak_future_data(spark, typical, tmp_path):
    training = [
        sale
        for sale in read_rows(typical, "sales_transactions")
        if sale.ts < SALES_SPLIT
    ]
    without_holdout = PLANS["revenue_forecast_hourly"](
        spark, write_tables(tmp_path, sales_transactions=training)
    )
    with_holdout = PLANS["revenue_forecast_hourly"](spark, typical)
    assert_same_rows(
        with_holdout.drop("actual_revenue"),
        to_tuples(without_holdout.drop("actual_revenue")),
    )
