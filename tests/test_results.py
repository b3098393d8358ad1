"""Tests that compare each deterministic plan with an independent reference implementation."""

from __future__ import annotations

import pytest

from furrow.plans import get_equivalent_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.expected import (
    PLANS,
    PLANS_WITH_BRUTE_FORCE,
    PLANS_WITH_SQL,
    expected_rows,
)

PLANS_WITH_SKEW_HANDLING = [
    "cursor_loss_audit",
    "price_fill_from_lookups",
    "price_fill_last_known",
    "price_outliers",
    "product_price_history",
    "running_revenue",
    "sales_upsert_from_topic",
    "sensor_alert_episodes",
    "sensor_constraint_check",
    "sensor_daily_exposure",
    "sensor_reporting_gaps",
    "sensor_resample",
    "sensor_smoothed_alerts",
    "sensor_spikes",
    "sensor_stuck_probes",
    "sensor_topic_to_table",
    "stream_alert_cooldown",
    "stream_baseline_deviation",
    "telemetry_lateness_profile",
]


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_equivalent_sql(spark, data_dir, name):
    expected = run_sql(get_equivalent_sql(PLANS[name]), data_dir)
    result_df = PLANS[name](spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", PLANS_WITH_BRUTE_FORCE)
def test_plan_matches_brute_force(spark, data_dir, name):
    assert_same_rows(PLANS[name](spark, data_dir), expected_rows(name, data_dir))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", PLANS_WITH_SKEW_HANDLING)
def test_hot_key_splitting_does_not_change_result(spark, awkward, name):
    assert expected_rows(name, awkward)
    assert_same_rows(PLANS[name](spark, awkward), expected_rows(name, awkward))
