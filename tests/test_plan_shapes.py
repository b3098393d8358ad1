"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re
import shutil

import pytest

from furrow.catalog import read_input
from furrow.operators.sales.records import compute_avro_revenue, parse_json_sales_strict
from furrow.streaming.summaries import (
    parse_sales_with_rejects,
    aggregate_sales_with_rejects,
)
from tests.support.compare import get_physical_plan
from tests.support.expected import PLANS


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("size", ["typical", "large"])
def test_batch_summary_parses_once_in_jvm_and_shuffles_only_partial_sums(
    spark, request, size
):
    plan = get_physical_plan(
        PLANS["sales_summary_batch"](spark, request.getfixturevalue(size))
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), plan.count("parseJson")) == (
        1,
        1,
        1,
    )
    assert (
        "ReadSchema: struct<payload:string>" in plan
        and "partial_sum" in plan
        and "Python" not in plan
    )


def test_streaming_summary_parses_once_for_totals_and_rejects(spark, typical):
    plan = get_physical_plan(
        aggregate_sales_with_rejects(
            parse_sales_with_rejects(
                read_input(spark, typical, "sales_json_records"), "exact"
            )
        )
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange"), plan.count("parseJson")) == (
        1,
        1,
        1,
    )


def test_filters_on_decoded_fields_do_not_repeat_decoding(spark, typical):
    json_plan = get_physical_plan(
        parse_json_sales_strict(
            read_input(spark, typical, "sales_json_records")
        ).dropna()
    )
    avro_plan = get_physical_plan(
        compute_avro_revenue(read_input(spark, typical, "sales_avro_records")).filter(
            "quantity > 1"
        )
    )
    assert (json_plan.count("parseJson"), steps(avro_plan, "ArrowEvalPython")) == (1, 1)


def test_field_profile_parses_each_payload_once(spark, typical):
    assert (
        get_physical_plan(PLANS["sales_json_field_profile"](spark, typical)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.usefixtures("as_if_huge")
def test_resample_with_hot_key_splitting_uses_one_scan_and_one_shuffle(spark, typical):
    plan = get_physical_plan(PLANS["sensor_resample"](spark, typical))
    assert "_slice" in plan and (
        steps(plan, "Scan parquet"),
        steps(plan, "Exchange"),
    ) == (1, 1)


def test_reading_topic_from_file_or_directory_does_not_shuffle(spark, large, tmp_path):
    (tmp_path / "sales_json_records.parquet").mkdir()
    shutil.copy(
        f"{large}/sales_json_records.parquet", tmp_path / "sales_json_records.parquet"
    )
    for data_dir in (large, str(tmp_path)):
        assert (
            steps(
                get_physical_plan(read_input(spark, data_dir, "sales_json_records")),
                "Exchange",
            )
            == 0
        )


def test_validity_filter_is_pushed_down_to_scan(spark, typical):
    plan = get_physical_plan(PLANS["sensor_spikes"](spark, typical))
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert all(
        f"GreaterThanOrEqual({column}" in pushed_filters
        for column in ("temperature", "humidity", "ts_ms")
    )
    assert "status" not in plan


@pytest.mark.parametrize(
    "name", ["top_products_by_category", "sales_sample_by_category"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, typical, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(PLANS[name](spark, typical))
    )


def test_preview_avoids_global_sort(spark, typical):
    plan = get_physical_plan(PLANS["sales_table_preview"](spark, typical))
    assert (steps(plan, "TakeOrderedAndProject"), steps(plan, "Exchange")) == (1, 0)


def test_reconciliation_uses_one_shuffle_and_no_join(spark, typical):
    plan = get_physical_plan(PLANS["sales_topic_table_reconcile"](spark, typical))
    assert steps(plan, "Exchange") == 1 and "Join" not in plan


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_sweep",
        "approx_similar_sensors",
        "price_fill_last_known",
        "revenue_forecast_hourly",
        "revenue_minute_series",
    ],
)
def test_plan_has_no_cartesian_product_or_nested_loop_join(spark, large, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(PLANS[name](spark, large))
    )
