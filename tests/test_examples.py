"""Example-based tests for the business rules. All records are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from furrow.catalog import read_input
from furrow.operators.constraints import conform_to_table, rejection_reason
from furrow.operators.records import compact_records, key_by_field, resolve_topic_name
from furrow.operators.sales import prices, revenue
from furrow.operators.sales import records as sales_records
from furrow.operators.sensors.alerts import sensor_alerts, sweep_thresholds
from furrow.schemas import SALES_CONSTRAINTS
from tests.support import brute_force
from tests.support.compare import assert_same_rows, create_df, to_tuples
from tests.support.expected import PLANS
from tests.support.formats import to_ms
from tests.support.tables import to_topic_records, at, write_tables

# Encoded price -> (exact value, heuristic value, heuristic rule) for a sale in the "soil" category.
PRICE_DECODING_CASES = {
    "I9U=": ("91.73", 545.63, "le_cents"),
    "Les": ("117.55", 602.05, "le_cents"),
    "/w==": ("-0.01", 2.55, "le_cents"),
    "AIAB": ("327.69", 983.04, "le_cents"),
    "AIAC": ("327.70", 19.99, "category_default"),
    "AA==": ("0.00", 19.99, "category_default"),
    "AlQL4/8=": ("99999999.99", 19.99, "category_default"),
    "QkgAAA==": ("11120148.48", 50.0, "float32"),
    "AAAj1Q==": ("91.73", 1.2854110813251547e-41, "float32"),
    "QEkAAAAAAAA=": (None, 50.0, "float64"),
    "12.5": ("12.50", 12.5, "numeric"),
    "-3": ("-3.00", -3.0, "numeric"),
    "1e2": ("-107.71", 100.0, "numeric"),
    "Le s=": (None, 19.99, "category_default"),
}

# Payload -> category, followed by revenue in the exact, heuristic and constant price modes.
JSON_SALES = {
    '{"category":"soil","quantity":2,"price":"I9U="}': ("soil", 183.46, 1091.26, 100),
    '{"category":"soil","quantity":"3","price":"10"}': ("soil", 30, 30, 30),
    '{"category":"soil","quantity":3.9,"price":12.5}': ("soil", 37.5, 37.5, 37.5),
    '{"category":"soil","quantity":2}': ("soil", 0, 0, 100),
    '{"category":"soil","quantity":2,"price":null}': ("soil", 39.98, 39.98, 100),
    '{"category":"Soil","quantity":2,"price":"??"}': ("Soil", 0, 0, 100),
    '{"category":null,"quantity":true,"price":5}': ("null", 5, 5, 5),
    '{"category":"a:b","quantity":9,"price":5,"quantity":1}': ("a:b", 5, 5, 5),
    '{"quantity":2,"price":5}': ("unknown", 10, 10, 10),
    "[1]": ("unknown", 0, 0, 0),
    "": ("unknown", 0, 0, 0),
    "{bad": ("error", 0, 0, 0),
    None: ("error", 0, 0, 0),
}


def create_payloads_df(spark, payloads):
    return create_df(spark, "payload string", [(payload,) for payload in payloads])


def test_exact_and_heuristic_price_decoding(spark):
    records = create_payloads_df(
        spark,
        [
            json.dumps({"category": "soil", "price": text})
            for text in PRICE_DECODING_CASES
        ],
    )
    sales = sales_records.parse_json_sales_lenient(records)
    exact = to_tuples(prices.decode_json_price(sales).selectExpr("string(price)"))
    heuristic = to_tuples(
        prices.repair_price_heuristic(sales).select("price", "price_rule")
    )
    assert [left + right for left, right in zip(exact, heuristic)] == list(
        PRICE_DECODING_CASES.values()
    )


@pytest.mark.parametrize(
    ("encoding", "price"),
    [("auto", "1234.00"), ("text", "1234.00"), ("base64", "-26588.24")],
)
def test_numeric_string_is_parsed_as_text_unless_base64_is_specified(
    spark, encoding, price
):
    decoded = prices.decode_decimal_column(
        create_payloads_df(spark, ["1234"]), "payload", "price", encoding=encoding
    )
    assert decoded.first().price == Decimal(price)


def test_decodes_binary_decimal_with_custom_scale(spark):
    decoded = prices.decode_decimal_column(
        create_df(spark, "raw binary", [(b"J]",), (b"",)]), "raw", "x", 6, 3
    )
    assert to_tuples(decoded.select("x")) == [(Decimal("19.037"),), (None,)]


@pytest.mark.parametrize(
    ("column", "mode"), [(1, "exact"), (2, "heuristic"), (3, "constant")]
)
def test_json_revenue_by_price_mode(spark, column, mode):
    sales = sales_records.with_json_revenue(
        create_payloads_df(spark, JSON_SALES), mode
    ).selectExpr("category", "double(revenue)")
    assert to_tuples(sales) == [
        (expected[0], expected[column]) for expected in JSON_SALES.values()
    ]


def test_rejects_unknown_price_mode(spark):
    with pytest.raises(ValueError, match="price_mode"):
        sales_records.with_json_revenue(create_payloads_df(spark, []), "roughly")


def test_batch_summary_groups_by_arrival_time_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sales_json_records=to_topic_records(
            ['{"category":"a","quantity":1,"price":2}'] * 3
        ),
    )
    result = PLANS["sales_summary_batch"](spark, data_dir, window=timedelta(seconds=2))
    assert_same_rows(
        result,
        [(at(), at(seconds=2), "a", 4.0), (at(seconds=2), at(seconds=4), "a", 2.0)],
    )


def test_csv_price_and_quantity_positions_are_configurable(spark):
    lines = create_payloads_df(spark, ["a,b,soil,2.5,4", "a,b,soil,4,112.67", "a"])
    price_first = sales_records.with_csv_revenue(lines).selectExpr(
        "category", "double(revenue)"
    )
    quantity_first = sales_records.with_csv_revenue(
        lines, price_at=4, quantity_at=3
    ).selectExpr("double(revenue)")
    assert to_tuples(price_first) == [("soil", 10), ("soil", 0), ("unknown", 0)]
    assert to_tuples(quantity_first) == [(0,), (450.68,), (0,)]


def test_aggregates_revenue_by_computed_key(spark):
    sales = create_df(
        spark,
        "price decimal(10,2), quantity int",
        [(Decimal("2.50"), qty) for qty in (-1, 1, 4)],
    )
    totals = revenue.aggregate_revenue_by_key(
        revenue.with_line_revenue(sales), (F.col("revenue") < 0).alias("is_refund")
    )
    assert_same_rows(
        totals, [(True, 1, Decimal("-2.50")), (False, 2, Decimal("12.50"))]
    )


def test_alert_thresholds_are_exclusive_and_compared_as_floats(spark):
    alerts = [
        (35.25, 50.0),
        (20.0, 19.5),
        (40.0, 10.0),
        (None, 10.0),
        (math.inf, math.nan),
        (0.0, -1177883914.0),
    ]
    non_alerts = [
        (35.0, 20.0),
        (35.000001, 50.0),
        (math.nan, 50.0),
        (None, None),
        (-math.inf, math.inf),
    ]
    readings = create_df(
        spark, "temperature double, humidity double", alerts + non_alerts
    )
    assert repr(to_tuples(sensor_alerts(readings))) == repr(alerts)
    assert (
        len(to_tuples(sensor_alerts(readings, max_temperature=40, min_humidity=10)))
        == 2
    )


def test_sweep_accepts_unsorted_thresholds(spark):
    rows = [("a", 31.0, 50.0), ("a", 20.0, 12.0), ("b", 36.0, 12.0), (None, 36.0, 50.0)]
    telemetry = create_df(
        spark, "sensor_id string, temperature float, humidity float", rows
    )
    expected = [(30, 10, 3, 2), (30, 15, 4, 2), (35, 10, 2, 1), (35, 15, 3, 2)]
    assert_same_rows(sweep_thresholds(telemetry, [35, 30, 35], [10, 15]), expected)


def test_conform_rounds_exact_float_value_and_truncates_timestamp_to_seconds(spark):
    rows = [
        ("t", "p", "c", 1, price, at(seconds=1.9))
        for price in (0.125, -0.125, 1.005, math.nan, 1e8)
    ]
    schema = "transaction_id string, product_id string, category string, quantity int, price float, now timestamp"
    conformed = conform_to_table(
        create_df(spark, schema, rows), SALES_CONSTRAINTS, load_time="now"
    )
    assert to_tuples(
        conformed.select(
            F.col("price").cast("string"), rejection_reason(SALES_CONSTRAINTS)
        )
    ) == [
        ("0.13", None),
        ("-0.13", None),
        ("1.00", None),
        (None, "bad_price"),
        (None, "bad_price"),
    ]
    assert set(to_tuples(conformed.select("ts"))) == {(at(seconds=1),)}


def test_record_keys_and_topic_names(spark):
    df = create_df(spark, "id int, ts timestamp", [(7, at())])
    assert key_by_field(df, ["id"]).first().record_key == "7"
    assert (
        key_by_field(df, ["id", "ts"]).first().record_key
        == '{"id":7,"ts":"2026-06-01T00:00:00.000Z"}'
    )
    assert resolve_topic_name("sales", "table") == "salestable"
    assert resolve_topic_name("sales", "table", override="other") == "other"


@pytest.mark.parametrize(
    ("step", "topic"),
    [
        (sales_records.rekey_by_transaction, "sales_json_records"),
        (compact_records, "sensor_records"),
    ],
)
def test_rekeying_and_compaction_are_idempotent(spark, awkward, step, topic):
    first_result = step(read_input(spark, awkward, topic))
    assert_same_rows(step(first_result), to_tuples(first_result))


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("cursor_loss_audit", {"poll_every": timedelta(seconds=70)}),
        ("sensor_smoothed_alerts", {"weight": 0.01}),
        ("sensor_smoothed_alerts", {"weight": 1}),
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_non_default_settings_match_brute_force(spark, typical, name, settings):
    assert_same_rows(
        PLANS[name](spark, typical, **settings),
        getattr(brute_force, name)(typical, **settings),
    )


def test_multi_day_exposure_is_split_by_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sensor_readings=[("s", 40.0, 50, "OK", to_ms(at(hours=23)))]
    )
    exposure = PLANS["sensor_daily_exposure"](
        spark, data_dir, max_hold=timedelta(hours=27)
    )
    assert_same_rows(
        exposure.selectExpr("day(reading_date)", "hot_ms DIV 3600000"),
        [(1, 1), (2, 24), (3, 2)],
    )
