"""Tests for topic-to-table reconciliation: row equality and shuffle size."""

from __future__ import annotations

import json
from decimal import Decimal

from furrow.operators.sales.audits import reconcile_sales
from furrow.schemas import SALES_SCHEMA
from furrow.session import overriding
from tests.support.compare import assert_same_rows, create_df
from tests.support.formats import price_to_base64, to_ms
from tests.support.tables import START

# This sale and its corrupted variants are synthetic test data.
SALE = {
    "product_id": "prod_1234",
    "category": "fertilizers",
    "quantity": 12,
    "price": Decimal("91.73"),
}


def make_sale_row(transaction_id, ts=START, **overrides):
    return transaction_id, *(SALE | overrides).values(), ts


def published(transaction_id, **overrides):
    sale = SALE | {
        "transaction_id": transaction_id,
        "price": price_to_base64(SALE["price"]),
        "timestamp": to_ms(START),
    }
    return (json.dumps(sale | overrides),)


def run_reconcile(spark, records, sales):
    return reconcile_sales(
        create_df(spark, "payload string", records).coalesce(2),
        create_df(spark, SALES_SCHEMA, sales).coalesce(2),
    )


def test_distinguishes_nulls_empty_strings_and_shifted_field_boundaries(spark):
    nulls = dict.fromkeys(SALE)
    cases = [
        (
            {"product_id": "a,1", "category": "é"},
            {"product_id": "a,1", "category": "é"},
            "matched",
        ),
        (nulls, nulls, "matched"),
        (
            {"product_id": "ab", "category": "c"},
            {"product_id": "a", "category": "bc"},
            "differs",
        ),
        (
            {"product_id": "a,", "category": "b"},
            {"product_id": "a", "category": ",b"},
            "differs",
        ),
        (
            {"product_id": None, "category": "a"},
            {"product_id": "a", "category": None},
            "differs",
        ),
        (
            {"quantity": 1, "product_id": "23"},
            {"quantity": 12, "product_id": "3"},
            "differs",
        ),
        ({"category": ""}, {"category": None}, "differs"),
        ({}, {"quantity": "12"}, "differs"),
        ({}, {"quantity": 12 + 2**32}, "differs"),
    ]
    sales = [make_sale_row(str(index), **case[0]) for index, case in enumerate(cases)]
    records = [published(str(index), **case[1]) for index, case in enumerate(cases)]
    expected = [(str(index), START, 1, case[2]) for index, case in enumerate(cases)]
    assert_same_rows(run_reconcile(spark, records, sales), expected)


def test_handles_null_keys_and_duplicate_table_rows(spark):
    sales = [
        make_sale_row(None),
        make_sale_row("a", None),
        make_sale_row("twice"),
    ] * 2 + [make_sale_row("split"), make_sale_row("split", quantity=1)]
    records = [published(None), published("twice"), published("split"), (None,), ("",)]
    expected = [
        (None, START, 0, "table_only"),
        ("a", None, 0, "table_only"),
        ("twice", START, 1, "matched"),
        ("split", START, 1, "differs"),
    ]
    assert_same_rows(run_reconcile(spark, records, sales), expected)


def test_duplicates_are_aggregated_into_narrow_rows_before_shuffle(spark):
    sales = [make_sale_row(f"tx{index}") for index in range(100)]
    records = [published("tx0")] * 1000
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = run_reconcile(spark, records, sales)
        assert {
            row[::2] for row in result_df.collect() if row.outcome == "repeated"
        } == {("tx0", 1000)}
    node = result_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().apply(0)
    num_rows, num_bytes = (
        node.metrics().apply(name).value()
        for name in ("shuffleRecordsWritten", "dataSize")
    )
    assert num_rows <= 102 and num_bytes <= 160 * num_rows
