"""JDBC tests using Spark's bundled Derby database, which runs in memory in the test JVM."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from decimal import Decimal

import pytest

from furrow.catalog import Deployment
from furrow.operators.time_ranges import incremental_scan
from furrow.schemas import SALES_SCHEMA
from furrow.sources.jdbc import JdbcTable
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    to_tuples,
)
from tests.support.expected import PLANS
from tests.support.formats import encode_frame
from tests.support.tables import to_topic_records, at, write_tables

STORED_SALES = [
    (f"tx{i}", "prod_1", "soil", 2, Decimal("91.73"), at(hours=i)) for i in range(12)
]


@pytest.fixture
def url(spark, tmp_path) -> Iterator[str]:
    """Create a database with a populated sales table and yield its JDBC URL."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(jdbc_url)
    connection.createStatement().execute("""CREATE TABLE sales (
            "transaction_id" VARCHAR(50) NOT NULL, "product_id" VARCHAR(50) NOT NULL,
            "category" VARCHAR(100) NOT NULL, "quantity" INT NOT NULL, "price" DECIMAL(10, 2) NOT NULL,
            "ts" TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP, PRIMARY KEY ("transaction_id", "ts")
        )""")
    JdbcTable(spark, jdbc_url, "sales").append(
        create_df(spark, SALES_SCHEMA, STORED_SALES), "initial"
    )
    yield jdbc_url
    connection.close()


def test_partitioned_read_preserves_rows_and_types(spark, url):
    df = JdbcTable(spark, url, "sales", split_by="ts", connections=3).read()
    assert df.dtypes == create_df(spark, SALES_SCHEMA, []).dtypes
    assert_same_rows(df, STORED_SALES)
    assert len(set(to_tuples(df.selectExpr("spark_partition_id()")))) == 3


def test_incremental_scan_pushes_down_predicates(spark, url):
    df = incremental_scan(
        JdbcTable(spark, url, "sales").read(), "ts", at(hours=2), at(hours=5)
    )
    assert_same_rows(df, STORED_SALES[3:5])
    assert "*GreaterThan(ts" in get_physical_plan(
        df
    ) and "*LessThan(ts" in get_physical_plan(df)


def test_incremental_read_derives_partition_bounds_from_new_rows(spark, url):
    table = JdbcTable(spark, url, "sales", connections=3)
    new_sales = table.read_after("ts", at(hours=7.5))
    assert_same_rows(new_sales, STORED_SALES[8:])
    assert len(set(to_tuples(new_sales.selectExpr("spark_partition_id()")))) == 3
    assert to_tuples(table.read_after("ts", at(days=1))) == []


def test_database_applies_column_defaults_and_rejects_duplicate_keys(spark, url):
    table = JdbcTable(spark, url, "sales")
    table.append(
        create_df(spark, SALES_SCHEMA, STORED_SALES[:1]).drop("ts"), "unstamped"
    )
    assert table.read().filter("transaction_id = 'tx0' AND ts IS NOT NULL").count() == 2
    with pytest.raises(Exception, match="duplicate key"):
        table.append(create_df(spark, SALES_SCHEMA, STORED_SALES[:1]), "again")


def test_append_does_not_create_missing_table(spark, url):
    missing_table = JdbcTable(spark, url, "missing", split_by="ts")
    with pytest.raises(LookupError):
        missing_table.append(create_df(spark, SALES_SCHEMA, STORED_SALES), "first")
    assert not missing_table.exists()
    missing_table.create(create_df(spark, SALES_SCHEMA, []))
    assert to_tuples(missing_table.read()) == []


def test_exists_raises_if_database_is_unreachable(spark, url):
    with pytest.raises(Exception, match="not found|FAILED_JDBC"):
        JdbcTable(spark, "jdbc:derby:memory:nowhere", "sales").exists()


def test_topic_replay_into_database_is_idempotent(spark, url, tmp_path):
    frames = [
        encode_frame(3, tx_id, "prod_2", "seeds", 1, 10.125)
        for tx_id in ("tx0", "new", "x" * 51)
    ]
    data_dir = write_tables(
        tmp_path,
        sales_transactions=STORED_SALES,
        transaction_records=to_topic_records(frames),
    )
    for _ in range(2):
        loaded = PLANS["transactions_topic_to_table"](
            spark, data_dir, Deployment(locations={"sales": url})
        )
        assert_same_rows(
            loaded,
            [
                *STORED_SALES,
                ("new", "prod_2", "seeds", 1, Decimal("10.13"), at(seconds=1)),
            ],
        )


def test_supports_time_column_named_timestamp(spark, url, tmp_path):
    legacy_df = create_df(spark, SALES_SCHEMA, []).withColumnRenamed("ts", "timestamp")
    column_types = (
        "transaction_id VARCHAR(50), product_id VARCHAR(50), category VARCHAR(100)"
    )
    JdbcTable(
        spark, url, "legacy", options={"createTableColumnTypes": column_types}
    ).create(legacy_df)
    data_dir = write_tables(
        tmp_path,
        transaction_records=to_topic_records(
            [encode_frame(3, "tx1", "prod_2", "seeds", 1, 10.5)]
        ),
    )

    PLANS["transactions_topic_to_table"](
        spark, data_dir, Deployment(locations={"sales": f"{url}#legacy"})
    )
    preview = PLANS["sales_table_preview"](
        spark, data_dir, Deployment(locations={"sales_transactions": f"{url}#legacy"})
    )
    assert preview.columns[-1] == "ts"
    assert_same_rows(
        preview, [(1, "tx1", "prod_2", "seeds", 1, Decimal("10.50"), at())]
    )


def test_polling_publishes_database_rows(spark, url, empty, tmp_path):
    deployment = Deployment(locations={"sales_transactions": f"{url}#sales"})
    expected = brute_force.sales_table_to_json_topic(
        write_tables(tmp_path, sales_transactions=STORED_SALES)
    )
    assert_same_rows(
        PLANS["sales_table_to_json_topic"](spark, empty, deployment), expected
    )


def test_sales_flow_supports_jdbc_table(spark, url, tmp_path):
    records = to_topic_records(
        [
            encode_frame(3, tx_id, "prod_2", "seeds", 1, 10.125)
            for tx_id in ("tx0", "new")
        ]
    )
    data_dir = write_tables(
        tmp_path, sales_transactions=STORED_SALES, transaction_records=records
    )
    totals = PLANS["sales_existing_table_flow"](
        spark, data_dir, Deployment(locations={"sales": url})
    )
    assert_same_rows(totals, brute_force.sales_existing_table_flow(data_dir))
