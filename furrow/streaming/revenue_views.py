"""Revenue tables that are updated incrementally as sales arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import is_true
from furrow.functions.times import EPOCH, HOUR, timestamp_lit, period_start
from furrow.operators.columns import format_schema
from furrow.operators.joins import semi_join_null_safe
from furrow.operators.ranking import get_latest_per_key
from furrow.operators.sales import fields
from furrow.operators.sales.records import parse_json_sales_strict
from furrow.operators.sales.reports import rank_top_products
from furrow.operators.sales.revenue import (
    with_line_revenue,
    merge_totals,
    aggregate_revenue_by_key,
    aggregate_revenue_by_window,
)
from furrow.operators.time_ranges import TimeCoverage, get_time_range
from furrow.operators.versions import filter_newer_versions
from furrow.schemas import ARRIVAL_ORDER, MONEY_TYPE, SALES_CONSTRAINTS
from furrow.session import cached
from furrow.sources.keyed_tables import KeyedTable
from furrow.sources.tables import ParquetTable, Table
from furrow.streaming.closed_windows import WINDOW_TOTALS_SCHEMA
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.sinks import upsert_sink

CATEGORY_TOTALS_SCHEMA = (
    f"category string, sale_count bigint, total_revenue {MONEY_TYPE}"
)
TOP_PRODUCTS_SCHEMA = (
    f"hour_start timestamp, rank_no int, product_id string, revenue {MONEY_TYPE}"
)

_PRODUCT_TOTALS_SCHEMA = (
    f"hour_start timestamp, product_id string, revenue {MONEY_TYPE}"
)


def start_category_totals(
    sales: DataFrame, output: ParquetTable, launch: LaunchConfig
) -> Job:
    """Maintain the sale count and exact revenue per category from a stream of typed sales."""
    totals = aggregate_revenue_by_key(with_line_revenue(sales), "category")
    return upsert_sink(
        totals, ["category"], output, launch.for_few_keys(), "category-totals"
    )


def start_revenue_windows(
    sales: DataFrame,
    output: ParquetTable,
    launch: LaunchConfig,
    window_size: timedelta,
    slide: timedelta | None = None,
) -> Job:
    """Maintain revenue per category and window. There is no watermark, so windows never close."""
    totals = aggregate_revenue_by_window(with_line_revenue(sales), window_size, slide)
    return upsert_sink(
        totals, ["window_start", "category"], output, launch, "revenue-windows"
    )


def start_watermarked_windows(
    sales: DataFrame,
    output: ParquetTable,
    late_output: Table,
    launch: LaunchConfig,
    window_size: timedelta,
    watermark_delay: timedelta,
) -> Job:
    """Maintain revenue per category and window, keeping only open windows in state.

    A window closes once an earlier batch had a sale at least `watermark_delay` after its end. Late sales
    for it then go to `late_output`, whereas Spark's built-in watermark would silently drop them.
    """
    totals = KeyedTable(output, ["window_start", "category"], WINDOW_TOTALS_SCHEMA)
    state = launch.state(
        sales.sparkSession,
        "open-windows",
        f"{WINDOW_TOTALS_SCHEMA}, newest_sale timestamp",
    )

    def update_windows(batch: DataFrame, label: str) -> None:
        previous_state = state.read_last()
        _, max_ts = get_time_range(previous_state, "newest_sale")
        closed_cutoff = (
            F.lit(None).cast("timestamp")
            if max_ts is None
            else timestamp_lit(max_ts - watermark_delay - window_size)
        )
        is_late = is_true(period_start("ts", window_size) <= closed_cutoff)
        late_output.append(batch.filter(is_late), label)
        open_windows = previous_state.filter(
            F.col("window_start") > closed_cutoff
        ).drop("newest_sale")
        batch_totals = aggregate_revenue_by_window(
            with_line_revenue(batch.filter(~is_late)), window_size
        )
        max_ts = max(
            filter(None, (max_ts, get_time_range(batch, "ts")[1])), default=EPOCH
        )
        with cached(
            merge_totals(
                open_windows.unionByName(batch_totals),
                "window_start",
                "window_end",
                "category",
            )
        ) as updated:
            totals.revise(open_windows, updated, label)
            # Write the state last so that a replayed batch uses the same watermark.
            state.append(
                updated.withColumn("newest_sale", timestamp_lit(max_ts)), label
            )

    return Job(
        [launch.start("watermarked-windows", sales, update_windows)], totals.read
    )


def start_top_products(
    sales: DataFrame, output: ParquetTable, launch: LaunchConfig, top_n: int
) -> Job:
    """Maintain the `top_n` products by revenue for each hour.

    A refund can drop a product from the ranking, so all product totals are kept and used to re-rank the
    hours that a batch affects. The totals table is the job's only state, and applies each batch once.
    """
    keys = ["hour_start", "product_id"]

    def sum_revenue(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))

    totals = KeyedTable(
        launch.state(sales.sparkSession, "product-totals"), keys, _PRODUCT_TOTALS_SCHEMA
    )
    rankings = KeyedTable(output, ["hour_start", "rank_no"], TOP_PRODUCTS_SCHEMA)

    def update_rankings(batch: DataFrame, label: str) -> None:
        with cached(sum_revenue(batch)) as batch_totals:
            is_in_range = TimeCoverage.of(batch_totals, "hour_start").reaches(
                "hour_start"
            )
            totals.upsert(
                sum_revenue(
                    semi_join_null_safe(
                        totals.read().filter(is_in_range), batch_totals, keys
                    ).unionByName(batch_totals)
                ),
                label,
            )
            affected = semi_join_null_safe(
                totals.read().filter(is_in_range),
                batch_totals.select("hour_start").distinct(),
                ["hour_start"],
            )
            rankings.upsert(rank_top_products(affected, "hour_start", top_n), label)

    hourly_sales = with_line_revenue(sales).select(
        period_start("ts", HOUR).alias("hour_start"), "product_id", "revenue"
    )
    return Job(
        [launch.start("top-products", hourly_sales, update_rankings)], rankings.read
    )


def _compute_revenue_deltas(versions: DataFrame) -> DataFrame:
    """Convert `filter_newer_versions` output to category deltas that add new versions and retract replaced ones."""
    additions = versions.select("category", F.lit(1), "revenue")
    retractions = versions.filter(F.isnotnull("replaced")).select(
        "replaced.category", F.lit(-1), -F.col("replaced.revenue")
    )
    return additions.union(retractions).toDF("category", "sale_count", "total_revenue")


def start_corrected_totals(
    records: DataFrame, output: ParquetTable, launch: LaunchConfig
) -> Job:
    """Maintain revenue per category, counting only the latest version of each JSON sale.

    Every batch adds its new versions to the totals and retracts the versions that they replace.
    """
    keys = SALES_CONSTRAINTS.primary_key
    sales = with_line_revenue(
        parse_json_sales_strict(records, [fields.TRANSACTION_ID, fields.CATEGORY])
    )
    versions = sales.select(*keys, *ARRIVAL_ORDER, "category", "revenue").dropna()
    applied_versions = KeyedTable(
        launch.state(records.sparkSession, "counted-versions"),
        keys,
        format_schema(versions),
    )
    totals = KeyedTable(output, ["category"], CATEGORY_TOTALS_SCHEMA)

    def update_totals(batch: DataFrame, label: str) -> None:
        with (
            cached(get_latest_per_key(batch, keys, ARRIVAL_ORDER)) as latest,
            cached(
                filter_newer_versions(
                    latest, applied_versions.read(), SALES_CONSTRAINTS
                )
            ) as new_versions,
        ):
            existing = totals.read()
            updated = merge_totals(
                existing.unionByName(_compute_revenue_deltas(new_versions)), "category"
            )
            totals.revise(existing, updated.filter(F.col("sale_count") > 0), label)
            # Write the versions last so that a replay still finds the ones it has to retract.
            applied_versions.upsert(new_versions.drop("replaced"), label)

    return Job([launch.start("corrected-totals", versions, update_totals)], totals.read)
