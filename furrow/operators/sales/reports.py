"""Reports over stored sales that have a `revenue` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_to
from furrow.functions.times import DAY, HOUR, MINUTE, to_micros, utc_date
from furrow.operators.ranking import get_top_n_per_group
from furrow.operators.sequences import Sequences
from furrow.schemas import MONEY_TYPE

# Aggregation levels of the subtotal report, indexed by the `grouping_id` of a cube over date and category.
_GRAINS = ["date_category", "date", "category", "all"]


def running_revenue(sales: DataFrame) -> DataFrame:
    """Return each sale with its category's running revenue total, ordered by timestamp and transaction id."""
    line_items = sales.select("transaction_id", "ts", "category", "revenue")
    sequences = Sequences.of(
        line_items, ["category"], ["ts", "transaction_id"]
    ).running_sum("running_total", "revenue")
    return sequences.rows.withColumn(
        "running_total", F.col("running_total").cast(MONEY_TYPE)
    )


def compute_revenue_subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by date and category, with subtotals and a grand total; `grain` identifies the level."""
    # Pre-aggregate by product, because the cube expands every input row into four.
    product_totals = sales.groupBy(
        utc_date("ts").alias("sale_date"), "category", "product_id"
    ).agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    totals = product_totals.cube("sale_date", "category").agg(
        F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.select(
        "grain",
        "sale_date",
        "category",
        "sale_count",
        "units",
        "product_count",
        "revenue",
    )


def _compute_trailing_hour_deltas(sales: DataFrame) -> DataFrame:
    """Compute `revenue` and the delta of the trailing-hour total (`_change`) per category and `_minute`.

    Each minute's revenue is added at that minute and subtracted an hour later. If that hour crosses
    midnight, the revenue is added again at midnight so that each day can be summed independently.
    Every day with a sale also gets a row at its starting midnight with `_is_trading_day` set.
    """
    minute = F.col("_minute")
    revenue = F.col("revenue")
    zero = F.lit(0).cast(MONEY_TYPE)
    expiry = minute + to_micros(HOUR)
    day_start = floor_to(minute, to_micros(DAY))
    expiry_day_start = floor_to(expiry, to_micros(DAY))

    def build_delta(
        time: Column,
        change: Column,
        minute_revenue: Column = zero,
        is_trading_day: bool = False,
    ) -> Column:
        return F.struct(
            time.alias("_minute"),
            minute_revenue.alias("revenue"),
            change.alias("_change"),
            F.lit(is_trading_day).alias("_is_trading_day"),
        )

    deltas = F.array(
        build_delta(day_start, zero, is_trading_day=True),
        build_delta(minute, revenue, minute_revenue=revenue),
        build_delta(
            expiry_day_start,
            F.when(expiry_day_start > day_start, revenue).otherwise(zero),
        ),
        build_delta(expiry, -revenue),
    )
    return (
        sales.groupBy(
            "category",
            floor_to(F.unix_micros("ts"), to_micros(MINUTE)).alias("_minute"),
        )
        .agg(F.sum("revenue").alias("revenue"))
        .select("category", F.inline(deltas))
        .groupBy("category", "_minute")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("_change").alias("_change"),
            F.bool_or("_is_trading_day").alias("_is_trading_day"),
        )
    )


def revenue_minute_series(sales: DataFrame) -> DataFrame:
    """Return revenue and trailing-hour revenue for every minute of each category's trading days.

    Only the sparse deltas are shuffled; the remaining minutes are gap-filled at the end.
    """
    minute = F.col("_minute")
    day_start = F.col("_midnight")
    day_window = Window.partitionBy("category", "_midnight").orderBy("_minute")
    deltas = _compute_trailing_hour_deltas(sales).withColumn(
        "_midnight", floor_to(minute, to_micros(DAY))
    )
    running_totals = deltas.withColumns(
        {
            "revenue_last_hour": F.sum("_change").over(day_window),
            "_is_trading_day": F.bool_or("_is_trading_day").over(day_window),
            "_next_change": F.coalesce(
                F.lead("_minute").over(day_window), day_start + to_micros(DAY)
            ),
        }
    )
    minutes_to_fill = F.sequence(
        minute, F.col("_next_change") - 1, F.lit(to_micros(MINUTE))
    )
    return (
        running_totals.filter("_is_trading_day")
        .withColumn("_filled", F.explode(minutes_to_fill))
        .select(
            "category",
            F.timestamp_micros("_filled").alias("minute_start"),
            F.when(F.col("_filled") == minute, F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
            "revenue_last_hour",
        )
    )


def compute_category_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute each category's daily revenue, share of the daily total and change from the previous calendar day."""
    daily_revenue = sales.groupBy(utc_date("ts").alias("sale_date"), "category").agg(
        F.sum("revenue").alias("revenue")
    )
    daily_totals = daily_revenue.groupBy("sale_date").agg(
        F.sum("revenue").cast("double").alias("_day_revenue")
    )
    previous_day_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-1, -1)
    )
    revenue = F.col("revenue")
    return (
        daily_revenue.withColumn(
            "revenue_change",
            (revenue - F.max("revenue").over(previous_day_window)).cast(MONEY_TYPE),
        )
        .join(daily_totals, "sale_date")
        .withColumn(
            "revenue_share", F.try_divide(revenue.cast("double"), "_day_revenue")
        )
        .select("sale_date", "category", "revenue", "revenue_share", "revenue_change")
    )


def rank_top_products(
    product_revenue: DataFrame, group_column: str, top_n: int
) -> DataFrame:
    """Return the `top_n` products per group, ranked by `revenue` with ties broken by product id."""
    ranked = get_top_n_per_group(
        product_revenue, [group_column], [F.desc("revenue"), "product_id"], top_n
    )
    return ranked.select(
        group_column,
        "rank_no",
        *(name for name in product_revenue.columns if name != group_column),
    )


def top_products_by_category(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by total revenue in each category."""
    totals = sales.groupBy("category", "product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    return rank_top_products(totals, "category", top_n)
