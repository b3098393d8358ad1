"""Price imputation and revenue forecasting from historical sales.

A handful of mis-scaled prices outweigh all other sales combined, so both models use counts,
medians and winsorized means instead of plain sums.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.numbers import floor_div
from furrow.functions.times import DAY, HOUR, timestamp_lit, to_micros
from furrow.operators.joins import join_lookup
from furrow.operators.sales.prices import CONSTANT_PRICE, default_category_price
from furrow.operators.sales.revenue import with_line_revenue
from furrow.schemas import CATEGORIES
from furrow.session import materialize

# Half-life of a sale's exponentially decaying weight when estimating a product's prevailing price.
_PRICE_HALF_LIFE = DAY

# Fraction of sales in each tail whose revenue is clipped when estimating mean revenue per sale.
_CLIP_FRACTION = 0.01


def _estimate_prevailing_prices(train_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the recency-weighted mode of each product's price as `_going`."""
    half_lives = (to_micros(as_of) - F.unix_micros("ts")) / to_micros(_PRICE_HALF_LIFE)
    # Compare weights in single precision so that summation order cannot break a tie.
    total_weight = F.sum(F.pow(0.5, half_lives)).cast("float")
    return (
        train_df.groupBy("product_id", "price")
        .agg(total_weight.alias("_votes"), F.max("ts").alias("_last_sold"))
        .groupBy("product_id")
        .agg(
            F.max_by("price", F.struct("_votes", "_last_sold", "price"))
            .cast("double")
            .alias("_going")
        )
    )


def impute_prices(sales: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the price of each positively priced sale from `train_before` onward, using earlier ones.

    Products seen in training get their prevailing price. Others fall back to their category's median
    price, then to a fixed default.
    """
    priced_df = sales.filter(F.col("price") > 0)
    is_train = F.col("ts") < timestamp_lit(train_before)
    train_df = priced_df.filter(is_train)
    test_df = priced_df.filter(~is_train)
    by_product = materialize(_estimate_prevailing_prices(train_df, train_before))
    median = F.percentile_approx(F.col("price").cast("double"), 0.5)
    by_category = materialize(
        train_df.groupBy("category").agg(median.alias("_typical"))
    )

    joined = join_lookup(
        join_lookup(test_df, by_category, ["category"], "left"),
        by_product,
        ["product_id"],
        "left",
    )
    predicted = F.coalesce(
        "_going",
        "_typical",
        default_category_price().cast("double"),
        F.lit(CONSTANT_PRICE),
    )
    return joined.select(
        "transaction_id", "ts", "price", predicted.alias("predicted_price")
    )


def forecast_revenue(
    sales: DataFrame, train_before: datetime, horizon_hours: int
) -> DataFrame:
    """Return forecast and actual hourly revenue per main category for `horizon_hours` from `train_before`.

    A forecast is the product of three factors: the mean number of sales on that day of the week, the
    fraction of daily sales in that hour, and the category's revenue per sale (counting sales in all categories).
    """
    start, ts = to_micros(train_before), F.col("ts")
    sales_with_hour = with_line_revenue(sales).withColumn(
        "hour_no", floor_div(F.unix_micros(ts) - start, to_micros(HOUR))
    )
    train_df = sales_with_hour.filter(ts < timestamp_lit(train_before))
    actuals = (
        sales_with_hour.filter(
            (ts >= timestamp_lit(train_before))
            & (ts < timestamp_lit(train_before + horizon_hours * HOUR))
        )
        .filter(F.col("category").isin(*CATEGORIES))
        .groupBy("category", "hour_no")
        .agg(F.sum("revenue").alias("_actual"))
    )
    return (
        _forecast_sales_counts(train_df, horizon_hours)
        .withColumn("category", F.explode(F.lit(list(CATEGORIES))))
        .join(_estimate_revenue_per_sale(train_df), "category", "left")
        .join(actuals, ["category", "hour_no"], "left")
        .select(
            "category",
            F.timestamp_micros(start + F.col("hour_no") * to_micros(HOUR)).alias(
                "hour_start"
            ),
            F.coalesce("_actual", F.lit(0)).alias("actual_revenue"),
            F.coalesce(
                F.col("expected_sales") * F.col("revenue_per_sale"), F.lit(0.0)
            ).alias("forecast_revenue"),
        )
    )


def _with_calendar(df: DataFrame) -> DataFrame:
    """Add `_day`, `_weekday` and `_hour` of the day, all relative to the forecast start."""
    day = floor_div(F.col("hour_no"), 24)
    return df.withColumns(
        {
            "_day": day,
            "_weekday": F.pmod(day, F.lit(7)),
            "_hour": F.pmod("hour_no", F.lit(24)),
        }
    )


def _forecast_sales_counts(train_df: DataFrame, horizon_hours: int) -> DataFrame:
    """Return the expected number of sales for each hour of the forecast horizon."""
    hourly_counts = materialize(
        _with_calendar(train_df.groupBy("hour_no").agg(F.count("*").alias("_sales")))
    )
    daily_counts = hourly_counts.groupBy("_day", "_weekday").agg(
        F.sum("_sales").alias("_sales")
    )
    by_weekday = daily_counts.groupBy("_weekday").agg(
        F.mean("_sales").alias("_weekday_sales")
    )
    by_hour = hourly_counts.groupBy("_hour").agg(F.sum("_sales").alias("_hour_sales"))

    day_sales = F.coalesce(
        "_weekday_sales", daily_counts.agg(F.mean("_sales")).scalar()
    )
    hour_share = F.col("_hour_sales") / hourly_counts.agg(F.sum("_sales")).scalar()
    return (
        _with_calendar(train_df.sparkSession.range(horizon_hours).toDF("hour_no"))
        .join(by_weekday, "_weekday", "left")
        .join(by_hour, "_hour", "left")
        .select("hour_no", (day_sales * hour_share).alias("expected_sales"))
    )


def _estimate_revenue_per_sale(train_df: DataFrame) -> DataFrame:
    """Return each category's winsorized revenue divided by the number of sales in all categories."""
    revenue = F.col("revenue").cast("double")
    bounds = F.percentile_approx(revenue, [_CLIP_FRACTION, 1 - _CLIP_FRACTION])
    global_stats = train_df.agg(
        F.struct(
            bounds[0].alias("low"), bounds[1].alias("high"), F.count("*").alias("sales")
        )
    )
    clipped = F.least(F.greatest(revenue, "_overall.low"), "_overall.high")
    return (
        train_df.withColumn("_overall", global_stats.scalar())
        .groupBy("category")
        .agg(F.sum(clipped / F.col("_overall.sales")).alias("revenue_per_sale"))
    )
