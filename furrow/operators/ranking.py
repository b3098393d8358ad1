"""Select the latest or top-N rows per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.session import get_shuffle_partitions

# Spark automatically applies a map-side group limit for ranks up to this threshold.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per group sorted by `order_by`, with a 1-based `rank_no`."""

    def filter_top_n(candidates: DataFrame, *partition_by: str | Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = filter_top_n(df, *keys, salt)
    return filter_top_n(df, *keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Supports streaming DataFrames."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_row")
    )
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def preview_table(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based `row_no`, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )
