"""Split skewed keys that are too large for one task into slices: contiguous ranges of their sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.operators.columns import with_columns_once
from furrow.session import get_shuffle_partitions

# Column holding a row's 0-based slice index. Null for keys that are not sliced.
SLICE_COLUMN = "_slice"

# Column flagging the first row after each slice boundary.
AT_BOUNDARY_COLUMN = "_at_cut"

MIN_SLICE_ROWS = 30_000
SLICES_PER_TASK = 4

# Approximate cap on the number of boundaries, which limits the size of every table with one row per slice.
MAX_SLICES = 2**16

# Every slice except a key's last contains this many sampled rows, and therefore at least as many input rows.
SAMPLES_PER_SLICE = 16


def with_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add SLICE_COLUMN and AT_BOUNDARY_COLUMN if any key needs slicing; otherwise return `df` unchanged.

    `df` is counted and sampled first, so it is scanned more than once.
    """
    spark = df.sparkSession
    row_count = df.count()
    rows_per_slice = max(
        row_count / min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES),
        MIN_SLICE_ROWS,
    )
    if row_count <= rows_per_slice:
        return df

    sort_key = F.struct(*order)
    boundaries_df = _compute_slice_boundaries(
        df.select(*keys, sort_key.alias("_position")), keys, rows_per_slice
    )
    # Sampling can differ when a task is retried, so collect the small boundary table to keep it stable.
    boundaries_table = boundaries_df.toArrow()
    if boundaries_table.num_rows == 0:
        return df
    joined_df = df.join(
        F.broadcast(spark.createDataFrame(boundaries_table, boundaries_df.schema)),
        list(keys),
        "left",
    )
    sliced_df = _assign_slices(
        joined_df, sort_key, most=max(map(len, boundaries_table["_cuts"]))
    )
    return sliced_df.select(*df.columns, SLICE_COLUMN, AT_BOUNDARY_COLUMN)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], rows_per_slice: float
) -> DataFrame:
    """Return `_cuts` for each skewed key: the ascending sort key values at which a new slice starts."""
    sample_df = df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
    index = F.col("_index")
    return (
        sample_df.withColumn(
            "_index",
            F.row_number().over(Window.partitionBy(*keys).orderBy("_position")) - 1,
        )
        .filter((index > 0) & (index % SAMPLES_PER_SLICE == 0))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _assign_slices(df: DataFrame, sort_key: Column, most: int) -> DataFrame:
    """Assign each row to a slice by binary search over up to `most` boundaries, one projection per step."""
    slice_index = F.col(SLICE_COLUMN)
    df = df.withColumn(SLICE_COLUMN, F.when(F.isnotnull("_cuts"), 0))
    for bit in reversed(range(most.bit_length())):
        candidate_index = slice_index + 2**bit
        is_at_or_after_boundary = F.try_element_at("_cuts", candidate_index) <= sort_key
        df = df.withColumn(
            SLICE_COLUMN,
            F.when(is_at_or_after_boundary, candidate_index).otherwise(slice_index),
        )
    is_at_boundary = F.equal_null(F.get("_cuts", slice_index - 1), sort_key)
    return with_columns_once(
        df, {SLICE_COLUMN: slice_index, AT_BOUNDARY_COLUMN: is_at_boundary}
    )
