"""Exponential moving averages (EMA) over sequences of any length."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.kernels.numeric import smooth_batches
from furrow.operators.sequences import Sequences
from furrow.operators.slicing import SLICE_COLUMN


def apply_ema(sequences: Sequences, columns: Sequence[str], weight: float) -> DataFrame:
    """Replace non-null double columns with their EMA, using `weight` as the smoothing factor (alpha).

    The recurrence runs over sorted Arrow batches, so no sequence or slice has to fit in memory.
    """
    if not 0 < weight <= 1:
        raise ValueError("weight must be above 0 and at most 1")
    df = sequences.sliced_rows.withColumn(
        "_restarts", F.row_number().over(sequences.along_slice()) == 1
    )
    if sequences.is_sliced:
        initial_emas_df = _compute_initial_slice_emas(sequences, columns, weight)
        df = df.join(F.broadcast(initial_emas_df), sequences.slice_id, "left")
        df = df.withColumns(
            {name: _ema_at_slice_start(name, weight) for name in columns}
        )
    sorted_df = df.sortWithinPartitions(*sequences.slice_id, *sequences.order)
    input_df = sorted_df.select(*sequences.rows.columns, "_restarts")
    smoothed_df = input_df.mapInPandas(
        partial(smooth_batches, columns=columns, weight=weight), input_df.schema
    )
    return smoothed_df.drop("_restarts")


def _ema_at_slice_start(name: str, weight: float) -> Column:
    """Return the EMA continued from preceding slices for a slice's first row, and the raw value otherwise."""
    value = F.col(name)
    previous_ema = F.col(f"_entry.{name}")
    return F.coalesce(
        F.when(F.col("_restarts"), previous_ema + weight * (value - previous_ema)),
        value,
    )


def _compute_initial_slice_emas(
    sequences: Sequences, columns: Sequence[str], weight: float
) -> DataFrame:
    """Return one row per slice with `_entry`, a struct of the slice's initial EMA values.

    A slice maps its initial EMA to `fading * ema + gain`, where `fading` is the decay factor. Both terms
    are aggregates of the slice's own rows, so the sequential fold needs only one small row per slice.
    """
    decay = 1.0 - weight
    rows_from_end = F.row_number().over(sequences.along_slice(backwards=True)) - 1
    row_weight = weight * F.pow(decay, "_age")
    slice_summaries_df = (
        sequences.rows_of_cut_keys.withColumn("_age", rows_from_end)
        .groupBy(*sequences.slice_id)
        .agg(
            F.pow(decay, F.count("*")).alias("fading"),
            F.struct(
                *(F.sum(row_weight * F.col(name)).alias(name) for name in columns)
            ).alias("gain"),
            F.struct(*(F.max_by(name, "_age").alias(name) for name in columns)).alias(
                "opening"
            ),
        )
        .groupBy(*sequences.keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(SLICE_COLUMN, "fading", "gain", "opening"))
            ).alias("_slices")
        )
    )

    def append_next_ema(acc: Column, summary: Column) -> Column:
        previous_ema = F.element_at(acc, -1)
        next_ema = (
            (summary["fading"] * previous_ema[name] + summary["gain"][name]).alias(name)
            for name in columns
        )
        return F.array_append(acc, F.struct(*next_ema))

    initial_emas = F.aggregate(
        "_slices", F.array(F.col("_slices")[0]["opening"]), append_next_ema
    )
    return slice_summaries_df.select(
        *sequences.keys, F.posexplode(initial_emas).alias(SLICE_COLUMN, "_entry")
    )
