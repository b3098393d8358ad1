"""Exact, skew-tolerant window calculations over each key's ordered rows.

A plain `Window.partitionBy(key)` sorts all rows of a key in a single task. Here skewed keys are split
into slices and windows are evaluated per slice. The data needed across slice boundaries (a few
boundary rows, or one subtotal per slice) is propagated separately. Boundary placement affects only
load balancing, never the result. If no key is skewed, this reduces to a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from furrow.operators.columns import alias_columns
from furrow.operators.slicing import (
    AT_BOUNDARY_COLUMN,
    SAMPLES_PER_SLICE,
    SLICE_COLUMN,
    with_slices,
)
from furrow.session import materialize

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Sequences:
    """One ordered sequence of rows per key. Keys must be non-null, and `order` must be unique within a key."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Build sequences, slicing skewed keys. `df` is scanned more than once, so materialize it if expensive."""
        return cls(with_slices(df, keys, order), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding the internal slicing columns."""
        return self.sliced_rows.drop(SLICE_COLUMN, AT_BOUNDARY_COLUMN)

    @property
    def is_sliced(self) -> bool:
        return SLICE_COLUMN in self.sliced_rows.columns

    @property
    def slice_id(self) -> list[str]:
        """The columns that identify a slice, or a whole sequence if it is not sliced."""
        return [*self.keys, SLICE_COLUMN] if self.is_sliced else list(self.keys)

    @property
    def rows_of_cut_keys(self) -> DataFrame:
        return self.sliced_rows.filter(F.isnotnull(SLICE_COLUMN))

    def along_slice(self, backwards: bool = False) -> WindowSpec:
        """Return a window partitioned by slice and sorted by `order`, descending if `backwards`."""
        return Window.partitionBy(*self.slice_id).orderBy(
            *(map(F.desc, self.order) if backwards else self.order)
        )

    def shifted(self, **columns: tuple[Column | str, int]) -> Sequences:
        """Add lead or lag columns, each given as (value, offset). A negative offset is a lag."""
        offsets = [offset for _, offset in columns.values()]
        if max(map(abs, offsets)) > SAMPLES_PER_SLICE:
            raise ValueError(f"cannot look further than {SAMPLES_PER_SLICE} rows")
        window = self.along_slice()
        shifted_columns = {
            name: F.lead(value, offset).over(window)
            for name, (value, offset) in columns.items()
        }
        if not self.is_sliced:
            return replace(
                self, sliced_rows=self.sliced_rows.withColumns(shifted_columns)
            )

        slice_offset = F.col("_lent_by")
        padded_df = self._with_edge_copies(
            behind=-min(0, *offsets), ahead=max(0, *offsets)
        )
        shifted_df = padded_df.withColumn(
            SLICE_COLUMN, F.col(SLICE_COLUMN) - slice_offset
        ).withColumns(shifted_columns)
        return replace(
            self, sliced_rows=shifted_df.filter(slice_offset == 0).drop("_lent_by")
        )

    def running_sum(self, name: str, value: Column | str) -> Sequences:
        """Add the running sum of a non-null value, including the current row."""
        return self._running(
            name, F.sum, value, with_carry=F.col(name) + F.coalesce("_carry", F.lit(0))
        )

    def running_max(
        self, name: str, value: Column | str, upto: Literal[0, -1] = 0
    ) -> Sequences:
        """Add the running maximum, ignoring nulls. The current row is included unless `upto=-1`."""
        return self._running(
            name, F.max, value, with_carry=F.greatest(name, "_carry"), upto=upto
        )

    def running_min(self, name: str, value: Column | str) -> Sequences:
        """Add the running minimum, ignoring nulls and including the current row."""
        return self._running(name, F.min, value, with_carry=F.least(name, "_carry"))

    def total(self, name: str, value: Column | str) -> Sequences:
        """Add the sum of a value over all rows with the same key."""
        df = self.sliced_rows.withColumn(
            name, F.sum(value).over(Window.partitionBy(*self.slice_id))
        )
        if self.is_sliced:
            df = self._with_carry(df, F.sum, value, Window.partitionBy(*self.keys))
            df = df.withColumn(name, F.coalesce("_carry", name)).drop("_carry")
        return replace(self, sliced_rows=df)

    def runs(self, state_column: str, **aggregates: Column) -> DataFrame:
        """Return one row per run of consecutive equal, non-null values in `state_column` (gaps and islands).

        The result has the keys, a 1-based `run_no`, the state, the named aggregates, and `next_start`:
        the leading order column of the next run's first row, or null for the last run.
        """
        with_next = self.shifted(
            _next_state=(state_column, 1), _next_start=(self.order[0], 1)
        )
        is_run_end = ~F.equal_null(state_column, "_next_state")
        with_run_counts = with_next.running_sum("_runs_ended", is_run_end.cast("int"))
        run_no = F.col("_runs_ended") + F.when(is_run_end, 0).otherwise(1)
        return with_run_counts.rows.groupBy(
            *self.keys, run_no.alias("run_no"), state_column
        ).agg(
            *alias_columns(aggregates),
            F.max(F.when(is_run_end, F.col("_next_start"))).alias("next_start"),
        )

    def _running(
        self,
        name: str,
        agg_func: Aggregate,
        value: Column | str,
        with_carry: Column,
        upto: Literal[0, -1] = 0,
    ) -> Sequences:
        running_window = self.along_slice().rowsBetween(Window.unboundedPreceding, upto)
        df = self.sliced_rows.withColumn(name, agg_func(value).over(running_window))
        if self.is_sliced:
            carry_window = (
                Window.partitionBy(*self.keys)
                .orderBy(SLICE_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            df = (
                self._with_carry(df, agg_func, value, carry_window)
                .withColumn(name, with_carry)
                .drop("_carry")
            )
        return replace(self, sliced_rows=df)

    def _with_carry(
        self,
        df: DataFrame,
        agg_func: Aggregate,
        value: Column | str,
        window: WindowSpec,
    ) -> DataFrame:
        """Add `_carry`, the aggregate of slice subtotals over `window`. Only one row per slice is broadcast."""
        subtotals_df = self.rows_of_cut_keys.groupBy(*self.slice_id).agg(
            agg_func(value).alias("_carry")
        )
        carry_df = subtotals_df.withColumn("_carry", agg_func("_carry").over(window))
        return df.join(F.broadcast(carry_df), self.slice_id, "left").select(
            *df.columns, "_carry"
        )

    def _with_edge_copies(self, behind: int, ahead: int) -> DataFrame:
        """Add copies of the boundary rows each slice needs for a lag of `behind` and a lead of `ahead`.

        `_lent_by` is 0 for an original row, 1 for a copy from the next slice and -1 from the previous one.
        """
        if (behind, ahead) == (0, 1):
            # Boundary rows are already flagged, so finding them needs no extra pass.
            slice_offsets = F.when(F.col(AT_BOUNDARY_COLUMN), F.lit([0, 1])).otherwise(
                F.lit([0])
            )
            return self.sliced_rows.withColumn("_lent_by", F.explode(slice_offsets))
        df = self.sliced_rows.withColumn("_lent_by", F.lit(0))
        for slice_offset, count in ((-1, behind), (1, ahead)):
            if count:
                row_number = F.row_number().over(
                    self.along_slice(backwards=slice_offset < 0)
                )
                boundary_df = self.rows_of_cut_keys.withColumn(
                    "_depth", row_number
                ).filter(F.col("_depth") <= count)
                df = df.unionByName(
                    boundary_df.drop("_depth").withColumn(
                        "_lent_by", F.lit(slice_offset)
                    )
                )
        return df


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Return `row_count` and the exact `median` per key: the value at position ceil(n / 2) in ascending order.

    `weight` names a frequency column holding the number of rows that each input row represents.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts_df = materialize(
        df.groupBy(*keys, value_column).agg(frequency.alias("_copies"))
    )
    ranked = (
        Sequences.of(counts_df, keys, [value_column])
        .running_sum("_upto", "_copies")
        .total("row_count", "_copies")
    )
    running_count = F.col("_upto")
    row_count = F.col("row_count")
    is_median = (2 * running_count >= row_count) & (
        2 * (running_count - F.col("_copies")) < row_count
    )
    return ranked.rows.filter(is_median).select(
        *keys, "row_count", F.col(value_column).alias("median")
    )
