"""Time ranges covered by a DataFrame, used to prune scans of large tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from furrow.functions.conditions import any_of
from furrow.functions.times import (
    PLAUSIBLE_FROM,
    from_micros,
    timestamp_lit,
    to_millis,
    to_plausible_timestamp,
    utc_date,
)

IMPLAUSIBLE_DAY = "implausible"

# Maximum number of ranges in a filter. The closest ranges are merged to stay within the limit.
_MAX_RANGES = 16


def get_time_range(
    df: DataFrame, column: str
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the minimum and maximum of a timestamp column in UTC, or (None, None) if there are no rows."""
    min_micros, max_micros = df.agg(
        F.min(F.unix_micros(column)), F.max(F.unix_micros(column))
    ).first()
    return (
        (None, None)
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def _epoch_ms(df: DataFrame, column: str) -> Column:
    return F.unix_millis(column) if _is_timestamp(df, column) else F.col(column)


def utc_day_label(df: DataFrame, column: str) -> Column:
    """Format a timestamp or epoch milliseconds as a UTC date string, using IMPLAUSIBLE_DAY for invalid times."""
    return F.coalesce(
        utc_date(to_plausible_timestamp(_epoch_ms(df, column))).cast("string"),
        F.lit(IMPLAUSIBLE_DAY),
    )


@dataclass(frozen=True)
class TimeCoverage:
    """The `days` present in a DataFrame, inclusive `ranges` covering all its times, and its total row `weight`."""

    days: list[str]
    ranges: list[tuple[int, int]]
    weight: int
    is_timestamp: bool

    @classmethod
    def of(cls, df: DataFrame, column: str, weight: Column | int = 1) -> TimeCoverage:
        """Compute coverage of timestamps or epoch milliseconds in one pass, collecting at most one row per day."""
        is_timestamp = _is_timestamp(df, column)
        epoch = F.unix_micros(column) if is_timestamp else F.col(column)
        by_day = df.filter(F.isnotnull(column)).groupBy(
            utc_day_label(df, column).alias("day"),
            _epoch_ms(df, column) < to_millis(PLAUSIBLE_FROM),
        )
        aggregates = (
            F.min(epoch).alias("first"),
            F.max(epoch).alias("last"),
            F.sum(F.lit(weight)).alias("weight"),
        )
        day_stats = sorted(by_day.agg(*aggregates).collect(), key=lambda row: row.first)
        indices_by_gap = sorted(
            range(1, len(day_stats)),
            key=lambda i: day_stats[i - 1].last - day_stats[i].first,
        )
        boundaries = (
            [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(day_stats)]
            if day_stats
            else []
        )
        ranges = [
            (day_stats[start].first, day_stats[end - 1].last)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return cls(
            [row.day for row in day_stats],
            ranges,
            sum(row.weight for row in day_stats),
            is_timestamp,
        )

    def reaches(
        self,
        start_column: str,
        end_column: str | None = None,
        before: int = 0,
        after: int = 0,
    ) -> Column:
        """Return a predicate for whether a time or interval overlaps any range, padded by `before` and `after`.

        The bounds are literals, so Parquet statistics and database indexes can skip non-matching data.
        """

        def to_literal(epoch: int) -> Column:
            return (
                F.timestamp_micros(F.lit(epoch)) if self.is_timestamp else F.lit(epoch)
            )

        if not self.ranges:
            return F.lit(False)
        return any_of(
            (F.col(end_column or start_column) >= to_literal(low - before))
            & (F.col(start_column) <= to_literal(high + after))
            for low, high in self.ranges
        )


def incremental_scan(
    df: DataFrame, column: str, after: datetime | None, before: datetime | None
) -> DataFrame:
    """Filter to `after` < `column` < `before`, allowing predicate pushdown. None leaves that side unbounded."""
    if after is not None:
        df = df.filter(F.col(column) > timestamp_lit(after))
    if before is not None:
        df = df.filter(F.col(column) < timestamp_lit(before))
    return df
