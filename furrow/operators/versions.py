"""Compare a batch with a much larger stored table to find primary key conflicts and newer row versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import joins
from furrow.operators.time_ranges import TimeCoverage
from furrow.schemas import ARRIVAL_ORDER, TableConstraints

# Returns at least the stored rows for the given days, e.g. `Table.read_days`.
ReadDays = Callable[[Sequence[str]], DataFrame]

_KEY_OVERHEAD_BYTES = 48


def _prune_stored_rows(
    read_days: ReadDays, batch_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Prune stored rows before a shuffle to the batch's time ranges, and to its keys if they fit in a broadcast."""
    coverage = TimeCoverage.of(
        batch_df,
        constraints.time_column,
        F.octet_length(constraints.id_column) + _KEY_OVERHEAD_BYTES,
    )
    pruned_df = read_days(coverage.days).filter(
        coverage.reaches(constraints.time_column)
    )
    if coverage.weight <= joins.MAX_BROADCAST_BYTES:
        return pruned_df.join(
            F.broadcast(batch_df.select(*constraints.primary_key)),
            constraints.primary_key,
            "left_semi",
        )
    return pruned_df


def find_conflicting_keys(
    batch_df: DataFrame, read_days: ReadDays, constraints: TableConstraints
) -> DataFrame:
    """Return the primary keys that are duplicated within the batch or already stored.

    `holder` is the arrival position of the key's first record; its fields are null if the key is already stored.
    Only keys and positions are shuffled, and the result is usually small enough to broadcast.
    """
    primary_key = constraints.primary_key
    stored_keys_df = _prune_stored_rows(read_days, batch_df, constraints).select(
        *primary_key
    )
    return (
        batch_df.select(*primary_key, *ARRIVAL_ORDER)
        .unionByName(stored_keys_df, allowMissingColumns=True)
        .groupBy(*primary_key)
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("holder"),
            F.count("*").alias("_claims"),
        )
        .filter(F.col("_claims") > 1)
        .drop("_claims")
    )


def filter_newer_versions(
    batch_df: DataFrame, stored_df: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Return the rows of a cached batch that have a new primary key or arrived after the stored version.

    Keys must be unique on both sides. The stored row is added as the struct `replaced`. A stored row
    without an arrival position is treated as older than any incoming record.
    """
    pruned_df = _prune_stored_rows(lambda _: stored_df, batch_df, constraints)
    existing_df = pruned_df.select(
        *constraints.primary_key, F.struct("*").alias("replaced")
    )
    stored_position = F.struct(*(f"replaced.{name}" for name in ARRIVAL_ORDER))
    return batch_df.join(existing_df, constraints.primary_key, "left").filter(
        F.struct(*ARRIVAL_ORDER) > stored_position
    )
