"""Merge-on-read tables that support upserts by key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import all_of
from furrow.operators.joins import anti_join_null_safe
from furrow.operators.ranking import get_latest_per_key
from furrow.sources.tables import Commit, ParquetTable

_MERGED = re.compile(r"merged-(?P<commits>\d+)-tier-(?P<tier>\d+)-\d+")


def _mark_not_deleted(df: DataFrame) -> DataFrame:
    return df.withColumn("is_deleted", F.lit(False))


def _get_compaction_tier(commit: Commit) -> int:
    compaction_match = _MERGED.fullmatch(commit.label)
    return int(compaction_match["tier"]) if compaction_match else 0


class KeyedTable:
    """A table with one current row per key, stored as a changelog so that only changed rows are written.

    Reads resolve the latest change for each key. To keep reads fast, every `compact_every` commits in a tier
    are compacted into one commit in the next tier. Compaction rewrites only changed rows,
    and each of them only once per tier.
    """

    def __init__(
        self,
        changelog: ParquetTable,
        keys: Sequence[str],
        schema: str,
        compact_every: int = 8,
    ) -> None:
        self._log = ParquetTable(
            changelog.spark, changelog.path, f"{schema}, is_deleted boolean"
        )
        self._keys = list(keys)
        self._compact_every = compact_every

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist. Keys must be unique."""
        self._log.create(_mark_not_deleted(df))

    def live_commits(self) -> list[Commit]:
        """Return the commits not superseded by compaction. A retention job may empty the others' directories."""
        active_commits: list[Commit] = []
        for commit in self._log.live_commits():
            if compaction_match := _MERGED.fullmatch(commit.label):
                del active_commits[-int(compaction_match["commits"]) :]
            active_commits.append(commit)
        return active_commits

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        commits = self.live_commits()
        base, deltas = commits[:1], commits[1:]
        df = self._log.read_commits(base)
        if deltas:
            changes_df = self._log.read_commits(deltas)
            latest_df = (
                changes_df
                if len(deltas) == 1
                else get_latest_per_key(changes_df, self._keys, ["committed_at"])
            )
            df = anti_join_null_safe(df, changes_df, self._keys).unionByName(latest_df)
        return df.filter(~F.col("is_deleted")).drop("is_deleted", "committed_at")

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update rows, idempotently per label. Keys must be unique."""
        self._write(_mark_not_deleted(df), label)

    def revise(self, old_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the inserts, updates and deletes."""
        row_struct = F.struct(*old_df.columns)
        join_condition = all_of(
            F.equal_null(f"_old.{key}", f"_new.{key}") for key in self._keys
        )
        changes_df = (
            new_df.select(row_struct.alias("_new"))
            .join(old_df.select(row_struct.alias("_old")), join_condition, "full")
            .filter(~F.equal_null("_old", "_new"))
            .select(
                F.coalesce("_new", "_old").alias("_row"),
                F.isnull("_new").alias("is_deleted"),
            )
        )
        self._write(changes_df.select("_row.*", "is_deleted"), label)

    def _write(self, changes_df: DataFrame, label: str) -> None:
        self._log.append(changes_df, label)
        # The base commit is never compacted, as it may be a very large initial load.
        while deltas := self.live_commits()[1:]:
            tier = _get_compaction_tier(deltas[-1])
            tier_commits = list(
                takewhile(
                    lambda commit: _get_compaction_tier(commit) == tier,
                    reversed(deltas),
                )
            )
            if len(tier_commits) < max(self._compact_every, 2):
                break
            latest_df = get_latest_per_key(
                self._log.read_commits(tier_commits), self._keys, ["committed_at"]
            ).drop("committed_at")
            self._log.append(
                latest_df,
                f"merged-{len(tier_commits)}-tier-{tier + 1}-{deltas[-1].time}",
            )
