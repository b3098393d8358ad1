"""Parquet tables with atomic writes that are safe to retry or replay."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple, Protocol
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.operators.columns import create_empty_df, format_schema
from furrow.operators.time_ranges import incremental_scan
from furrow.session import use_default_conf
from furrow.sources.files import Folder

_COMMIT_COLUMN = "commit"
_FULL_SNAPSHOT = "full"
_RETIRED = "_retired"

# Partition column for tables partitioned by `utc_day_label`.
DAY_COLUMN = "utc_day"

# Spark's default, INT96, has no column statistics, which prevents data skipping on timestamp filters.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Table(Protocol):
    """The interface that jobs use for both file-based and database tables."""

    def exists(self) -> bool:
        """Return whether the table has been created."""

    def stored_schema(self) -> StructType:
        """Return the table's actual schema in storage."""

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not exist."""

    def read(self) -> DataFrame:
        """Read all rows."""

    def read_after(self, column: str, after: datetime | None) -> DataFrame:
        """Read rows whose timestamp `column` is later than `after`, or all rows if `after` is None."""

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read rows for the given `utc_day_label` values, plus any others that cannot be pruned cheaply."""

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows. Retries of a write must pass the same `label`."""


class Commit(NamedTuple):
    """A completed write, with its commit time in epoch microseconds and its label."""

    time: int
    label: str

    @property
    def folder_name(self) -> str:
        """The directory name, in Hive partition format so that any Parquet reader can read the table."""
        return f"{_COMMIT_COLUMN}={self.time}_{quote(self.label, safe='')}"

    @classmethod
    def from_folder_name(cls, name: str) -> Commit | None:
        column, _, value = name.partition("=")
        micros, _, label = value.partition("_")
        return cls(int(micros), unquote(label)) if column == _COMMIT_COLUMN else None


def _list_commits(folder: Folder) -> list[Commit]:
    return sorted(filter(None, map(Commit.from_folder_name, folder.names())))


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    snapshot_indices = [
        index for index, commit in enumerate(commits) if commit.label == _FULL_SNAPSHOT
    ]
    return commits[max(snapshot_indices, default=0) :]


class ParquetTable:
    """A table stored as one subdirectory per commit. Also reads plain Parquet files and directories.

    Each write is staged in a hidden directory and then renamed, which makes it atomic for readers. Its
    label is part of the directory name, so replays are detected. As with a streaming checkpoint, this
    requires a single writer and atomic renames. Nothing is ever deleted: superseded commits move
    to a hidden subdirectory. A writer lists the directory once and then caches its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self._written: dict[str, Commit] | None = None
        self._retired_labels: set[str] = set()

    @property
    def path(self) -> str:
        return self.folder.path

    def exists(self) -> bool:
        return bool(self.folder.names())

    def stored_schema(self) -> StructType:
        return (
            self._scan(self.live_commits(), schema=None)
            .drop(_COMMIT_COLUMN, DAY_COLUMN)
            .schema
        )

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return (
            _list_commits(self.folder)
            if self._written is None
            else sorted(self._written.values())
        )

    def live_commits(self) -> list[Commit]:
        """Return commits from the latest full snapshot on. Older ones remain only after an interrupted `replace`."""
        return _get_active_commits(self.commits())

    def read(self) -> DataFrame:
        """Read a snapshot as of this call; later writes are not visible in the DataFrame."""
        return self._scan(
            _get_active_commits(_list_commits(self.folder)), self._schema
        ).drop(_COMMIT_COLUMN, DAY_COLUMN)

    def read_after(self, column: str, after: datetime | None) -> DataFrame:
        return incremental_scan(self.read(), column, after, None)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        return self.read()

    def read_last(self) -> DataFrame:
        """Read the rows of the latest commit."""
        return self.read_commits(self.commits()[-1:]).drop("committed_at")

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, adding a `committed_at` column that increases with every commit."""
        if not commits:
            schema = self._schema or format_schema(self.read())
            return create_empty_df(self.spark, f"{schema}, committed_at timestamp")
        committed_at = F.timestamp_micros(
            F.substring_index(_COMMIT_COLUMN, "_", 1).cast("long")
        )
        return (
            self._scan(commits, self._schema)
            .withColumn("committed_at", committed_at)
            .drop(_COMMIT_COLUMN)
        )

    def read_stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read an append-only table as a stream."""
        path = self.path
        if self.folder.file_size() is not None:
            # The file source accepts only directories and globs, so pass a single file as a glob.
            parent_path, separator, name = path.rpartition("/")
            path = f"{parent_path}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(self._schema or self.stored_schema())
        return reader.options(recursiveFileLookup="true", **(options or {})).parquet(
            path
        )

    def create(self, df: DataFrame) -> None:
        if not self.exists():
            self.replace(df)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless a write with this label has already been committed."""
        if label == _FULL_SNAPSHOT:
            raise ValueError(f"the label {label!r} is reserved")
        if label in self._as_writer() or label in self._retired_labels:
            # A stateful streaming query commits its state only once its output has been consumed.
            df.write.format("noop").mode("append").save()
        else:
            self._commit(df, label)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with a full snapshot, then hide the superseded commits from external readers."""
        self._commit(df, _FULL_SNAPSHOT)
        self.retire_replaced()

    def retire_replaced(self) -> None:
        """Move commits before the latest full snapshot to a hidden subdirectory, which a retention job may purge."""
        commits = _list_commits(self.folder)
        for commit in commits[: len(commits) - len(_get_active_commits(commits))]:
            self._retired().create()
            self.folder.rename(commit.folder_name, f"{_RETIRED}/{commit.folder_name}")
        self._written = None

    def _retired(self) -> Folder:
        return Folder(self.spark, f"{self.path}/{_RETIRED}")

    def _as_writer(self) -> dict[str, Commit]:
        """Return the cached commits by label, listing the directory only before the first write."""
        if self._written is None:
            commits = [Commit.from_folder_name(name) for name in self.folder.names()]
            if None in commits:
                raise ValueError(
                    f"{self.path} holds other files; copy them into a new table with create()"
                )
            self._written = {commit.label: commit for commit in sorted(commits)}
            self._retired_labels = {
                commit.label for commit in _list_commits(self._retired())
            }
        return self._written

    def _commit(self, df: DataFrame, label: str) -> None:
        commit_cache = self._as_writer()
        staging_name = f"_staged-{uuid.uuid4().hex}"
        with use_default_conf(df.sparkSession, WRITE_SETTINGS):
            df.write.partitionBy(*self._partition_by).parquet(
                f"{self.path}/{staging_name}"
            )
        # Keep commit times strictly increasing even if the system clock moves backwards.
        commit = Commit(
            max(
                [
                    time.time_ns() // 1000,
                    *(prior.time + 1 for prior in commit_cache.values()),
                ]
            ),
            label,
        )
        self.folder.rename(staging_name, commit.folder_name)
        commit_cache[label] = commit
        self._schema = self._schema or format_schema(df)

    def _scan(self, commits: Sequence[Commit], schema: str | None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if commits:
            commit_paths = (f"{self.path}/{commit.folder_name}" for commit in commits)
            return reader.option("basePath", self.path).parquet(*commit_paths)
        if schema and not self.exists():
            return create_empty_df(self.spark, schema)
        return reader.parquet(self.path)
