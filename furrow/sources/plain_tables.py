"""Plain Parquet directories used as load targets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.operators.columns import create_empty_df
from furrow.operators.time_ranges import (
    IMPLAUSIBLE_DAY,
    utc_day_label,
    incremental_scan,
)
from furrow.schemas import TableConstraints
from furrow.session import use_default_conf
from furrow.sources.files import Folder
from furrow.sources.tables import DAY_COLUMN, WRITE_SETTINGS


class PlainTable:
    """A Parquet directory, optionally partitioned by UTC day, that other programs may create, read and append to.

    A partitioned table has one extra partition for all implausible timestamps, so a batch with bad clock values
    still touches few partitions. As with a database table, labels are not recorded: a replay is idempotent
    because the loaders filter out existing keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        constraints: TableConstraints,
        divide_if_new: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._rules = constraints
        names = self._folder.names()
        partition_columns = {
            name.partition("=")[0] if "=" in name else None for name in names
        }
        if self._folder.file_size() is not None or partition_columns not in (
            set(),
            {None},
            {DAY_COLUMN},
        ):
            raise ValueError(
                f"{path} must be a folder of Parquet files that is flat or divided by {DAY_COLUMN}"
            )
        self._is_divided = DAY_COLUMN in partition_columns if names else divide_if_new

    def exists(self) -> bool:
        return bool(self._folder.names())

    def stored_schema(self) -> StructType:
        return self._spark.read.parquet(
            f"{self._folder.path}/{self._folder.names()[0]}"
        ).schema

    def create(self, df: DataFrame) -> None:
        """Create the table with all rows becoming visible at once. The directory must be missing or empty."""
        if self.exists():
            return
        if self._folder.exists():
            self._write_first(df, self._folder)
            return
        parent_path, _, name = self._folder.path.rpartition("/")
        parent_folder = Folder(self._spark, parent_path or ".")
        staging_name = f"_staged-{uuid.uuid4().hex}"
        self._write_first(
            df, Folder(self._spark, f"{parent_folder.path}/{staging_name}")
        )
        parent_folder.rename(staging_name, name)

    def read(self) -> DataFrame:
        return self._scan([self._folder.path] if self._folder.exists() else [])

    def read_days(self, days: Sequence[str]) -> DataFrame:
        if not self._is_divided:
            return self.read()
        existing_partitions = {f"{DAY_COLUMN}={day}" for day in days}.intersection(
            self._folder.names()
        )
        return self._scan(
            [f"{self._folder.path}/{name}" for name in sorted(existing_partitions)]
        )

    def read_after(self, column: str, after: datetime | None) -> DataFrame:
        if after is None or not self._is_divided or column != self._rules.time_column:
            return incremental_scan(self.read(), column, after, None)
        days = (name.partition("=")[2] for name in self._folder.names())
        days_to_scan = [
            day
            for day in days
            if day == IMPLAUSIBLE_DAY or day >= after.date().isoformat()
        ]
        return incremental_scan(self.read_days(days_to_scan), column, after, None)

    def append(self, df: DataFrame, label: str) -> None:
        self._write(df, self._folder)

    def _write_first(self, df: DataFrame, folder: Folder) -> None:
        self._write(df, folder)
        if not folder.names():
            # Write a zero-row file so that readers can still infer the schema.
            df.limit(0).write.parquet(f"{folder.path}/{DAY_COLUMN}={IMPLAUSIBLE_DAY}")

    def _write(self, df: DataFrame, folder: Folder) -> None:
        partition_columns = (
            {DAY_COLUMN: utc_day_label(df, self._rules.time_column)}
            if self._is_divided
            else {}
        )
        with use_default_conf(df.sparkSession, WRITE_SETTINGS):
            df.withColumns(partition_columns).write.mode("append").partitionBy(
                *partition_columns
            ).parquet(folder.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self._spark, self._rules.schema)
        return (
            self._spark.read.schema(self._rules.schema).parquet(*paths).drop(DAY_COLUMN)
        )
