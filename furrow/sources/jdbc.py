"""JDBC tables with range-partitioned parallel reads and insert-only writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from furrow.operators.time_ranges import incremental_scan

_DEFAULT_OPTIONS = {"fetchsize": "10000", "batchsize": "10000"}

# SQLSTATE codes for a missing table, in order: the standard and MySQL, PostgreSQL, Derby.
_MISSING_TABLE_STATES = ("42S02", "42P01", "42X05")


class JdbcTable:
    """A database table accessed over JDBC. Filters and projections are pushed down to the database.

    split_by: the numeric or timestamp column used to range-partition a full read.
    connections: the number of read partitions, and the maximum number of connections per write.
    aliases: a mapping from database column names to DataFrame column names. All names are lowercase.
    options: additional options for Spark's JDBC source.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        split_by: str | None = None,
        connections: int = 8,
        aliases: Mapping[str, str] | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._name = name
        self._split_by = split_by
        self._aliases = aliases or {}
        self._options = {
            **_DEFAULT_OPTIONS,
            "url": url,
            "numPartitions": str(connections),
            **(options or {}),
        }

    def exists(self) -> bool:
        try:
            self.stored_schema()
        except (Py4JJavaError, PySparkException) as error:
            if not _is_missing_table(error):
                raise
            return False
        return True

    def stored_schema(self) -> StructType:
        return self._scan().schema

    def create(self, df: DataFrame) -> None:
        self._writer(df).mode("ignore").save()

    def read(self) -> DataFrame:
        return (
            self._scan()
            if self._split_by is None
            else self._scan(**self._ranges(self._split_by))
        )

    def read_after(self, column: str, after: datetime | None) -> DataFrame:
        """Read rows later than `after`, partitioning over their time range instead of the table's full history."""
        partition_options = self._ranges(column)
        if partition_options and after is not None:
            # JDBC interprets database timestamps in the local time zone.
            start = after.astimezone().replace(tzinfo=None)
            partition_options["lowerBound"] = str(
                min(start, datetime.fromisoformat(partition_options["upperBound"]))
            )
        return incremental_scan(self._scan(**partition_options), column, after, None)

    def read_days(self, days: Sequence[str]) -> DataFrame:
        return self.read()

    def append(self, df: DataFrame, label: str) -> None:
        """Insert into the existing table. The database fills omitted columns and refuses duplicate keys.

        Each task commits on its own and the label is not recorded. A replay is safe if the caller
        leaves out the keys that are already stored, as the loads do.
        """
        if not self.exists():
            raise LookupError(
                f"cannot write {label}: the table {self._name} does not exist"
            )
        self._writer(df.withColumnsRenamed(self._stored_names())).mode("append").save()

    def _shown_name(self, db_column: str) -> str:
        return self._aliases.get(db_column.lower(), db_column.lower())

    def _stored_names(self) -> dict[str, str]:
        return {
            self._shown_name(name): name
            for name in self._load(dbtable=self._name).columns
        }

    def _scan(self, **partition_options: str) -> DataFrame:
        df = self._load(dbtable=self._name, **partition_options)
        return df.toDF(*map(self._shown_name, df.columns))

    def _ranges(self, split_by: str) -> dict[str, str]:
        db_column = self._stored_names()[split_by]
        dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        quoted_column = dialect.quoteIdentifier(db_column)
        query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {self._name}"
        # The bounds are sent back as strings, so they must stay in the database's time zone.
        bounds_df = self._load(query=query, preferTimestampNTZ="true")
        lower_bound, upper_bound = bounds_df.selectExpr(
            "string(lowest)", "string(highest)"
        ).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": db_column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
        }

    def _load(self, **options: str) -> DataFrame:
        return (
            self._spark.read.format("jdbc")
            .options(**{**self._options, **options})
            .load()
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options, dbtable=self._name)


def _is_missing_table(error: Exception) -> bool:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause) and cause.getSQLState() in _MISSING_TABLE_STATES:
            return True
        cause = cause.getCause()
    return False
