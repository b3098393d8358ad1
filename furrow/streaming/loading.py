"""Load topic records into tables, quarantining each rejected record with a reason."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators.avro_records import is_readable
from furrow.operators.columns import create_empty_df
from furrow.operators.constraints import conform_to_table, rejection_reason
from furrow.operators.joins import join_lookup
from furrow.operators.ranking import get_latest_per_key
from furrow.operators.versions import find_conflicting_keys, filter_newer_versions
from furrow.schemas import (
    ARRIVAL_ORDER,
    POSITION_SCHEMA,
    RECORD_COLUMNS,
    RECORD_ID_COLUMNS,
    SALES_SCHEMA,
    SALES_CONSTRAINTS,
    TableConstraints,
)
from furrow.session import cached, materialize
from furrow.sources.keyed_tables import KeyedTable
from furrow.sources.tables import ParquetTable, Table
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.staging import ReorderBuffer

DUPLICATE_KEY = "duplicate_key"


def validate_records(decoded: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Conform decoded records to a table's schema and add a rejection `reason` to the invalid ones.

    A missing timestamp defaults to the arrival time, which, unlike the current time, is the same on replay.
    """
    reason = F.when(is_readable(), rejection_reason(constraints)).otherwise(
        F.col("outcome")
    )
    conformed = conform_to_table(decoded, constraints, load_time="arrived_at")
    return conformed.select(
        *RECORD_COLUMNS, *constraints.column_types, reason.alias("reason")
    )


def quarantine_schema(constraints: TableConstraints) -> str:
    """Return the quarantine DDL schema: the raw record, its primary key if readable, and the rejection reason."""
    key_ddl = ", ".join(
        f"{name} {constraints.column_types[name].simpleString()}"
        for name in constraints.primary_key
    )
    return f"{POSITION_SCHEMA}, record_key string, payload binary, {key_ddl}, reason string"


def _select_rejected_records(
    validated: DataFrame, constraints: TableConstraints
) -> DataFrame:
    return validated.filter(F.isnotnull("reason")).select(
        *RECORD_COLUMNS, *constraints.primary_key, "reason"
    )


def _select_valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reason")).drop("record_key", "payload", "reason")


class InsertOnlyLoader:
    """Inserts validated records into an existing table. It never updates, deletes, creates or alters.

    The table must have exactly the columns in `constraints`, plus optional `partition_id` and `record_offset`
    columns for lineage. `before_insert` is called with the rows about to be inserted and the batch label.
    """

    def __init__(
        self,
        target: Table,
        quarantine: Table,
        constraints: TableConstraints,
        before_insert: Callable[[DataFrame, str], None] = lambda df, label: None,
    ) -> None:
        if not target.exists():
            raise LookupError("the target table does not exist")
        target_schema = target.stored_schema()
        actual = {
            field.name: field.dataType.simpleString()
            for field in target_schema
            if field.name not in RECORD_ID_COLUMNS
        }
        expected = {
            name: data_type.simpleString()
            for name, data_type in constraints.column_types.items()
        }
        if actual != expected:
            raise ValueError(
                f"the target table has the columns {actual} instead of {expected}"
            )
        self._target = target
        self._columns = target_schema.names
        self._quarantine = quarantine
        self._rules = constraints
        self._before_insert = before_insert

    def start(
        self,
        decoded: DataFrame,
        launch: LaunchConfig,
        after_portion: Callable[[], None] = lambda: None,
    ) -> Job:
        """Validate and insert a decoded stream, keeping the earliest arrival per key regardless of read order."""
        validated = validate_records(decoded, self._rules)
        queries = ReorderBuffer(validated, launch, self.insert).start(
            "load", validated, after_portion=after_portion
        )
        return Job(queries, self._target.read)

    def insert(self, validated: DataFrame, label: str) -> None:
        """Insert the first record for each new primary key in a staged batch, and quarantine all others."""
        is_duplicate = F.col("holder") != F.struct(*ARRIVAL_ORDER)
        reason = F.coalesce("reason", F.when(is_duplicate, DUPLICATE_KEY))
        conflicts = materialize(
            find_conflicting_keys(
                _select_valid_records(validated), self._target.read_days, self._rules
            )
        )
        classified = join_lookup(
            validated, conflicts, self._rules.primary_key, "left"
        ).withColumn("reason", reason)
        accepted = _select_valid_records(classified).select(*self._columns)
        # Write the target last: once it contains the rows, a replay would classify them as duplicates.
        self._quarantine.append(
            _select_rejected_records(classified, self._rules), label
        )
        self._before_insert(accepted, label)
        self._target.append(accepted, label)


def open_sales_upsert_table(
    changelog: ParquetTable, initial: DataFrame | None = None
) -> KeyedTable:
    """Open a keyed sales table that tracks each row's source position. A new table is seeded with `initial`."""
    table = KeyedTable(
        changelog, SALES_CONSTRAINTS.primary_key, f"{SALES_SCHEMA}, {POSITION_SCHEMA}"
    )
    if initial is not None:
        table.create(
            initial.unionByName(
                create_empty_df(changelog.spark, POSITION_SCHEMA),
                allowMissingColumns=True,
            )
        )
    return table


def start_sales_upsert(
    decoded: DataFrame, target: KeyedTable, quarantine: Table, launch: LaunchConfig
) -> Job:
    """Upsert decoded Avro sales into a table from `open_sales_upsert_table`.

    The latest arrival per key is kept, regardless of read order.
    """

    def upsert_batch(batch: DataFrame, label: str) -> None:
        with (
            cached(batch) as validated,
            cached(
                get_latest_per_key(
                    _select_valid_records(validated),
                    SALES_CONSTRAINTS.primary_key,
                    ARRIVAL_ORDER,
                )
            ) as latest,
        ):
            quarantine.append(
                _select_rejected_records(validated, SALES_CONSTRAINTS), label
            )
            target.upsert(
                filter_newer_versions(latest, target.read(), SALES_CONSTRAINTS).drop(
                    "replaced"
                ),
                label,
            )

    query = launch.start(
        "upsert", validate_records(decoded, SALES_CONSTRAINTS), upsert_batch
    )
    return Job([query], lambda: target.read().drop(*ARRIVAL_ORDER))
