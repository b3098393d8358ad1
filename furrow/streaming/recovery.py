"""Reprocess quarantined readings once their schema is known."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label
from furrow.operators.joins import anti_join_null_safe
from furrow.operators.ranking import get_latest_per_key
from furrow.operators.records import drop_null_records
from furrow.operators.sensors.records import decode_avro_readings
from furrow.schemas import (
    READING_CONSTRAINTS,
    RECORD_COLUMNS,
    RECORD_ID_COLUMNS,
    AvroLayouts,
)
from furrow.sources.tables import ParquetTable, Table
from furrow.streaming.loading import (
    DUPLICATE_KEY,
    InsertOnlyLoader,
    validate_records,
    quarantine_schema,
)
from furrow.streaming.runner import Job, LaunchConfig
from furrow.streaming.staging import ReorderBuffer

_UNKNOWN_SCHEMA_REASON = "unknown_schema"


def retry_quarantine(
    quarantine: ParquetTable, archive: Table, schemas: AvroLayouts, launch: LaunchConfig
) -> DataFrame:
    """Load quarantined frames whose schema is now in `schemas`, and remove the inserted ones from quarantine.

    The topic is not read. A record is retried at most once, so this is safe to rerun or interrupt at any
    point. The load that writes to the quarantine must not be running. Returns all records retried so far.
    """
    retry_launch = replace(launch, checkpoint=f"{launch.checkpoint}/retry", every=None)
    rejected = retry_launch.state(
        quarantine.spark, "refused", quarantine_schema(READING_CONSTRAINTS)
    )
    candidates = (
        quarantine.read()
        .filter(F.col("reason") == _UNKNOWN_SCHEMA_REASON)
        .select(*RECORD_COLUMNS)
    )
    validated = validate_records(
        decode_avro_readings(candidates, schemas), READING_CONSTRAINTS
    )
    retryable = validated.filter(~F.col("reason").eqNullSafe(_UNKNOWN_SCHEMA_REASON))
    staging = ReorderBuffer(
        retryable,
        retry_launch,
        InsertOnlyLoader(archive, rejected, READING_CONSTRAINTS).insert,
    )
    staging.settle()
    if not retryable.isEmpty():
        label = f"{quarantine.commits()[-1].time}-{len(rejected.commits())}"
        if not (
            pending := anti_join_null_safe(
                retryable, staging.applied(), RECORD_ID_COLUMNS
            )
        ).isEmpty():
            staging.add(pending, label)
            staging.settle()
        quarantine.replace(
            anti_join_null_safe(
                quarantine.read(), staging.applied(), RECORD_ID_COLUMNS
            ).unionByName(rejected.read())
        )
    quarantine.retire_replaced()
    return staging.applied()


def load_and_recover(
    records: DataFrame,
    archive: Table,
    quarantine: ParquetTable,
    initial_schemas: AvroLayouts,
    retry_schemas: AvroLayouts,
    launch: LaunchConfig,
) -> DataFrame:
    """Load the sensor topic with `initial_schemas`, retry with `retry_schemas`, and return each record's outcome."""
    validated = validate_records(
        decode_avro_readings(drop_null_records(records), initial_schemas),
        READING_CONSTRAINTS,
    )
    staging = ReorderBuffer(
        validated,
        launch,
        InsertOnlyLoader(archive, quarantine, READING_CONSTRAINTS).insert,
    )
    processed = Job(staging.start("load", validated), staging.applied).result()
    retried = retry_quarantine(quarantine, archive, retry_schemas, launch)

    rejection_conditions = {
        "unreadable": F.isnull("sensor_id"),
        "duplicate": F.col("reason") == DUPLICATE_KEY,
    }
    step_outcomes = (
        processed.withColumn("outcome", F.lit("loaded")),
        retried.withColumn("outcome", F.lit("recovered")),
        quarantine.read().withColumn(
            "outcome",
            first_matching_label(rejection_conditions, otherwise="unstorable"),
        ),
    )
    loaded, recovered, quarantined = (
        df.select(
            *RECORD_ID_COLUMNS,
            F.lit(step).alias("step"),
            "outcome",
            *READING_CONSTRAINTS.primary_key,
        )
        for step, df in enumerate(step_outcomes)
    )
    return get_latest_per_key(
        loaded.union(recovered).union(quarantined), RECORD_ID_COLUMNS, ["step"]
    ).drop("step")
