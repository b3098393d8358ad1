"""Volume and data quality metrics for a stream of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from furrow.operators.json_records import is_object, parse_json_records
from furrow.operators.records import observe_records
from furrow.operators.sales import fields
from furrow.sources.tables import Table
from furrow.streaming.runner import Job, LaunchConfig

FLOW_METRICS_SCHEMA = (
    "batch string, records bigint, null_keys bigint, null_payloads bigint, "
    "malformed bigint, without_price bigint, payload_bytes bigint"
)


def _flow_metric_aggregates() -> dict[str, Column]:
    return {
        "records": F.count("*"),
        "null_keys": F.count_if(F.isnull("record_key")),
        "null_payloads": F.count_if(F.isnull("payload")),
        "malformed": F.count_if(F.col("payload_kind") == "malformed"),
        "without_price": F.count_if(
            is_object() & fields.PRICE.is_kind("missing", "null")
        ),
        "payload_bytes": F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)),
    }


def start_flow_metrics(
    records: DataFrame, output: Table, metrics: Table, launch: LaunchConfig
) -> Job:
    """Forward JSON sales unchanged and append one FLOW_METRICS_SCHEMA row per batch.

    The job's output is the metrics summed over all batches.
    """
    aggregates = _flow_metric_aggregates()

    def write_batch(batch: DataFrame, label: str) -> None:
        observation = Observation()
        observed = observe_records(
            parse_json_records(batch, [fields.PRICE]), observation, aggregates
        )
        output.append(observed.select(*batch.columns), label)
        counts = (
            F.lit(count).cast("long").alias(name)
            for name, count in observation.get.items()
        )
        metrics.append(
            batch.sparkSession.range(1, numPartitions=1).select(
                F.lit(label).alias("batch"), *counts
            ),
            label,
        )

    def read_totals() -> DataFrame:
        return metrics.read().agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggregates)
        )

    return Job([launch.start("flow-metrics", records, write_batch)], read_totals)
