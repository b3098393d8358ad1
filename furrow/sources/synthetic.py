"""Deterministic synthetic datasets of any size for load tests.

Every value is a hash of the seed, the column name and the row number, so the output is independent of
partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.readings import HUMIDITY_RANGE, TEMPERATURE_RANGE
from furrow.schemas import CATEGORIES, STATUSES

_ROWS_PER_TASK = 5_000_000

# Fractional values are multiples of this step, which a 32-bit float below 256 represents exactly. A finer
# step could round up to the exclusive upper bound.
_FLOAT_STEPS_PER_UNIT = 2**16


@dataclass(frozen=True)
class _UniformSampler:
    """Generates independent, uniformly distributed columns, each aliased to `name`. Upper bounds are exclusive."""

    seed: int

    def bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(self.seed).cast("long"), F.lit(name), "row_no").alias(
            name
        )

    def whole(self, name: str, low: int, high: int, sql_type: str = "long") -> Column:
        return (
            (F.pmod(self.bits(name), F.lit(high - low)) + low)
            .cast(sql_type)
            .alias(name)
        )

    def fractional(self, name: str, low: int, high: int) -> Column:
        steps = self.whole(
            name, low * _FLOAT_STEPS_PER_UNIT, high * _FLOAT_STEPS_PER_UNIT
        )
        return (steps / _FLOAT_STEPS_PER_UNIT).cast("float").alias(name)

    def choice(self, name: str, options: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(options)), self.whole(name, 0, len(options), "int")
        ).alias(name)

    def code(self, name: str, prefix: str, digits: int) -> Column:
        """Generate an ID of `prefix` followed by digits 1-9, by adding one to each digit of a base-9 number."""
        base_nine = F.conv(self.whole(name, 0, 9**digits, "string"), 10, 9).cast("long")
        return F.concat(
            F.lit(prefix), (base_nine + int("1" * digits)).cast("string")
        ).alias(name)


def _generate_row_numbers(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(0, count, numPartitions=num_partitions).toDF("row_no")


def generate_sales(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate sales that match the shop's ID formats and value ranges."""
    sampler = _UniformSampler(seed)
    return _generate_row_numbers(spark, count).select(
        "row_no",
        sampler.code("transaction_id", "tx", digits=5),
        sampler.code("product_id", "prod_", digits=3),
        sampler.choice("category", CATEGORIES),
        sampler.whole("quantity", 1, 10, "int"),
        sampler.fractional("price", 10, 200),
    )


def generate_readings(
    spark: SparkSession, count: int, first_ms: int, last_ms: int, seed: int = 0
) -> DataFrame:
    """Generate readings within the sensor ranges, with timestamps from `first_ms` to `last_ms` inclusive."""
    sampler = _UniformSampler(seed)
    return _generate_row_numbers(spark, count).select(
        "row_no",
        sampler.code("sensor_id", "sensor_", digits=3),
        sampler.fractional("temperature", *TEMPERATURE_RANGE),
        sampler.whole("humidity", *HUMIDITY_RANGE, "float"),
        sampler.choice("status", STATUSES),
        sampler.whole("ts_ms", first_ms, last_ms + 1),
    )
