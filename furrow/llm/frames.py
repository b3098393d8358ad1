"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.joins import can_broadcast, estimate_size_bytes
from furrow.session import (
    cached,
    materialize,
    overriding,
    use_default_conf,
    get_shuffle_partitions,
)

MIN_FILE_BYTES = 2**20
MAX_FILE_BYTES = 64 * 2**20
SMALL_BATCH_BYTES = 4 * 2**20

# When sampling for hot keys, this many sampled rows represent half of an average partition.
_SAMPLES_PER_SALT = 100

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# These make Spark populate a cache with the query's normal plan, without cloning the session.
_CACHING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def identity() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "identity"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def measure_text_size(documents: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    num_rows, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_rows, total_bytes or 0


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, since an executor holds three copies of each batch."""
    return use_default_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SMALL_BATCH_BYTES)}
    )


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and have Spark clean up its upstream shuffle files."""
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df.select("*"))


def checkpoint_and_compact(df: DataFrame) -> DataFrame:
    """Checkpoint a result that is usually much smaller than the corpus, coalescing it according to its size.

    The result is still computed at full parallelism, but thousands of small files would slow every later step.
    """
    spark = df.sparkSession
    with overriding(spark, _CACHING_CONF), cached(df.select("*")) as cached_df:
        size_bytes = estimate_size_bytes(cached_df)
        parallelism = spark.sparkContext.defaultParallelism
        return materialize(
            cached_df.coalesce(
                max(
                    min(size_bytes // MIN_FILE_BYTES, parallelism),
                    size_bytes // MAX_FILE_BYTES + 1,
                )
            )
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` allows it; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if can_broadcast(df) else df


def join_salted(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join that salts the fact rows of hot keys and replicates their lookup rows for every salt.

    Suited to a large or expensive `lookup`, which is read only once. `facts` is read three times, and its
    rows with the same key must differ in other columns. Hot keys are detected by sampling, and at most two
    per shuffle partition are broadcast. Sampling affects only the partitioning, not the join result.
    """
    keys, total_buckets = list(keys), 2 * get_shuffle_partitions(facts.sparkSession)
    sample = facts.select(*keys).sample(
        min(_SAMPLES_PER_SALT * total_buckets / max(facts.count(), 1), 1.0), seed=0
    )
    salt_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SALT).cast("int").alias("_parts")
    )
    hot_keys = materialize(
        salt_counts.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(total_buckets)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    num_salts = F.coalesce("_parts", F.lit(1))
    fact_salt = F.pmod(F.hash(*facts.columns), num_salts)
    lookup_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(facts, fact_salt)
        .join(add_salt(lookup, lookup_salt), [*keys, "_salt"])
        .drop("_salt")
    )


def select_deduplicated_rows(
    documents: DataFrame, row_identity: Column, group_members: DataFrame
) -> DataFrame:
    """Return the documents outside any duplicate group, plus one row per group member marked `kept`.

    `group_members` holds the `identity` of every row in a group. No text is shuffled as long as the rows to
    drop are small enough to broadcast. Among rows with the same id and text, an arbitrary one is kept.
    """
    dedup_decisions = group_members.groupBy("identity", "kept").count()
    dedup_decisions = checkpoint_and_compact(
        dedup_decisions.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    keyed_df = documents.select(row_identity.alias("identity"), row_struct())
    repeated_keys = dedup_decisions.filter("kept")
    deduped_df = keyed_df.join(
        broadcast_if_small(dedup_decisions), "identity", "left_anti"
    )
    if not repeated_keys.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(repeated_keys), "identity", "left_semi"
            ).dropDuplicates(["identity"])
        )
    return deduped_df.select("row.*")
