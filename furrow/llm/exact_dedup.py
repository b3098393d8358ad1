"""Exact document deduplication using a sharded cuckoo-filter index of text digests.

Only 8-byte keys are sent to the filters. A text whose key has no filter hit is unique and needs no
comparison. The remaining texts are grouped by key and compared byte for byte, so false positives and
key collisions cannot merge different texts. Duplicates are aggregated map-side before that shuffle, and
rows join to their verified group on the full digest, so even a text that makes up a third of the corpus
is shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.frames import (
    settle,
    checkpoint_and_compact,
    broadcast_if_small,
    select_deduplicated_rows,
    select_texts,
    text_or_empty,
)
from furrow.llm.kernels.arrays import count_prior_occurrences
from furrow.llm.kernels.cuckoo import CuckooFilter
from furrow.operators.columns import create_empty_df, with_columns_once
from furrow.operators.joins import can_broadcast, join_lookup
from furrow.session import get_shuffle_partitions

KEYS_PER_SHARD = 1_000_000
KEY_HEX_DIGITS = 15

_FILTER_SCHEMA = "shard int, slots binary, keys array<long>, hits array<long>"
_CONTENT_SCHEMA = "doc_id long, text string, digest binary, key long"


def _hash_documents(documents: DataFrame) -> DataFrame:
    """Return doc_id, text, `digest` (the SHA-256 of the text) and `key` (the digest's leading bits) per row."""
    hashed_df = with_columns_once(
        select_texts(documents), {"digest": F.unhex(F.sha2(text_or_empty(), 256))}
    )
    return hashed_df.withColumn(
        "key",
        F.conv(F.substring(F.hex("digest"), 1, KEY_HEX_DIGITS), 16, 10).cast("long"),
    )


def _get_long_array(shard: pa.Table, column: str) -> np.ndarray:
    return shard[column].combine_chunks().flatten().to_numpy()


def _get_slots(shard: pa.Table) -> bytes | None:
    return shard["slots"][0].as_py() if len(shard) else None


def _cap_duplicate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two occurrences of each key per batch, since two are enough to register a filter hit."""
    for batch in batches:
        yield batch.filter(count_prior_occurrences(batch["key"].to_numpy()) < 2)


def _insert_keys(
    cuckoo: CuckooFilter, hits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    return np.union1d(hits, cuckoo.admit(keys))


def _remove_keys(
    cuckoo: CuckooFilter, hits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    cuckoo.delete(keys)
    return np.setdiff1d(hits, keys)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of a corpus's documents by text digest. Each update returns a new index.

    filters: one row per shard with its filter's `slots`, its stored `keys`, and the keys that had `hits`.
    digests: doc_id, digest and key of every indexed row, so most steps can avoid scanning the texts.
    content: the columns of `digests` plus the text.
    """

    shards: int
    filters: DataFrame
    digests: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, expected_rows: int | None = None) -> DigestIndex:
        """Build an index of `documents`. Set `expected_rows` to allocate enough shards for significant growth."""
        spark = documents.sparkSession
        num_shards = max(
            get_shuffle_partitions(spark),
            (expected_rows or documents.count()) // KEYS_PER_SHARD + 1,
        )
        empty_df = create_empty_df(spark, _CONTENT_SCHEMA)
        return cls(
            num_shards,
            create_empty_df(spark, _FILTER_SCHEMA),
            empty_df.drop("text"),
            empty_df,
        ).insert(documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by `save`."""
        (num_shards,) = spark.read.parquet(f"{path}/settings").first()
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        content = spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/content")
        return cls(num_shards, filters, content.drop("text"), content)

    def save(self, path: str) -> None:
        """Write the index to a new directory, with the content range-partitioned by key."""
        self.filters.write.parquet(f"{path}/filters")
        self.content.repartitionByRange("key", "doc_id").sortWithinPartitions(
            "key"
        ).write.parquet(f"{path}/content")
        self.content.sparkSession.range(1).select(
            F.lit(self.shards).alias("shards")
        ).write.parquet(f"{path}/settings")

    def insert(self, documents: DataFrame) -> DigestIndex:
        """Insert every row of `documents`. A filter that overflows is resized and rebuilt from its stored keys."""
        new_content = _hash_documents(documents)
        new_digests = settle(new_content.drop("text"))
        filters = self._changed(new_digests, _insert_keys)
        return DigestIndex(
            self.shards,
            filters,
            self.digests.union(new_digests),
            self.content.union(new_content),
        )

    def delete(self, doc_ids: DataFrame) -> DigestIndex:
        """Delete rows by id, ignoring unknown ids. A key is removed from its filter once no row references it."""
        ids = broadcast_if_small(doc_ids.select("doc_id").distinct())
        digests, content = (
            df.join(ids, "doc_id", "left_anti") for df in (self.digests, self.content)
        )
        affected_keys = checkpoint_and_compact(
            self.digests.join(ids, "doc_id", "left_semi").select("key").distinct()
        )
        remaining_keys = join_lookup(
            digests.select("key"), affected_keys, ["key"]
        ).distinct()
        filters = self._changed(
            affected_keys.join(remaining_keys, "key", "left_anti"), _remove_keys
        )
        return DigestIndex(self.shards, filters, digests, content)

    def find_copies(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and `keep_id` (the largest matching indexed id) for documents whose text is in the index."""

        def probe_shard(shard: pa.Table, query_keys: pa.Table) -> pa.Table:
            keys = np.unique(query_keys["key"].to_numpy())
            return pa.table(
                {"key": keys[CuckooFilter(_get_slots(shard)).contains(keys)]}
            )

        queries = _hash_documents(documents)
        cogrouped = (
            self.filters.select("shard", "slots")
            .groupBy("shard")
            .cogroup(self._dealt(queries).groupBy("shard"))
        )
        hits = checkpoint_and_compact(cogrouped.applyInArrow(probe_shard, "key long"))
        candidates = join_lookup(queries, hits, ["key"])
        text_groups = settle(self._classes(hits))
        return join_lookup(candidates, text_groups, ["key", "digest", "text"]).select(
            "doc_id", "keep_id"
        )

    def hit_keys(self) -> DataFrame:
        """Return each `key` that had a filter hit on insertion. Indexed texts with any other key are unique."""
        return self.filters.select(F.explode("hits").alias("key"))

    def copy_groups(self) -> DataFrame:
        """Return doc_id, keep_id (the largest id with the same text), group_size, kept and text_sha256 per indexed row.

        Repeated rows all count towards `group_size` and get the same result. Null ids rank lowest.
        """
        duplicate_groups = self._classes(self.hit_keys()).filter(
            F.col("group_size") > 1
        )
        joined_df = join_lookup(
            self.digests,
            checkpoint_and_compact(duplicate_groups.drop("key", "text")),
            ["digest"],
            "left",
        )
        keep_id = F.coalesce("keep_id", "doc_id")
        return joined_df.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.equal_null("doc_id", keep_id).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _classes(self, keys: DataFrame) -> DataFrame:
        """Return one row per distinct text matching `keys`, aggregating before any shuffle, including the join's."""

        def aggregate_by_text(df: DataFrame) -> DataFrame:
            grouped = df.groupBy("key", "text", "digest")
            return grouped.agg(
                F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )

        if can_broadcast(keys):
            return aggregate_by_text(
                self.content.join(F.broadcast(keys), "key", "left_semi")
            )
        return aggregate_by_text(self.content).join(keys.hint("merge"), "key")

    def _dealt(self, df: DataFrame) -> DataFrame:
        keys = df.select("key").mapInArrow(_cap_duplicate_keys, "key long")
        return keys.select(
            (F.col("key") % self.shards).cast("int").alias("shard"), "key"
        )

    def _changed(
        self, df: DataFrame, update_fn: Callable[..., np.ndarray]
    ) -> DataFrame:
        def update_shard(
            group_key: tuple, shard: pa.Table, updates: pa.Table
        ) -> pa.Table:
            cuckoo = CuckooFilter(_get_slots(shard), _get_long_array(shard, "keys"))
            hits = update_fn(
                cuckoo, _get_long_array(shard, "hits"), updates["key"].to_numpy()
            )
            slots = cuckoo.buckets.tobytes()
            return pa.table(
                {
                    "shard": list(group_key),
                    "slots": [slots],
                    "keys": [cuckoo.keys],
                    "hits": [hits],
                }
            )

        cogrouped = self.filters.groupBy("shard").cogroup(
            self._dealt(df).groupBy("shard")
        )
        return checkpoint_and_compact(
            cogrouped.applyInArrow(update_shard, _FILTER_SCHEMA)
        )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep exactly one full row per distinct text: the one with the largest id, even if that row is repeated."""

    def build_identity(sha256: Column) -> Column:
        return F.struct(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64(sha256).alias("text_hash"),
        )

    duplicates = DigestIndex.of(documents).copy_groups().filter(F.col("group_size") > 1)
    group_members = duplicates.withColumn(
        "identity", build_identity(F.col("text_sha256"))
    )
    return select_deduplicated_rows(
        documents, build_identity(F.sha2(text_or_empty(), 256)), group_members
    )
