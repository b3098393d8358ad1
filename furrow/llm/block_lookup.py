"""Sum lookup values over each document's tokens when the lookup table is too large to broadcast.

A token-level join would shuffle many times the corpus size. Instead, documents are hash-partitioned into
blocks, each block's distinct keys are joined to the table, and the matches are cogrouped with the block.
Even a hot key is looked up only once per block, and a task holds one block and its matches in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import measure_text_size, select_texts
from furrow.llm.kernels.arrays import list_sums
from furrow.llm.kernels.text import iter_chunks
from furrow.session import get_shuffle_partitions

BLOCK_BYTES = 32 * 2**20

# Maps texts to a flat array of 64-bit token keys and each text's offset into that array.
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class TokenLookup(NamedTuple):
    """A tokenizer and a function that maps a DataFrame of `key`s to `key`, `value` rows with unique keys."""

    tokenize: Tokenize
    values_for: Callable[[DataFrame], DataFrame]


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], tokenize: Tokenize
) -> pa.Table:
    chunk_counts = [
        np.unique(tokenize(chunk["text"])[0], return_counts=True)
        for chunk in iter_chunks(batches)
    ]
    table = pa.concat_tables(
        pa.table(list(counts), ["key", "count"]) for counts in chunk_counts
    )
    return (
        table.group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["key", "count"])
    )


def count_tokens(documents: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Return the corpus-wide `count` of each token `key`, pre-aggregating each batch before the shuffle."""

    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_tokens([batch], tokenize).to_batches()

    partial_counts_df = (
        select_texts(documents)
        .select("text")
        .mapInArrow(count_per_batch, "key long, count long")
    )
    return (
        partial_counts_df.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def sum_over_tokens(
    documents: DataFrame, lookups: Mapping[str, TokenLookup]
) -> DataFrame:
    """Return each row's `doc_id` and a struct per lookup: `tokens` (count), `found` (matches) and `total` (sum)."""
    rows, size = measure_text_size(documents)
    num_blocks = max(
        (size + 64 * rows) // BLOCK_BYTES + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), num_blocks).cast("int")
    num_partitions = min(num_blocks, get_shuffle_partitions(documents.sparkSession))

    def build_blocks() -> DataFrame:
        """Assign blocks to partitions round-robin. Every call builds the same plan, so Spark reuses the shuffle."""
        return (
            select_texts(documents)
            .withColumn("block", block_id)
            .repartitionById(num_partitions, "block")
        )

    def join_lookup(lookup_id: int, lookup: TokenLookup) -> DataFrame:
        tokenize = lookup.tokenize

        def get_distinct_keys(group_key: tuple, texts: pa.Table) -> pa.Table:
            keys = _count_batch_tokens(texts.to_batches(), tokenize)["key"]
            return pa.table({"block": pa.repeat(group_key[0], len(keys)), "key": keys})

        keys_df = (
            build_blocks()
            .groupBy("block")
            .applyInArrow(get_distinct_keys, "block int, key long")
        )
        joined_df = keys_df.join(lookup.values_for(keys_df.select("key")), "key")
        return joined_df.select(
            "block", F.lit(lookup_id).alias("lookup"), "key", "value"
        )

    tokenizers = {name: lookup.tokenize for name, lookup in lookups.items()}

    def aggregate_block(texts: pa.Table, matches: pa.Table) -> pa.Table:
        columns = {"doc_id": texts["doc_id"]}
        for lookup_id, (name, tokenize) in enumerate(tokenizers.items()):
            entries = matches.filter(matches["lookup"].to_numpy() == lookup_id)
            index = pd.Index(entries["key"].to_numpy())
            values = np.append(entries["value"].to_numpy(), 0.0)
            parts = []
            for chunk in iter_chunks(texts.to_batches()):
                keys, offsets = tokenize(chunk["text"])
                positions = index.get_indexer(keys)
                missing_counts = np.diff(
                    np.searchsorted(np.flatnonzero(positions < 0), offsets)
                )
                sums = (
                    np.diff(offsets),
                    np.diff(offsets) - missing_counts,
                    list_sums(values[positions], offsets),
                )
                parts.append(
                    pa.StructArray.from_arrays(sums, ["tokens", "found", "total"])
                )
            columns[name] = pa.chunked_array(parts)
        return pa.table(columns)

    matches_df = reduce(
        DataFrame.union,
        (join_lookup(i, lookup) for i, lookup in enumerate(lookups.values())),
    )
    matches_df = matches_df.repartitionById(num_partitions, "block")
    schema = ", ".join(
        [
            "doc_id long",
            *(
                f"{name} struct<tokens long, found long, total double>"
                for name in lookups
            ),
        ]
    )
    return (
        build_blocks()
        .groupBy("block")
        .cogroup(matches_df.groupBy("block"))
        .applyInArrow(aggregate_block, schema)
    )
