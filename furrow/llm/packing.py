"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

No sequence contains two pieces from the same source or duplicate cluster. Pieces are hash-partitioned
into shards of a few thousand, so each shard reflects the corpus's source distribution even when it is
skewed, and each shard is packed independently. The texts are shuffled once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import measure_text_size, text_or_empty
from furrow.llm.kernels.arrays import (
    GOLDEN_RATIO,
    list_sums,
    mix64,
    list_parent_indices,
    ranges,
)
from furrow.llm.kernels.text import (
    TokenizedTexts,
    iter_chunks,
    to_binary_array,
    to_utf8_buffer,
)

SEQUENCE_WORDS = 1024
DOCUMENTS_PER_SHARD = 4096
SHARD_BYTES = 16 * 2**20

_PIECE_SCHEMA = (
    "doc_id long, piece long, source string, cluster long, n_tokens long, text binary"
)


@dataclass
class _Bin:
    """A sequence being filled, with bitmasks of the sources and clusters it contains."""

    sources: int = 0
    clusters: int = 0


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int | None],
    clusters: Sequence[int | None],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each item, in input order, to the fullest bin with enough space and no source or cluster conflict.

    Sources and clusters are small integers, or None for no conflict. Returns each item's bin index and offset.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = (
            0 if code is None else 1 << code for code in (source, cluster)
        )
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[open_bins[i][1]]
            if not (
                target_bin.sources & source_bit or target_bin.clusters & cluster_bit
            ):
                free_space, bin_index = open_bins.pop(i)
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(target_bin := _Bin())
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        placements.append((bin_index, capacity - free_space))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return placements


def _split_documents(chunk: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Split each text into pieces of at most `capacity` words. The cluster defaults to a hash of the word sequence."""
    words, (data, offsets) = TokenizedTexts(chunk["text"]), to_utf8_buffer(
        chunk["text"]
    )
    piece_counts = np.maximum(-(-words.counts // capacity), 1)
    row = list_parent_indices(piece_counts)
    piece = ranges(0, piece_counts)
    starts = offsets[row]
    non_first = np.flatnonzero(piece)
    starts[non_first] = (
        words.starts[words.bounds[row[non_first]] + piece[non_first] * capacity]
        - row[non_first]
    )
    if "cluster" in chunk.column_names:
        clusters = chunk["cluster"]
    else:
        positional_hashes = mix64(
            words.hashes() + ranges(0, words.counts).astype(np.uint64) * GOLDEN_RATIO
        )
        clusters = pa.array(list_sums(positional_hashes, words.bounds).view(np.int64))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row),
            "piece": piece,
            "source": chunk["source"].take(row),
            "cluster": clusters.take(row),
            "n_tokens": np.minimum(words.counts[row] - piece * capacity, capacity),
            "text": to_binary_array(data, np.append(starts, offsets[-1])),
        }
    )


def pack_documents(
    documents: DataFrame, capacity: int = SEQUENCE_WORDS, cluster: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return one row per piece.

    Columns: sequence_id, offset (within the sequence), doc_id, piece (0-based), source, cluster, n_tokens, text.

    Tokens are words. Only documents longer than `capacity` are split, and concatenating their pieces in order
    restores the text. Pieces are placed longest first. A text with no words gets a row with a null sequence_id.

    `documents` must have a `source` column. `cluster` names a column whose value is shared by duplicates, such
    as a component id; by default, texts with the same word sequence are duplicates. A null source or cluster
    never conflicts. There are at least as many sequences as the largest source has pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_shard(shard_key: tuple, pieces: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending")
            for name in ("doc_id", "piece", "cluster", "source", "text")
        ]
        pieces = pieces.drop_columns("shard").sort_by(
            [("n_tokens", "descending"), *tie_breakers]
        )
        sources, clusters = (
            pieces[name].combine_chunks().dictionary_encode().indices.to_pylist()
            for name in ("source", "cluster")
        )
        placements = pack_best_fit(
            [size for size in pieces["n_tokens"].to_pylist() if size],
            sources,
            clusters,
            capacity,
        )
        base_id = shard_key[0].as_py() << 32
        null_padding = [None] * (len(pieces) - len(placements))
        ids = [base_id + bin_index for bin_index, _ in placements]
        offsets = [offset for _, offset in placements]
        pieces = pieces.add_column(
            0, "offset", pa.array(offsets + null_padding, pa.int64())
        )
        return pieces.add_column(
            0, "sequence_id", pa.array(ids + null_padding, pa.int64())
        )

    num_rows, total_bytes = measure_text_size(documents)
    num_shards = max(num_rows // DOCUMENTS_PER_SHARD, total_bytes // SHARD_BYTES) + 1
    cluster_cols = (
        [F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster)).alias("cluster")]
        if cluster
        else []
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        text_or_empty().alias("text"),
        *cluster_cols,
    )
    pieces = texts.mapInArrow(
        lambda batches: (
            _split_documents(chunk, capacity) for chunk in iter_chunks(batches)
        ),
        _PIECE_SCHEMA,
    )
    shards = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), num_shards)
    ).groupBy("shard")
    packed = shards.applyInArrow(
        pack_shard, f"sequence_id long, offset long, {_PIECE_SCHEMA}"
    )
    return packed.withColumn("text", F.col("text").cast("string"))


def assemble_sequences(pieces: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence: sequence_id, ordered doc_ids and text, n_tokens."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    sequences = pieces.filter(F.col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        F.array_join(sorted_pieces["text"], separator).alias("text"),
        F.sum("n_tokens").alias("n_tokens"),
    )
