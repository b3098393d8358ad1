"""Near-duplicate detection with SimHash, using a covering code to bucket candidate pairs.

Anchors are the codewords of a 32-bit Hamming code with covering radius 1, so every 32-bit value has a
*home* anchor at most one bit away. A fingerprint *probes* every anchor within that radius plus half the
distance threshold. By the triangle inequality, two similar fingerprints both probe the home anchor of a
value midway between them.

The code is applied to each half of the fingerprint, with the threshold split between them: fingerprints
within 4 bits differ by at most 2 in the low half or at most 1 in the high half. This takes 25 probes on
average, compared with about 680 for the same code on all 64 bits. There are no false negatives.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.components import (
    LINK_SCHEMA,
    connected_components,
    compute_spanning_edges,
)
from furrow.llm.frames import (
    identity,
    settle,
    checkpoint_and_compact,
    use_small_batches,
    broadcast_if_small,
    select_deduplicated_rows,
    row_struct,
    text_or_empty,
)
from furrow.llm.kernels.arrays import list_sums, lengths_to_offsets, ranges
from furrow.llm.kernels.text import TokenizedTexts, iter_chunks
from furrow.operators.joins import join_lookup
from furrow.session import get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# To limit skew, the probes of a hot anchor are salted into parts, and each pair of parts gets its own bucket.
# A part is about as large as the bucket of an anchor that is the home anchor of this many fingerprints.
RESIDENTS_PER_PART = 128
_MAX_PROBE_RATIO = 16

# Approximate cap on the fingerprints whose probes one task sorts, even if the session has few shuffle partitions.
FINGERPRINTS_PER_TASK = 2**13

_HALF_BITS = 32
_COVERING_RADIUS = 1


def _compute_shingle_digests(
    words: TokenizedTexts, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 digest of every space-joined shingle and the number of shingles per text."""
    lengths = words.ends - words.starts + 1
    offsets = lengths_to_offsets(lengths)
    joined = words.data[ranges(words.starts, lengths)]
    joined[offsets[1:] - 1] = ord(" ")
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    starts = ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], counts))
    shingles = map(
        joined.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(starts),
        ),
        counts,
    )


def _compute_majority_bits(digests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's digests. Each sum counts one bit of both 32-bit halves."""
    offsets = lengths_to_offsets(counts)
    majority = np.zeros((len(counts), 2), np.uint32)
    for bit in range(_HALF_BITS):
        votes = list_sums(
            (digests >> np.uint64(bit)) & np.uint64(1 << _HALF_BITS | 1), offsets
        )
        majority |= (
            votes.view(np.uint32).reshape(-1, 2) > counts[:, None] // 2
        ).astype(np.uint32) << bit
    return majority.view(np.int64).ravel()


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `identity` and 64-bit SimHash `fingerprint` over its ASCII-lowercased word shingles.

    A text shorter than the shingle size counts as one shingle. A text with no words has fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            bits = _compute_majority_bits(
                *_compute_shingle_digests(TokenizedTexts(chunk["text"]), shingle_words)
            )
            yield pa.record_batch({"identity": chunk["identity"], "fingerprint": bits})

    texts = documents.select(identity(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        fingerprint_batches, texts.select("identity").schema.add("fingerprint", "long")
    )


def _build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to `radius` bits that map a value to an anchor, fewest bits first.

    A value's syndrome is the XOR of the positions of its set bits. Anchors have syndrome zero.
    """
    masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks


def _compute_syndrome(value: Column) -> Column:
    parity_masks = [
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    ]
    return sum(
        F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def _fingerprint_half() -> Column:
    """Return the low half of `fingerprint` for `side` 0 or the high half for side 1, with the side as an extra bit."""
    low = F.col("fingerprint").bitwiseAND(2**_HALF_BITS - 1)
    high = F.shiftrightunsigned("fingerprint", _HALF_BITS)
    return F.when(F.col("side") == 0, low).otherwise(high + 2**_HALF_BITS)


def _explode_to_anchors(halves: DataFrame, thresholds: list[int]) -> DataFrame:
    """Explode each row into one row per `anchor` that its `half` probes, with the XOR `mask` between the two.

    Values an odd number of bits apart differ in parity, so only odd-parity values need the larger probe radius.
    """
    half = F.col("half")
    masks = _build_anchor_masks(_COVERING_RADIUS + (max(thresholds) + 1) // 2)
    probe_masks = F.get(
        F.from_json(F.lit(json.dumps(masks)), "array<array<long>>"),
        _compute_syndrome(half),
    )
    threshold = F.get(F.lit(thresholds), F.shiftright(half, _HALF_BITS).cast("int"))
    radius = _COVERING_RADIUS + F.shiftright(threshold + F.bit_count(half) % 2, 1)
    probes = halves.withColumn("mask", F.explode(probe_masks)).filter(
        F.bit_count("mask") <= radius
    )
    return probes.withColumn("anchor", half.bitwiseXOR(F.col("mask")))


def _choose_partition_count(fingerprints: DataFrame, min_partitions: int) -> int:
    """Choose a partition count for probing. Each fingerprint explodes into many rows, outgrowing the input partitions."""
    return max(fingerprints.count() // FINGERPRINTS_PER_TASK + 1, min_partitions)


def _build_candidate_buckets(
    distinct_fingerprints: DataFrame, thresholds: list[int]
) -> DataFrame:
    """Return each probe's bucket key (`meeting`), `mask` and `fingerprint`, sorted by bucket within partitions."""
    spark = distinct_fingerprints.sparkSession
    sides = reduce(
        DataFrame.union,
        (
            distinct_fingerprints.withColumn("side", F.lit(side))
            for side in range(len(thresholds))
        ),
    )

    # The number of values near an anchor is bounded, so it can only be hot if fingerprints share a half.
    shared_halves = checkpoint_and_compact(
        sides.groupBy(_fingerprint_half().alias("half"))
        .count()
        .filter(F.col("count") > 1)
    )
    shared_halves = _explode_to_anchors(
        shared_halves.repartition(
            _choose_partition_count(
                shared_halves, spark.sparkContext.defaultParallelism
            )
        ),
        thresholds,
    )
    required_salts = F.ceil(
        F.sum("count") / (RESIDENTS_PER_PART * _MAX_PROBE_RATIO)
    ).cast("int")
    hot_anchors = checkpoint_and_compact(
        shared_halves.groupBy("anchor")
        .agg(required_salts.alias("parts"))
        .filter(F.col("parts") > 1)
    )

    num_partitions = _choose_partition_count(
        distinct_fingerprints, get_shuffle_partitions(spark)
    )
    probes = _explode_to_anchors(
        sides.repartition(num_partitions).withColumn("half", _fingerprint_half()),
        thresholds,
    )
    num_salts = F.coalesce("parts", F.lit(1))
    salt = F.pmod(F.hash("fingerprint"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    probes = join_lookup(probes, hot_anchors, ["anchor"], "left").withColumn(
        "part", all_salts
    )
    salt_pair_id = F.least(salt, "part").cast("long") * num_salts + F.greatest(
        salt, "part"
    )
    probes = probes.select("side", salt_pair_id.alias("pairing"), "mask", "fingerprint")

    # Recomputing the bucket key after the shuffle is cheaper than shuffling it as a column.
    bucket_key = F.xxhash64(_fingerprint_half().bitwiseXOR(F.col("mask")), "pairing")
    bucketed = probes.repartition(num_partitions, bucket_key).select(
        bucket_key.alias("meeting"), "mask", "fingerprint"
    )
    return bucketed.sortWithinPartitions("meeting")


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal `keys`."""
    is_run_start = np.any([np.diff(key, prepend=key[:1]) for key in keys], axis=0)
    return np.maximum.accumulate(is_run_start * np.arange(len(is_run_start)))


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield `_build_candidate_buckets` output as matrices with one row per column, split only at bucket boundaries."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        buffered = np.hstack(
            (buffered, [column.to_numpy() for column in batch.columns])
        )
        complete, buffered = np.hsplit(
            buffered, [_find_run_starts(buffered[0]).max(initial=0)]
        )
        yield complete
    yield buffered


def _find_matching_edges(probes: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a (2, n) array of edges connecting the fingerprints within `max_distance` in each bucket.

    Every probe is compared with the first in its bucket, then the second, and so on. Probes with the same
    mask share a half and therefore all their anchors, so they are compared with each other only at a home anchor.
    """
    bucket_keys, masks, fingerprints = probes[:, np.lexsort((probes[1], probes[0]))]
    indices = np.arange(len(fingerprints))
    scan_ends = np.where(
        np.bitwise_count(masks) <= _COVERING_RADIUS,
        indices,
        _find_run_starts(bucket_keys, masks),
    )
    # Probes with the same label are already connected. Skipping them avoids an edge per matching pair in dense buckets.
    labels = indices.copy()
    edges = [np.empty((2, 0), np.int64)]
    right = indices
    left = _find_run_starts(bucket_keys)
    while (is_active := left < scan_ends[right]).any():
        right, left = right[is_active], left[is_active]
        is_match = (
            np.bitwise_count((fingerprints[right] ^ fingerprints[left]).view(np.uint64))
            <= max_distance
        )
        is_match &= labels[right] != labels[left]
        pairs = np.stack((right[is_match], left[is_match]))
        labels[pairs] = labels[pairs].min(axis=0)
        edges.append(fingerprints[pairs])
        left += 1
    return np.hstack(edges)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as all pairs within `max_distance` bits.

    Fingerprints are deduplicated first, and each task emits about one edge per fingerprint rather than all pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be from 0 to 7")
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    distinct_fingerprints = checkpoint_and_compact(
        fingerprints.select("fingerprint").distinct()
    )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compute_spanning_edges(
            _find_matching_edges(probes, max_distance)
            for probes in _iter_complete_buckets(batches)
        )

    return _build_candidate_buckets(distinct_fingerprints, thresholds).mapInArrow(
        find_partition_edges, LINK_SCHEMA
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, order_col: str
) -> DataFrame:
    """Return each row's fingerprint, component `root` and component minimum of `order_col` (`least`).

    `least` is null for single-row components.
    """
    with use_small_batches(documents.sparkSession):
        fingerprints = settle(compute_fingerprints(documents, shingle_words))
    roots = connected_components(
        checkpoint_and_compact(link_similar_fingerprints(fingerprints, max_distance))
    )
    assignments = join_lookup(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    assignments = assignments.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = assignments.groupBy("root").agg(
        F.count("*").alias("size"), F.min(order_col).alias("least")
    )
    return join_lookup(
        assignments,
        checkpoint_and_compact(groups.filter(F.col("size") > 1).drop("size")),
        ["root"],
        "left",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its component).

    Texts with no words are matched like any others. Rows with a null id are matched too, but are ignored when
    choosing the component id.
    """
    return _assign_components(
        documents, shingle_words, max_distance, "identity.doc_id"
    ).select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("least", "identity.doc_id").alias("component_id"),
    )


def with_components(
    documents: DataFrame,
    column: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add a `column` that uniquely identifies each row's connected component, even if ids are null or duplicated."""
    roots = _assign_components(
        documents, shingle_words, max_distance, "identity.doc_id"
    ).select("identity", "root")
    joined = documents.select(identity(), row_struct()).join(
        broadcast_if_small(checkpoint_and_compact(roots.distinct())), "identity"
    )
    return joined.select(
        F.col("row").withField(column, F.col("root")).alias("row")
    ).select("row.*")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the row with the smallest id, nulls first."""
    members = _assign_components(
        documents, shingle_words, max_distance, "identity"
    ).filter(F.isnotnull("least"))
    return select_deduplicated_rows(
        documents,
        identity(),
        members.withColumn("kept", F.col("identity") == F.col("least")),
    )
