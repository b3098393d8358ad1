"""Substring deduplication: remove passages that exactly or nearly match a document with a smaller id.

The tokens are word shingles, and a *segment* is a run of consecutive shingles covering `min_words` words.

1. For each of several hash functions, a text's Cartesian tree groups its segments into compact windows
   that share a min-hash.
2. Each window is linked to the first window in the corpus with the same min-hash. A passage shared by a million
   documents thus produces a million links rather than all pairs, and salting spreads them across tasks.
3. An interval join over a document's links finds the segments that enough hashes link to the same source.
4. These candidates are verified by Jaccard similarity with the source's shingles, both per segment and as
   whole ranges, since an edit can put a segment below the threshold while a longer passage stays above it.
5. Where common phrases link a segment to documents other than its true source, it is matched by digest
   instead, so no exact duplicate is missed.
6. Near duplicates can be linked to the wrong source too. So regions with enough hashes that occur elsewhere, in
   any documents, are bucketed by linked document, and each unmatched range is compared with the earlier ones
   until it matches or none remain. Any two regions with a common min-hash share a bucket, and pairs are never
   materialized as rows. With the default settings, an isolated segment right at the similarity threshold has
   enough such hashes 98% of the time.

Duplicates within a document are retained, and rows with the same id count as one document. Rows with a
null id cannot be ordered, so they are neither modified nor used as sources.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.frames import (
    identity,
    join_salted,
    settle,
    checkpoint_and_compact,
    use_small_batches,
    broadcast_if_small,
    select_texts,
    row_struct,
)
from furrow.llm.kernels.arrays import (
    mix64,
    count_prior_occurrences,
    ranges,
    sliding_sums,
)
from furrow.llm.kernels.compact_windows import (
    build_compact_windows,
    find_repeated_minhash_tokens,
    find_similar_ranges,
    find_similar_spans,
    compute_tie_breakers,
)
from furrow.llm.kernels.holders import InvertedTokenIndex
from furrow.llm.kernels.text import (
    TokenizedTexts,
    iter_chunks,
    release_unused_memory,
    hash_shingles,
)
from furrow.operators.columns import with_columns_once
from furrow.operators.joins import join_lookup
from furrow.session import get_shuffle_partitions

_WORD_WITH_SPACE = r"\s*+\S++\s*+"

# Buckets with more shingles than this are split into parts; a task holds two parts at a time.
_PART_SHINGLES = 2**19


@dataclass(frozen=True)
class PassageSearchConfig:
    """Length and similarity thresholds for duplicate passages, and min-hash settings for candidate generation."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    agreeing_hashes: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.agreeing_hashes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit a passage, and agreeing_hashes must be from 1 to hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """Number of shingles in a segment."""
        return self.min_words - self.shingle_words + 1

    @property
    def block(self) -> int:
        """Block size, in shingles, for fetching sources. A window's segments span at most two blocks."""
        return 2 * self.width

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Multipliers applied to shingle hashes, one per hash function."""
        return mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def blocks(self, first: Column, last: Column) -> Column:
        """Return the indices of the blocks covering shingles `first` through `last`."""
        return F.sequence(
            F.floor(F.greatest(first, F.lit(0)) / self.block),
            F.floor(last / self.block),
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text."""
        words = TokenizedTexts(texts)
        hashes = hash_shingles(words.hashes(), self.shingle_words)
        counts = np.maximum(words.counts - self.shingle_words + 1, 0)
        return [
            hashes[start : start + count]
            for start, count in zip(words.bounds.tolist(), counts.tolist())
        ]


DEFAULT_SEARCH_CONFIG = PassageSearchConfig()


def _find_colliding_windows(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the compact windows whose min-hash (`signature`) occurs more than once in the corpus."""

    def compute_chunk_windows(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = TokenizedTexts(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        shingles = hash_shingles(words.hashes(), search.shingle_words)
        tie_breakers = compute_tie_breakers(ranges(0, words.counts))
        starts = words.bounds[:-1]
        lengths = words.counts - search.shingle_words + 1
        for multiplier in search.multipliers:
            hashes = shingles * multiplier
            text_idx, root, first, last = build_compact_windows(
                hashes, tie_breakers, starts, lengths, search.width
            )
            yield np.stack(
                (
                    hashes[starts[text_idx] + root].view(np.int64),
                    doc_ids[text_idx],
                    first,
                    last,
                )
            )

    def compute_salted_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.hstack(
                [
                    chunk_windows
                    for chunk in iter_chunks([batch])
                    for chunk_windows in compute_chunk_windows(chunk)
                ]
            )
            # Salt hot signatures to avoid skew: at most two windows per batch share a signature and salt.
            salt = count_prior_occurrences(columns[0]) // 2
            table = pa.table(
                [salt, *columns], ["salt", "signature", "doc_id", "first", "last"]
            )
            yield from table.to_batches(max_chunksize=2**16)

    windows = texts.mapInArrow(
        compute_salted_windows,
        "salt int, signature long, doc_id long, first long, last long",
    )
    with_counts = windows.withColumn(
        "together", F.count("*").over(Window.partitionBy("signature", "salt"))
    )
    return with_counts.filter((F.col("salt") > 0) | (F.col("together") > 1)).drop(
        "salt", "together"
    )


def _link_to_first_window(windows: DataFrame) -> DataFrame:
    """Add a `source` to each window: the first window with the same signature, possibly itself."""
    location = F.struct("doc_id", "first", "last")
    first_windows = checkpoint_and_compact(
        windows.groupBy("signature").agg(F.min(location).alias("source"))
    )
    return join_salted(windows, first_windows, ["signature"]).drop("signature")


def _explode_window_edges() -> Column:
    """Emit two sweep-line events per window: `step` 1 at its first segment's `position`, and -1 after its last."""
    edges = (F.col("first"), 1), (F.col("last") + 1, -1)
    return F.inline(
        F.array(
            *(
                F.struct(pos.alias("position"), F.lit(step).alias("step"))
                for pos, step in edges
            )
        )
    )


def _find_candidate_ranges(links: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Run a sweep line over each document's links to find segment ranges where enough links overlap.

    A range with a `source_id` must be compared with the listed `blocks` of that document. A range without one is
    unresolved: so many of its windows have earlier occurrences that a later duplicate might not link to it.
    """
    other_doc_id = F.nullif(F.col("source.doc_id"), F.col("doc_id"))
    source_ids = F.explode(F.array_distinct(F.array(other_doc_id, F.lit(None))))
    non_self_links = links.filter(
        F.struct("doc_id", "first", "last") != F.col("source")
    )
    events = non_self_links.repartition("doc_id").withColumn("source_id", source_ids)
    source_edge = F.when(F.col("step") > 0, F.col("source.first")).otherwise(
        F.col("source.last") + search.width - 1
    )
    events = events.select("doc_id", "source_id", "source", _explode_window_edges())
    events = events.withColumn("place", source_edge - source_edge % search.width).drop(
        "source"
    )

    sweep_spec = Window.partitionBy("doc_id", "source_id").orderBy("position")
    with_depth = events.withColumns(
        {
            "depth": F.sum("step").over(sweep_spec),
            "until": F.lead("position").over(sweep_spec),
        }
    )
    prior_gap_count = F.count_if(F.col("depth") == 0).over(
        sweep_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    min_matches = search.agreeing_hashes
    has_min_depth = F.col("depth") >= F.when(
        F.col("source_id").isNull(), search.hashes - min_matches + 1
    ).otherwise(min_matches)
    islands = with_depth.withColumn("island", prior_gap_count).groupBy(
        "doc_id", "source_id", "island"
    )
    candidates = islands.agg(
        F.min(F.when(has_min_depth, F.col("position"))).alias("first"),
        F.max(F.when(has_min_depth, F.col("until") - 1)).alias("last"),
        F.collect_set(F.when(F.col("source_id").isNotNull(), F.col("place"))).alias(
            "places"
        ),
    )
    nearby_blocks = F.transform(
        "places", lambda pos: search.blocks(pos - search.width, pos + search.width)
    )
    candidates = candidates.withColumn(
        "blocks", F.array_distinct(F.flatten(nearby_blocks))
    )
    return candidates.filter(F.col("first").isNotNull()).drop("island", "places")


def _with_source_shingles(
    candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return one row per candidate and block, with the block's `shingles`. Each block is extracted only once."""

    def extract_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, blocks = search.shingles(chunk["text"]), chunk["blocks"].flatten()
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["blocks"].value_lengths().to_numpy()
            )
            starts = blocks.to_numpy() * search.block
            block_bytes = [
                shingles[i][start : start + search.block].tobytes()
                for i, start in zip(row_indices, starts)
            ]
            columns = [
                chunk["source_id"].take(row_indices),
                chunk["source_hash"].take(row_indices),
                blocks,
                pa.array(block_bytes),
            ]
            yield pa.record_batch(
                columns, ["source_id", "source_hash", "block", "shingles"]
            )

    candidate_blocks = candidates.withColumn("block", F.explode("blocks")).drop(
        "blocks"
    )
    blocks_by_source = checkpoint_and_compact(
        candidate_blocks.groupBy("source_id").agg(
            F.collect_set("block").alias("blocks")
        )
    )
    sources = texts.select(
        F.col("doc_id").alias("source_id"),
        F.xxhash64("text").alias("source_hash"),
        "text",
    )
    sources = sources.join(broadcast_if_small(blocks_by_source), "source_id")
    blocks = sources.mapInArrow(
        extract_blocks, "source_id long, source_hash long, block long, shingles binary"
    )
    return join_salted(candidate_blocks, blocks, ["source_id", "block"])


def _compare_with_source(
    target: np.ndarray, source: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return a mask of `target` segments found exactly in `source`, and matching passages as (first word, end word)."""
    is_exact, starts, lasts = find_similar_spans(
        target, source, search.width, search.similarity
    )
    if not is_exact.all() and (
        similar_ranges := find_similar_ranges(
            target, source, search.width, search.similarity
        )
    ):
        starts, lasts = np.sort(
            np.hstack(((starts, lasts), np.transpose(similar_ranges)))
        )
    if not len(starts):
        return is_exact, []
    ends = lasts + search.shingle_words
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    merged_spans = zip(
        starts[np.append(0, gaps + 1)].tolist(), ends[np.append(gaps, -1)].tolist()
    )
    return is_exact, [
        (start, end) for start, end in merged_spans if end - start >= search.min_words
    ]


def _verify_document(
    shingles: np.ndarray, checks: list[dict], search: PassageSearchConfig
) -> tuple[list[tuple], np.ndarray]:
    """Return a document's verified passages as (first word, end word, source), and its unresolved segment offsets."""
    passages: list[tuple] = []
    is_unresolved, is_exact = np.zeros(
        (2, max(len(shingles) - search.width + 1, 0)), bool
    )

    def get_contiguous_blocks_key(indexed_check: tuple[int, dict]) -> tuple:
        index, check = indexed_check
        return (
            check["source_id"],
            check["first"],
            check["last"],
            check["source_hash"],
            (check["block"] or 0) - index,
        )

    for (source_id, first, last, *_), group in groupby(
        enumerate(checks), get_contiguous_blocks_key
    ):
        if source_id is None:
            is_unresolved[first : last + 1] = True
            continue
        source = np.frombuffer(
            b"".join(check["shingles"] for _, check in group), np.uint64
        )
        # Pad the range, since a passage may extend past the segments with matching hashes on either side.
        first, last = max(first - search.width, 0), last + search.width
        exact_mask, matches = _compare_with_source(
            shingles[first : last + search.width], source, search
        )
        is_exact[first : last + 1] |= exact_mask
        passages += [(first + start, first + end, source_id) for start, end in matches]
    return passages, np.flatnonzero(is_unresolved & ~is_exact)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each candidate document's verified `passages`, and the `starts` and `digests` of unresolved segments."""
    passage_type = pa.list_(
        pa.struct(
            [(name, pa.int64()) for name in ("first_word", "end_word", "source_id")]
        )
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = search.shingles(chunk["text"])
            results = [
                _verify_document(doc_shingles, checks, search)
                for doc_shingles, checks in zip(shingles, chunk["checks"].to_pylist())
            ]
            passages, starts = zip(*results)
            digests = [
                sliding_sums(doc_shingles, search.width)[offsets].view(np.int64)
                for doc_shingles, offsets in zip(shingles, starts)
            ]
            columns = {
                "passages": pa.array(passages, passage_type),
                "starts": list(starts),
                "digests": digests,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"], **columns}
            )

    unresolved = candidates.filter(F.col("source_id").isNull()).drop("blocks")
    checks = _with_source_shingles(candidates, texts, search).unionByName(
        unresolved, allowMissingColumns=True
    )
    check = F.struct("source_id", "first", "last", "source_hash", "block", "shingles")
    checks_by_doc = checks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(check)).alias("checks")
    )
    targets = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    ).join(checks_by_doc, "doc_id")
    return targets.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        verify_batches,
        "doc_id long, text_hash long, passages array<struct<first_word long, end_word long, source_id long>>, "
        "starts array<long>, digests array<long>",
    )


def _resolve_by_digest(verified: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the unresolved segments whose digest matches an unresolved segment of an earlier document.

    If a segment's first occurrence is not marked unresolved, enough of its windows were the first with their
    signatures for every duplicate to link to it. So both sides of any remaining exact match are unresolved.
    """
    unresolved = verified.select(
        "doc_id", "text_hash", F.inline(F.arrays_zip("starts", "digests"))
    )
    doc_id_bounds = unresolved.groupBy("digests").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_digests = checkpoint_and_compact(
        doc_id_bounds.filter(F.col("source_id") < F.col("last_id")).drop("last_id")
    )
    duplicates = join_lookup(unresolved, shared_digests, ["digests"]).filter(
        F.col("source_id") < F.col("doc_id")
    )
    first_word = F.col("starts").alias("first_word")
    end_word = (F.col("starts") + search.min_words).alias("end_word")
    return duplicates.select("doc_id", "text_hash", first_word, end_word, "source_id")


def _find_region_bounds(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the shingle range [`start`, `end`) of each region whose segments have enough min-hash collisions."""
    sweep_spec = Window.partitionBy("doc_id").orderBy("position", F.desc("step"))
    cumulative_spec = sweep_spec.rowsBetween(Window.unboundedPreceding, 0)
    end_padding = search.width - 1
    events = (
        windows.select("doc_id", "first", "last")
        .repartition("doc_id")
        .select("doc_id", _explode_window_edges())
    )
    events = events.withColumn("depth", F.sum("step").over(cumulative_spec))
    threshold_crossings = events.filter(
        F.greatest("depth", F.col("depth") - F.col("step")) == search.agreeing_hashes
    )
    is_new_region = (F.col("step") > 0) & (
        F.col("position") > F.lag("position").over(sweep_spec) + end_padding
    )
    with_region_id = threshold_crossings.withColumn(
        "is_apart", is_new_region
    ).withColumn("region", F.count_if("is_apart").over(cumulative_spec))
    bounds = F.min("position").alias("start"), (F.max("position") + end_padding).alias(
        "end"
    )
    return with_region_id.groupBy("doc_id", "region").agg(*bounds).drop("region")


def _build_region_spans(
    bounds: DataFrame, links: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's `regions`, with an entry in `spans` for each linked document (`host`).

    A span covers the windows linked to its host, padded on both sides by one segment per window. A common phrase
    in a long region thus yields a short span, while a shared passage yields one many times its own length.
    """
    region_links = links.join(broadcast_if_small(bounds), "doc_id")
    region_links = region_links.filter(
        (F.col("last") + search.width > F.col("start"))
        & (F.col("first") < F.col("end"))
    )
    padding = F.count("*") * search.width
    spans = region_links.repartition("doc_id").groupBy(
        "doc_id", "start", "end", F.col("source.doc_id").alias("host")
    )
    spans = spans.agg(
        F.greatest("start", F.min("first") - padding).alias("low"),
        F.least("end", F.max("last") + search.width + padding).alias("high"),
    )
    span = F.struct("host", "low", "high")
    regions = spans.groupBy("doc_id", "start", "end").agg(
        F.collect_list(span).alias("spans")
    )
    return regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "spans")).alias("regions")
    )


def _build_shared_regions(
    spans: DataFrame, passages: DataFrame, texts: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each region's `start`, `spans`, `shingles`, repeated shingles (`loops`) and known `passages` (`cuts`).

    Identical regions are deduplicated to the first: the rest are removed as exact matches and add nothing as sources.
    """

    def extract_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, (starts, ends, spans) = (
                search.shingles(chunk["text"]),
                chunk["regions"].flatten().flatten(),
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["regions"].value_lengths().to_numpy()
            )
            bounds = zip(row_indices, starts.to_pylist(), ends.to_pylist())
            region_shingles = [shingles[i][start:end] for i, start, end in bounds]
            repeated_shingles = [
                find_repeated_minhash_tokens(
                    region, search.multipliers, search.width
                ).view(np.int64)
                for region in region_shingles
            ]
            shingle_columns = {
                "shingles": [region.view(np.int64) for region in region_shingles],
                "loops": repeated_shingles,
            }
            key_columns = {
                name: chunk[name].take(row_indices) for name in ("doc_id", "text_hash")
            }
            yield pa.record_batch(
                {**key_columns, "start": starts, "spans": spans, **shingle_columns}
            )

    texts_with_regions = texts.join(
        broadcast_if_small(spans.select("doc_id")), "doc_id", "left_semi"
    ).join(broadcast_if_small(spans), "doc_id")
    regions = texts_with_regions.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        extract_regions,
        "doc_id long, text_hash long, start long, spans array<struct<host long, low long, high long>>, "
        "shingles array<long>, loops array<long>",
    )
    unique_regions = (
        regions.groupBy(F.xxhash64("shingles"))
        .agg(F.min(F.struct(*regions.columns)).alias("row"))
        .select("row.*")
    )
    matched_ranges = passages.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.array("first_word", "end_word")).alias("cuts")
    )
    end = F.col("start") + F.size("shingles") + search.shingle_words
    overlapping_ranges = F.filter(
        "cuts",
        lambda word_range: (word_range[0] < end) & (word_range[1] > F.col("start")),
    )
    return unique_regions.join(
        matched_ranges.hint("merge"), ["doc_id", "text_hash"], "left"
    ).withColumn("cuts", overlapping_ranges)


def _with_repeated_shingle_spans(
    regions: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add a span around each shingle listed in any region's `loops`, using that shingle as the span's `host`.

    A passage that keeps repeating a few words may have a source too short to share a min-hash with it.
    """
    region_keys = ["doc_id", "text_hash", "start"]
    repeated_shingles = regions.select(F.explode("loops").alias("host")).distinct()
    occurrences = regions.select(
        *region_keys, F.posexplode("shingles").alias("offset", "host")
    )
    occurrences = join_lookup(
        occurrences, checkpoint_and_compact(repeated_shingles), ["host"]
    ).groupBy(*region_keys, "host")
    spans = occurrences.agg(
        (F.col("start") + F.greatest(F.min("offset") - search.width, F.lit(0))).alias(
            "low"
        ),
        (F.col("start") + F.max("offset") + search.width).alias("high"),
    )
    extra_spans = spans.groupBy(*region_keys).agg(
        F.collect_list(F.struct("host", "low", "high")).alias("further")
    )
    regions = regions.join(
        broadcast_if_small(checkpoint_and_compact(extra_spans)), region_keys, "left"
    )
    return regions.withColumn(
        "spans", F.concat("spans", F.coalesce("further", F.array()))
    ).drop("further", "loops")


def _build_candidate_buckets(regions: DataFrame) -> DataFrame:
    """Return each span's `shingles`, starting at `low`, sorted by bucket id (`meeting`) and document.

    Spans with the same `host` are compared in one task. If they exceed a task's memory or its share of the work,
    they are hash-partitioned into parts, with a bucket for each pair of parts, including each part with itself.
    """
    spans = regions.select("*", F.inline("spans")).drop("spans")
    offset = (F.col("low") - F.col("start")).cast("int")
    length = F.least(
        (F.col("high") - F.col("low")).cast("int"), F.size("shingles") - offset
    )
    spans = spans.filter(length > 0)
    is_shared = F.min("doc_id") < F.max("doc_id")
    host_sizes = spans.groupBy("host").agg(
        F.sum(length).alias("size"), is_shared.alias("is_shared")
    )
    host_sizes = checkpoint_and_compact(host_sizes.filter("is_shared"))
    target_partition_size = (
        host_sizes.agg(F.sum("size")).first()[0] or 1
    ) / get_shuffle_partitions(regions.sparkSession)
    num_parts = F.ceil(
        F.greatest(
            F.col("size") / _PART_SHINGLES,
            F.sqrt(F.col("size") / target_partition_size),
        )
    )
    salted_spans = join_lookup(
        spans, host_sizes.select("host", num_parts.alias("parts")), ["host"]
    )
    salted_spans = salted_spans.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_hash", "low"), F.col("parts"))
    )
    salted_spans = salted_spans.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    bucket_id = F.xxhash64(
        "host", F.least("part", "other"), F.greatest("part", "other")
    ).alias("meeting")
    shingles = F.slice("shingles", offset + 1, length).alias("shingles")
    members = salted_spans.select(
        bucket_id, "doc_id", "text_hash", "low", shingles, "cuts"
    )
    return members.repartition("meeting").sortWithinPartitions(
        "meeting", "doc_id", "text_hash", "low"
    )


def _compute_min_passage_ends(
    is_left: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """For each starting shingle, return the earliest end of a passage that includes an unmatched word (`is_left`)."""
    positions = np.arange(len(is_left) - search.shingle_words + 1)
    unmatched = np.flatnonzero(np.append(is_left, True))
    return (
        np.maximum(
            positions + search.min_words,
            unmatched[unmatched.searchsorted(positions)] + 1,
        )
        - search.shingle_words
    )


def _match_within_bucket(
    members: list[dict], search: PassageSearchConfig
) -> Iterator[tuple]:
    """Yield additional duplicate passages by comparing each bucket member with those from earlier documents."""
    shingles = [member["shingles"] for member in members]
    inverted_index = None
    doc_start_idx = 0
    for member_idx, (member, target) in enumerate(zip(members, shingles)):
        if member["doc_id"] != members[doc_start_idx]["doc_id"]:
            doc_start_idx = member_idx
        offset = member["low"]
        is_unmatched = np.ones(len(target) + search.shingle_words - 1, bool)
        for first_word, end_word in member["cuts"] or ():
            is_unmatched[max(first_word - offset, 0) : max(end_word - offset, 0)] = (
                False
            )
        if not doc_start_idx or not is_unmatched.any():
            continue
        inverted_index = inverted_index or InvertedTokenIndex(
            shingles, search.width, search.similarity
        )
        for source_idx, first, last in inverted_index.sources(
            member_idx,
            doc_start_idx,
            partial(_compute_min_passage_ends, is_unmatched, search),
        ):
            first = max(first - search.width, 0)
            source_id = members[source_idx]["doc_id"]
            for start, end in _compare_with_source(
                target[first : last + search.width], shingles[source_idx], search
            )[1]:
                is_unmatched[first + start : first + end] = False
                yield member["doc_id"], member[
                    "text_hash"
                ], offset + first + start, offset + first + end, source_id


def _find_secondary_source_passages(
    buckets: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find the passages whose source is not the first occurrence of their min-hashes."""
    column_names = ["doc_id", "text_hash", "first_word", "end_word", "source_id"]

    def iter_members(batch: pa.RecordBatch) -> Iterator[dict]:
        for member, shingles in zip(
            batch.drop_columns("shingles").to_pylist(), batch["shingles"]
        ):
            yield member | {"shingles": shingles.values.to_numpy().view(np.uint64)}

    def match_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (member for batch in batches for member in iter_members(batch)),
            itemgetter("meeting"),
        )
        passages = (
            passage
            for _, members in groups
            for passage in _match_within_bucket(list(members), search)
        )
        while batch := list(islice(passages, 2**12)):
            yield pa.record_batch(list(np.array(batch, np.int64).T), column_names)
        release_unused_memory()

    return buckets.mapInArrow(
        match_buckets, ", ".join(f"{name} long" for name in column_names)
    )


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent passages, keeping the smallest source id."""
    window_spec = Window.partitionBy("doc_id", "text_hash").orderBy(
        "first_word", "end_word"
    )
    prior_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = passages.withColumn("is_apart", F.col("first_word") > prior_max_end)
    grouped = passages.withColumn(
        "passage", F.count_if("is_apart").over(window_spec)
    ).groupBy("doc_id", "text_hash", "passage")
    bounds = F.min("first_word").alias("first_word"), F.max("end_word").alias(
        "end_word"
    )
    return grouped.agg(*bounds, F.min("source_id").alias("source_id")).drop("passage")


def find_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return one row per duplicate passage: doc_id, text_hash, first_word (0-based), end_word (exclusive), source_id.

    A passage begins and ends with a shingle present in its source. Overlapping or adjacent passages are merged,
    keeping the smallest source id. `text_hash` distinguishes rows with the same id.
    """
    texts = select_texts(documents).filter(F.col("doc_id").isNotNull())
    with use_small_batches(documents.sparkSession):
        windows = settle(_find_colliding_windows(texts, search))
        links = _link_to_first_window(windows)
        candidates = checkpoint_and_compact(_find_candidate_ranges(links, search))
        verified = settle(_verify_candidates(candidates, texts, search))
        passages = verified.select("doc_id", "text_hash", F.inline("passages"))
        passages = checkpoint_and_compact(
            _merge_passages(passages.union(_resolve_by_digest(verified, search)))
        )
        spans = checkpoint_and_compact(
            _build_region_spans(
                checkpoint_and_compact(_find_region_bounds(windows, search)),
                links,
                search,
            )
        )
        buckets = _build_candidate_buckets(
            _with_repeated_shingle_spans(
                settle(_build_shared_regions(spans, passages, texts, search)), search
            )
        )
        return _merge_passages(
            passages.union(
                checkpoint_and_compact(_find_secondary_source_passages(buckets, search))
            )
        )


def _strip_passages(documents: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return each original `row`, its duplicate `passages` (null if none), and its `text` with them removed."""
    passage = F.struct("first_word", "end_word", "source_id")
    passages_by_row = find_repeated_passages(documents, search).groupBy(
        F.struct("doc_id", "text_hash").alias("identity")
    )
    passages_by_row = checkpoint_and_compact(
        passages_by_row.agg(F.sort_array(F.collect_list(passage)).alias("passages"))
    )
    rows = (
        documents.select(identity(), row_struct())
        .join(broadcast_if_small(passages_by_row), "identity", "left")
        .drop("identity")
    )

    has_passages = F.col("passages").isNotNull()
    words = F.when(
        has_passages, F.regexp_extract_all("row.text", F.lit(_WORD_WITH_SPACE), 0)
    )
    gap_starts = F.array_prepend("passages.end_word", F.lit(0).cast("long"))
    gap_ends = F.array_append("passages.first_word", F.size("words").cast("long"))

    def extract_gap_text(start: Column, end: Column) -> Column:
        return F.array_join(
            F.slice("words", start.cast("int") + 1, (end - start).cast("int")), ""
        )

    remaining_text = F.when(
        has_passages,
        F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap_text), ""),
    ).otherwise(F.col("row.text"))
    return with_columns_once(rows, {"words": words}).select(
        "row", "passages", remaining_text.alias("text")
    )


def build_passage_report(
    documents: DataFrame, search: PassageSearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each row's doc_id, deduplicated `text`, `removed_words` count and removed `passages`.

    Passages are removed with their trailing whitespace. Other text is preserved byte for byte, and nulls stay null.
    """
    rows = _strip_passages(documents, search).withColumn(
        "passages", F.coalesce("passages", F.array())
    )
    removed_words = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, passage: acc + passage.end_word - passage.first_word,
    )
    return rows.select(
        "row.doc_id", "text", removed_words.alias("removed_words"), "passages"
    )


def remove_repeated_passages(
    documents: DataFrame,
    search: PassageSearchConfig = DEFAULT_SEARCH_CONFIG,
    length_column: str | None = None,
) -> DataFrame:
    """Remove duplicate passages, preserving all columns. Documents that lose every word are dropped.

    If `length_column` exists in the input, it is updated with the new character count of each modified text.
    """
    rows = _strip_passages(documents, search).filter(
        F.col("passages").isNull() | (F.col("text") != "")
    )
    row = F.col("row").withField("text", F.col("text"))
    if length_column in documents.columns:
        length = F.when(
            F.col("passages").isNull(), F.col("row")[length_column]
        ).otherwise(F.length("text"))
        row = row.withField(length_column, length)
    return rows.select(row.alias("row")).select("row.*")
