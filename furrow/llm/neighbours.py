"""Approximate nearest neighbour search using shifted Hilbert curves.

Each curve projects the vectors onto a few random directions, shifts them, and orders them by Hilbert key.
Spark range-partitions and sorts the keys. A query's candidates are the vectors within a window around its
position on each curve. Candidates from all curves are merged and reranked by exact distance.

The window is calibrated against exact search on a sample of the queries. It is narrow for vectors that
cluster or lie near a low-dimensional manifold. For full-rank noise it must cover much of each curve, as
with any index, so recall is maintained but the speedup is smaller.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.frames import checkpoint_and_compact, broadcast_if_small
from furrow.llm.kernels.arrays import lengths_to_offsets, ranges
from furrow.llm.kernels.hilbert import GRID_BITS, compute_hilbert_keys
from furrow.llm.kernels.text import to_binary_array
from furrow.operators.columns import create_empty_df, format_schema

# A task compares at most this many queries with at most this many vectors at a time.
PAGE_ROWS = 1024

# Number of queries per matrix multiplication. Larger blocks would only use more scratch memory.
_QUERIES_PER_BLOCK = 16

_PAIR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class HilbertSearchConfig:
    """Parameters for building and searching the Hilbert curve index.

    window: the number of candidate vectors on each side of a query. Defaults to the smallest window that
        achieves `target_recall` on a sample of `calibration_queries` queries.
    fit_vectors: the sample size used to centre and scale the grids. All vectors are indexed regardless.
    """

    curves: int = 8
    dimensions: int = 16
    window: int | None = None
    target_recall: float = 0.96
    calibration_queries: int = 128
    fit_vectors: int = 4096
    seed: int = 0


DEFAULT_SEARCH_CONFIG = HilbertSearchConfig()


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(vectors: DataFrame, length: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == length)
    return checkpoint_and_compact(
        valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()


def _with_hilbert_keys(
    points: DataFrame, sample: np.ndarray, config: HilbertSearchConfig
) -> DataFrame:
    """Return one row per point and `curve`, with its Hilbert `key`."""
    rng = np.random.default_rng(config.seed)
    centre = sample.mean(axis=0)
    directions = np.linalg.qr(
        rng.normal(size=(config.curves, sample.shape[1], config.dimensions))
    ).Q
    scale = ((sample - centre) @ directions).std() or 1.0
    shifts = rng.uniform(-0.5, 0.5, (config.curves, directions.shape[2]))

    def add_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            standardized = (_to_matrix(batch["embedding"]) - centre) / scale
            for curve in range(config.curves):
                # The grid spans four standard deviations on each side; outliers are clipped to its boundary.
                coordinates = (
                    (standardized @ directions[curve] + shifts[curve]) / 8 + 0.5
                ) * 2**GRID_BITS
                keys = compute_hilbert_keys(
                    np.nan_to_num(coordinates).clip(0, 2**GRID_BITS - 1)
                )
                key_column = to_binary_array(
                    keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                )
                passthrough_columns = {
                    name: batch[name] for name in ("is_indexed", "vec_id")
                }
                yield pa.record_batch(
                    {
                        "curve": np.full(len(keys), curve, np.int32),
                        "key": key_column,
                        **passthrough_columns,
                    }
                )

    return points.mapInArrow(
        add_keys, "curve int, key binary, is_indexed boolean, vec_id long"
    )


def _assign_curve_positions(keyed_points: DataFrame) -> DataFrame:
    """Replace each key with `place`, the number of indexed vectors before it on this and earlier curves.

    A query sorts before indexed vectors with the same key. `turn` is its position among the queries.
    """

    def add_local_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector_positions = query_positions = np.zeros(1, np.int64)
        for batch in batches:
            is_indexed = batch["is_indexed"].to_numpy(zero_copy_only=False)
            vector_positions = vector_positions[-1] + lengths_to_offsets(is_indexed)
            query_positions = query_positions[-1] + lengths_to_offsets(~is_indexed)
            yield batch.append_column(
                "place", pa.array(vector_positions[:-1])
            ).append_column("turn", pa.array(query_positions[:-1]))

    sort_keys = ["curve", "key", "is_indexed", "vec_id"]
    sorted_points = keyed_points.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_points = sorted_points.select(
        F.spark_partition_id().alias("part"), "is_indexed", "vec_id", "curve"
    )
    local_positions = checkpoint_and_compact(
        sorted_points.mapInArrow(
            add_local_positions,
            f"{format_schema(sorted_points)}, place long, turn long",
        )
    )

    # Partitions are numbered independently, so add per-partition offsets to get global positions.
    partition_sizes = local_positions.groupBy("part").agg(
        F.count_if("is_indexed"), F.count_if(~F.col("is_indexed"))
    )
    partition_ids, *counts = np.array(sorted(partition_sizes.collect())).T
    partition_offsets = pa.table(
        [partition_ids, *(lengths_to_offsets(count)[:-1] for count in counts)],
        ["part", "vectors", "queries"],
    )
    global_position_columns = (F.col("vectors") + F.col("place")).alias("place"), (
        F.col("queries") + F.col("turn")
    ).alias("turn")
    with_offsets = local_positions.join(
        F.broadcast(keyed_points.sparkSession.createDataFrame(partition_offsets)),
        "part",
    )
    return with_offsets.select(
        "is_indexed", "vec_id", "curve", *global_position_columns
    )


def _join_curve_positions(points: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row per point and `curve`, with its `place` and `turn` positions."""
    return points.join(positions.drop("is_indexed"), "vec_id")


def _compute_squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _select_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    squared_norms: np.ndarray,
    is_eligible: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return a mask of the eligible vectors that may be among each query's `count` nearest.

    A matrix product gives the squared distances minus the query's squared norm. This can lose precision, so
    vectors within rounding error of the top-k cutoff are kept, and all eligible vectors are kept on overflow.
    """
    if len(vectors) <= count:
        return is_eligible
    float_info = np.finfo(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        estimates = np.where(
            is_eligible, squared_norms - 2 * queries @ vectors.T, np.inf
        )
        error_bounds = (
            8
            * (vectors.shape[1] + 4)
            * (_compute_squared_norms(queries) + squared_norms.max())
            * float_info.eps
            + float_info.tiny
        )
        cutoffs = np.partition(estimates, count - 1)[:, count - 1] + error_bounds
    return is_eligible & ~(estimates > cutoffs[:, None])


def _find_nearest(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    spans: np.ndarray,
    count: int,
) -> Iterator[tuple]:
    """Yield query ids, vector ids and exact distances for the `count` nearest in each query's [start, end) span."""
    squared_norms = _compute_squared_norms(vectors)
    order = np.lexsort(spans.T)
    for block_start in range(0, len(order), _QUERIES_PER_BLOCK):
        block = order[block_start : block_start + _QUERIES_PER_BLOCK]
        block_queries, starts, ends = queries[block], spans[block, :1], spans[block, 1:]
        low, high = starts.min(), ends.max()
        positions = np.arange(low, high)
        is_eligible = (
            (starts <= positions)
            & (positions < ends)
            & (ids[low:high] != query_ids[block, None])
        )
        candidate_mask = _select_candidates(
            block_queries,
            vectors[low:high],
            squared_norms[low:high],
            is_eligible,
            count,
        )
        query_indices, columns = np.unravel_index(
            np.flatnonzero(candidate_mask), candidate_mask.shape
        )
        vector_indices = positions[columns]
        # Duplicate vectors can produce many candidates, so compute distances one page at a time.
        pages = (
            slice(start, start + PAGE_ROWS)
            for start in range(0, len(vector_indices) + 1, PAGE_ROWS)
        )
        distances = np.sqrt(
            np.concatenate(
                [
                    _compute_squared_norms(
                        vectors[vector_indices[page]]
                        - block_queries[query_indices[page]]
                    )
                    for page in pages
                ]
            )
        )
        top_k = np.lexsort((ids[vector_indices], distances, query_indices))[
            ranges(0, np.bincount(query_indices)) < count
        ]
        yield query_ids[block[query_indices[top_k]]], ids[
            vector_indices[top_k]
        ], distances[top_k]


def _to_pair_batch(neighbours: Iterable[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*neighbours)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(pairs: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _calibrate_window(
    vectors: DataFrame,
    queries: DataFrame,
    vector_positions: DataFrame,
    query_positions: DataFrame,
    count: int,
    config: HilbertSearchConfig,
) -> int:
    """Estimate the window for the target recall by exact search on sampled queries, using each neighbour's best curve."""
    sample = _sample_vectors(queries, config.calibration_queries)
    query_matrix = _to_matrix(sample["embedding"].combine_chunks())
    query_ids = sample["vec_id"].to_numpy()

    def run_exact_search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_matrix = _to_matrix(batch["embedding"])
            ids = batch["vec_id"].to_numpy()
            spans = np.tile((0, len(ids)), (len(query_ids), 1))
            yield _to_pair_batch(
                _find_nearest(query_matrix, query_ids, vector_matrix, ids, spans, count)
            )

    ground_truth = _select_top_k(
        vectors.mapInArrow(run_exact_search, _PAIR_SCHEMA), count
    )
    query_positions = query_positions.select(
        F.col("vec_id").alias("query_id"), "curve", F.col("place").alias("origin")
    )
    true_pairs = query_positions.join(F.broadcast(ground_truth), "query_id")
    pair_positions = vector_positions.join(F.broadcast(true_pairs), ["vec_id", "curve"])
    curve_distance = F.greatest(
        F.col("place") - F.col("origin") + 1, F.col("origin") - F.col("place")
    )
    required_windows = [
        row.reach
        for row in pair_positions.groupBy("query_id", "vec_id")
        .agg(F.min(curve_distance).alias("reach"))
        .collect()
    ]
    return max(
        int(
            np.quantile(required_windows or [0], config.target_recall, method="higher")
        ),
        count + 1,
    )


def _find_window_neighbours(
    vectors: DataFrame, queries: DataFrame, window: int, count: int
) -> DataFrame:
    """Find, per page, the nearest vectors in the window around each query's position. Queries are batched per page."""

    def search_page(page_vectors: pa.Table, page_queries: pa.Table) -> pa.Table:
        if not (len(page_vectors) and len(page_queries)):
            return pa.table(
                {"query_id": np.arange(0), "vec_id": np.arange(0), "score": np.zeros(0)}
            )
        page_vectors = page_vectors.sort_by("place")
        query_positions = page_queries["place"].to_numpy()
        vector_matrix = _to_matrix(page_vectors["embedding"].combine_chunks())
        ids = page_vectors["vec_id"].to_numpy()
        spans = np.searchsorted(
            page_vectors["place"].to_numpy(),
            query_positions[:, None] + (-window, window),
        )
        query_matrix = _to_matrix(page_queries["embedding"].combine_chunks())
        query_ids = page_queries["vec_id"].to_numpy()
        return pa.Table.from_batches(
            [
                _to_pair_batch(
                    _find_nearest(
                        query_matrix, query_ids, vector_matrix, ids, spans, count
                    )
                )
            ]
        )

    first_page, current_page, last_page = (
        F.floor((F.col("place") + offset) / PAGE_ROWS)
        for offset in (-window, 0, window - 1)
    )
    tile_columns = {
        "batch": F.floor(F.col("turn") / PAGE_ROWS),
        "page": F.explode(F.sequence(first_page, last_page)),
    }
    group_keys = ["curve", "page", "batch"]
    tiles = checkpoint_and_compact(
        queries.withColumns(tile_columns).select(*group_keys).distinct()
    )
    tiled_vectors = vectors.withColumn("page", current_page).join(
        broadcast_if_small(tiles), ["curve", "page"]
    )
    # Both sides derive from the same positions DataFrame, so alias the columns to avoid ambiguous references.
    columns = [
        F.col(name).alias(name)
        for name in (*group_keys, "vec_id", "place", "embedding")
    ]
    tiled_vectors, tiled_queries = (
        df.select(columns).groupBy(*group_keys)
        for df in (tiled_vectors, queries.withColumns(tile_columns))
    )
    return tiled_vectors.cogroup(tiled_queries).applyInArrow(search_page, _PAIR_SCHEMA)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    config: HilbertSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return each query's `count` approximate nearest neighbours as `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the double-precision Euclidean distance, ties
    go to the smaller id, and a query never matches its own id. Rows are dropped if the id is null or if the
    vector is null, all zeros, not of the most common length, or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    vectors, queries = (
        _deduplicate_vectors(
            _filter_valid_vectors(df), most_common.length if most_common else 0
        )
        for df in (vectors, queries)
    )
    if queries.isEmpty():
        return _select_top_k(create_empty_df(vectors.sparkSession, _PAIR_SCHEMA), count)

    sample = _to_matrix(
        _sample_vectors(vectors, config.fit_vectors)["embedding"].combine_chunks()
    )
    points = vectors.withColumn("is_indexed", F.lit(True)).union(
        queries.withColumn("is_indexed", F.lit(False))
    )
    positions = _assign_curve_positions(_with_hilbert_keys(points, sample, config))
    vector_positions = positions.filter("is_indexed")
    query_positions = checkpoint_and_compact(
        _join_curve_positions(queries, positions.filter(~F.col("is_indexed")))
    )
    window = config.window or _calibrate_window(
        vectors, queries, vector_positions, query_positions, count, config
    )
    pairs = _find_window_neighbours(
        _join_curve_positions(vectors, vector_positions), query_positions, window, count
    ).repartition("query_id")
    return _select_top_k(
        pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), count
    )
