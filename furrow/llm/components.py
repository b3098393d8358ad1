"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import checkpoint_and_compact
from furrow.operators.joins import join_lookup

LINK_SCHEMA = "node long, root long"

MAX_HELD_LINKS = 1_000_000


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack((nodes, nodes[parent]))[:, parent != np.arange(len(nodes))]


def compute_spanning_edges(batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to about one per node, preserving connectivity and using bounded memory."""
    buffer: list[np.ndarray] = []
    num_buffered = 0
    for edges in batches:
        buffer.append(_contract_to_stars(edges))
        num_buffered += buffer[-1].shape[1]
        if num_buffered > MAX_HELD_LINKS:
            yield pa.record_batch(
                list(_contract_to_stars(np.hstack(buffer))), ["node", "root"]
            )
            buffer, num_buffered = [], 0
    if buffer:
        yield pa.record_batch(
            list(_contract_to_stars(np.hstack(buffer))), ["node", "root"]
        )


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    def sparsify_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return compute_spanning_edges(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return edges.mapInArrow(sparsify_partition, LINK_SCHEMA)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return each node (as `root`) that has multiple parents or both a parent and children, with its smallest parent."""
    as_child = F.struct(F.col("node").alias("root"), F.col("root").alias("parent"))
    as_parent = F.struct("root", F.lit(None).cast("long").alias("parent"))
    by_node = edges.select(F.inline(F.array(as_child, as_parent))).groupBy("root")
    is_unconverged = (F.min("parent") < F.max("parent")) | (
        F.count("parent") < F.count("*")
    )
    nodes = by_node.agg(
        F.min("parent").alias("smallest"), is_unconverged.alias("is_unsettled")
    )
    return nodes.filter(F.col("is_unsettled") & F.col("smallest").isNotNull()).select(
        "root", "smallest"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node in its component. Roots have no row of their own.

    `edges` must have two long columns. Each iteration connects a node's parents and points its children
    to its parent, which halves long paths. Edges are sparsified first and partitioned by their larger
    endpoint, so high-degree nodes do not cause skew on either endpoint.
    """
    edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = checkpoint_and_compact(
            _sparsify_edges(
                _sparsify_edges(edges).repartition("node").sortWithinPartitions("node")
            )
        )
        unconverged = checkpoint_and_compact(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return checkpoint_and_compact(edges.distinct())
        edges = join_lookup(edges, unconverged, ["root"], "left")
        edges = edges.select("node", F.coalesce("smallest", "root").alias("root"))
