from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from furrow.llm import neighbours
from furrow.llm.kernels.hilbert import compute_hilbert_keys
from furrow.llm.neighbours import HilbertSearchConfig, find_nearest_neighbours
from furrow.llm.queries import embedding_neighbours
from tests.llm.corpora import read_rows
from tests.support.compare import get_physical_plan


def exact_neighbours(vectors, queries):
    for query_id, query in queries:
        ranked = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked[:10], 1)
        )


def run_neighbour_search(spark, vectors, query_stride, **settings):
    schema = "vec_id long, embedding array<double>, score int, place int"
    vectors_df = spark.createDataFrame([(*row, 0, 0) for row in vectors], schema)
    queries_df = vectors_df.filter(f"vec_id % {query_stride} = 0")
    return sorted(
        find_nearest_neighbours(
            vectors_df, queries_df, 10, HilbertSearchConfig(**settings)
        ).collect()
    )


def compute_recall(rows, vectors):
    by_id = dict(vectors)
    assert all(
        row.score
        == pytest.approx(math.dist(by_id[row.query_id], by_id[row.vec_id]), abs=1e-12)
        for row in rows
    )
    ground_truth = sorted(
        exact_neighbours(vectors, [row for row in vectors if row[0] % 100 == 0])
    )
    assert [
        row[:2] for row in sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    ] == [row[:2] for row in ground_truth]
    return len({row[::2] for row in rows} & {row[::2] for row in ground_truth}) / len(
        ground_truth
    )


def test_embedding_neighbours_has_high_recall(spark, large):
    vectors = read_rows(large, "embeddings", "vec_id", "embedding")
    assert compute_recall(embedding_neighbours(spark, large).collect(), vectors) >= 0.9


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(150, 32))[
        rng.integers(150, size=6000)
    ] + 0.1 * rng.normal(size=(6000, 32))
    vectors = list(enumerate(points.tolist()))
    assert (
        compute_recall(run_neighbour_search(spark, vectors, 100, window=20), vectors)
        >= 0.95
    )


@pytest.fixture
def small_pages(monkeypatch):
    monkeypatch.setattr(neighbours, "PAGE_ROWS", 8)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", ["few", "crowd", "one", "none"])
def test_handles_invalid_vectors_duplicates_and_ties(spark, small_pages, name):
    sample = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [1.0, 0.0]),
        (-2, [5.0, 5.0]),
    ]
    valid_rows = {
        "few": sample,
        "crowd": [(n, [1.0, 2.0]) for n in range(100)],
        "one": sample[:1],
        "none": [],
    }[name]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    edge_cases = [
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 1000),
        *valid_rows[:1],
        *([(2000, [1.0] * 3)] if valid_rows else []),
    ]
    rows = run_neighbour_search(spark, valid_rows + edge_cases, 2)
    expected = sorted(
        exact_neighbours(valid_rows, [row for row in valid_rows if row[0] % 2 == 0])
    )
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.score for row in rows] == pytest.approx([row[3] for row in expected])


@pytest.mark.usefixtures("small_pages", "as_if_huge")
def test_joins_curve_positions_to_vectors_without_collect_list(spark):
    vectors = list(enumerate(np.random.default_rng(0).normal(size=(40, 3)).tolist()))
    vectors_df = spark.createDataFrame(
        [*vectors, *vectors[:5], (None, [1.0] * 3), (0, None)], ["vec_id", "embedding"]
    )
    result = find_nearest_neighbours(
        vectors_df, vectors_df, 10, HilbertSearchConfig(window=40)
    )
    assert "collect_list" not in get_physical_plan(result)
    assert sorted(row[:3] for row in result.collect()) == [
        row[:3] for row in exact_neighbours(vectors, vectors)
    ]


@pytest.mark.parametrize(
    ("scale", "offset"),
    [(1, 0), (0, 1), (1e-7, 1), (1, 1e9), (1e-162, 0), (3e153, 0), (1e200, 0)],
)
def test_candidate_selection_is_robust_to_ties_rounding_and_overflow(
    small_pages, scale, offset
):
    rng = np.random.default_rng(0)
    vectors = offset + scale * rng.normal(size=(300, 5)).round(1)
    ids = rng.permutation(300)
    spans = np.array(
        [(0, 300)] * 20 + [(i, 3 * i) for i in range(28)] + [(7, 7)] * 2 + [(0, 0)] * 20
    )
    expected = []
    for query, query_id, (start, end) in zip(vectors, ids, spans):
        distances = np.sqrt(np.einsum("ij,ij->i", vectors - query, vectors - query))
        ranked = sorted(
            (distances[i], ids[i]) for i in range(start, end) if ids[i] != query_id
        )
        expected += [(query_id, vec_id, distance) for distance, vec_id in ranked[:10]]
    result = neighbours._find_nearest(vectors[:70], ids[:70], vectors, ids, spans, 10)
    assert sorted(row for block in result for row in zip(*block)) == sorted(expected)


def test_candidate_selection_prunes_to_top_k():
    vectors = np.random.default_rng(0).normal(size=(1000, 64))
    eligible = np.ones((16, 1000), bool)
    candidate_mask = neighbours._select_candidates(
        vectors[:16], vectors, (vectors**2).sum(axis=1), eligible, 10
    )
    assert candidate_mask.sum(axis=1).tolist() == [10] * 16


@pytest.mark.parametrize(("dimensions", "side"), [(1, 256), (2, 256), (3, 16), (6, 4)])
def test_consecutive_hilbert_cells_are_adjacent(dimensions, side):
    cells = np.array(list(product(range(side), repeat=dimensions)))
    sorted_cells = cells[np.lexsort(compute_hilbert_keys(cells).T[::-1])]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
