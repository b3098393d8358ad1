from __future__ import annotations

from unittest import mock

import numpy as np

from furrow.llm.kernels.arrays import mix64
from furrow.llm.kernels.compact_windows import find_similar_ranges
from furrow.llm.kernels.text import hash_shingles


def repeated_word_shingles(words, repeats):
    """Return the shingle hashes of a synthetic text in which each word occurs `repeats` times in a row."""
    return hash_shingles(mix64(np.repeat(words, repeats).astype(np.uint64)), 5)[:-4]


def test_finds_ranges_in_repetitive_text_without_sorting_each_range():
    words = np.arange(1, 9)
    with mock.patch.object(np, "sort", wraps=np.sort) as sort_spy:
        similar_ranges = find_similar_ranges(
            repeated_word_shingles(words, 60),
            repeated_word_shingles(words[::-1], 10),
            46,
            0.8,
        )
    assert similar_ranges == [(60 * n, 60 * n + 55) for n in range(8)]
    assert sort_spy.call_count <= 3
