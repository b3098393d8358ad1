"""Tests for finding a passage's source among earlier documents that contain it. All texts and tokens are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.llm import substring_dedup
from furrow.llm.kernels.arrays import mix64
from furrow.llm.kernels.compact_windows import find_similar_ranges
from furrow.llm.kernels.holders import InvertedTokenIndex
from tests.llm.corpora import random_text, random_words
from tests.llm.test_substring_dedup import get_duplicate_spans


def make_near_duplicates(seed, alphabet_size, count):
    """Yield variants of one sequence with tokens randomly replaced, deleted and duplicated."""
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, alphabet_size, 40)
    for _ in range(count):
        edited = np.where(
            rng.random(40) < 0.1, rng.integers(0, alphabet_size + 20, 40), tokens
        )
        yield mix64(
            np.repeat(edited, rng.choice(3, 40, p=[0.05, 0.9, 0.05])).astype(np.uint64)
        )


@pytest.mark.parametrize("alphabet", [3, 20, 10_000])
def test_index_returns_every_source_with_a_similar_range(alphabet):
    sequences = list(make_near_duplicates(0, alphabet, 30))
    width = 12
    index = InvertedTokenIndex(sequences, width, 0.8)
    for target, tokens in enumerate(sequences):
        similar_sources = {
            source
            for source in range(target)
            if find_similar_ranges(tokens, sequences[source], width, 0.8)
        }
        min_end_positions = np.arange(len(tokens)) + width - 1
        assert similar_sources <= {
            source
            for source, _, _ in index.sources(target, target, min_end_positions.copy)
        }


def test_templated_texts_below_similarity_threshold_are_not_fetched_pairwise(
    spark, monkeypatch
):
    words = random_words(0, 80)
    original_fetch = substring_dedup._with_source_shingles
    candidate_counts = []

    def count_and_fetch(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_fetch(candidates, *args)

    monkeypatch.setattr(substring_dedup, "_with_source_shingles", count_and_fetch)
    texts = [
        (n, " ".join([*words[:36], *random_words(1000 + n, 8), *words[44:]]))
        for n in range(30)
    ]
    assert get_duplicate_spans(spark, texts) == {}
    assert sum(candidate_counts) <= 2 * len(texts)


def test_finds_source_across_split_candidate_group_or_in_shorter_repetition(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_PART_SHINGLES", 500)
    passages = random_text(0, 45), random_text(1, 45), random_text(2, 60)
    texts = [
        (
            n,
            f"{random_text(1000 + n, 10)} {passages[n % 2]} {random_text(2000 + n, 10)}",
        )
        for n in range(100)
    ]
    texts += [(n, f"{passages[0]} name{n} {passages[1]}") for n in (100, 101)]
    texts += [
        (n, f"{passages[2]} {'again ' * 5}{random_text(3, 60)}") for n in (200, 201)
    ]
    texts += [(202, "again " * 80)]
    assert get_duplicate_spans(spark, texts) == {
        101: [(0, 91)],
        201: [(0, 125)],
        202: [(0, 80)],
    }
