from __future__ import annotations

import random

import numpy as np
import pytest

from furrow.llm.kernels.arrays import mix64, ranges
from furrow.llm.kernels.compact_windows import (
    build_compact_windows,
    compute_tie_breakers,
)
from furrow.llm.substring_dedup import (
    PassageSearchConfig,
    remove_repeated_passages,
    build_passage_report,
)
from tests.llm.corpora import (
    CORPORA,
    assert_retained_documents,
    to_multiset,
    get_corpus,
    make_documents_df,
    random_text,
    random_words,
    split_words,
)


def first_doc_id_by_shingle(texts, shingle_size):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), key=lambda row: -row[0]
    ):
        words = split_words(text)
        first_doc_ids.update(
            (hash(tuple(words[i : i + shingle_size])), doc_id)
            for i in range(len(words) - shingle_size + 1)
        )
    return first_doc_ids


def duplicate_word_positions(doc_id, words, first_doc_ids, shingle_size):
    """Return the word positions covered by shingles that also occur in a document with a lower ID."""
    starts = range(len(words) - shingle_size + 1) if doc_id is not None else ()
    duplicate_starts = (
        i
        for i in starts
        if first_doc_ids[hash(tuple(words[i : i + shingle_size]))] < doc_id
    )
    return {
        position
        for start in duplicate_starts
        for position in range(start, start + shingle_size)
    }


def removed_words(row):
    return {
        position
        for passage in row.passages
        for position in range(passage.first_word, passage.end_word)
    }


def boilerplate_corpus():
    """Build a corpus of documents that combine shared boilerplate lines.

    Each line first appears on its own, so the earliest document containing any of a passage's
    MinHash values is not the source of that passage.
    """
    lines = [random_text(100 + n, 45) for n in range(12)]
    texts = [
        f"{random_text(200 + n, 30)} {line} {random_text(300 + n, 30)}"
        for n, line in enumerate(lines)
    ]
    rng = random.Random(0)
    texts += [
        f"{random_text(400 + n, 10)} {' '.join(rng.sample(lines, 2))} {random_text(600 + n, 10)}"
        for n in range(150)
    ]
    return list(enumerate(texts))


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", [*CORPORA, "boilerplate"])
def test_removes_all_exact_duplicate_passages_with_high_precision(spark, typical, name):
    texts = boilerplate_corpus() if name == "boilerplate" else get_corpus(name, typical)
    rows = build_passage_report(make_documents_df(spark, texts)).collect()
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        [doc_id] for doc_id, _ in texts
    )
    passage_index = first_doc_id_by_shingle(texts, 50)
    shingle_index = first_doc_id_by_shingle(texts, 5)
    for doc_id, text in texts:
        words = split_words(text)

        def matches_input_text(row):
            removed_positions = removed_words(row)
            return split_words(row.text) == [
                word for i, word in enumerate(words) if i not in removed_positions
            ]

        row = next(
            row for row in rows if row.doc_id == doc_id and matches_input_text(row)
        )
        removed_positions = removed_words(row)
        assert row.removed_words == len(removed_positions) and (
            removed_positions or row.text == text
        )
        assert (
            duplicate_word_positions(doc_id, words, passage_index, 50)
            <= removed_positions
        )
        assert len(
            removed_positions
            & duplicate_word_positions(doc_id, words, shingle_index, 5)
        ) >= 0.9 * len(removed_positions)
        assert all(
            span.source_id < doc_id and span.end_word - span.first_word >= 50
            for span in row.passages
        )


def test_detects_near_duplicates_and_ignores_short_or_heavily_edited_passages(spark):
    texts = []
    for n in range(100):
        words = random_words(n, 50)
        variants = {
            0: words,
            1000: [*words[:25], "edited", *words[26:]],
            2000: words[:49],
            3000: [word if i % 12 else f"other{n}" for i, word in enumerate(words)],
        }
        for base_id, passage in variants.items():
            texts.append(
                (
                    base_id + n,
                    " ".join(
                        [
                            random_text(10_000 + base_id + n, 40),
                            *passage,
                            random_text(20_000 + base_id + n, 40),
                        ]
                    ),
                )
            )
    spans_by_doc = {
        row.doc_id: row.passages
        for row in build_passage_report(make_documents_df(spark, texts)).collect()
        if row.passages
    }
    assert len(spans_by_doc) >= 94
    assert all(
        [tuple(span) for span in spans] == [(40, 90, doc_id - 1000)]
        for doc_id, spans in spans_by_doc.items()
    )


def get_duplicate_spans(spark, texts):
    rows = build_passage_report(make_documents_df(spark, texts)).collect()
    return {
        row.doc_id: [(span.first_word, span.end_word) for span in row.passages]
        for row in rows
        if row.passages
    }


def test_removes_entire_passage_when_only_full_span_is_similar(spark):
    # (passage length, words deleted from the middle, words inserted). The last edit is too large to match.
    edits = [(80, 2, 2), (100, 4, 4), (90, 0, 6), (96, 6, 0), (80, 8, 8)]
    texts, expected = [], {}
    for n in range(100):
        length, num_deleted, num_inserted = edit = edits[n % len(edits)]
        words = random_words(n, length)
        edit_start = (length - num_deleted) // 2
        edited = [
            *words[:edit_start],
            *random_words(500 + n, num_inserted),
            *words[edit_start + num_deleted :],
        ]
        for doc_id, passage in ((n, words), (1000 + n, edited)):
            texts.append(
                (
                    doc_id,
                    " ".join(
                        [
                            random_text(10_000 + doc_id, 70),
                            *passage,
                            random_text(20_000 + doc_id, 70),
                        ]
                    ),
                )
            )
        if edit != edits[-1]:
            expected[1000 + n] = [(70, 70 + len(edited))]
    assert get_duplicate_spans(spark, texts) == expected


def test_removes_edited_boilerplate_whose_lines_first_appear_separately(spark):
    texts = []
    for n in range(40):
        words = random_words(n, 90)
        variants = words[:45], words[45:], words, [*words[:45], "edited", *words[46:]]
        for doc_id, passage in zip(range(n, 4000, 1000), variants):
            texts.append(
                (
                    doc_id,
                    " ".join(
                        [
                            random_text(10_000 + doc_id, 10),
                            *passage,
                            random_text(20_000 + doc_id, 10),
                        ]
                    ),
                )
            )
    assert get_duplicate_spans(spark, texts) == {
        3000 + n: [(10, 100)] for n in range(40)
    }


def test_removes_chained_near_duplicates_that_diverge_from_original(spark):
    texts = []
    for n in range(20):
        words = random_words(n, 60)
        for doc_id, edit_position in zip(range(n, 5000, 1000), (30, 20, 40, 12, 48)):
            texts.append(
                (
                    doc_id,
                    " ".join(
                        [
                            random_text(10_000 + doc_id, 10),
                            *words,
                            random_text(20_000 + doc_id, 10),
                        ]
                    ),
                )
            )
            words[edit_position] = f"edit{doc_id}"
    assert get_duplicate_spans(spark, texts) == {
        doc_id: [(10, 70)] for doc_id, _ in texts if doc_id >= 1000
    }


def test_finds_source_document_among_many_partial_matches(spark, as_if_huge):
    lines = random_text(0, 45), random_text(1, 45)
    texts = [
        (n, f"{random_text(1000 + n, 10)} {lines[n % 2]} {random_text(2000 + n, 10)}")
        for n in range(600)
    ]
    texts += [(n, f"{lines[0]} name{n} {lines[1]}") for n in range(600, 700)]
    assert get_duplicate_spans(spark, texts) == {n: [(0, 91)] for n in range(601, 700)}


def test_keeps_only_first_occurrence_of_frequent_passage(spark, as_if_huge):
    passage = random_text(0, 60)
    texts = [
        (n, f" {random_text(n, 9)}\n{passage}\n{random_text(1000 + n, 9)}")
        for n in range(1, 300)
    ]
    deduplicated_texts = [
        (n, text.replace(f"{passage}\n", "")) for n, text in texts[1:]
    ]
    documents_df = make_documents_df(spark, [*texts, (400, passage), (401, None)])
    assert_retained_documents(
        remove_repeated_passages(documents_df),
        [texts[0], *deduplicated_texts, (401, None)],
    )


@pytest.mark.parametrize("alphabet", [1, 3, 10_000])
def test_each_span_maps_to_one_compact_window_with_its_min_hash(alphabet):
    lengths, width = np.array([0, 7, 8, 300, 2000]), 8
    starts = np.cumsum(lengths) - lengths
    hashes = mix64(
        np.random.default_rng(0)
        .integers(1, alphabet + 1, lengths.sum())
        .astype(np.uint64)
    )
    windows = build_compact_windows(
        hashes, compute_tie_breakers(ranges(0, lengths)), starts, lengths, width
    ).T
    actual = [
        (starts[doc] + i, hashes[starts[doc] + min_pos])
        for doc, min_pos, first, last in windows
        for i in range(first, last + 1)
    ]
    span_starts = ranges(starts, np.maximum(lengths - width + 1, 0))
    assert sorted(actual) == [(i, hashes[i : i + width].min()) for i in span_starts]
    assert len(windows) < 2.5 * lengths.sum() / width


def test_config_rejects_agreeing_hashes_above_hash_count():
    with pytest.raises(ValueError, match="agreeing_hashes"):
        PassageSearchConfig(hashes=2, agreeing_hashes=3)
