from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from furrow.llm import block_lookup
from furrow.llm.language_model import BOUNDARY_BYTE, ContextTreeModel, score_texts
from furrow.llm.queries import language_model_scores
from tests.llm.corpora import (
    CORPORA,
    get_corpus,
    make_documents_df,
    id_sort_key,
    split_words,
)


def extract_bit_events(text, depth):
    """Yield (preceding bits of the byte, context with the most recent byte first, bit value) for each bit."""
    data = (
        bytes([BOUNDARY_BYTE] * depth)
        + (text or "").encode().lower()
        + bytes([BOUNDARY_BYTE])
    )
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Compute the probability of (context, bit) pairs with the standard context tree weighting (CTW) recursion."""
    kt_estimate = 1.0
    counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (counts[bit] + 0.5) / (counts.total() + 1)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(block_lookup, "BLOCK_BYTES", 16)


@pytest.mark.side_by_side("case")
@pytest.mark.parametrize("case", [(2, True), (4, True), (6, True), (3, False)])
def test_code_lengths_match_reference_ctw(spark, tiny_blocks, case):
    depth, has_training = case
    train_texts = (
        ["abracadabra abracadabra", "Cadabra abba é", "", None, "abba abba abba"]
        if has_training
        else []
    )
    eval_texts = [*train_texts, "abra", "zebra\x00 ÿ\U0001f600"]
    trees = defaultdict(list)
    for prefix, context, bit in (
        event for text in train_texts for event in extract_bit_events(text, depth)
    ):
        trees[prefix].append((context, bit))

    def compute_log_probability(text):
        return sum(
            math.log10(
                weighted_probability([*trees[prefix], (context, bit)])
                / weighted_probability(trees[prefix])
            )
            for prefix, context, bit in extract_bit_events(text, depth)
        )

    model = ContextTreeModel.fit(
        make_documents_df(spark, list(enumerate(train_texts))), depth
    )
    rows = sorted(
        score_texts(
            make_documents_df(spark, list(enumerate(eval_texts))), model
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [compute_log_probability(text) for text in eval_texts]
    )
    assert has_training or {row.bits_per_byte for row in rows} == {8.0}


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CORPORA)
def test_query_matches_unigram_baseline_and_detects_noise(
    spark, typical, tmp_path, name
):
    texts = get_corpus(name, typical)
    noisy_ids = {
        doc_id
        for doc_id, text in texts[:200]
        if name == "typical" and is_held_out(doc_id) and len(text) > 200
    }
    # Shuffle the characters of these texts to simulate noise.
    texts = [
        (
            n,
            (
                "".join(random.Random(n).sample(text, len(text)))
                if n in noisy_ids
                else text
            ),
        )
        for n, text in texts
    ]
    make_documents_df(spark, texts).write.parquet(
        str(tmp_path / name / "documents.parquet")
    )
    rows = language_model_scores(spark, str(tmp_path / name)).collect()

    counts = Counter(
        token
        for n, text in texts
        if not is_held_out(n)
        for token in [*split_words(text), "end"]
    )
    total, expected = counts.total(), []
    for doc_id, text in texts:
        token_counts = [counts[token] for token in [*split_words(text), "end"]]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                base_score,
            )
        )
    rows, expected = (
        sorted(records, key=lambda row: (id_sort_key(row[0]), row[2]))
        for records in (rows, expected)
    )
    assert [row[:5] for row in rows] == [row[:5] for row in expected]
    assert [row.base_score for row in rows] == pytest.approx(
        [row[5] for row in expected]
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    if noisy_ids:
        clean_bpb = sorted(
            row.bits_per_byte
            for row in rows
            if row.held_out and row.doc_id not in noisy_ids
        )
        assert (
            clean_bpb[len(clean_bpb) // 2]
            < 3
            < min(row.bits_per_byte for row in rows if row.doc_id in noisy_ids)
        )
