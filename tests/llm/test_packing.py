from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from furrow.llm import packing
from furrow.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from furrow.llm.queries import packed_pieces
from tests.llm.corpora import (
    CORPORA,
    to_multiset,
    get_corpus,
    make_documents_df,
    random_text,
    split_words,
)


def validate_and_group_sequences(rows, capacity):
    """Group non-empty pieces by sequence in offset order, checking offsets, capacity and source/cluster uniqueness."""
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.offset
    ):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.n_tokens for piece in pieces), initial=0
        )
        assert [
            piece.offset for piece in pieces
        ] == offsets and total_tokens <= capacity
        for column in ("source", "cluster"):
            values = [piece[column] for piece in pieces if piece[column] is not None]
            assert len(set(values)) == len(values)
    return sequences


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 100)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", CORPORA)
def test_packs_all_text_exactly_once_with_skewed_source(
    spark, typical, small_shards, name
):
    texts = get_corpus(name, typical)
    skewed_source = F.when(F.col("doc_id") % 3 == 0, -1).otherwise(
        F.nullif(F.col("doc_id") % 11, F.lit(1))
    )
    rows = pack_documents(
        make_documents_df(spark, texts).withColumn("source", skewed_source),
        capacity=300,
    ).collect()
    validate_and_group_sequences(rows, 300)
    assert all(row.n_tokens == len(split_words(row.text)) for row in rows)
    assert all((row.sequence_id is None) == (row.n_tokens == 0) for row in rows)
    remaining_text = defaultdict(str)
    for row in sorted((row for row in rows if row.piece), key=lambda row: row.piece):
        remaining_text[row.doc_id] += row.text
    reassembled = [
        (row.doc_id, row.text + remaining_text[row.doc_id])
        for row in rows
        if not row.piece
    ]
    assert to_multiset(reassembled) == to_multiset(
        (doc_id, text or "") for doc_id, text in texts
    )
    assert len(rows) == sum(
        max(-(-len(split_words(text)) // 300), 1) for _, text in texts
    )


def test_sequences_are_nearly_full_and_assemble_in_order(spark, typical):
    pieces_df = packed_pieces(spark, typical)
    rows = pieces_df.collect()
    sequences = validate_and_group_sequences(rows, 1024)
    max_pieces_per_source = max(to_multiset([row.source] for row in rows).values())
    assert len(sequences) <= 1.15 * max(
        sum(row.n_tokens for row in rows) / 1024, max_pieces_per_source
    )
    assembled = {
        row.sequence_id: row.text
        for row in assemble_sequences(pieces_df, "|").collect()
    }
    assert assembled == {
        sequence_id: "|".join(piece.text for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_packs_duplicates_into_separate_sequences(spark):
    rows = [
        (1, "a b", "x", "g"),
        (2, "A  b", "y", None),
        (3, "c", "z", "g"),
        (4, "d", "w", "g"),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string, family string"
    )
    assert (
        len(validate_and_group_sequences(pack_documents(documents_df).collect(), 1024))
        == 2
    )
    assert (
        len(
            validate_and_group_sequences(
                pack_documents(documents_df, cluster="family").collect(), 1024
            )
        )
        == 3
    )


def test_job_separates_near_duplicates_with_null_or_repeated_ids(spark, tmp_path):
    texts = [
        (1, f"{random_text(0, 500)} one"),
        (None, f"{random_text(0, 500)} two"),
        (1, random_text(1, 9)),
        (None, random_text(2, 9)),
    ]
    rows = [(doc_id, text, f"source{n}") for n, (doc_id, text) in enumerate(texts)]
    documents_df = spark.createDataFrame(
        [*rows, rows[-1]], "doc_id long, text string, source string"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = packed_pieces(spark, str(tmp_path)).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.source) for row in pieces
    ) == to_multiset([*rows, rows[-1]])
    assert len({row.sequence_id for row in pieces if row.n_tokens > 500}) == 2
    assert len({row.cluster for row in pieces}) == 3


def test_best_fit_matches_brute_force():
    rng = random.Random(0)
    sources = [None, 0, 0, 1, 2, 3]
    clusters = [None, *range(70)]
    items = [
        (rng.randint(1, 60), rng.choice(sources), rng.choice(clusters))
        for _ in range(500)
    ]
    bins, expected = [], []
    for item in items:

        def fits(bin_items):
            has_conflict = any(
                item[i] is not None and item[i] == other[i]
                for other in bin_items
                for i in (1, 2)
            )
            return (
                not has_conflict
                and sum(other[0] for other in bin_items) + item[0] <= 100
            )

        candidates = [
            (bin_id, sum(other[0] for other in bin_items))
            for bin_id, bin_items in enumerate(bins)
            if fits(bin_items)
        ]
        expected.append(
            max(candidates, key=lambda candidate: candidate[1], default=(len(bins), 0))
        )
        bins += [] if candidates else [[]]
        bins[expected[-1][0]].append(item)
    assert pack_best_fit(*zip(*items), 100) == expected
