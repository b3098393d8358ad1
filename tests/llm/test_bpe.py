from __future__ import annotations

import hashlib
import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from furrow.llm.bpe import BpeTokenizer
from furrow.llm.kernels.token_automaton import TokenAutomaton
from furrow.llm.queries import token_digests
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_texts,
    read_rows,
)


def vocabulary_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def encode_with_reference_tokenizer(filename, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(filename))
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_token_digests_match_reference_tokenizer(spark, typical):
    texts = read_rows(typical, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, count, ids, decoded in encode_with_reference_tokenizer(
            "word_bpe_49k.json", texts
        )
    ]
    assert to_multiset(token_digests(spark, typical).collect()) == to_multiset(expected)


@pytest.mark.side_by_side("name")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_matches_reference_tokenizer_on_edge_case_and_random_texts(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aeinst AZ  \n\t'.!09",
        "'s",
        "'LL",
        "</w>",
        "<|startoftext|>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += ["\N{COMBINING ACUTE ACCENT}"]

    def random_char():
        return chr(
            rng.choice(
                [
                    rng.randrange(0x250),
                    rng.randrange(0xD800),
                    rng.randrange(0x10000, 0x20000),
                ]
            )
        )

    fuzz_texts = [
        "".join(
            rng.choice(fragments) if rng.random() < 0.8 else random_char()
            for _ in range(60)
        )
        for _ in range(1500)
    ]
    texts = make_edge_case_texts() + list(enumerate(fuzz_texts))
    tokenizer = BpeTokenizer(vocabulary_path(name))
    expected = list(encode_with_reference_tokenizer(name, texts))
    encoded = tokenizer.encode(make_documents_df(spark, texts)).toArrow()
    assert to_multiset(row.values() for row in encoded.to_pylist()) == to_multiset(
        row[:3] for row in expected
    )
    assert to_multiset(
        tokenizer.decode(spark.createDataFrame(encoded)).collect()
    ) == to_multiset(row[::3] for row in expected)


def test_handles_empty_input_nulls_and_unknown_token_ids(spark):
    tokenizer = BpeTokenizer(vocabulary_path("word_bpe_49k.json"))
    assert tokenizer.encode(make_documents_df(spark, [])).collect() == []
    assert tokenizer.encode(
        make_documents_df(spark, [(1, None)]), with_decoded=True
    ).collect() == [(1, 0, b"", "")]
    rows = [(1, None), (2, struct.pack("<3I", 0, 2**32 - 1, 1))]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    assert sorted(tokenizer.decode(encoded.coalesce(1)).collect()) == [
        (1, ""),
        (2, '! "'),
    ]


def apply_merges_naive(word, merges):
    tokens = list(word)
    for merge in merges:
        i = 0
        while i < len(tokens) - 1:
            if tuple(tokens[i : i + 2]) == merge:
                tokens[i : i + 2] = ["".join(merge)]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 14:
        merge = rng.choice(vocab), rng.choice(vocab)
        if len(token := "".join(merge)) <= 5 and token not in vocab:
            vocab.append(token)
            merges.append(merge)
    automaton = TokenAutomaton.compile(
        {token: token_id for token_id, token in enumerate(vocab)}, merges, ""
    )
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    token_ids, offsets = automaton.encode(words)
    encoded = [
        [vocab[token_id] for token_id in token_ids[start:end]]
        for start, end in pairwise(offsets)
    ]
    assert encoded == [apply_merges_naive(word, merges) for word in words]

    canonical_ids = [
        token_id
        for token_id, token in enumerate(vocab)
        if apply_merges_naive(token, merges) == [token]
    ]
    for first, second in product(canonical_ids, repeat=2):
        is_canonical = apply_merges_naive(vocab[first] + vocab[second], merges) == [
            vocab[first],
            vocab[second],
        ]
        assert (
            automaton.has_arc(np.array([first]), np.array([second]))[0] == is_canonical
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before any merge uses it"):
        TokenAutomaton.compile(
            {"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")], ""
        )
