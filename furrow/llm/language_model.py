"""Score texts with count-based language models fitted on a whole corpus and stored as DataFrames.

Both models lowercase ASCII letters and append an end-of-text marker, so empty texts also get a score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.block_lookup import TokenLookup, count_tokens, sum_over_tokens
from furrow.llm.frames import checkpoint_and_compact
from furrow.llm.kernels.context_tree import (
    TreeLevel,
    get_binary_decisions,
    outcome_probability,
    build_weighted_level,
    build_ancestor_levels,
)
from furrow.llm.kernels.text import TokenizedTexts, read_sliding_uint64, to_utf8_buffer
from furrow.session import get_shuffle_partitions

CONTEXT_BYTES = 4
GRAMS_PER_TASK = 200_000

# Pads the context before a text and marks its end. This byte never occurs in valid UTF-8.
BOUNDARY_BYTE = 0xFF

# Nodes with this many bytes of context are the roots of subtrees that are weighted independently.
_SUBTREE_DEPTH = 2


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract the n-gram for every byte and end marker. A text's leading padding also ends the previous text."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    padded = np.insert(data, np.repeat(offsets, depth), BOUNDARY_BYTE)
    text_indices = np.arange(len(offsets))
    padding_positions = (offsets + depth * text_indices)[1:, None] - np.arange(1, depth)
    ngrams = np.delete(
        read_sliding_uint64(padded)[:-depth] & np.uint64(256 ** (depth + 1) - 1),
        padding_positions.ravel(),
    )
    return ngrams.view(np.int64), offsets + text_indices


def _extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    return words.hashes().view(np.int64), words.bounds


def _build_subtree_levels(
    counts: pa.Table, depth: int, bit_index: int
) -> list[TreeLevel]:
    nodes, outcomes = get_binary_decisions(counts["key"].to_numpy(), depth, bit_index)
    frequencies = counts["count"].to_numpy()
    return build_ancestor_levels(
        build_weighted_level(
            nodes, frequencies * (1 - outcomes), frequencies * outcomes
        ),
        depth - _SUBTREE_DEPTH,
    )


def _shard_by_subtree(ngrams: DataFrame, depth: int, num_shards: int) -> DataFrame:
    subtree_key = F.shiftright("key", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        256**_SUBTREE_DEPTH - 1
    )
    return ngrams.withColumn("shard", F.pmod(F.xxhash64(subtree_key), num_shards))


@dataclass(frozen=True)
class ContextTreeModel:
    """A byte-level model that uses context-tree weighting to mix estimates for context lengths 0 to `depth`.

    counts: every n-gram in the training texts, as `key`, with its `count`. Nothing is pruned.
    crown: the top tree levels, whose nodes have fewer than two bytes of context (at most 255 * 257 nodes).
    """

    depth: int
    counts: DataFrame
    shards: int
    crown: list[TreeLevel]

    @classmethod
    def fit(cls, documents: DataFrame, depth: int = CONTEXT_BYTES) -> ContextTreeModel:
        """Fit the model by counting n-grams in all documents. With an empty corpus, every byte costs 8 bits."""
        if not _SUBTREE_DEPTH <= depth <= 6:
            raise ValueError("depth must be from 2 to 6")
        counts = checkpoint_and_compact(
            count_tokens(documents, partial(_extract_ngrams, depth=depth))
        )
        num_shards = max(
            get_shuffle_partitions(documents.sparkSession),
            counts.count() // GRAMS_PER_TASK,
        )

        def compute_subtree_roots(shard: pa.Table) -> pa.Table:
            levels = [
                _build_subtree_levels(shard, depth, bit_index)[-1]
                for bit_index in range(8)
            ]
            columns = [np.concatenate(column) for column in zip(*levels)]
            return pa.table(
                [columns[0] >> 8, *columns[1:4]],
                ["parent", "zeros", "ones", "log_weighted"],
            )

        subtrees = _shard_by_subtree(counts, depth, num_shards).groupBy("shard")
        subtree_roots = subtrees.applyInArrow(
            compute_subtree_roots,
            "parent long, zeros double, ones double, log_weighted double",
        )
        parents = (
            subtree_roots.groupBy("parent")
            .sum("zeros", "ones", "log_weighted")
            .toArrow()
        )
        top_levels = build_ancestor_levels(
            build_weighted_level(*(column.to_numpy() for column in parents.columns)),
            _SUBTREE_DEPTH - 1,
        )
        return cls(depth, counts, num_shards, top_levels)

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """For each distinct n-gram `key`, seen or unseen, return its last byte's code length in bits as `value`."""
        depth, top_levels = self.depth, self.crown

        def compute_code_lengths(counts: pa.Table, query_ngrams: pa.Table) -> pa.Table:
            keys = query_ngrams["key"].to_numpy()
            bits = np.zeros(len(query_ngrams))
            for bit_index in range(8 if len(keys) else 0):
                levels = _build_subtree_levels(counts, depth, bit_index) + top_levels
                bits -= np.log2(
                    outcome_probability(
                        levels, *get_binary_decisions(keys, depth, bit_index)
                    )
                )
            return pa.table({"key": keys, "value": bits})

        train_counts, query_ngrams = (
            _shard_by_subtree(df, depth, self.shards)
            for df in (self.counts, ngrams.distinct())
        )
        return (
            train_counts.groupBy("shard")
            .cogroup(query_ngrams.groupBy("shard"))
            .applyInArrow(compute_code_lengths, "key long, value double")
        )

    @property
    def lookup(self) -> TokenLookup:
        """A token lookup whose values sum to a text's code length in bits."""
        return TokenLookup(
            partial(_extract_ngrams, depth=self.depth), self.code_lengths
        )


@dataclass(frozen=True)
class UnigramModel:
    """A baseline unigram model with add-one smoothing. Words are identified by 64-bit hashes.

    texts: the number of training texts, which is also the count of the end marker.
    tokens, vocabulary: the total and distinct training token counts, including the end marker.
    """

    counts: DataFrame
    texts: int
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, documents: DataFrame) -> UnigramModel:
        """Fit the model by counting words in all documents."""
        counts = checkpoint_and_compact(count_tokens(documents, _extract_word_keys))
        num_texts = documents.count()
        num_words, num_distinct_words = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(
            counts,
            num_texts,
            (num_words or 0) + num_texts,
            num_distinct_words + (num_texts > 0),
        )

    @property
    def lookup(self) -> TokenLookup:
        """A token lookup for summing log10(count + 1) over a text's words."""
        return TokenLookup(
            _extract_word_keys,
            lambda _: self.counts.select(
                "key", F.log10(F.col("count") + 1).alias("value")
            ),
        )


def score_texts(
    documents: DataFrame, model: ContextTreeModel, baseline: UnigramModel | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `score` (log10 probability) and `bits_per_byte`, counting the end marker.

    A baseline adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and its log10 `base_score`.
    """
    sums = sum_over_tokens(
        documents,
        {"bytes": model.lookup} | ({"words": baseline.lookup} if baseline else {}),
    )
    columns = {}
    if baseline:
        log_total = math.log10(baseline.tokens + baseline.vocabulary + 1)
        columns = {
            "n_tokens": F.col("words.tokens") + 1,
            "n_known": F.col("words.found") + int(baseline.texts > 0),
            "train_tokens": F.lit(baseline.tokens).cast("long"),
        }
        columns["base_score"] = (
            F.col("words.total")
            + math.log10(baseline.texts + 1)
            - columns["n_tokens"] * log_total
        )
    columns["score"] = -math.log10(2) * F.col("bytes.total")
    columns["bits_per_byte"] = F.col("bytes.total") / F.col("bytes.tokens")
    return sums.withColumns(columns).select("doc_id", *columns)
