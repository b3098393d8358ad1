"""A deterministic automaton that accepts exactly the BPE tokenizations (Berglund, Martens, van der Merwe, 2024).

Arcs are labelled with tokens. All arcs with the same label lead to the same state, which is identified by that
token. Each word matches exactly one path from the start state, and that path is its tokenization.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd

from furrow.llm.kernels.arrays import lengths_to_offsets

Merge = tuple[int, int, int]


def _assign_label_columns(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Assign each token a column so that the tokens forbidden by a merge form one contiguous run.

    After merging u and v, u cannot be followed by v or by any token that this or a later merge builds by
    extending v to the right. Return the columns and the run length for each merge.
    """
    subtree_sizes = [1] * vocab_size
    column_offsets = []
    run_lengths = []
    for left, right, merged in reversed(merges):
        column_offsets.append(subtree_sizes[left])
        subtree_sizes[left] += subtree_sizes[merged]
        run_lengths.append(subtree_sizes[right])
    for _, _, merged in merges:
        subtree_sizes[merged] = 0
    columns = lengths_to_offsets(np.array(subtree_sizes))[:-1].tolist()
    for (left, _, merged), offset in zip(merges, reversed(column_offsets)):
        columns[merged] = columns[left] + offset
    return columns, run_lengths[::-1]


def _apply_merge_gadgets(
    vocab_size: int, merges: Sequence[Merge]
) -> tuple[list[int], list[list[int] | None]]:
    """Apply one gadget per merge, starting from the automaton that accepts any sequence of single symbols.

    The gadget for u and v adds an arc uv parallel to every path u, v, then redirects the u arcs to a copy of
    their target state without the v arc. A state is stored as the sorted boundaries of its runs of missing columns.
    Return the columns and the state after each token, or None for an unreachable token.
    """
    columns, run_lengths = _assign_label_columns(vocab_size, merges)
    state_after: list[list[int] | None] = [[] for _ in range(vocab_size)]
    for _, _, merged in merges:
        state_after[merged] = None
    for (left, right, merged), run_length in zip(merges, run_lengths):
        boundaries = state_after[left]
        low = columns[right]
        high = columns[right] + run_length
        if (
            boundaries is None
            or state_after[right] is None
            or bisect_right(boundaries, low) % 2
        ):
            continue
        state_after[merged] = state_after[right]
        low_index = bisect_left(boundaries, low)
        high_index = bisect_right(boundaries, high)
        state_after[left] = (
            boundaries[:low_index]
            + [low] * (1 - low_index % 2)
            + [high] * (1 - high_index % 2)
            + boundaries[high_index:]
        )
    return columns, state_after


def _encode_symbols(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Encode each character as twice its code point, plus one if it ends a word. Return symbols and word offsets."""
    symbols = 2 * np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    symbols[offsets[1:] - 1] += 1
    return symbols, offsets


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE transition table with a trie for finding the labels that match the input.

    gaps: sorted boundaries of the runs of missing arcs, in a table with a row per state and a column per token.
    columns, lengths, shorter: each token's column, length in symbols, and longest proper prefix token (or -1).
    trie_arcs, trie_tokens: each non-root trie node's `parent << 32 | symbol` key and its token (or -1).
    """

    gaps: np.ndarray
    columns: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    trie_arcs: pd.Index
    trie_tokens: np.ndarray

    @classmethod
    def compile(
        cls,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str,
    ) -> TokenAutomaton:
        """Build the automaton from ranked merges. `end_of_word_suffix` marks word-final tokens and may be empty."""
        vocab_size = max(vocabulary.values()) + 1
        ranked_merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        merge_ranks = {
            merged: rank for rank, (_, _, merged) in enumerate(ranked_merges)
        }
        is_forward_reference = (
            merge_ranks.get(part, -1) > rank
            for rank, merge in enumerate(ranked_merges)
            for part in merge[:2]
        )
        if len(merge_ranks) < len(ranked_merges) or any(is_forward_reference):
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )
        columns, states = _apply_merge_gadgets(vocab_size, ranked_merges)
        cell_dtype = np.min_scalar_type((vocab_size + 1) ** 2)
        gaps = np.repeat(
            np.arange(vocab_size, dtype=cell_dtype) * (vocab_size + 1),
            [len(boundaries or ()) for boundaries in states],
        )
        gaps += np.fromiter(
            chain.from_iterable(boundaries or () for boundaries in states), cell_dtype
        )

        lengths = np.zeros(vocab_size, np.int64)
        prefix_tokens = np.full(vocab_size, -1)
        nodes = {}
        tokens = []
        for label, token in sorted(
            vocabulary.items(),
            key=lambda entry: len(entry[0].removesuffix(end_of_word_suffix)),
        ):
            *leading_symbols, last_symbol = [
                2 * ord(character)
                for character in label.removesuffix(end_of_word_suffix) or label
            ]
            word_end_flags = (
                [label.endswith(end_of_word_suffix)]
                if end_of_word_suffix
                else [False, True]
            )
            for is_word_end in word_end_flags if states[token] is not None else ():
                node = -1
                for symbol in (*leading_symbols, last_symbol + is_word_end):
                    if node >= 0 and tokens[node] >= 0:
                        prefix_tokens[token] = tokens[node]
                    node = nodes.setdefault(node << 32 | symbol, len(nodes))
                    tokens += [-1] * (len(nodes) - len(tokens))
                if not leading_symbols or token in merge_ranks:
                    tokens[node], lengths[token] = token, len(leading_symbols) + 1
        return cls(
            gaps,
            np.array(columns),
            lengths,
            prefix_tokens,
            pd.Index(list(nodes)),
            np.array(tokens),
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc with the given label. The start state's id is the vocabulary size."""
        cells = (states * (len(self.columns) + 1) + self.columns[tokens]).astype(
            self.gaps.dtype
        )
        return np.searchsorted(self.gaps, cells, side="right") % 2 == 0

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words. Return the concatenated token ids and each word's offset into them.

        Traversal is vectorized across words. Each word tries the longest matching label first and backtracks
        at a dead end. Every prefix has a unique path, so no position is entered twice.
        """
        symbols, offsets = _encode_symbols(words)
        start_state = len(self.columns)
        candidate_tokens = self._longest_labels(symbols)
        state_at = np.full(len(symbols), start_state)
        is_on_path = np.zeros(len(symbols), bool)
        position, end = offsets[:-1], offsets[1:]
        while len(position):
            token = candidate_tokens[position]
            state = state_at[position]
            must_backtrack = token < 0
            if (must_backtrack & (state == start_state)).any():
                raise ValueError("a word has a character that the vocabulary lacks")
            can_advance = ~must_backtrack & self.has_arc(state, token)
            token = np.where(must_backtrack, state, token)
            position = position - must_backtrack * self.lengths[token]
            is_on_path[position] = can_advance
            candidate_tokens[position] = np.where(
                can_advance, token, self.shorter[token]
            )
            position = position + can_advance * self.lengths[token]
            is_active = position < end
            state_at[position[can_advance & is_active]] = token[can_advance & is_active]
            position = position[is_active]
            end = end[is_active]
        return (
            candidate_tokens[is_on_path].astype(np.int32),
            lengths_to_offsets(is_on_path)[offsets],
        )

    def _longest_labels(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. Tokens never cross a word boundary."""
        longest = np.full(len(symbols), -1)
        node = np.full(len(symbols), -1)
        starts = np.arange(len(symbols))
        symbols, depth = np.append(symbols, 0), 0
        while len(starts):
            node = self.trie_arcs.get_indexer(node << 32 | symbols[starts + depth])
            starts = starts[node >= 0]
            node = node[node >= 0]
            depth = depth + 1
            token = self.trie_tokens[node]
            longest[starts[token >= 0]] = token[token >= 0]
        return longest
