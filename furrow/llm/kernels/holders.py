"""Find earlier token sequences in a group that may contain a range similar to one in a later sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from furrow.llm.kernels.arrays import (
    find_sorted,
    lengths_to_offsets,
    list_parent_indices,
    ranges,
)

# Candidates are scored in batches that start small and grow by this factor, up to a matrix of about _MAX_CELLS cells.
_BATCH_GROWTH = 4
_MAX_CELLS = 2**16


def _mark_candidate_ranges(
    is_shared: np.ndarray,
    start_scores: np.ndarray,
    end_scores: np.ndarray,
    min_ends: np.ndarray,
) -> np.ndarray:
    """Per row, flag tokens in long enough ranges that start and end on shared tokens with end score >= start score."""
    suffix_max = np.full((len(is_shared), len(min_ends) + 1), -np.inf)
    np.maximum.accumulate(
        np.where(is_shared, end_scores + 1e-6, -np.inf)[:, ::-1],
        axis=1,
        out=suffix_max[:, -2::-1],
    )
    is_start = is_shared & (
        suffix_max.take(min_ends, axis=1, mode="clip") >= start_scores
    )
    return (
        np.minimum.accumulate(np.where(is_start, start_scores, np.inf), axis=1)
        <= suffix_max[:, :-1]
    )


class InvertedTokenIndex:
    """An inverted index from tokens to sequences, with upper bounds on the Jaccard similarity of their ranges.

    Similarity is computed on token sets. A range's distinct token count is at least the number of tokens occurring
    for the first time in the sequence, and at most the number of *chains* in the range. A chain is a series of
    occurrences of one token, each less than `width` positions after the previous one.
    """

    def __init__(
        self, sequences: list[np.ndarray], width: int, similarity: float
    ) -> None:
        lengths = np.array([len(sequence) for sequence in sequences])
        tokens = np.concatenate(sequences)
        self.offsets = lengths_to_offsets(lengths)
        self.count = len(sequences)
        self.width = width
        self.similarity = similarity
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        tokens = (
            np.concatenate(([0], np.cumsum(tokens[1:] != tokens[:-1]))) * self.count
        )
        keys = tokens + list_parent_indices(lengths)[order]
        is_key_boundary, is_chain_boundary = np.ones((2, len(keys) + 1), bool)
        is_key_boundary[1:-1] = keys[1:] != keys[:-1]
        is_chain_boundary[1:-1] = is_key_boundary[1:-1] | (
            order[1:] - order[:-1] >= width
        )

        self.tokens = np.empty_like(tokens)
        self.marks = np.empty((3, len(keys)), bool)
        self.tokens[order], self.marks[:, order] = tokens, (
            is_key_boundary[:-1],
            is_chain_boundary[:-1],
            is_chain_boundary[1:],
        )
        cumulative_distinct = np.cumsum(self.marks[0], dtype=np.int32)[order]
        self.keys = keys[is_key_boundary[:-1]]
        self.at_first_use = cumulative_distinct[is_key_boundary[:-1]]
        self.at_last_use = cumulative_distinct[is_key_boundary[1:]]

    def _possible(
        self,
        is_shared: np.ndarray,
        flags: np.ndarray,
        min_ends: np.ndarray,
        postings: np.ndarray | None = None,
    ) -> np.ndarray:
        """Per row of `is_shared`, flag tokens that may be in a similar range. Source `postings` tighten the bound."""
        is_first_occurrence, is_chain_start, is_chain_end = flags
        shared_counts = is_shared.cumsum(axis=1)
        costs = (is_first_occurrence & ~is_shared) * self.similarity
        costs[:, self.width :][
            shared_counts[:, self.width :] == shared_counts[:, : -self.width]
        ] = 2 * len(self.tokens)
        costs = costs.cumsum(axis=1)
        chains_started = shared_counts
        chains_ended = shared_counts - 1
        if not is_chain_start.all() or not is_chain_end.all():
            chains_started = (is_shared & is_chain_start).cumsum(axis=1)
            chains_ended = (is_shared & is_chain_end).cumsum(axis=1) - is_chain_end
        gain = 1 - self.similarity
        candidate_mask = _mark_candidate_ranges(
            is_shared,
            gain * chains_ended - costs,
            gain * chains_started - costs,
            min_ends,
        )
        if postings is not None and candidate_mask.any():
            start_scores = (
                chains_ended
                - costs
                - self.similarity * (self.at_last_use[postings] - 1)
            )
            end_scores = (
                chains_started - costs - self.similarity * self.at_first_use[postings]
            )
            candidate_mask &= _mark_candidate_ranges(
                is_shared & candidate_mask, start_scores, end_scores, min_ends
            )
        return candidate_mask

    def sources(
        self, target: int, num_sources: int, get_min_ends: Callable[[], np.ndarray]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidates among the first `num_sources` sequences in order, each with its range bounds in `target`.

        `get_min_ends` returns the minimum end position of a range starting at each token. It is called again after
        each source, so a range shared by many sequences is resolved by the first. A sequence is scored only if it
        contains a token that could be the rarest in a range.
        """
        target_slice = slice(self.offsets[target], self.offsets[target + 1])
        tokens = self.tokens[target_slice]
        flags = self.marks[:, target_slice]
        next_source = 0
        batch_size = _BATCH_GROWTH
        ends = self.keys.searchsorted(tokens + num_sources)
        while next_source < num_sources:
            min_ends = get_min_ends()
            starts = self.keys.searchsorted(tokens + next_source)
            shared_positions = np.flatnonzero(starts < ends)
            if (
                len(shared_positions) / self.width < self.similarity
                or min_ends[shared_positions[0]] > shared_positions[-1]
            ):
                return
            frequency_bins = np.frexp(ends - starts)[1]
            distinct_bins = np.flatnonzero(
                np.bincount(frequency_bins[shared_positions])
            )[:, None]
            candidate_mask = self._possible(
                frequency_bins >= distinct_bins, flags, min_ends
            )
            probes = np.flatnonzero(
                (candidate_mask & (frequency_bins == distinct_bins)).any(axis=0)
            )
            if not len(probes):
                return
            candidate_positions = np.flatnonzero(candidate_mask.any(axis=0))
            span = slice(candidate_positions[0], candidate_positions[-1] + 1)
            batch_size = min(batch_size, _MAX_CELLS // (span.stop - span.start) + 1)
            next_postings = ranges(
                starts[probes], np.minimum((ends - starts)[probes], batch_size)
            )
            source_ids = np.unique(self.keys[next_postings] % self.count)[:batch_size]
            next_source = (
                source_ids[-1] + 1 if len(source_ids) == batch_size else num_sources
            )
            batch_size = batch_size * _BATCH_GROWTH
            postings = np.ascontiguousarray(
                find_sorted(self.keys, tokens[span, None] + source_ids).T
            )
            while len(source_ids):
                candidate_mask = self._possible(
                    postings >= 0,
                    flags[:, span],
                    get_min_ends()[span] - span.start,
                    postings,
                )
                candidate_rows = np.flatnonzero(candidate_mask.any(axis=1))
                for row in candidate_rows[:1]:
                    candidate_positions = span.start + np.flatnonzero(
                        candidate_mask[row]
                    )
                    yield int(source_ids[row]), int(candidate_positions[0]), int(
                        candidate_positions[-1]
                    )
                source_ids = source_ids[candidate_rows[1:]]
                postings = postings[candidate_rows[1:]]
