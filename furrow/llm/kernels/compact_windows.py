"""Compact windows of token sequences (Peng, Wang and Deng, 2023) and verification of candidate passages.

A *span* is exactly `width` consecutive tokens, identified by its start position. A *range* may be longer.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from furrow.llm.kernels.arrays import (
    find_sorted,
    find_previous_occurrences,
    sliding_sums,
)

_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def compute_tie_breakers(positions: np.ndarray) -> np.ndarray:
    """Return pseudorandom tie-breakers for equal tokens, so a text of one repeated word gets a balanced tree."""
    return positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK


def build_compact_windows(
    hashes: np.ndarray,
    tie_breakers: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return rows (text_idx, root, first, last), where spans `first` to `last` all have their min-hash at `root`.

    Traverses the Cartesian trees of all texts together, level by level. The minimum hash of a range is its
    root, and the subranges on either side are its subtrees; those shorter than a span are pruned.
    Every span belongs to exactly one window, and a text of n tokens has about 2n / width windows.
    """
    sort_keys = np.append(hashes & ~_LOW_32_MASK | tie_breakers, np.uint64(0))
    text_idx = np.arange(len(starts))
    low = np.zeros_like(lengths)
    high = lengths
    levels = [np.empty((4, 0), np.int64)]
    while (fits_span := high - low >= width).any():
        text_idx = text_idx[fits_span]
        low = low[fits_span]
        high = high[fits_span]
        min_keys = np.minimum.reduceat(
            sort_keys, (np.stack((low, high)) + starts[text_idx]).T.ravel()
        )[0::2]
        root = (min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK).astype(
            np.int64
        )
        levels.append(
            np.stack(
                (
                    text_idx,
                    root,
                    np.maximum(low, root - width + 1),
                    np.minimum(root, high - width),
                )
            )
        )
        text_idx = np.repeat(text_idx, 2)
        low = np.stack((low, root + 1)).T.ravel()
        high = np.stack((root, high)).T.ravel()
    return np.hstack(levels)


def find_repeated_minhash_tokens(
    tokens: np.ndarray, multipliers: np.ndarray, width: int
) -> np.ndarray:
    """Return the distinct tokens that repeat within a span and are a span's min-hash under any of `multipliers`."""
    positions = np.arange(len(tokens))
    previous = find_previous_occurrences(tokens)
    repeated_tokens = tokens[previous > np.maximum(positions - width, -1)]
    if not len(repeated_tokens):
        return repeated_tokens
    window_args = (
        compute_tie_breakers(positions),
        np.array([0]),
        np.array([len(tokens)]),
    )
    roots = np.concatenate(
        [
            build_compact_windows(tokens * multiplier, *window_args, width)[1]
            for multiplier in multipliers
        ]
    )
    return np.intersect1d(repeated_tokens, tokens[roots])


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    rows = np.sort(rows, axis=1)
    return 1 + (rows[:, 1:] != rows[:, :-1]).sum(axis=1)


def _jaccard_per_row(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    union_size = _count_distinct_per_row(np.hstack((left, right)))
    return (
        _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
    ) / union_size


def find_similar_spans(
    target: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare each `target` span with the `source` span aligned on its first shared token.

    Returns a mask of the spans that have an exact match, and the positions of the first and last shared
    tokens of every span with a Jaccard similarity of at least `threshold`.
    """
    is_exact = (
        find_sorted(np.sort(sliding_sums(source, width)), sliding_sums(target, width))
        >= 0
    )
    if is_exact.all() or len(source) < width:
        return is_exact, np.flatnonzero(is_exact), np.flatnonzero(is_exact) + width - 1

    order = np.argsort(source, kind="stable")
    match_indices = find_sorted(source[order], target)
    shared_pos = np.flatnonzero(match_indices >= 0)
    candidates = np.flatnonzero(
        ~is_exact & (sliding_sums(match_indices >= 0, width) >= threshold * width)
    )
    is_similar = is_exact.copy()
    if len(candidates):
        anchors = shared_pos[np.searchsorted(shared_pos, candidates)]
        source_starts = (candidates - anchors + order[match_indices[anchors]]).clip(
            0, len(source) - width
        )
        target_spans = sliding_window_view(target, width)[candidates]
        source_spans = sliding_window_view(source, width)[source_starts]
        is_similar[candidates] = (
            _jaccard_per_row(target_spans, source_spans) >= threshold
        )
    similar_starts = np.flatnonzero(is_similar)
    return (
        is_exact,
        shared_pos[np.searchsorted(shared_pos, similar_starts)],
        shared_pos[np.searchsorted(shared_pos, similar_starts + width) - 1],
    )


def _find_matching_runs(
    target: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    """Return rows (start, source_start, length) for runs of `target` found in `source`, covering each shared token once.

    If a run matches at several positions, the longest match is used; ties go to the one best aligned with the previous run.
    """
    order = np.argsort(source, kind="stable")
    low, high = (
        np.searchsorted(source[order], target, side) for side in ("left", "right")
    )
    shared_pos = np.flatnonzero(low < high)
    unique_pos = np.flatnonzero(high - low == 1)
    runs = []
    cursor = 0
    shift = order[low[unique_pos[0]]] - unique_pos[0] if len(unique_pos) else 0
    while cursor < len(shared_pos):
        start = shared_pos[cursor]
        candidates = order[low[start] : high[start]]
        source_start = candidates[0]
        if len(candidates) > 1:
            lookahead = target[start : start + width]
            is_match = (
                source.take(
                    candidates[:, None] + np.arange(len(lookahead)), mode="clip"
                )
                == lookahead
            )
            match_lengths = np.logical_and.accumulate(is_match, axis=1).sum(axis=1)
            candidates = candidates[match_lengths == match_lengths.max()]
            source_start = candidates[np.abs(candidates - start - shift).argmin()]
        max_length = min(len(target) - start, len(source) - source_start)
        length = (
            target[start : start + max_length]
            != source[source_start : source_start + max_length]
        ).argmax() or max_length
        runs.append((start, source_start, length))
        cursor = cursor + length
        shift = source_start - start
    return np.array(runs, np.int64).reshape(-1, 3).T


def find_similar_ranges(
    target: np.ndarray, source: np.ndarray, width: int, threshold: float
) -> list[tuple[int, int]]:
    """Return inclusive bounds of `target` ranges of at least `width` tokens whose overall similarity meets `threshold`.

    A range starts and ends on a shared token, and is compared with the part of `source` that contains its
    shared tokens. It never crosses a gap of `width` or more unshared tokens, which counts as a separate passage.
    """
    starts, source_starts, lengths = _find_matching_runs(target, source, width)
    ends = starts + lengths
    similar_ranges = []
    covered_end = 0
    if len(starts) < 2:
        return [
            (int(start), int(end) - 1)
            for start, end in zip(starts, ends)
            if end - start >= width
        ]
    target_previous = find_previous_occurrences(target)
    source_previous = find_previous_occurrences(source)
    is_shared = find_sorted(np.sort(source), target) >= 0
    stops = np.append(np.flatnonzero(starts[1:] - ends[:-1] >= width) + 1, len(starts))
    for first, stop in enumerate(np.repeat(stops, np.diff(stops, prepend=0)).tolist()):
        if ends[stop - 1] <= max(covered_end, starts[first] + width - 1):
            continue
        range_lengths = ends[first:stop] - starts[first]
        is_candidate = (range_lengths >= width) & (
            np.cumsum(lengths[first:stop]) / range_lengths >= threshold
        )
        candidates = np.flatnonzero(is_candidate & (ends[first:stop] > covered_end))
        if not len(candidates):
            continue
        target_slice = slice(starts[first], ends[first + candidates[-1]])
        last_offsets = range_lengths[candidates] - 1
        is_new = target_previous[target_slice] < target_slice.start
        target_distinct = is_new.cumsum()[last_offsets]
        overlap = (is_new & is_shared[target_slice]).cumsum()[last_offsets]
        lows = np.minimum.accumulate(source_starts[first:stop])[candidates]
        highs = np.maximum.accumulate(source_starts[first:stop] + lengths[first:stop])[
            candidates
        ]
        for low in sorted(set(lows[overlap / target_distinct >= threshold].tolist())):
            group = np.flatnonzero(lows == low)
            source_distinct = (source_previous[low : highs[group[-1]]] < low).cumsum()[
                highs[group] - low - 1
            ]
            matches = group[
                overlap[group]
                / (target_distinct[group] + source_distinct - overlap[group])
                >= threshold
            ]
            if len(matches):
                covered_end = int(ends[first + candidates[matches[-1]]])
                similar_ranges.append((int(starts[first]), covered_end - 1))
                break
    return similar_ranges
