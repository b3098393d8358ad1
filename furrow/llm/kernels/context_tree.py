"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

An *n-gram* is a byte and the `depth` bytes before it, packed as a little-endian integer. The byte is encoded
as eight binary decisions. A *node* id consists of a leading 1 bit, the decisions made so far, and the
context bytes, most recent first. Dropping a node's last byte gives its parent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from furrow.llm.kernels.arrays import find_sorted


class TreeLevel(NamedTuple):
    """The sorted nodes at one depth of the context tree.

    zeros, ones: the count of each outcome observed at the node.
    log_weighted: the natural log of the weighted probability of all those outcomes.
    own_weight: the posterior weight of the node's own estimate relative to its children's.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), np.float64, len(distinct))[
        inverse
    ]


def build_weighted_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> TreeLevel:
    """Aggregate counts by node, and weight each node's Krichevsky-Trofimov (KT) estimate equally with its children's."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if log_children is None:
        return TreeLevel(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
    log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children))
    return TreeLevel(
        nodes, zeros, ones, log_sum - math.log(2), np.exp(log_kt - log_sum)
    )


def build_ancestor_levels(level: TreeLevel, num_ancestors: int) -> list[TreeLevel]:
    """Return `level` and its `num_ancestors` ancestor levels, deepest first."""
    levels = [level]
    for _ in range(num_ancestors):
        levels.append(build_weighted_level(levels[-1].nodes >> 8, *levels[-1][1:4]))
    return levels


def get_binary_decisions(
    ngrams: np.ndarray, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deepest node and the outcome for the decision at `bit_index` of each n-gram's last byte."""
    prefix_bits = (256 + (ngrams >> 8 * depth)) >> (7 - bit_index)
    return (prefix_bits >> 1) << 8 * depth | ngrams & (256**depth - 1), prefix_bits & 1


def outcome_probability(
    levels: Sequence[TreeLevel], nodes: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Return the weighted probability of each outcome, given its deepest node and the observed counts."""
    probability = np.full(len(nodes), 0.5)
    for level in levels:
        indices = find_sorted(level.nodes, nodes)
        is_seen = indices >= 0
        indices = indices[indices >= 0]
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        own_weight = level.own_weight[indices]
        kt_estimate = (np.where(outcomes[is_seen], ones, zeros) + 0.5) / (
            zeros + ones + 1
        )
        probability[is_seen] = (
            own_weight * kt_estimate + (1 - own_weight) * probability[is_seen]
        )
        nodes = nodes >> 8
    return probability
