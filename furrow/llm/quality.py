"""Text quality classifier trained by positive-unlabelled (PU) learning on trusted texts and unlabelled web text.

Web text is a mixture of positives (high quality) and negatives. The positive fraction, or class prior, is
estimated first. The negative risk is then the risk on web text minus the positives' contribution, and training
minimises the total risk with that term clipped at zero (Kiryo et al., 2017). Every step is full-batch.
"""

from __future__ import annotations

import math
import string
import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import settle, select_texts
from furrow.llm.kernels.arrays import list_sums, list_parent_indices, ranges, sigmoid
from furrow.llm.kernels.text import (
    TokenizedTexts,
    iter_chunks,
    hash_shingles,
    to_utf8_buffer,
)

ROWS_PER_TASK = 500_000

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"-()",
    "!?",
)
_NON_ASCII = len(_BYTE_CLASSES)
_SYMBOL = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars), _SYMBOL
        )
        for byte in range(128)
    ]
    + [_NON_ASCII] * 128
)
_L2_PENALTY = 1e-5
_STEP_SIZES = (4.0, 2.0, 1.0, 0.5, 0.2, 0.05)


def _compute_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Features are roughly in [0, 1] and apply to any space-delimited language."""
    data, offsets = to_utf8_buffer(texts)
    sizes, num_classes = np.diff(offsets), _SYMBOL + 1
    class_counts = np.bincount(
        list_parent_indices(sizes) * num_classes + _CLASS_OF_BYTE[data],
        minlength=len(texts) * num_classes,
    )
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    position = ranges(0, words.counts)
    text_prefix = list_parent_indices(words.counts).astype(np.uint64) << np.uint64(40)

    def flag_duplicates(values: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(text_prefix | values >> np.uint64(24))
        return (sorted_keys == np.roll(sorted_keys, 1)) & (position > 0)

    is_full_trigram = position + 3 <= np.repeat(words.counts, words.counts)
    trigrams = np.where(
        is_full_trigram,
        hash_shingles(hashes, 3),
        position.astype(np.uint64) << np.uint64(24),
    )
    repeats_previous = (hashes == np.roll(hashes, 1)) & (position > 0)
    word_flags = (
        flag_duplicates(hashes),
        flag_duplicates(trigrams),
        repeats_previous,
        lengths <= 3,
        lengths >= 16,
    )
    ratios = np.column_stack(
        [class_counts.reshape(-1, num_classes) / np.maximum(sizes, 1)[:, None]]
        + [
            list_sums(flag.astype(np.int64), words.bounds) / np.maximum(words.counts, 1)
            for flag in word_flags
        ]
    )
    length_and_bias = (
        np.log1p(words.counts) / 10,
        1 / np.sqrt(1 + words.counts),
        np.ones(len(texts)),
    )
    return np.column_stack((ratios, np.sqrt(ratios), *length_and_bias)).astype(
        np.float32
    )


def extract_text_features(documents: DataFrame) -> DataFrame:
    """Return each row's doc_id and `features`: character class, repetition and length statistics of its text alone.

    The last feature is a constant 1 (the bias term). All ratios are zero for an empty text.
    """

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            matrix = _compute_features(chunk["text"])
            features = pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "features": features})

    return select_texts(documents).mapInArrow(
        featurize_batches, "doc_id long, features array<float>"
    )


class _ScoreStats(NamedTuple):
    """The mean score and its derivatives for one set of rows and one weight vector."""

    score: float
    gradient: np.ndarray
    curvature: np.ndarray


def _compute_score_stats(
    examples: DataFrame, candidates: np.ndarray
) -> list[list[_ScoreStats]]:
    """Compute positive and unlabelled score statistics for each candidate weight vector in a single pass."""
    dim = candidates.shape[1]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(candidates), 2, 2 + dim * dim))
        for batch in batches:
            matrix = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, dim)
                .astype(np.float64)
            )
            is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
            for subset_index, subset in enumerate(
                (matrix[is_positive], matrix[~is_positive])
            ):
                for candidate_index, scores in enumerate(
                    sigmoid(candidates @ subset.T)
                ):
                    curvature = (subset.T * (scores * (1 - scores))) @ subset
                    totals[candidate_index, subset_index] += np.concatenate(
                        ([len(subset), scores.sum()], curvature.ravel())
                    )
        yield pa.record_batch({"totals": [totals.ravel()]})

    partial_sums = examples.mapInArrow(sum_partition, "totals array<double>")
    totals = (
        partial_sums.agg(Summarizer.sum(array_to_vector("totals")))
        .first()[0]
        .toArray()
        .reshape(len(candidates), 2, -1)
    )
    # The last feature is a constant 1, so the last row of the curvature matrix is the gradient.
    return [
        [
            _ScoreStats(means[1], means[-dim:], means[2:].reshape(dim, dim))
            for means in sums / sums[:, :1]
        ]
        for sums in totals
    ]


def _compute_margin(weights: Iterable[float]) -> Column:
    return sum(
        (F.col("features")[i] * float(weight) for i, weight in enumerate(weights)),
        F.lit(0.0),
    )


def _estimate_class_prior(
    examples: DataFrame, direction: np.ndarray
) -> tuple[float, float]:
    """Return the estimated positive fraction of the unlabelled rows and the margin threshold used along `direction`.

    Above a high enough margin nearly all texts are positive, so the prior is the ratio of the unlabelled tail
    fraction to the positive tail fraction. The threshold with the lowest upper bound is used (Garg et al., 2021).
    """
    margin_bin = F.floor(
        F.greatest(F.least(_compute_margin(direction), F.lit(20.0)), F.lit(-20.0)) * 100
    ).alias("cell")
    histogram = examples.groupBy(margin_bin).agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    )
    bin_edges, *counts = np.array(sorted(histogram.collect(), reverse=True)).T
    positive_tail, unlabelled_tail = (
        np.cumsum(count) / count.sum() for count in counts
    )
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * count.sum())) for count in counts
    )
    best = np.argmax(positive_tail / (unlabelled_tail + error_bound))
    return float(min(unlabelled_tail[best] / positive_tail[best], 1.0)), float(
        bin_edges[best] / 100
    )


def non_negative_risk(
    prior: float, positive_score: float, unlabelled_score: float
) -> float:
    """Compute the non-negative PU risk under the sigmoid loss from the mean positive and unlabelled scores."""
    return prior * (1 - positive_score) + max(
        unlabelled_score - prior * positive_score, 0.0
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over `extract_text_features` output, with its class `prior` and final training `risk`."""

    weights: tuple[float, ...]
    prior: float
    risk: float

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        tolerance: float = 2e-4,
        max_passes: int = 40,
    ) -> QualityModel:
        """Train on `extract_text_features` output for trusted texts and for web text, which may include them.

        Each pass evaluates several Gauss-Newton step sizes at once, until the risk improves by less than
        `tolerance`. If either input is empty, training is skipped and every text scores 0.5.
        """
        examples = positives.select("features", F.lit(True).alias("is_positive"))
        examples = examples.union(unlabelled.select("features", F.lit(False)))
        sizes = examples.agg(
            F.count_if("is_positive"),
            F.count_if(~F.col("is_positive")),
            F.max(F.size("features")),
        )
        num_positive, num_unlabelled, dim = sizes.first()
        if not (num_positive and num_unlabelled):
            return cls((), 0.5, 0.5)
        num_partitions = max(
            examples.sparkSession.sparkContext.defaultParallelism,
            num_unlabelled // ROWS_PER_TASK,
        )
        examples = settle(examples.coalesce(num_partitions))

        # Initialise with the least-squares direction that best separates the positives from the unlabelled mixture.
        ((positive, mixture),) = _compute_score_stats(examples, np.zeros((1, dim)))
        direction = np.linalg.solve(
            mixture.curvature + 1e-3 * np.eye(dim), positive.gradient - mixture.gradient
        )
        direction /= max(math.sqrt(4 * direction @ mixture.curvature @ direction), 1e-9)
        estimated_prior, threshold = _estimate_class_prior(examples, direction)
        prior = estimated_prior if prior is None else prior
        direction[-1] -= threshold

        candidates = np.outer([1.0, 2.0, 4.0], direction)
        best_cost = math.inf
        for _ in range(max_passes):
            stats = _compute_score_stats(examples, candidates)
            risks = np.array(
                [
                    non_negative_risk(prior, positive.score, mixture.score)
                    for positive, mixture in stats
                ]
            )
            costs = risks + _L2_PENALTY / 2 * (candidates**2).sum(axis=1)
            best = costs.argmin()
            weights, (positive, mixture) = candidates[best], stats[best]
            if best_cost - costs[best] < tolerance:
                break
            best_cost = costs[best]
            gradient = _L2_PENALTY * weights - prior * positive.gradient
            if mixture.score > prior * positive.score:
                gradient += mixture.gradient - prior * positive.gradient
            step = np.linalg.solve(
                mixture.curvature + 10 * _L2_PENALTY * np.eye(dim), gradient
            )
            candidates = np.vstack(
                (weights, 1.5 * weights, weights - np.outer(_STEP_SIZES, step))
            )
        else:
            warnings.warn(
                f"the risk was still falling after {max_passes} passes", stacklevel=2
            )
        return cls(tuple(weights.tolist()), prior, float(risks[best]))

    def score(self, features: DataFrame) -> DataFrame:
        """Return doc_id and a quality `score` from 0 to 1 (higher is better) for each `extract_text_features` row."""
        return features.select(
            "doc_id", (1 / (1 + F.exp(-_compute_margin(self.weights)))).alias("score")
        )
