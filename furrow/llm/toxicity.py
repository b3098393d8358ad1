"""Toxicity classification based on which of two Zstandard dictionaries compresses a text better.

A toxic document is mostly non-toxic text, so whole documents compress similarly under both dictionaries. The
text is therefore split into small sliding windows. One dictionary is trained on the windows that are specific
to the toxic examples, and the other on the most frequent windows of the non-toxic ones. A window is *flagged* if
its compressed size under the toxic dictionary is small enough, and saves enough bytes over the non-toxic one. Both
thresholds, and the curve mapping a text's flagged windows to its score, are calibrated on the examples.

Toxic phrases made of individually harmless words get their own dictionaries and thresholds, one pair per length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import (
    settle,
    checkpoint_and_compact,
    use_small_batches,
    select_texts,
    text_or_empty,
)
from furrow.llm.kernels.arrays import sigmoid
from furrow.llm.kernels.compression import (
    ToxicityModel,
    TextWindows,
    build_calibration_features,
    train_dictionary,
)
from furrow.llm.kernels.text import read_sliding_uint64, to_utf8_buffer

MAX_EXAMPLES_PER_CLASS = 10_000
WINDOWS_PER_DICTIONARY = 8_000

# Log-likelihood ratio, in nats, above which a window is specific to toxic text. It compares the hypothesis
# that 90% of the window's occurrences are toxic with the hypothesis that both classes use it at the same rate.
MIN_EVIDENCE = 7.0

_CONTEXT_BITS = 61
# Longer words are still scored, but are not worth the dictionary space.
_MAX_WORD_BYTES = 64


def _select_valid_texts(documents: DataFrame) -> DataFrame:
    return select_texts(documents).withColumn("text", F.make_valid_utf8("text"))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return the texts of up to `max_per_class` labelled ids per class, sampled deterministically by id hash."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("is_toxic"))
    )
    toxic_ids, non_toxic_ids = (
        doc_labels.filter(F.col("is_toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (True, False)
    )
    return _select_valid_texts(documents).join(
        F.broadcast(toxic_ids.union(non_toxic_ids)), "doc_id"
    )


def _select_representative_windows(
    examples: DataFrame,
    window_words: int,
    shorter_windows: Sequence[bytes] | None = None,
) -> tuple[list[bytes], list[bytes]]:
    """Return the windows most specific to toxic texts, and the most frequent windows in non-toxic texts.

    Duplicates of one toxic text would make all its rare words look toxic. A window's toxic document count
    is therefore capped by its number of distinct preceding windows, estimated with a small bitmap.

    If toxic `shorter_windows` are given, phrases containing any of them are excluded. With so many phrases, some
    look toxic by chance, so a multiple-testing correction requires their likelihood ratio to exceed their number.
    """

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = TextWindows(batch, window_words)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            data, offsets = to_utf8_buffer(
                pc.binary_join_element_wise(windows.distinct, bytes(8), b"")
            )
            context_bit = 1 << (
                read_sliding_uint64(data)[offsets[:-1]] % _CONTEXT_BITS
            ).astype(np.int64)
            context_bitmaps = np.zeros_like(context_bit)
            indices = np.flatnonzero(is_toxic[windows.rows])
            indices = indices[
                (indices > 0) & (windows.rows[indices - 1] == windows.rows[indices])
            ]
            np.bitwise_or.at(
                context_bitmaps,
                windows.codes[indices],
                context_bit[windows.codes[indices - 1]],
            )
            class_counts = windows.texts_by_class(is_toxic)
            yield pa.record_batch(
                {
                    "window": windows.distinct,
                    **class_counts,
                    "contexts": context_bitmaps,
                }
            )

    class_sums = F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    counts = examples.mapInArrow(
        count_windows, "window binary, toxic long, ordinary long, contexts long"
    )
    counts = counts.filter(
        F.length("window").between(1, _MAX_WORD_BYTES * window_words)
    ).groupBy("window")
    counts = counts.agg(
        *class_sums, F.bit_count(F.bit_or("contexts")).alias("contexts")
    )
    if shorter_windows is not None:
        # Most phrases occur in only one text, which is never significant. Aggregate their totals into one row.
        group_key = F.when(
            F.col("toxic") + F.col("ordinary") > 1, F.col("window")
        ).alias("window")
        counts = settle(
            counts.groupBy(group_key).agg(
                *class_sums, F.max("contexts").alias("contexts")
            )
        )
    else:
        counts = checkpoint_and_compact(counts)
    toxic_total, non_toxic_total = (
        total or 0 for total in counts.agg(*class_sums).first()
    )
    toxic_prior = (toxic_total + 1) / (toxic_total + non_toxic_total + 2)
    effective_toxic_count = F.least(
        "toxic", 1 - _CONTEXT_BITS * F.log(1 - F.col("contexts") / _CONTEXT_BITS)
    )
    log_likelihood_ratio = effective_toxic_count * math.log(0.9 / toxic_prior) + F.col(
        "ordinary"
    ) * math.log(0.1 / (1 - toxic_prior))
    counts = counts.filter(F.isnotnull("window"))
    toxic_candidates = counts.filter(
        (log_likelihood_ratio > MIN_EVIDENCE)
        & (F.col("toxic") * (1 - toxic_prior) > F.col("ordinary") * toxic_prior)
    )
    if shorter_windows is not None:
        known_windows = F.split(
            F.lit("\n".join(f" {window.decode()} " for window in shorter_windows)), "\n"
        )
        padded_phrase = F.concat(F.lit(" "), F.col("window").cast("string"), F.lit(" "))
        contains_known_window = F.exists(
            F.array_remove(known_windows, ""),
            lambda window: padded_phrase.contains(window),
        )
        toxic_candidates = toxic_candidates.filter(
            (log_likelihood_ratio > math.log(toxic_total + non_toxic_total + 2))
            & ~contains_known_window
        )
    toxic_windows, non_toxic_windows = (
        [
            bytes(row.window)
            for row in df.orderBy(sort_key.desc(), "window")
            .limit(WINDOWS_PER_DICTIONARY)
            .collect()
        ]
        for df, sort_key in (
            (toxic_candidates, log_likelihood_ratio),
            (counts.filter(log_likelihood_ratio < 0), F.col("ordinary")),
        )
    )
    return toxic_windows, non_toxic_windows


def _fit_thresholds(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Choose the thresholds that maximize the Hellinger separation between the classes' flagged-window rates."""

    def build_histogram(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = TextWindows(batch, model.window_words)
            lengths, savings = np.clip(
                model.lengths(windows.distinct),
                0,
                2 * _MAX_WORD_BYTES * model.window_words,
            )
            class_counts = windows.texts_by_class(
                batch["is_toxic"].to_numpy(zero_copy_only=False)
            )
            bins = pa.table(
                {"length": lengths, "saving": savings, **class_counts}
            ).group_by(["length", "saving"], False)
            yield from bins.aggregate(
                [(name, "sum") for name in class_counts]
            ).to_batches()

    bins = examples.mapInArrow(
        build_histogram, "length long, saving long, toxic_sum long, ordinary_sum long"
    )
    lengths, savings, *class_counts = np.array(
        bins.groupBy("length", "saving").sum("toxic_sum", "ordinary_sum").collect()
    ).T

    def compute_separation(thresholds: tuple[int, int]) -> float:
        is_flagged = (lengths <= thresholds[0]) & (savings >= thresholds[1])
        toxic_rate, non_toxic_rate = (
            counts[is_flagged].sum() / max(counts.sum(), 1) for counts in class_counts
        )
        return math.sqrt(toxic_rate) - math.sqrt(non_toxic_rate)

    threshold_grid = [
        (length, saving)
        for length in np.unique(lengths).tolist()
        for saving in range(1, savings.max() + 2)
    ]
    max_length, min_saving = max(threshold_grid, key=compute_separation)
    return replace(model, max_length=max_length, min_saving=min_saving)


def _fit_phrase_model(
    toxic_windows: list[bytes],
    non_toxic_windows: list[bytes],
    window_words: int,
    examples: DataFrame,
) -> ToxicityModel:
    """Fit a model for phrases of `window_words` words.

    Harmless parts of a phrase also compress well, so `max_length` is capped at the largest compressed size
    of the toxic phrases.
    """
    model = _fit_thresholds(
        ToxicityModel(
            train_dictionary(toxic_windows),
            train_dictionary(non_toxic_windows),
            window_words,
        ),
        examples,
    )
    lengths, _ = model.lengths(pa.array(toxic_windows))
    return replace(model, max_length=min(model.max_length, int(lengths.max())))


def _count_flagged_windows(
    texts: DataFrame, passthrough_column: str, model: ToxicityModel
) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {passthrough_column: batch[passthrough_column], **model.measure(batch)}
            )
            for batch in batches
        )

    schema = f"{passthrough_column} {dict(texts.dtypes)[passthrough_column]}, windows long, flagged long, score double"
    return texts.select(passthrough_column, "text").mapInArrow(score_batches, schema)


def _fit_calibration_curve(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression by Newton's method, on at most one row per example."""
    grouped = _count_flagged_windows(examples, "is_toxic", model).groupBy(
        "flagged", "windows", F.col("is_toxic").cast("int")
    )
    flagged_counts, window_counts, is_toxic, sample_weights = np.array(
        sorted(grouped.count().collect())
    ).T
    features = build_calibration_features(flagged_counts, window_counts)
    coefficients = np.zeros(3)
    l2_penalty = 0.1
    for _ in range(100):
        scores = sigmoid(features @ coefficients)
        hessian = (
            features.T * (sample_weights * scores * (1 - scores))
        ) @ features + l2_penalty * np.eye(3)
        step = np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (scores - is_toxic))
            + l2_penalty * coefficients,
        )
        coefficients -= step
        if np.abs(step).max() < 1e-6:
            return replace(model, curve=tuple(coefficients.tolist()))
    raise ArithmeticError("the score curve did not converge")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    window_words: int = 1,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    phrase_words: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on a sample of the documents in `labels`, which has `doc_id` and `toxic` (0 or 1).

    Null labels are ignored, and an id with both labels is treated as toxic. Without toxic examples, every text
    scores below 0.5. In addition to windows of `window_words` words, longer ones of up to `phrase_words` are
    scored, at each length for which the examples contain toxic phrases.
    """
    examples = settle(_sample_examples(documents, labels, max_examples_per_class))
    toxic_windows, non_toxic_windows = _select_representative_windows(
        examples, window_words
    )
    model = ToxicityModel(
        train_dictionary(toxic_windows),
        train_dictionary(non_toxic_windows),
        window_words,
    )
    model = _fit_thresholds(model, examples) if toxic_windows else model
    known_windows = toxic_windows
    with use_small_batches(documents.sparkSession):
        for num_words in range(window_words + 1, phrase_words + 1):
            toxic_windows, non_toxic_windows = _select_representative_windows(
                examples, num_words, known_windows
            )
            if toxic_windows:
                phrase_model = _fit_phrase_model(
                    toxic_windows, non_toxic_windows, num_words, examples
                )
                model = replace(
                    model, phrase_models=(*model.phrase_models, phrase_model)
                )
                known_windows = [*known_windows, *toxic_windows]
    return _fit_calibration_curve(model, examples) if known_windows else model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id, counts of distinct `windows` and `flagged` ones in its full text, and a 0-1 `score`.

    `flagged` includes flagged phrases. An empty text counts as one empty window. Invalid UTF-8 bytes are treated
    as replacement characters.
    """
    return _count_flagged_windows(_select_valid_texts(documents), "doc_id", model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns. Requires no shuffle."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.measure(pa.record_batch({"text": texts}))["score"])

    return documents.filter(toxicity(F.make_valid_utf8(text_or_empty())) < threshold)
