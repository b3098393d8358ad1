"""Sliding text windows and their compressed lengths under trained zstandard dictionaries."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from furrow.llm.kernels.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    ranges,
    sigmoid,
)
from furrow.llm.kernels.text import iter_chunks, release_unused_memory

_WINDOWS_PER_SAMPLE = 16
_WINDOWS_PER_STEP = 2**16
# zstandard does not look for matches in the last bytes of its input.
_PADDING = b" " * 24


class TextWindows:
    """Sliding word windows over a batch's texts, lowercased and with punctuation trimmed from each word.

    distinct: the unique windows. codes, rows: the window index and text index of each occurrence.
    """

    def __init__(self, batch: pa.RecordBatch, size: int) -> None:
        windows, counts = zip(
            *(self._of_texts(chunk["text"], size) for chunk in iter_chunks([batch]))
        )
        encoded = pa.chunked_array(windows).dictionary_encode().combine_chunks()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = list_parent_indices(np.concatenate(counts))

    @staticmethod
    def _of_texts(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.utf8_lower(texts))
        )
        words = pc.ascii_trim(word_lists.flatten(), string.punctuation)
        word_counts = word_lists.value_lengths().to_numpy()
        if size == 1:
            return words.cast(pa.binary()), word_counts
        window_counts = np.maximum(word_counts - size + 1, 1)
        sizes = np.repeat(np.minimum(word_counts, size), window_counts)
        window_words = words.take(
            ranges(ranges(lengths_to_offsets(word_counts)[:-1], window_counts), sizes)
        )
        return (
            pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(sizes), window_words), " "
            ).cast(pa.binary()),
            window_counts,
        )

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return `rows` and `codes` with windows deduplicated within each text."""
        pairs = self.rows << 32 | self.codes
        pairs.sort()
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
        return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)

    def texts_by_class(self, is_toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Return the document frequency of each distinct window in the `toxic` and `ordinary` classes."""
        rows, codes = self.once_per_text()
        toxic_counts, total_counts = (
            np.bincount(subset, minlength=len(self.distinct))
            for subset in (codes[is_toxic[rows]], codes)
        )
        return {"toxic": toxic_counts, "ordinary": total_counts - toxic_counts}


def train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary large enough for all `windows`, using shuffled groups of them as samples."""
    if not windows:
        return b""
    rng = np.random.default_rng(0)
    total_bytes = sum(len(window) + 1 for window in windows)
    order = np.concatenate(
        [rng.permutation(len(windows)) for _ in range(max(8, 4096 // len(windows)))]
    )
    sample_indices = np.array_split(order, len(order) // _WINDOWS_PER_SAMPLE)
    samples = [
        b" %s " % b" ".join(windows[i] for i in indices) for indices in sample_indices
    ]
    return zstandard.train_dictionary(
        max(2 * total_bytes, 1024), samples, k=max(total_bytes, 64), d=8, level=3
    ).as_bytes()


def compute_compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return each window's size in bytes when compressed alone. Binary tree search finds matches that fast modes miss."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=6,
        search_log=8,
        hash_log=17,
        chain_log=17,
        window_log=20,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary or _PADDING)
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    batches = (
        windows.slice(start, _WINDOWS_PER_STEP)
        for start in range(0, len(windows), _WINDOWS_PER_STEP)
    )
    padded = (
        b" %s %s" % (window, _PADDING)
        for batch in batches
        for window in batch.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(len, map(compress, padded)), np.int64, len(windows))


def build_calibration_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Build per-text features for score calibration. A longer text needs more flagged windows for the same score."""
    return np.stack(
        (
            np.ones(len(flagged_counts)),
            np.log1p(flagged_counts),
            np.log1p(window_counts / 100),
        ),
        axis=1,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, thresholds for flagging a window, and logistic calibration weights.

    `phrase_models` use longer windows, and the windows they flag count towards this model's score.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    max_length: int = 0
    min_saving: int = 1
    curve: tuple[float, ...] = (-1.0, 0.0, 0.0)
    phrase_models: tuple[ToxicityModel, ...] = ()

    def lengths(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's compressed length with the toxic dictionary, and the bytes saved over the ordinary one."""
        toxic_lengths = compute_compressed_lengths(windows, self.toxic_dictionary)
        return (
            toxic_lengths,
            compute_compressed_lengths(windows, self.ordinary_dictionary)
            - toxic_lengths,
        )

    def measure(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return each text's count of distinct `windows`, count of `flagged` windows and phrases, and `score`."""
        window_counts, flagged_counts = np.hstack(list(self._counts_by_chunk(batch)))
        for model in self.phrase_models:
            flagged_counts += np.hstack(
                [
                    counts
                    for chunk in iter_chunks([batch])
                    for _, counts in model._counts_by_chunk(chunk)
                ]
            )
        release_unused_memory()
        return {
            "windows": window_counts,
            "flagged": flagged_counts,
            "score": sigmoid(
                build_calibration_features(flagged_counts, window_counts) @ self.curve
            ),
        }

    def _flagged(self, windows: pa.Array) -> pa.Array:
        candidates = windows.filter(
            compute_compressed_lengths(windows, self.toxic_dictionary)
            <= self.max_length
        )
        return candidates.filter(self.lengths(candidates)[1] >= self.min_saving)

    def _counts_by_chunk(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the distinct and flagged window counts per text for each chunk.

        Each window is compressed once per batch, but its occurrences are held in memory only one chunk at a time.
        """
        chunk_windows = []
        for chunk in iter_chunks([batch]):
            windows = TextWindows(chunk, self.window_words)
            rows, codes = windows.once_per_text()
            chunk_windows.append(
                (windows.distinct, codes, np.bincount(rows, minlength=len(chunk)))
            )
        flagged_windows = self._flagged(
            pa.chunked_array([distinct for distinct, _, _ in chunk_windows]).unique()
        )
        for distinct, codes, counts in chunk_windows:
            is_flagged = pc.is_in(distinct, flagged_windows).to_numpy(
                zero_copy_only=False
            )
            yield np.stack(
                (
                    counts,
                    np.bincount(
                        list_parent_indices(counts)[is_flagged[codes]],
                        minlength=len(counts),
                    ),
                )
            )
