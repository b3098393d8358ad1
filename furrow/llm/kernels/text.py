"""Word tokenization and hashing that operate directly on Arrow column buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.llm.kernels.arrays import (
    GOLDEN_RATIO,
    list_sums,
    mix64,
    lengths_to_offsets,
    ranges,
)

CHUNK_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_bounds(row_sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split rows into (start, end) ranges of about `CHUNK_BYTES` to limit a task's scratch memory."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_offsets(row_sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(row_sizes)])


def release_unused_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `CHUNK_BYTES` of a non-null `column`, then release unused memory."""
    for batch in batches:
        for start, end in iter_chunk_bounds(pc.binary_length(batch[column]).to_numpy()):
            yield batch.slice(start, end - start)
    release_unused_memory()


def read_sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the buffer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedTexts:
    """Texts split into words on whitespace, with ASCII letters lowercased.

    data: the concatenated text bytes, with a space appended to each text.
    starts, ends: the byte offsets of each word in `data`.
    bounds, counts: each text's offset into the flattened word list, and its word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", " "
        )
        self.data, offsets = to_utf8_buffer(padded_texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = read_sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        byte_offsets = 8 * ranges(1, extra_block_counts)
        extra_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += list_sums(
            mix64(extra_blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO),
            lengths_to_offsets(extra_block_counts),
        )
        return mix64(hashes + lengths.astype(np.uint64))


def hash_shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word. A text's last `size - 1` shingles extend past its end."""
    hashes = word_hashes.copy()
    for offset in range(1, size):
        hashes *= GOLDEN_RATIO
        hashes[:-offset] += word_hashes[offset:]
    return mix64(hashes)
