"""BPE encoding and decoding using a tokenization automaton.

The vocabulary is a `tokenizers` JSON file, and the output matches that library's when special token
insertion, truncation and padding are disabled. Only normalization and pre-tokenization are delegated to
the library, so that its Unicode tables apply. Within a batch, each distinct text segment is pre-tokenized
once and each distinct word is encoded once. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furrow.llm.frames import select_texts
from furrow.llm.kernels.arrays import lengths_to_offsets
from furrow.llm.kernels.text import (
    iter_chunk_bounds,
    iter_chunks,
    to_binary_array,
    to_utf8_buffer,
)
from furrow.llm.kernels.token_automaton import TokenAutomaton

_STRINGS_PER_BATCH = 2**15
_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character, which is always a word boundary."""
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] - np.uint8(0x21) < 0x7F - 0x21)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _iter_batches(strings: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(strings), _STRINGS_PER_BATCH):
        yield strings.slice(start, _STRINGS_PER_BATCH).to_numpy(zero_copy_only=False)


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each slice of `indices`, as delimited by `offsets`."""
    selected = lists.take(indices[offsets[0] : offsets[-1]])
    return pa.ListArray.from_arrays(
        selected.offsets.take(offsets - offsets[0]), selected.values
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return to_binary_array(
        ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * ids.offsets.to_numpy()
    )


class BpeTokenizer:
    """A byte-level BPE tokenizer in which spaces can only occur at the start of a word.

    Token ids are packed into a binary column as little-endian unsigned 32-bit integers, the format that
    training jobs read. Invalid UTF-8 bytes are treated as replacement characters.
    """

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        config = json.loads(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"] or {}
        has_plain_tokens = not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added_tokens
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED))
            or not has_plain_tokens
        ):
            raise ValueError(f"{path} needs features beyond plain BPE")
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]) or decoder.get(
            "type"
        ) not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a byte-level tokenizer")

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._automaton = TokenAutomaton.compile(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        # A leading space distinguishes special tokens from words, since the pre-tokenizer remaps literal spaces.
        self._special_ids = {
            f" {token['content']}": token["id"] for token in added_tokens
        }
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._labels = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )

    def encode(self, documents: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return doc_id, n_tokens and token_ids per row. `with_decoded` adds the `decode` output in the same pass."""

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                segments, offsets = _split_texts(batch["text"])
                segments = segments.dictionary_encode()
                segment_token_ids = self._encode_pieces(segments.dictionary)
                for start, end in iter_chunk_bounds(
                    pc.binary_length(batch["text"]).to_numpy()
                ):
                    ids = _concat_lists(
                        segment_token_ids, segments.indices, offsets[start : end + 1]
                    )
                    token_counts = ids.value_lengths().cast(pa.int64())
                    packed_ids = _pack_token_ids(ids)
                    columns = {
                        "doc_id": batch["doc_id"][start:end],
                        "n_tokens": token_counts,
                        "token_ids": packed_ids,
                    }
                    yield pa.record_batch(
                        columns
                        | ({"decoded": self._spell(packed_ids)} if with_decoded else {})
                    )

        schema = "doc_id long, n_tokens long, token_ids binary" + (
            ", decoded string" if with_decoded else ""
        )
        return (
            select_texts(documents)
            .withColumn("text", F.make_valid_utf8("text"))
            .mapInArrow(encode_batches, schema)
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return doc_id and `decoded` text per row. Unknown ids are skipped; null token_ids are treated as empty."""

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "token_ids"):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": self._spell(chunk["token_ids"]),
                    }
                )

        ids = F.coalesce("token_ids", F.lit(b"")).alias("token_ids")
        return encoded_df.select(F.col("doc_id").cast("long"), ids).mapInArrow(
            decode_batches, "doc_id long, decoded string"
        )

    def _words(self, segment: str) -> list[str]:
        words = []
        for i, part in enumerate(self._special_pattern.split(segment)):
            if i % 2:
                words.append(f" {part}")
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        num_special = len(self._special_ids)
        word_arrays = [pa.array(self._special_ids, pa.string())]
        word_counts = []
        for batch in _iter_batches(segments):
            segment_words = list(map(self._words, batch))
            word_arrays.append(
                pa.array(
                    [word for words in segment_words for word in words], pa.string()
                )
            )
            word_counts += map(len, segment_words)
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        id_arrays = [
            pa.array(
                [[token_id] for token_id in self._special_ids.values()],
                pa.list_(pa.int32()),
            )
        ]
        for batch in _iter_batches(encoded.dictionary[num_special:]):
            token_ids, offsets = self._automaton.encode(batch)
            id_arrays.append(pa.ListArray.from_arrays(offsets, token_ids))
        return _concat_lists(
            pa.concat_arrays(id_arrays),
            encoded.indices,
            num_special + lengths_to_offsets(np.array(word_counts, np.int64)),
        )

    def _spell(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. If no decoder is configured, join the tokens with spaces."""
        data, offsets = to_utf8_buffer(packed_ids)
        ids = data.view("<u4")
        tokens = self._labels.take(pa.array(ids, mask=ids >= len(self._labels)))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets // 4]
        token_lists = pa.ListArray.from_arrays(valid_offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [
                self._decoder.decode([text])
                for text in pc.binary_join(token_lists, "").to_pylist()
            ],
            pa.string(),
        )
