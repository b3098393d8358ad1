"""Vectorized encoding and decoding of flat Avro records, one field at a time across an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIXED_WIDTH = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_VARINT_BITS = {"int": 32, "long": 64}


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `data` into an Arrow binary array of consecutive values with the given byte sizes."""
    offsets = np.concatenate([[0], sizes.cumsum()])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


class _BatchReader:
    """Vectorized Avro reader that tracks a read offset for each record."""

    def __init__(self, bodies: pa.LargeBinaryArray) -> None:
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[bodies.offset :][: len(bodies) + 1]
        # Out-of-bounds reads are clipped to this sentinel byte; `is_whole` rejects those records.
        self._data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self._is_sound = np.ones(len(bodies), bool)

    def is_whole(self) -> np.ndarray:
        """Return a mask of the records that were consumed exactly, with no decoding errors."""
        return self._is_sound & (self._at == self._end)

    def read(self, avro_type: str) -> pa.Array:
        """Decode the next field of each record."""
        if avro_type in _FIXED_WIDTH:
            return self._fixed(_FIXED_WIDTH[avro_type])
        if bits := _VARINT_BITS.get(avro_type):
            return pa.array(self._varint(bits).astype(f"int{bits}"))
        return self._sized()

    def _varint(self, bits: int) -> np.ndarray:
        zigzag = np.zeros(len(self._at), np.uint64)
        has_more = self._is_sound.copy()
        for shift in range(0, bits, 7):
            byte = self._data.take(self._at, mode="clip") * has_more
            zigzag |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            self._at += has_more
            if bits - shift < 7:
                self._is_sound &= byte < 1 << (bits - shift)
            has_more = byte > 127
            if not has_more.any():
                break
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _fixed(self, dtype: np.dtype) -> pa.Array:
        raw = self._data.take(
            self._at[:, None] + np.arange(dtype.itemsize), mode="clip"
        )
        self._at += dtype.itemsize
        return pa.array(raw.view(dtype).ravel())

    def _sized(self) -> pa.Array:
        sizes = self._varint(64)
        self._is_sound &= (sizes >= 0) & (sizes <= self._end - self._at)
        sizes *= self._is_sound
        self._at += sizes
        positions = np.repeat(self._at - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        return _to_binary_array(self._data[positions], sizes)


def decode_bodies(
    schema_ids: pa.Array,
    bodies: pa.Array,
    layouts: Mapping[int, Mapping[str, str]],
    columns: Sequence[str],
) -> pa.StructArray:
    """Decode each body into `columns` using the layout for its schema id, leaving strings as bytes.

    The result is null where the schema id is unknown or the body is not exactly one record.
    """
    ids = schema_ids.to_numpy(zero_copy_only=False)
    bodies = bodies.cast(pa.large_binary())
    tables = []
    decoded_positions = np.full(len(ids), -1)
    for schema_id, layout in layouts.items():
        row_indices = np.flatnonzero(ids == schema_id)
        reader = _BatchReader(bodies.take(row_indices))
        fields = pa.table(
            {name: reader.read(avro_type) for name, avro_type in layout.items()}
        )
        valid_indices = np.flatnonzero(reader.is_whole())
        decoded_positions[row_indices[valid_indices]] = (
            sum(map(len, tables)) + valid_indices
        )
        tables.append(fields)
    index = pa.array(decoded_positions, mask=decoded_positions < 0)
    decoded = pa.concat_tables(tables, promote_options="default").take(index)
    arrays = [decoded[name].combine_chunks() for name in columns]
    return pa.StructArray.from_arrays(arrays, names=columns, mask=index.is_null())


def _encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, least significant first, with the high bit as continuation flag."""
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    remaining = zigzag[:, None] >> shifts
    byte_mask = (remaining > 0) | (shifts == 0)
    varint_bytes = np.where(
        remaining > 127, remaining | np.uint64(128), remaining
    ).astype(np.uint8)
    return _to_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _encode_field_parts(values: pa.Array, avro_type: str) -> Iterator[pa.Array]:
    if avro_type in _FIXED_WIDTH:
        numbers = values.to_numpy(zero_copy_only=False).astype(_FIXED_WIDTH[avro_type])
        # Canonicalize NaN bit patterns so that equal rows encode to identical bytes.
        numbers[np.isnan(numbers)] = np.nan
        yield _to_binary_array(numbers, np.full(len(numbers), numbers.itemsize))
    elif avro_type in _VARINT_BITS:
        yield _encode_varints(values)
    else:
        yield _encode_varints(pc.binary_length(values))
        yield values.cast(pa.binary())


def encode_records(
    header: bytes, fields: pa.StructArray, layout: Mapping[str, str]
) -> pa.Array:
    """Encode each row as an Avro record prefixed with `header`. The result is undefined for rows with nulls."""
    parts = [
        part
        for name, avro_type in layout.items()
        for part in _encode_field_parts(fields.field(name), avro_type)
    ]
    return pc.binary_join_element_wise(header, *parts, b"")
