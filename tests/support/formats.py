"""Scalar encoders and decoders for the record formats, using only the standard library."""

from __future__ import annotations

import base64
import io
import json
import math
import re
import struct
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Field types by schema ID: s string, b bytes, i int, l long, f float, d double.
AVRO_TYPES = {
    1: "sffsl",
    2: "sfisl",
    3: "sssif",
    4: "sssibl",
    5: "sssidl",
    6: "sssisl",
    101: "lsddss",
}

MISSING = object()
MALFORMED = object()


def to_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def to_valid_timestamp(ts_ms: object) -> datetime | None:
    is_valid = type(ts_ms) is int and 946_684_800_000 <= ts_ms < 4_102_444_800_000
    return EPOCH + timedelta(milliseconds=ts_ms) if is_valid else None


def to_fixed_point(
    number: Decimal, precision: int = 10, scale: int = 2
) -> Decimal | None:
    if not number.is_finite() or number.copy_abs() >= 10**precision:
        return None
    rounded = number.quantize(
        Decimal(1).scaleb(-scale), ROUND_HALF_UP, Context(prec=80)
    )
    return rounded + 0 if rounded.copy_abs() < 10 ** (precision - scale) else None


def to_int32(number: int) -> int | None:
    return number if -(2**31) <= number < 2**31 else None


def parse_strict_int(text: str | None) -> int | None:
    return to_int32(int(text)) if text and re.fullmatch(r"[+-]?[0-9]+", text) else None


def is_plain_decimal(text: object) -> bool:
    return (
        isinstance(text, str)
        and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) is not None
    )


def parse_java_double(text: object) -> float | None:
    if not isinstance(text, str) or not text.isascii() or "_" in text:
        return None
    trimmed = text.strip("".join(map(chr, range(33))))
    try:
        if trimmed.lstrip("+-") in ("NaN", "Infinity"):
            return float(trimmed)
        literal = re.sub(r"(?<=[0-9.])[fd]\Z", "", trimmed.lower())
        if "x" in literal:
            return float.fromhex(literal) if "p" in literal else None
        return None if "n" in literal else float(literal)
    except ValueError:
        return None


def from_base64(text: object) -> bytes | None:
    if not isinstance(text, str):
        return None
    unpadded = text.rstrip("=")
    padded = unpadded + "=" * (-len(unpadded) % 4)
    try:
        return (
            base64.b64decode(padded, validate=True)
            if unpadded and text in (unpadded, padded)
            else None
        )
    except ValueError:
        return None


def cents_bytes(price: Decimal) -> bytes:
    cents = int(price * 100)
    return cents.to_bytes(max(cents, ~cents).bit_length() // 8 + 1, "big", signed=True)


def price_to_base64(price: Decimal) -> str:
    return base64.b64encode(cents_bytes(price)).decode()


def price_from_bytes(data: bytes | None) -> Decimal | None:
    return (
        to_fixed_point(Decimal(int.from_bytes(data, "big", signed=True)).scaleb(-2))
        if data
        else None
    )


def parse_json(payload: str | None) -> object:
    """Parse JSON with integers as int and other numbers as Decimal. Return MISSING if blank, MALFORMED if None or invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    if payload is None:
        return MALFORMED
    try:
        return (
            json.loads(payload, parse_float=Decimal, parse_constant=reject_constant)
            if payload.strip()
            else MISSING
        )
    except ValueError:
        return MALFORMED


def is_number(value: object) -> bool:
    return type(value) in (int, Decimal)


def encode_varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([remaining])


def encode_frame(schema_id: int, *values: object) -> bytes:
    """Encode a framed Avro record. String fields also accept bytes so tests can inject invalid UTF-8."""
    parts = [struct.pack(">bi", 0, schema_id)]
    for type_code, value in zip(AVRO_TYPES[schema_id], values, strict=True):
        if type_code in "sb":
            data = value.encode() if isinstance(value, str) else value
            parts += [encode_varint(len(data)), data]
        elif type_code in "il":
            parts.append(encode_varint(value))
        else:
            parts.append(
                struct.pack(f"<{type_code}", math.nan if math.isnan(value) else value)
            )
    return b"".join(parts)


def _read_exactly(body: io.BytesIO, size: int) -> bytes:
    data = body.read(max(size, 0))
    if len(data) != size:
        raise ValueError("the record ends early")
    return data


def _read_varint(body: io.BytesIO, bits: int) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_exactly(body, 1)
        zigzag += (byte % 128) << shift
        if byte < 128 and zigzag < 2**bits:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("the number is too long")


def _read_value(body: io.BytesIO, type_code: str) -> object:
    if type_code in "fd":
        return struct.unpack(
            f"<{type_code}", _read_exactly(body, struct.calcsize(type_code))
        )[0]
    number = _read_varint(body, 32 if type_code == "i" else 64)
    if type_code in "il":
        return number
    data = _read_exactly(body, number)
    return data.decode() if type_code == "s" else data


def decode_frame(
    payload: bytes | None, known_ids: tuple[int, ...]
) -> tuple[str, int | None, list | None]:
    """Decode a framed Avro record and return the outcome, schema ID and field values."""
    if payload is None:
        return "null_payload", None, None
    if len(payload) < 5 or payload[0] != 0:
        return "bad_header", None, None
    schema_id = int.from_bytes(payload[1:5], "big", signed=True)
    if schema_id not in known_ids:
        return "unknown_schema", schema_id, None
    body = io.BytesIO(payload[5:])
    try:
        values = [_read_value(body, type_code) for type_code in AVRO_TYPES[schema_id]]
    except ValueError:
        return "bad_body", schema_id, None
    return ("bad_body", schema_id, None) if body.read(1) else ("ok", schema_id, values)
