"""Binary encoding and decoding: two's complement, IEEE 754 and base64."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from furrow.functions.conditions import matches

_BASE64_CHAR = "[A-Za-z0-9+/]"
_BASE64 = rf"(?=.)(?:{_BASE64_CHAR}{{4}})*+(?:{_BASE64_CHAR}{{2}}(?:==)?|{_BASE64_CHAR}{{3}}=?)?"

# Matches hex values where everything above the low 63 bits is sign extension.
_SIGN_EXTENDED_LONG = "(0*[0-7]|F*[89A-F]).{15}"


def is_base64(text: Column) -> Column:
    """Check whether `text` is non-empty standard base64 with optional padding and no whitespace."""
    return matches(text, _BASE64)


def from_base64(text: Column) -> Column:
    """Decode base64 `text`, returning null if it fails `is_base64`."""
    return F.when(is_base64(text), F.unbase64(text))


def bits_from_bytes(data: Column) -> Column:
    """Return the bit pattern of up to eight big-endian bytes as a long."""
    return F.conv(F.hex(data), 16, -10).cast("long")


def _long_to_bytes(number: Column) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))


def signed_big_endian(data: Column) -> Column:
    """Decode two's-complement bytes of any length as a long; null on empty input or 64-bit overflow."""
    fits_in_long = F.length(data).between(1, 8) | matches(
        F.hex(data), _SIGN_EXTENDED_LONG
    )
    sign_extended = F.when(
        data >= b"\x80", F.concat(F.lit(b"\xff" * 7), data)
    ).otherwise(data)
    return F.when(fits_in_long, bits_from_bytes(F.substring(sign_extended, -8, 8)))


def unsigned_little_endian(data: Column) -> Column:
    """Decode an unsigned little-endian integer of one to seven bytes as a long; null for other lengths."""
    big_endian = F.concat(
        *(F.substring(data, position, 1) for position in range(7, 0, -1))
    )
    return F.when(F.length(data).between(1, 7), bits_from_bytes(big_endian))


def decimal_from_bytes(data: Column, precision: int, scale: int) -> Column:
    """Decode a decimal from its unscaled big-endian two's-complement value; null on overflow."""
    return (signed_big_endian(data) * Decimal(1).scaleb(-scale)).try_cast(
        DecimalType(precision, scale)
    )


def decimal_to_bytes(number: Column, scale: int) -> Column:
    """Encode the unscaled value of a decimal (up to 18 digits) as minimal-length two's-complement bytes."""
    unscaled = (number * 10**scale).cast("long")
    bits_without_sign = F.length(F.bin(F.greatest(unscaled, F.bitwise_not(unscaled))))
    num_bytes = F.shiftright(bits_without_sign, 3) + 1
    return F.substring(_long_to_bytes(unscaled), -num_bytes, 8)


def _from_ieee_bits(bits: Column, exponent_bits: int, fraction_bits: int) -> Column:
    """Decode IEEE 754 bits using arithmetic, which supports codegen, unlike a reflective JVM call."""
    exponent_mask = 2**exponent_bits - 1
    bias = exponent_mask // 2 + fraction_bits
    exponent = F.shiftright(bits, fraction_bits).bitwiseAND(exponent_mask)
    fraction = bits.bitwiseAND(2**fraction_bits - 1)
    magnitude = (
        F.when(exponent == 0, fraction * 2.0 ** (1 - bias))
        .when(
            exponent < exponent_mask,
            (fraction + 2**fraction_bits) * F.pow(2.0, exponent - bias),
        )
        .when(fraction == 0, math.inf)
        .otherwise(math.nan)
    )
    return (1 - 2 * F.getbit(bits, F.lit(exponent_bits + fraction_bits))) * magnitude


def float_from_bits(bits: Column) -> Column:
    """Reinterpret the low 32 bits of a long as a float."""
    return _from_ieee_bits(bits, exponent_bits=8, fraction_bits=23).cast("float")


def double_from_bits(bits: Column) -> Column:
    """Reinterpret the bits of a long as a double."""
    return _from_ieee_bits(bits, exponent_bits=11, fraction_bits=52)


def double_to_bytes(number: Column) -> Column:
    """Encode a number as an 8-byte big-endian double, canonicalizing NaNs."""
    bits = F.java_method(
        F.lit("java.lang.Double"), F.lit("doubleToLongBits"), number.cast("double")
    )
    return _long_to_bytes(bits.cast("long"))
