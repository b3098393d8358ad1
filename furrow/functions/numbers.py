"""Strict numeric parsing. Spark's built-in casts are more permissive than the producers' formats."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.conditions import matches

_INTEGER = r"[+-]?[0-9]+"
_PLAIN_DECIMAL = rf"{_INTEGER}(\.[0-9]+)?"
_NUMERIC = rf" *{_PLAIN_DECIMAL}([eE]{_INTEGER})? *"

# The grammar of java.lang.Double.valueOf.
_JAVA_DECIMAL = rf"([0-9]++\.?[0-9]*+|\.[0-9]++)([eE]{_INTEGER})?"
_JAVA_HEX = rf"0[xX]([0-9a-fA-F]++\.?[0-9a-fA-F]*+|\.[0-9a-fA-F]++)[pP]{_INTEGER}"
_JAVA_DOUBLE = (
    rf"[\x00-\x20]*[+-]?(NaN|Infinity|({_JAVA_DECIMAL}|{_JAVA_HEX})[fFdD]?)[\x00-\x20]*"
)


def is_plain_decimal(text: Column) -> Column:
    """Check whether `text` consists only of digits with an optional sign and fractional part."""
    return matches(text, _PLAIN_DECIMAL)


def parse_plain_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a plain decimal string as `decimal_type` with HALF_UP rounding; null if invalid or out of range."""
    return F.when(is_plain_decimal(text), text.try_cast(decimal_type))


def parse_strict_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null if invalid or out of range."""
    return F.when(matches(text, _INTEGER), text.try_cast("int"))


def parse_truncated_int(text: Column) -> Column:
    """Parse a number (exponent and surrounding spaces allowed), truncating toward zero; null on 32-bit overflow."""
    # Truncate the string so that 2.99999999999999999999 is not rounded up by a cast to double.
    integer_part = F.substring_index(F.trim(text), ".", 1).try_cast("int")
    truncated_double = text.try_cast("double").try_cast("int")
    return F.when(is_plain_decimal(F.trim(text)), integer_part).when(
        matches(text, _NUMERIC), truncated_double
    )


def java_double(text: Column) -> Column:
    """Parse `text` like Java's `Double.valueOf`, including NaN and Infinity; null if invalid."""
    return F.when(matches(text, _JAVA_DOUBLE), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Check that `number` is neither NaN nor infinite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(number) < math.inf


def round_to_int(number: Column) -> Column:
    """Round `number` to a 32-bit integer with HALF_UP rounding; null if it is not representable."""
    return F.round(number.cast("double")).try_cast("int")


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return number - F.pmod(number, F.lit(step))


def floor_div(number: Column, divisor: int) -> Column:
    """Floor-divide an integer using exact arithmetic, returning a long."""
    return F.call_function("div", floor_to(number, divisor), F.lit(divisor))
