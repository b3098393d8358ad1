"""Decode prices from raw records and impute those that cannot be decoded.

A price changes type at each stage: a float at the point of sale, a decimal in the table, bytes on the
wire and base64 in JSON. The exact mode reverses this encoding. The heuristic and constant modes match
legacy consumers; they are incorrect for most records, and are kept to reproduce and audit those
consumers' totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from furrow.functions import binary
from furrow.functions.conditions import first_matching_label
from furrow.functions.numbers import is_plain_decimal, java_double, parse_plain_decimal
from furrow.operators.columns import with_columns_once
from furrow.operators.joins import join_lookup
from furrow.operators.sales import fields
from furrow.schemas import PRICE_TYPE

# Default price per category; unlisted categories fall back to 0.
CATEGORY_PRICES: Mapping[str, Decimal] = {
    "fertilizers": Decimal("79.99"),
    "pesticides": Decimal("59.99"),
    "seeds": Decimal("24.99"),
    "equipment": Decimal("149.99"),
    "supplies": Decimal("39.99"),
    "soil": Decimal("19.99"),
}
NO_PRICE = Decimal(0)

# The fallback price in constant mode, and the exclusive upper bound on prices inferred in heuristic mode.
CONSTANT_PRICE = 50.0
MAX_HEURISTIC_PRICE = 1000

Encoding = Literal["auto", "text", "base64"]


def default_category_price(defaults: Mapping[str, Decimal] = CATEGORY_PRICES) -> Column:
    """Look up the default price by exact match on `category`; null if there is no match."""
    price_map = F.map_from_arrays(
        F.lit(list(defaults)),
        F.lit(list(defaults.values())).cast(f"array<{PRICE_TYPE}>"),
    )
    return F.try_element_at(price_map, "category")


def price_or_constant(
    text: Column, number: Column | None = None, default: float = CONSTANT_PRICE
) -> Column:
    """Return the constant-mode price: a number or numeric string if available, otherwise `default`."""
    from_text = F.coalesce(java_double(text), F.lit(float(default)))
    return from_text if number is None else F.coalesce(number, from_text)


def decode_decimal_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    precision: int = 10,
    scale: int = 2,
    encoding: Encoding = "auto",
) -> DataFrame:
    """Decode a binary or string column into an exact decimal in `output_col`; null if decoding fails.

    `encoding` controls how strings are decoded: 'text' for a plain decimal, 'base64' for the encoded
    unscaled value, or 'auto' to use the first of those two formats that matches.
    """
    if encoding not in get_args(Encoding):
        raise ValueError(
            f"encoding must be one of {get_args(Encoding)}, not {encoding!r}"
        )
    raw = F.col(input_col)
    if isinstance(df.schema[input_col].dataType, BinaryType):
        return df.withColumn(
            output_col, binary.decimal_from_bytes(raw, precision, scale)
        )

    from_text = parse_plain_decimal(raw, f"decimal({precision},{scale})")
    if encoding == "text":
        return df.withColumn(output_col, from_text)
    unscaled_bytes = binary.from_base64(raw)
    if encoding == "auto":
        unscaled_bytes = F.when(~is_plain_decimal(raw), unscaled_bytes)
    from_bytes = binary.decimal_from_bytes(F.col("_bytes"), precision, scale)
    decoded = F.when(F.isnull("_bytes"), from_text).otherwise(from_bytes)
    return (
        df.withColumn("_bytes", unscaled_bytes)
        .withColumn(output_col, decoded)
        .drop("_bytes")
    )


def decode_json_price(parsed: DataFrame, encoding: Encoding = "auto") -> DataFrame:
    """Add the exact `price` from a parsed JSON price field; null if it is undecodable or does not fit the type."""
    with_text = parsed.withColumn("_text", fields.PRICE.string)
    decoded = decode_decimal_column(with_text, "_text", "_from_text", encoding=encoding)
    price = F.coalesce("_from_text", fields.PRICE.number(PRICE_TYPE))
    return with_columns_once(decoded, {"price": price}).drop("_text", "_from_text")


def price_encoding() -> Column:
    """Return the name of the price encoding that `decode_json_price` detects."""
    text = fields.PRICE.string
    encoding_conditions = {
        "number": fields.PRICE.is_kind("number"),
        "decimal_text": is_plain_decimal(text),
        "base64": binary.is_base64(text),
    }
    return first_matching_label(encoding_conditions, otherwise="undecodable")


def _fill_price(sales: DataFrame, fallback: Column, source: str) -> DataFrame:
    """Fill null prices with `fallback` and set `price_source` to `source` on the filled rows."""
    is_filled = F.isnull("price") & fallback.isNotNull()
    return sales.withColumns(
        {
            "price": F.coalesce("price", fallback),
            "price_source": F.coalesce(F.when(is_filled, source), "price_source"),
        }
    )


def apply_price_overrides(sales: DataFrame, overrides: DataFrame) -> DataFrame:
    """Fill null prices by looking up their raw string in `overrides`, setting the source to 'override'."""
    lookup = overrides.select("price_text", "price").toDF("_token", "_override")
    with_join_key = sales.withColumn(
        "_token", F.when(F.isnull("price"), fields.PRICE.string)
    )
    joined = join_lookup(with_join_key, lookup, ["_token"], "left")
    return _fill_price(joined, F.col("_override"), "override").drop(
        "_token", "_override"
    )


def impute_category_price(
    sales: DataFrame, defaults: Mapping[str, Decimal] = CATEGORY_PRICES
) -> DataFrame:
    """Fill null prices with the category default (source 'category_default'), falling back to 0 (source 'none')."""
    imputed = _fill_price(sales, default_category_price(defaults), "category_default")
    return _fill_price(imputed, F.lit(NO_PRICE), "none")


def infer_price_from_bytes(df: DataFrame, price_bytes: Column) -> DataFrame:
    """Add `guess`, the price inferred from `price_bytes`, and `guess_rule`, the rule that produced it.

    The byte length determines the decoding: four bytes are a big-endian float, eight a big-endian double,
    and other short values little-endian cents. Out-of-range results fall back to the category default.
    """
    data = F.col("_data")
    bits = F.col("_bits")
    value = F.col("_value")
    is_float = F.length(data) == 4
    is_double = F.length(data) == 8
    decoded = (
        F.when(is_float, binary.float_from_bits(bits).cast("double"))
        .when(is_double, binary.double_from_bits(bits))
        .otherwise(binary.unsigned_little_endian(data) / 100)
    )
    rule = first_matching_label(
        {"float32": is_float, "float64": is_double}, otherwise="le_cents"
    )
    is_in_range = (value > 0) & (value < MAX_HEURISTIC_PRICE)
    return (
        df.withColumn("_data", price_bytes)
        .withColumn("_bits", F.when(is_float | is_double, binary.bits_from_bytes(data)))
        .withColumn("_value", decoded)
        .withColumn(
            "guess",
            F.coalesce(
                F.when(is_in_range, value),
                default_category_price().cast("double"),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "guess_rule", F.when(is_in_range, rule).otherwise("category_default")
        )
        .drop("_data", "_bits", "_value")
    )


def repair_price_heuristic(parsed: DataFrame) -> DataFrame:
    """Add the heuristic `price` from a parsed JSON price field, and the `price_rule` that was applied.

    A missing price defaults to 0, and any value that parses as a double is used without validation.
    Other prices are inferred from their base64-decoded bytes, which requires a `category` column.
    """
    text = fields.PRICE.string
    is_missing = fields.PRICE.is_kind("missing")
    with_number = parsed.withColumn(
        "_number", F.coalesce(fields.PRICE.number("double"), java_double(text))
    )
    rule = (
        F.when(is_missing, "missing")
        .when(F.isnotnull("_number"), "numeric")
        .otherwise(F.col("guess_rule"))
    )
    return (
        infer_price_from_bytes(with_number, binary.from_base64(text))
        .withColumns(
            {
                "price": F.coalesce(F.when(is_missing, 0.0), "_number", "guess"),
                "price_rule": rule,
            }
        )
        .drop("_number", "guess", "guess_rule")
    )
