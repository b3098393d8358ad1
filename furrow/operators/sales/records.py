"""Serialize and deserialize sales for the JSON, Avro and CSV topics. All operators support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.binary import decimal_from_bytes, decimal_to_bytes
from furrow.functions.json_fields import JsonField
from furrow.functions.numbers import (
    java_double,
    parse_plain_decimal,
    parse_strict_int,
    parse_truncated_int,
)
from furrow.functions.times import to_plausible_timestamp
from furrow.operators.avro_records import (
    decode_avro_records,
    encode_avro_records,
    get_field_as,
    get_field_versions,
)
from furrow.operators.columns import with_columns_once
from furrow.operators.json_records import (
    encode_json_records,
    is_corrupt,
    parse_json_records,
)
from furrow.operators.records import key_by_field, parse_csv_records
from furrow.operators.sales import fields, prices
from furrow.operators.sales.revenue import (
    assign_error_category,
    with_line_revenue,
    with_rounded_revenue,
)
from furrow.schemas import (
    PRICE_TYPE,
    RECORD_ID_COLUMNS,
    SALE_LAYOUTS,
    TRANSACTION_LAYOUTS,
    AvroLayouts,
)

# 'base64' is the 'exact' mode for producers known never to send decimal strings. This matters for the
# few negative prices whose base64 encoding looks like a number, such as '1234'.
PriceMode = Literal["exact", "base64", "heuristic", "constant"]

BYTES_PRICE_SCHEMA_ID = 4


def sales_as_json_records(sales: DataFrame, key_field: str | None = None) -> DataFrame:
    """Add a JSON `payload` to sales table rows, and a `record_key` from `key_field` (null if not given)."""
    records = encode_json_records(
        sales, {field.name: column for field, column in fields.TABLE_COLUMNS.items()}
    )
    return records.withColumn(
        "record_key", (F.col(key_field) if key_field else F.lit(None)).cast("string")
    )


def sales_as_avro_records(
    sales: DataFrame, schema_id: int = BYTES_PRICE_SCHEMA_ID
) -> DataFrame:
    """Serialize sales table rows as framed Avro records keyed by transaction id."""
    wire_values = sales.withColumns(
        {"price": decimal_to_bytes(F.col("price"), 2), "timestamp": F.unix_millis("ts")}
    )
    encoded = encode_avro_records(
        wire_values, SALE_LAYOUTS[BYTES_PRICE_SCHEMA_ID], schema_id
    )
    return key_by_field(encoded.drop("price", "timestamp"), ["transaction_id"])


def _lenient_category() -> Column:
    # A variant drops the fractional part of a number such as 2.0, so re-parse the payload in those rare cases.
    number_text = F.from_json("payload", "category string")["category"]
    return (
        F.when(
            fields.CATEGORY.is_kind("string", "integer", "boolean"),
            fields.CATEGORY.text,
        )
        .when(is_corrupt(), "error")
        .when(fields.CATEGORY.is_kind("missing"), "unknown")
        .when(fields.CATEGORY.is_kind("null"), "null")
        .when(fields.CATEGORY.is_kind("number"), number_text)
        .otherwise("")
    )


def _lenient_quantity() -> Column:
    is_json_true = fields.QUANTITY.is_kind("boolean") & (fields.QUANTITY.text == "true")
    return F.coalesce(
        parse_truncated_int(fields.QUANTITY.text), is_json_true.cast("int")
    )


def parse_json_sales_lenient(records: DataFrame) -> DataFrame:
    """Parse every JSON record as a sale, using defaults for fields that are missing or of the wrong type.

    Adds `category`, `quantity` and the undecoded price field. The category is 'error' for corrupt
    records and 'unknown' when the field is missing.
    """
    parsed = parse_json_records(
        records, [fields.CATEGORY, fields.QUANTITY, fields.PRICE]
    )
    return parsed.withColumns(
        {"category": _lenient_category(), "quantity": _lenient_quantity()}
    )


def to_typed_json_sales(records: DataFrame) -> DataFrame:
    """Return one typed row per JSON record, keeping the undecoded price and the raw payload of corrupt records."""
    return parse_json_sales_lenient(records).select(
        *RECORD_ID_COLUMNS,
        is_corrupt().alias("is_corrupt"),
        F.when(is_corrupt(), F.col("payload")).alias("raw_payload"),
        "category",
        "quantity",
        fields.PRICE.kind_among("string", "number", "missing", "null").alias(
            "price_kind"
        ),
        fields.PRICE.string.alias("price_text"),
        fields.PRICE.number("double").alias("price_number"),
    )


def with_json_revenue(records: DataFrame, price_mode: PriceMode = "exact") -> DataFrame:
    """Add `category` and `revenue` to every JSON record, decoding prices according to `price_mode`."""
    sales = parse_json_sales_lenient(records)
    if price_mode in ("exact", "base64"):
        decoded = prices.decode_json_price(
            sales, "auto" if price_mode == "exact" else "base64"
        )
        fallback = F.when(
            ~fields.PRICE.is_kind("missing"), prices.default_category_price()
        )
        return with_line_revenue(
            decoded.withColumn(
                "price", F.coalesce("price", fallback, F.lit(prices.NO_PRICE))
            )
        )
    if price_mode == "heuristic":
        return assign_error_category(
            with_rounded_revenue(prices.repair_price_heuristic(sales))
        )
    if price_mode == "constant":
        return assign_error_category(
            with_rounded_revenue(
                sales.withColumn("price", prices.price_or_constant(fields.PRICE.text))
            )
        )
    raise ValueError(
        f"price_mode must be one of {get_args(PriceMode)}, not {price_mode!r}"
    )


def parse_json_sales_strict(
    records: DataFrame, string_fields: Sequence[JsonField] = (fields.CATEGORY,)
) -> DataFrame:
    """Parse `string_fields`, `quantity`, `price` and `ts` from JSON records; invalid values become null."""
    parsed = parse_json_records(
        records, [*string_fields, fields.QUANTITY, fields.PRICE, fields.TIMESTAMP]
    )
    string_columns = {field.name: field.string for field in string_fields}
    converted_columns = {
        "quantity": fields.QUANTITY.integer.try_cast("int"),
        "ts": fields.sale_time(),
    }
    typed = with_columns_once(
        prices.decode_json_price(parsed), string_columns | converted_columns
    )
    return typed.select(
        *records.columns, "payload_kind", *string_columns, "quantity", "price", "ts"
    )


def rekey_by_transaction(records: DataFrame) -> DataFrame:
    """Rekey JSON records by transaction id; records without one keep their existing key."""
    parsed = parse_json_records(records, [fields.TRANSACTION_ID])
    keyed = parsed.withColumn(
        "record_key", F.coalesce(fields.TRANSACTION_ID.string, "record_key")
    )
    return keyed.select(*records.columns)


def _avro_sale_fields(layouts: AvroLayouts) -> dict[str, Column]:
    """Build all sale columns except `ts` from the decoded Avro fields of any schema version."""
    decoders = {
        "bytes": lambda raw: decimal_from_bytes(raw, 10, 2),
        "string": lambda text: parse_plain_decimal(text, PRICE_TYPE),
    }
    price_versions = (
        (
            decoders[avro_type](value)
            if avro_type in decoders
            else value.cast("double").try_cast(PRICE_TYPE)
        )
        for avro_type, value in get_field_versions(layouts, "price").items()
    )
    string_columns = {
        name: get_field_as(layouts, name, "string")
        for name in ("transaction_id", "product_id", "category")
    }
    return {
        **string_columns,
        "quantity": get_field_as(layouts, "quantity", "int"),
        "price": F.coalesce(*price_versions),
    }


def decode_avro_transactions(
    records: DataFrame, layouts: AvroLayouts = TRANSACTION_LAYOUTS
) -> DataFrame:
    """Decode Avro transactions, which have no timestamp; `price` is null if it does not fit `PRICE_TYPE`."""
    return decode_avro_records(records, layouts).withColumns(_avro_sale_fields(layouts))


def _decode_timestamped_avro_sales(
    records: DataFrame, layouts: AvroLayouts, **overrides: Column
) -> DataFrame:
    ts = to_plausible_timestamp(get_field_as(layouts, "timestamp", "bigint"))
    return decode_avro_records(records, layouts).withColumns(
        {**_avro_sale_fields(layouts), "ts": ts, **overrides}
    )


def decode_avro_sales(
    records: DataFrame, layouts: AvroLayouts = SALE_LAYOUTS
) -> DataFrame:
    """Decode Avro sales of any schema version; `price` and `ts` are null if missing or invalid."""
    return _decode_timestamped_avro_sales(records, layouts)


def compute_avro_revenue(
    records: DataFrame,
    default_price: float = prices.CONSTANT_PRICE,
    layouts: AvroLayouts = SALE_LAYOUTS,
) -> DataFrame:
    """Compute `revenue` in constant price mode for each decodable Avro sale with a plausible timestamp."""
    price_versions = get_field_versions(layouts, "price")
    null_col = F.lit(None)
    numeric_prices = (
        value
        for avro_type, value in price_versions.items()
        if avro_type not in ("bytes", "string")
    )
    text = price_versions.get("string", null_col.cast("string"))
    number = F.coalesce(*numeric_prices, null_col.cast("double"))
    sales = _decode_timestamped_avro_sales(
        records, layouts, price=prices.price_or_constant(text, number, default_price)
    )
    return assign_error_category(with_rounded_revenue(sales.filter(F.isnotnull("ts"))))


def _parse_csv_amounts(
    layout: str, price_text: Column, quantity_text: Column
) -> Column:
    """Return a struct of `layout`, `quantity` and `price`, or null if either number is invalid."""
    price = parse_plain_decimal(price_text, PRICE_TYPE)
    quantity = parse_strict_int(quantity_text)
    amounts = F.struct(
        F.lit(layout).alias("layout"), quantity.alias("quantity"), price.alias("price")
    )
    return F.when(price.isNotNull() & quantity.isNotNull(), amounts)


def parse_csv_sales(records: DataFrame) -> DataFrame:
    """Parse CSV sales into typed columns; `layout` is 'price_first', 'quantity_first', or 'bad' if neither parses."""
    positions = {
        "transaction_id": 0,
        "product_id": 1,
        "category": 2,
        "_left": 3,
        "_right": 4,
        "_time": 5,
    }
    left, right = F.col("_left"), F.col("_right")
    amounts = F.coalesce(
        _parse_csv_amounts("price_first", left, right),
        _parse_csv_amounts("quantity_first", right, left),
    )
    typed_columns = {
        "layout": F.coalesce("_amounts.layout", F.lit("bad")),
        "quantity": F.col("_amounts.quantity"),
        "price": F.col("_amounts.price"),
        "ts": to_plausible_timestamp(F.col("_time").try_cast("long")),
    }
    parsed = with_columns_once(
        parse_csv_records(records, positions), {"_amounts": amounts}
    )
    return parsed.withColumns(typed_columns).drop(
        "_left", "_right", "_time", "_amounts"
    )


def with_csv_revenue(
    records: DataFrame, category_at: int = 2, price_at: int = 3, quantity_at: int = 4
) -> DataFrame:
    """Add `category` and `revenue` to every CSV record using fixed field positions; malformed lines get 0 revenue."""
    parsed = parse_csv_records(
        records, {"category": category_at, "price": price_at, "quantity": quantity_at}
    )
    typed_columns = {
        "category": F.coalesce("category", F.lit("unknown")),
        "price": java_double(F.col("price")),
        "quantity": parse_strict_int(F.col("quantity")),
    }
    return with_rounded_revenue(parsed.withColumns(typed_columns)).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0))
    )
