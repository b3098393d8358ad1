"""Test the numeric, binary, Avro and JSON codecs against fixed examples and the standard library."""

from __future__ import annotations

import json
import math
import struct
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Column

from furrow.functions import binary, numbers
from furrow.functions.json_fields import JsonField
from furrow.operators.avro_records import (
    decode_avro_records,
    encode_avro_records,
    layout_from_schema,
)
from furrow.operators.json_records import (
    filter_corrupt_records,
    encode_json_records,
    parse_json_records,
)
from furrow.operators.sensors.records import decode_avro_readings, encode_avro_readings
from furrow.schemas import RAW_READINGS_SCHEMA
from tests.support import formats
from tests.support.compare import assert_same_rows, create_df, to_tuples
from tests.support.tables import at

ALL_TYPES = {
    "s": "string",
    "b": "bytes",
    "i": "int",
    "l": "long",
    "f": "float",
    "d": "double",
}
ALL_TYPES_SCHEMA = "s string, b binary, i int, l bigint, f float, d double"


def many(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=40, max_size=80)


def evaluate(
    spark, column_fn: Callable[[Column], Column], values: list, value_type: pa.DataType
) -> list:
    """Apply a column function to the values in Spark and collect the results."""
    df = spark.createDataFrame(pa.table({"x": pa.array(values, value_type)}))
    return [row[0] for row in to_tuples(df.select(column_fn(df.x)))]


@given(many(st.floats(width=32)))
@example([0.0, -0.0, 1e-45, 3.4028234663852886e38, math.inf, -math.inf, math.nan])
def test_float_codec_matches_ieee754(spark, values):
    packed = [
        struct.pack(">f", math.nan if math.isnan(value) else value) for value in values
    ]
    encoded_df = encode_avro_records(
        create_df(spark, "x float", zip(values)), {"x": "float"}, schema_id=1
    )
    assert [payload[5:][::-1] for _, payload in to_tuples(encoded_df)] == packed
    decoded = evaluate(
        spark,
        lambda x: binary.float_from_bits(binary.bits_from_bytes(x)),
        packed,
        pa.binary(),
    )
    assert list(map(repr, decoded)) == [
        repr(*struct.unpack(">f", data)) for data in packed
    ]


@given(many(st.floats()))
@example(
    [
        0.0,
        -0.0,
        5e-324,
        2.2250738585072014e-308,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
)
def test_double_codec_matches_ieee754(spark, values):
    packed = [
        struct.pack(">d", math.nan if math.isnan(value) else value) for value in values
    ]
    assert evaluate(spark, binary.double_to_bytes, values, pa.float64()) == packed
    decoded = evaluate(
        spark,
        lambda x: binary.double_from_bits(binary.bits_from_bytes(x)),
        packed,
        pa.binary(),
    )
    assert list(map(repr, decoded)) == list(map(repr, values))


@given(many(st.integers(-(10**10) + 1, 10**10 - 1)))
@example(
    [
        sign * 2**bits + delta
        for sign in (1, -1)
        for bits in (0, 7, 15, 23, 31)
        for delta in (-1, 0, 1)
    ]
)
def test_prices_round_trip_with_minimal_byte_length(spark, cents):
    prices = [Decimal(value).scaleb(-2) for value in cents]
    encoded = evaluate(
        spark, lambda x: binary.decimal_to_bytes(x, 2), prices, pa.decimal128(10, 2)
    )
    assert encoded == list(map(formats.cents_bytes, prices))
    assert (
        evaluate(
            spark, lambda x: binary.decimal_from_bytes(x, 10, 2), encoded, pa.binary()
        )
        == prices
    )


@given(many(st.text("Az9+/= \n", max_size=9)))
def test_base64_decoding_is_strict_with_optional_padding(spark, texts):
    assert evaluate(spark, binary.from_base64, texts, pa.string()) == list(
        map(formats.from_base64, texts)
    )


@given(many(st.text("019.+-eEdf \n", max_size=6)))
@example(["NaN", "nan", "+Infinity", "inf", "0x1p3", "0x1", "1" * 20_000 + "x"])
def test_java_double_parsing_matches_reference(spark, texts):
    parsed = evaluate(spark, numbers.java_double, texts, pa.string())
    assert list(map(repr, parsed)) == [
        repr(formats.parse_java_double(text)) for text in texts
    ]


@given(many(st.integers(-(2**62), 2**62)), st.sampled_from([1, 7, 86_400_000_000]))
@example([-8, -7, -1, 0, 6, 7], 7)
def test_floor_div_is_exact_and_rounds_down(spark, values, divisor):
    quotients = evaluate(
        spark, lambda x: numbers.floor_div(x, divisor), values, pa.int64()
    )
    assert quotients == [value // divisor for value in values]


def test_reading_encodes_to_expected_avro_frame(spark):
    readings_df = create_df(
        spark,
        RAW_READINGS_SCHEMA,
        [("s1", 36.0, 19.5, "OK", 1), ("s2", None, 19.5, "OK", 1)],
    )
    assert to_tuples(
        encode_avro_readings(readings_df).selectExpr("record_key", "hex(payload)")
    ) == [
        ("s1", "00000000010473310000104200009C41044F4B02"),
        ("s2", None),
    ]


@given(
    many(
        st.tuples(
            st.text(),
            st.binary(),
            st.integers(-(2**31), 2**31 - 1),
            st.integers(-(2**63), 2**63 - 1),
            st.floats(width=32),
            st.floats(),
        )
    )
)
@example(
    [
        ("é" * 10_000, bytes(64), 0, sign * 2**bits - 1, 0.0, 0.0)
        for bits in range(63)
        for sign in (1, -1)
    ]
)
def test_avro_frames_round_trip_all_types(spark, rows):
    encoded_df = encode_avro_records(
        create_df(spark, ALL_TYPES_SCHEMA, rows), ALL_TYPES, -7
    ).select("payload")
    decoded_df = decode_avro_records(encoded_df, {-7: ALL_TYPES}).drop("payload")
    assert repr(to_tuples(decoded_df)) == repr([("ok", -7, *row) for row in rows])


@given(many(st.tuples(st.integers(0, 25), st.integers(0, 2), st.binary(max_size=11))))
def test_corrupt_frames_are_classified_independently(spark, mutations):
    # The frames are synthetic and deliberately corrupted.
    valid_frame = formats.encode_frame(2, "sensor", 1.5, -300, "OK", 2**62)
    payloads = [
        valid_frame[:start] + replacement + valid_frame[start + length :]
        for start, length, replacement in mutations
    ]
    decoded_df = decode_avro_readings(
        create_df(
            spark, "payload binary", [(payload,) for payload in payloads]
        ).coalesce(1)
    )
    assert to_tuples(decoded_df.select("outcome", "schema_id")) == [
        formats.decode_frame(data, (1, 2))[:2] for data in payloads
    ]


def test_java_avro_library_reads_encoded_records(spark):
    row = ("é" * 70, b"\0\xff", -(2**31), 2**63 - 1, 1.5, -2.25)
    (frame,) = (
        encode_avro_records(create_df(spark, ALL_TYPES_SCHEMA, [row]), ALL_TYPES, 1)
        .select("payload")
        .first()
    )

    avro = spark._jvm.org.apache.avro
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in ALL_TYPES.items()
    ]
    schema = avro.Schema.Parser().parse(
        json.dumps({"type": "record", "name": "Sample", "fields": fields})
    )
    decoder = avro.io.DecoderFactory.get().binaryDecoder(frame[5:], None)
    record = avro.generic.GenericDatumReader(schema).read(None, decoder)
    assert tuple(json.loads(record.toString()).values()) == (
        row[0],
        row[1].decode("latin-1"),
        *row[2:],
    )
    assert decoder.isEnd()


def test_layout_from_schema_supports_only_flat_schemas():
    fields = '{"name": "id", "type": "string"}, {"name": "at", "type": {"type": "long", "logicalType": "time-micros"}}'
    assert layout_from_schema(f'{{"type": "record", "fields": [{fields}]}}') == {
        "id": "string",
        "at": "long",
    }
    with pytest.raises(ValueError, match="unsupported"):
        layout_from_schema('{"fields": [{"name": "id", "type": ["null", "string"]}]}')


@pytest.mark.parametrize(
    ("decimal_format", "price"), [("base64", '"I9U="'), ("numeric", "91.73")]
)
def test_json_encodes_decimals_timestamps_and_nulls(spark, decimal_format, price):
    df = create_df(
        spark,
        "price decimal(10,2), ts timestamp, note string",
        [(Decimal("91.73"), at(), None)],
    )
    encoded_df = encode_json_records(
        df, {"price": "price", "at": "ts", "note": "note"}, decimal_format
    )
    assert (
        encoded_df.first().payload
        == f'{{"price":{price},"at":1780272000000,"note":null}}'
    )


@given(
    many(
        st.tuples(
            st.integers(0, 22),
            st.integers(0, 2),
            st.text('{}[]":,\\01-. \t\né', max_size=2),
        )
    )
)
def test_corrupt_json_detection_matches_standard_library(spark, mutations):
    # The payloads are synthetic and deliberately corrupted.
    valid_json = '{"a":"xy","b":10,"":0}'
    payloads = [
        valid_json[:start] + replacement + valid_json[start + length :]
        for start, length, replacement in mutations
    ]
    corrupt_df = filter_corrupt_records(
        create_df(spark, "payload string", zip(payloads))
    ).select("payload")
    assert_same_rows(
        corrupt_df,
        [(text,) for text in payloads if formats.parse_json(text) is formats.MALFORMED],
    )


@given(many(st.text()))
def test_json_strings_round_trip(spark, texts):
    encoded_df = encode_json_records(
        create_df(spark, "x string", [(text,) for text in texts]), {"note": "x"}
    )
    note_field = JsonField("note")
    parsed_df = parse_json_records(encoded_df, [note_field]).select(
        "payload_kind", note_field.kind_among("string"), note_field.text
    )
    assert_same_rows(parsed_df, [("object", "string", text) for text in texts])
