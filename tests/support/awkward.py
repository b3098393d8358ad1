"""Generate small edge-case input tables by sampling from pools of boundary values.

All data is synthetic, including the deliberately corrupted payloads. The pools are small, which produces
duplicate keys and tied timestamps. The data is also skewed: one sensor, one product and one category each
account for about half of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from tests.support.formats import (
    price_to_base64,
    cents_bytes,
    encode_frame,
    to_ms,
    encode_varint,
)
from tests.support.tables import at, write_tables

EDGE_CASE_TEXTS = [
    "",
    " soil",
    "Soil",
    "a:5",
    "error",
    "null",
    "é",
    "é",
    "🌱" * 50,
    "￿",
    'q"\\/',
    "\t\n\x00\x1f\x7f",
]
LONG_TEXTS = ["x" * 20, "x" * 21, "y" * 50, "y" * 51, "z" * 100, "z" * 101, "w" * 9000]
CATEGORIES = ["fertilizers", "seeds", "pesticides", "equipment", "supplies"]
QUANTITIES = [0, -1, 63, 64, -65, 1000, 2**31 - 1, -(2**31)]
PRICES = "0 -0.01 1.27 1.28 -1.28 -1.29 327.67 327.68 -26599.12 11120148.48 99999999.99 -99999999.99".split()
TIMES_MS = [
    0,
    -1,
    946_684_799_999,
    946_684_800_000,
    4_102_444_799_999,
    4_102_444_800_000,
    2**63 - 1,
    -(2**63),
]
NON_FINITE = [math.nan, math.inf, -math.inf]

PRICE_STRINGS = [
    *"12.5 0 -3 +7 1.005 -1.005 0.004999999999999999999999999999999999999999 99999999.995 1234 007.10".split(),
    *"1e2 1E+400 1e21 1e22 .5 5. 12.5d 3f 0x1p3 0x10 NaN -Infinity nan inf 1_0 1,5 ١٢ --1 null".split(),
    *"Les= Les Les== /w== /w= /x AA== AIAB AIAC AlQL4/8= AlQL5AA= QkgAAA== AAAj1Q== RHoAAA== f8AAAA== A = ====".split(),
    *"QEkAAAAAAAA= AAAAAAAAAAE= //////////8= AQEBAQEBAQEB AAAAAAAAAAAAAAnE /////////////wAB AQAAAAAA".split(),
    *[
        "",
        " ",
        " 20.54 ",
        "12.5\n",
        "\x0112",
        "Le s=",
        "Les=\n",
        "J]",
        "TARIFF-1",
        "tariff-1",
        "A" * 4000,
        "9" * 50,
    ],
]
JSON_NUMBERS = "3 -0 2.0 3.9 -1.7 1e2 1.005 2.99999999999999999999 2147483647.5 2147483648 1e400 1e-400".split()
JSON_OTHERS = [
    "null",
    "true",
    "false",
    "[]",
    '["2"]',
    "{}",
    '{"price":1,"price":2}',
    "12345678901234567890123",
]
MALFORMED_JSON = [
    *[
        None,
        "",
        " \t\r\n",
        "null",
        "42",
        '"ping"',
        '[{"price":1}]',
        "{}",
        "{bad",
        "{'price':1}",
        '{"price":NaN}',
    ],
    *[
        '{"price":1,}',
        '{"price":01}',
        '{"price":1} x',
        '{"price":1}]',
        '{"price":1},{"price":2}',
        '{"a":"\t"}',
    ],
    *[
        '\n {"pr\\u0069ce" : "CcQ=", "Category":"soil", "":0, "a.b":1}\n',
        '{"price":"CcQ="',
    ],
    '{"category":"soil","quantity":1,"price":5},{"end of payload":{}}] junk',
    '{"category":"soil","quantity":" 2.99999999999999999999 ","price":5}',
]


class _RandomRowGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.25):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def sale(self):
        event_time = at(
            days=self.choice([0, 6, 7, 11]),
            hours=self.choice([0, 23]),
            minutes=self.choice([0, 1, 2, 59]),
        )
        return (
            self.mostly(
                [f"tx{number}" for number in range(12)],
                EDGE_CASE_TEXTS + LONG_TEXTS,
                0.1,
            ),
            self.mostly(
                ["prod_1"],
                [f"prod_{number}" for number in range(14)]
                + EDGE_CASE_TEXTS
                + LONG_TEXTS[2:4],
                0.5,
            ),
            self.mostly(
                ["soil"], CATEGORIES * 3 + EDGE_CASE_TEXTS + LONG_TEXTS[4:6], 0.5
            ),
            self.mostly([1, 2], QUANTITIES, 0.1),
            Decimal(
                self.mostly(
                    ["30.00"] * 6 + ["10.00", "9.99", "90.00", "90.01"], PRICES, 0.15
                )
            ),
            event_time + timedelta(milliseconds=self.choice([0, 0, 1, 1000, 59_999])),
        )

    def series(self, sensor_id, count):
        timestamp_ms = to_ms(at(days=3, hours=23))
        temperature = 20.0
        humidity = 50
        for _ in range(count):
            timestamp_ms += 60_000 * self.mostly(
                [15], [1, 10, 20, 30, 45, 60, 120, 1440], 0.3
            ) + self.mostly([0], [1, -1], 0.05)
            temperature = self.mostly(
                [temperature],
                [-10.0, -0.0, 0.0, 30.0, 35.0, 35.000004, 40.0, 50.0],
                0.35,
            )
            humidity = self.mostly([humidity], [10, 19, 20, 50, 90])
            yield (
                sensor_id,
                self.mostly(
                    [temperature], [-10.000001, 50.000004, -127.0, 1e-40], 0.04
                ),
                self.mostly([humidity], [9, 91, 2**31 - 1, -(2**31)], 0.04),
                self.mostly(
                    ["OK", "OK", "WARNING", "CRITICAL"],
                    ["ok", "CRITICAL\n", "", *LONG_TEXTS[:2]],
                    0.1,
                ),
                self.mostly([timestamp_ms], TIMES_MS, 0.03),
            )

    def fleet(self):
        reading_counts = {
            "sensor_111": 400,
            "sensor_222": 200,
            "sensor_111\n": 30,
            "sensor_101": 5,
            "": 4,
            "y" * 51: 1,
        }
        return [
            reading
            for sensor_id, count in reading_counts.items()
            for reading in self.series(sensor_id, count)
        ]

    def arrival(self, event_time):
        delays_us = [
            0,
            1,
            -1,
            10**6,
            10**6 + 1,
            *(minutes * 60 * 10**6 for minutes in (-1, 1, 2, 3, 60, 1440, 1441)),
        ]
        return event_time + timedelta(microseconds=self.mostly([0], delays_us, 0.5))

    def records(self, timestamped_payloads, keys=(None, None, "", "old")):
        return [
            (
                self.choice([0, 1, 2**40]),
                3 * offset - 5,
                self.arrival(event_time),
                self.choice(keys),
                payload,
            )
            for offset, (event_time, payload) in enumerate(timestamped_payloads)
        ]

    def damaged(self, payload):
        position = self.randrange(len(payload))
        header = payload[:5]
        body = payload[5:]
        mutated = payload[:position] + self.randbytes(1) + payload[position + 1 :]
        invalid_frames = [
            b"\1" + payload[1:],
            b"\0\0\0\0\x63" + body,
            b"\0\xff\xff\xff\xfe" + body,
            b"",
            b"{}",
            header,
        ]
        bad_length_frames = [
            header + length + body[1:]
            for length in (
                encode_varint(-1),
                encode_varint(2**62),
                b"\x80" * 10 + b"\0",
            )
        ]
        return self.mostly(
            [payload],
            [
                None,
                payload[:position],
                payload + b"\0",
                *[mutated] * 6,
                *invalid_frames,
                *bad_length_frames,
            ],
            0.2,
        )

    def json_payload(self, sale):
        field_names = (
            "transaction_id",
            "product_id",
            "category",
            "quantity",
            "price",
            "timestamp",
        )
        values = map(json.dumps, (*sale[:4], price_to_base64(sale[4]), to_ms(sale[5])))
        edge_cases = {
            "quantity": [
                json.dumps(text)
                for text in (
                    "3",
                    " 4 ",
                    "2.5",
                    "1e1",
                    "5.",
                    "\t6",
                    "x",
                    "true",
                    "9" * 11,
                )
            ],
            "timestamp": [
                *map(str, TIMES_MS),
                f"{to_ms(sale[5])}.0",
                f'"{to_ms(sale[5])}"',
            ],
        }
        members = []
        for name, value in zip(field_names, values):
            edge_case = self.choice(
                edge_cases.get(name, [])
                + JSON_OTHERS
                + JSON_NUMBERS[: 6 if name == "category" else None]
            )
            members += [
                f'"{name}":{text}'
                for text in self.mostly(
                    [[value]], [[], [edge_case], [value, edge_case]], 0.12
                )
            ]
        return "{" + ",".join(members) + "}"

    def avro_sale(self, sale):
        price_by_schema_id = {
            4: self.mostly(
                [cents_bytes(sale[4])],
                [b"", b"\0" * 11 + b"\1", b"\xff" * 12, b"\1" * 9],
            ),
            5: self.mostly(
                [float(sale[4])],
                [1.005, -2.675, 99999999.995, 1e21, 1e300, 5e-324, *NON_FINITE],
            ),
            6: self.mostly([str(sale[4])], PRICE_STRINGS, 0.5),
        }
        schema_id = self.choice([4, 5, 6])
        product_id = self.mostly(
            [sale[1]], [b"\xff", b"\xed\xa0\x80", b"\xc0\x80"], 0.03
        )
        timestamp_ms = self.mostly([to_ms(sale[5])], TIMES_MS, 0.1)
        return self.damaged(
            encode_frame(
                schema_id,
                sale[0],
                product_id,
                *sale[2:4],
                price_by_schema_id[schema_id],
                timestamp_ms,
            )
        )

    def transaction(self, sale):
        price = self.mostly(
            [float(sale[4])],
            [0.125, -0.375, 1.005, 2.675, 99999992.0, 1e8, *NON_FINITE],
        )
        return self.damaged(encode_frame(3, *sale[:4], price))

    def csv_line(self, sale):
        price = self.mostly([str(sale[4])], PRICE_STRINGS, 0.5)
        quantity = self.mostly(
            [str(sale[3])],
            ["+2", "002", " 2", "2\r", "2.0", "", "2147483648", "٢"],
            0.15,
        )
        fields = [
            *sale[:3],
            *self.mostly([(price, quantity)], [(quantity, price)]),
            str(to_ms(sale[5])),
            "extra",
        ]
        return self.mostly(
            [",".join(fields[: self.mostly([6], range(8))])],
            [None, "a;b;c", '"a,b",c,1,2'],
            0.03,
        )

    def sensor_frame(self, reading):
        sensor_id, temperature, humidity, status, timestamp_ms = reading
        temperature = self.mostly([temperature], NON_FINITE, 0.05)
        float_humidity = self.mostly(
            [float(humidity)], [19.5, -0.5, 0.49999997, 2.0**31, *NON_FINITE]
        )
        schema_id, humidity = self.choice([(1, float_humidity), (2, humidity)])
        return self.damaged(
            encode_frame(
                schema_id, sensor_id, temperature, humidity, status, timestamp_ms
            )
        )

    def telemetry_row(self, reading):
        *values, timestamp_ms = reading
        edge_cases = (
            [None],
            [None, *NON_FINITE],
            [None, 19.5, 20.5, -0.5, *NON_FINITE],
            [None],
            [None],
        )
        values[2] = float(values[2])
        event_time = (
            at(days=4)
            if timestamp_ms in TIMES_MS
            else at(milliseconds=timestamp_ms - to_ms(at()))
        )
        return *(
            self.mostly([value], pool, 0.04)
            for value, pool in zip([*values, timestamp_ms], edge_cases)
        ), self.arrival(event_time)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    generator = _RandomRowGenerator(seed)
    sales = list(
        {
            (sale[0], sale[-1]): sale for sale in (generator.sale() for _ in range(600))
        }.values()
    )
    readings = list(
        {(reading[0], reading[-1]): reading for reading in generator.fleet()}.values()
    )

    def sample_topic_sales(count):
        return [
            generator.choice(sales) if generator.random() < 0.5 else generator.sale()
            for _ in range(count)
        ]

    json_prices = [*map(json.dumps, PRICE_STRINGS), *JSON_NUMBERS, *JSON_OTHERS]
    fixed_json = [
        f'{{"category":"soil","quantity":3,"price":{price}}}' for price in json_prices
    ] + MALFORMED_JSON
    json_payloads = [
        (sale[5], generator.json_payload(sale)) for sale in sample_topic_sales(700)
    ]
    stream_readings = generator.fleet()
    return write_tables(
        output_dir,
        sales_transactions=sales,
        sensor_readings=readings,
        sensor_telemetry=[
            generator.telemetry_row(reading)
            for reading in stream_readings + generator.choices(stream_readings, k=300)
        ],
        price_overrides=[
            (token, Decimal("7.77"))
            for token in ("TARIFF-1", "Les=", "AQEBAQEBAQEB", "", "true")
        ],
        sales_json_records=generator.records(
            json_payloads + [(at(), payload) for payload in fixed_json]
        ),
        sales_avro_records=generator.records(
            [(sale[5], generator.avro_sale(sale)) for sale in sample_topic_sales(700)]
        ),
        sales_csv_records=generator.records(
            [(sale[5], generator.csv_line(sale)) for sale in sample_topic_sales(600)]
        ),
        transaction_records=generator.records(
            [(sale[5], generator.transaction(sale)) for sale in sample_topic_sales(500)]
        ),
        sensor_records=generator.records(
            [
                (at(), generator.sensor_frame(reading))
                for reading in generator.choices(
                    readings[:150] + stream_readings[300:], k=600
                )
            ],
            keys=[None, *(f"sensor_{number}" for number in range(150))],
        ),
    )
