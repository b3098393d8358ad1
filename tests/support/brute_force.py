"""Row-by-row reference implementations for plans that SQL cannot express. Each is named after its plan and takes the data directory."""

from __future__ import annotations

import json
import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from decimal import Context, Decimal
from functools import partial
from itertools import groupby

from tests.support import formats
from tests.support.formats import (
    MALFORMED,
    MISSING,
    to_fixed_point,
    is_number,
    to_valid_timestamp,
)
from tests.support.tables import read_rows

ZERO = Decimal("0.00")
MINUTE = timedelta(minutes=1)

# Fallback price for each category.
DEFAULT_PRICES = {
    "fertilizers": Decimal("79.99"),
    "pesticides": Decimal("59.99"),
    "seeds": Decimal("24.99"),
    "equipment": Decimal("149.99"),
    "supplies": Decimal("39.99"),
    "soil": Decimal("19.99"),
}


def _get_default_price(category):
    return DEFAULT_PRICES.get(category, ZERO) if isinstance(category, str) else ZERO


def _decode_exact_price(value):
    if is_number(value) or formats.is_plain_decimal(value):
        return to_fixed_point(Decimal(value))
    return formats.price_from_bytes(formats.from_base64(value))


def _infer_price_from_bytes(data, category):
    decoders_by_length = {
        4: lambda: ("float32", struct.unpack(">f", data)[0]),
        8: lambda: ("float64", struct.unpack(">d", data)[0]),
        **dict.fromkeys(
            (1, 2, 3, 5, 6, 7),
            lambda: ("le_cents", int.from_bytes(data, "little") / 100),
        ),
    }
    rule, price = decoders_by_length.get(len(data or b""), lambda: (None, 0))()
    return (
        (rule, price)
        if 0 < price < 1000
        else ("category_default", float(_get_default_price(category)))
    )


def _decode_heuristic_price(value, category):
    if value is MISSING:
        return "missing", 0.0
    number = (
        float(Decimal(value)) if is_number(value) else formats.parse_java_double(value)
    )
    return (
        _infer_price_from_bytes(formats.from_base64(value), category)
        if number is None
        else ("numeric", number)
    )


def _compute_decimal_revenue(price, quantity):
    return (
        None
        if None in (price, quantity)
        else to_fixed_point(Decimal(repr(price * quantity)), 28, 6)
    )


def _totals(rows: Iterable[tuple]) -> list[tuple]:
    """Group by all but the last column, sum that column exactly, and return the totals as doubles."""
    sums = defaultdict(Decimal)
    for *key, amount in rows:
        sums[tuple(key)] = Context(prec=60).add(sums[tuple(key)], amount)
    return [(*key, float(total)) for key, total in sums.items()]


def _count_and_sum_by_key(rows: Iterable[tuple]) -> list[tuple]:
    amounts = defaultdict(list)
    for *key, amount in rows:
        amounts[tuple(key)].append(amount)
    return [(*key, len(values), sum(values)) for key, values in amounts.items()]


def _json_type(value):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    return "missing" if value is MISSING else type_names.get(type(value), "number")


def _read_json_objects(data_dir) -> Iterator[tuple]:
    for record in read_rows(data_dir, "sales_json_records"):
        if isinstance(document := formats.parse_json(record.payload), dict):
            yield record, document


def _parse_quantity_lenient(value):
    is_numeric = isinstance(value, str) and re.fullmatch(
        r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", value
    )
    if is_number(value) or is_numeric:
        return formats.to_int32(int(Decimal(value))) or 0
    return int(value is True)


def _parse_category_lenient(value):
    category_by_type = {
        "missing": "unknown",
        "object": "",
        "array": "",
        "string": value,
    }
    return (
        category_by_type[json_type]
        if (json_type := _json_type(value)) in category_by_type
        else json.dumps(value, default=float)
    )


def _read_sales_lenient(data_dir) -> Iterator[tuple]:
    for record in read_rows(data_dir, "sales_json_records"):
        document = formats.parse_json(record.payload)
        fields = document if isinstance(document, dict) else {}
        category = (
            "error"
            if document is MALFORMED
            else _parse_category_lenient(fields.get("category", MISSING))
        )
        yield record, category, _parse_quantity_lenient(
            fields.get("quantity")
        ), fields.get("price", MISSING)


def _parse_sale_strict(document):
    """Return the transaction ID, product ID, category, quantity, price and timestamp, with None for invalid fields."""
    text_values = [
        document.get(name) for name in ("transaction_id", "product_id", "category")
    ]
    quantity = document.get("quantity")
    return (
        *(text if isinstance(text, str) else None for text in text_values),
        formats.to_int32(quantity) if type(quantity) is int else None,
        _decode_exact_price(document.get("price")),
        to_valid_timestamp(document.get("timestamp")),
    )


def sales_json_parse(data_dir):
    for record, category, quantity, price in _read_sales_lenient(data_dir):
        is_corrupt = formats.parse_json(record.payload) is MALFORMED
        price_type = (
            "other" if isinstance(price, bool | dict | list) else _json_type(price)
        )
        text = price if price_type == "string" else None
        number = float(Decimal(price)) if price_type == "number" else None
        yield *record[:2], is_corrupt, (
            record.payload if is_corrupt else None
        ), category, quantity, price_type, text, number


def sales_summary_stream(data_dir):
    def resolve_price(value, category):
        exact_price = ZERO if value is MISSING else _decode_exact_price(value)
        return _get_default_price(category) if exact_price is None else exact_price

    return _totals(
        (category, resolve_price(raw_price, category) * quantity)
        for _, category, quantity, raw_price in _read_sales_lenient(data_dir)
    )


sales_summary_batch = sales_summary_stream


def _bucket_null_revenue_as_error(category, revenue):
    return ("error", ZERO) if revenue is None else (category, revenue)


def sales_summary_heuristic_stream(data_dir):
    return _totals(
        _bucket_null_revenue_as_error(
            category,
            _compute_decimal_revenue(
                _decode_heuristic_price(raw_price, category)[1], quantity
            ),
        )
        for _, category, quantity, raw_price in _read_sales_lenient(data_dir)
    )


def sales_json_field_profile(data_dir):
    arrival_times = defaultdict(list)
    for record, document in _read_json_objects(data_dir):
        for name, value in document.items():
            arrival_times[name, _json_type(value)].append(record.arrived_at)
    return [
        (*key, len(times), min(times), max(times))
        for key, times in arrival_times.items()
    ]


def sales_topic_rekey(data_dir):
    new_keys = {
        record: _parse_sale_strict(document)[0]
        for record, document in _read_json_objects(data_dir)
    }
    for record in read_rows(data_dir, "sales_json_records"):
        key = record.record_key if new_keys.get(record) is None else new_keys[record]
        yield *record[:2], "sales-sales_transactions", key, record.payload


def sales_flow_metrics(data_dir):
    records = read_rows(data_dir, "sales_json_records")
    payloads = [record.payload for record in records if record.payload is not None]
    yield (
        len(records),
        sum(record.record_key is None for record in records),
        len(records) - len(payloads),
        sum(formats.parse_json(payload) is MALFORMED for payload in payloads),
        sum(
            document.get("price") is None
            for _, document in _read_json_objects(data_dir)
        ),
        sum(len(payload.encode()) for payload in payloads),
    )


def price_decode_exact(data_dir):
    encoding_checks = {
        "number": is_number,
        "decimal_text": formats.is_plain_decimal,
        "base64": formats.from_base64,
    }
    for record, document in _read_json_objects(data_dir):
        if "price" in document:
            encoding = next(
                (
                    name
                    for name, check in encoding_checks.items()
                    if check(document["price"])
                ),
                "undecodable",
            )
            yield *record[:2], encoding, _decode_exact_price(document["price"])


def price_repair_heuristic(data_dir):
    for record, document in _read_json_objects(data_dir):
        yield *record[:2], *_decode_heuristic_price(
            document.get("price", MISSING), document.get("category")
        )


def price_fill_from_lookups(data_dir):
    overrides = dict(read_rows(data_dir, "price_overrides"))
    for record, document in _read_json_objects(data_dir):
        if (raw_price := document.get("price", MISSING)) is not MISSING:
            candidates = {
                "decoded": _decode_exact_price(raw_price),
                "override": (
                    overrides.get(raw_price) if isinstance(raw_price, str) else None
                ),
                "category_default": _get_default_price(document.get("category"))
                or None,
                "none": ZERO,
            }
            yield *record[:2], *next(
                candidate
                for candidate in candidates.items()
                if candidate[1] is not None
            )


def price_fill_last_known(data_dir):
    price_history = defaultdict(list)
    for sale in read_rows(data_dir, "sales_transactions"):
        if sale.price > 0:
            price_history[sale.product_id].append(
                (sale.ts, sale.transaction_id, sale.price)
            )
    for record, document in _read_json_objects(data_dir):
        _, product_id, *_, ts = _parse_sale_strict(document)
        if product_id is not None and ts and document.get("price") is None:
            price_ts, _, price = max(
                (entry for entry in price_history[product_id] if entry[0] <= ts),
                default=(None,) * 3,
            )
            yield *record[:2], product_id, ts, price, price_ts


def price_mode_comparison(data_dir):
    sales = sorted(
        read_rows(data_dir, "sales_transactions"), key=lambda sale: sale.category
    )
    for category, group in groupby(sales, key=lambda sale: sale.category):
        repriced_sales = [
            (
                sale,
                _infer_price_from_bytes(formats.cents_bytes(sale.price), category)[1],
            )
            for sale in group
        ]
        yield (
            category,
            len(repriced_sales),
            sum(
                abs(inferred_price - float(sale.price)) > 0.005
                for sale, inferred_price in repriced_sales
            ),
            sum(sale.price * sale.quantity for sale, _ in repriced_sales),
            sum(Decimal(50) * sale.quantity for sale, _ in repriced_sales),
            float(
                sum(
                    _compute_decimal_revenue(inferred_price, sale.quantity)
                    for sale, inferred_price in repriced_sales
                )
            ),
        )


def sales_topic_table_reconcile(data_dir):
    table_rows = {
        (sale.transaction_id, sale.ts): (
            *sale[1:4],
            formats.price_to_base64(sale.price),
        )
        for sale in read_rows(data_dir, "sales_transactions")
    }
    topic_rows = defaultdict(list)
    for _, document in _read_json_objects(data_dir):
        transaction_id, *values, _, ts = _parse_sale_strict(document)
        if transaction_id is not None and ts:
            topic_rows[transaction_id, ts].append((*values, document.get("price")))
    for key in table_rows.keys() | topic_rows.keys():
        versions = topic_rows[key]
        outcomes = {
            "table_only": not versions,
            "topic_only": key not in table_rows,
            "differs": any(version != table_rows.get(key) for version in versions),
            "repeated": len(versions) > 1,
        }
        yield *key, len(versions), next(
            (name for name, applies in outcomes.items() if applies), "matched"
        )


def cursor_loss_audit(data_dir, poll_every=timedelta(seconds=1)):
    """Simulate each poll at which a sale becomes visible and yield the records the cursor skips."""
    records_by_poll = defaultdict(list)
    for record, document in _read_json_objects(data_dir):
        if ts := to_valid_timestamp(document.get("timestamp")):
            poll_time = (
                formats.EPOCH
                + (max(ts, record.arrived_at) - formats.EPOCH)
                // poll_every
                * poll_every
            )
            while poll_time < record.arrived_at or poll_time <= ts:
                poll_time += poll_every
            records_by_poll[poll_time].append((record, ts))
    cursor = None
    for poll_time in sorted(records_by_poll):
        fetched_timestamps = [
            ts for _, ts in records_by_poll[poll_time] if cursor is None or cursor < ts
        ]
        yield from (
            (*record[:2], ts, cursor)
            for record, ts in records_by_poll[poll_time]
            if ts not in fetched_timestamps
        )
        cursor = max(fetched_timestamps, default=cursor)


def stream_revenue_closed_windows(data_dir):
    on_time_rows = []
    for record, document in _read_json_objects(data_dir):
        _, _, category, quantity, price, ts = _parse_sale_strict(document)
        if None not in (category, quantity, price, ts):
            window_start = ts.replace(second=0, microsecond=0)
            if window_start <= record.arrived_at < window_start + 3 * MINUTE:
                on_time_rows.append(
                    (window_start, window_start + MINUTE, category, price * quantity)
                )
    return _count_and_sum_by_key(on_time_rows)


def stream_revenue_corrected(data_dir):
    latest_by_key = {}
    for _, document in _read_json_objects(data_dir):
        transaction_id, _, category, quantity, price, ts = _parse_sale_strict(document)
        if None not in (transaction_id, category, quantity, price, ts):
            latest_by_key[transaction_id, ts] = (category, price * quantity)
    return _count_and_sum_by_key(latest_by_key.values())


def _read_csv_records(data_dir):
    for record in read_rows(data_dir, "sales_csv_records"):
        yield record, ([] if record.payload is None else record.payload.split(",")) + [
            None
        ] * 6


def _parse_csv_sale(fields):
    for layout, price_index, quantity_index in (
        ("price_first", 3, 4),
        ("quantity_first", 4, 3),
    ):
        price = (
            to_fixed_point(Decimal(fields[price_index]))
            if formats.is_plain_decimal(fields[price_index])
            else None
        )
        quantity = formats.parse_strict_int(fields[quantity_index])
        if None not in (price, quantity):
            return layout, *fields[:3], quantity, price
    return "bad", *fields[:3], None, None


def sales_csv_parse(data_dir):
    for record, fields in _read_csv_records(data_dir):
        *_, quantity, price = sale = _parse_csv_sale(fields)
        yield *record[:2], *sale, ZERO if price is None else price * quantity + 0


def sales_summary_csv_stream(data_dir):
    return _totals(
        (
            "unknown" if fields[2] is None else fields[2],
            _compute_decimal_revenue(
                formats.parse_java_double(fields[3]),
                formats.parse_strict_int(fields[4]),
            )
            or ZERO,
        )
        for _, fields in _read_csv_records(data_dir)
    )


def _read_valid_frames(data_dir, name, known_ids):
    for record in read_rows(data_dir, name):
        outcome, schema_id, values = formats.decode_frame(record.payload, known_ids)
        if outcome == "ok":
            yield record, schema_id, values


def _read_avro_sales(data_dir):
    for record, schema_id, (*leading_fields, raw_price, ts_ms) in _read_valid_frames(
        data_dir, "sales_avro_records", (4, 5, 6)
    ):
        if isinstance(raw_price, bytes):
            price = formats.price_from_bytes(raw_price)
        else:
            price = (
                to_fixed_point(Decimal(str(raw_price)))
                if isinstance(raw_price, float) or formats.is_plain_decimal(raw_price)
                else None
            )
        yield record, schema_id, (*leading_fields, price, to_valid_timestamp(ts_ms))


def _is_storable_sale(sale):
    return (
        None not in sale
        and len(sale[0]) <= 50
        and len(sale[1]) <= 50
        and len(sale[2]) <= 100
    )


def _index_by_primary_key(rows):
    """Index rows by their first and last columns, the primary key of both the sales and sensor tables."""
    return {(row[0], row[-1]): row for row in rows}


def sales_avro_decode(data_dir):
    return [
        (*record[:2], schema_id, *sale)
        for record, schema_id, sale in _read_avro_sales(data_dir)
    ]


def sales_summary_minute_stream(data_dir):
    rows = []
    for _, _, (_, _, category, quantity, raw_price, ts_ms) in _read_valid_frames(
        data_dir, "sales_avro_records", (4, 5, 6)
    ):
        price = (
            raw_price
            if isinstance(raw_price, float)
            else formats.parse_java_double(raw_price)
        )
        if ts := to_valid_timestamp(ts_ms):
            window_start = ts.replace(second=0, microsecond=0)
            revenue = _compute_decimal_revenue(
                50.0 if price is None else price, quantity
            )
            rows.append(
                (
                    window_start,
                    window_start + MINUTE,
                    *_bucket_null_revenue_as_error(category, revenue),
                )
            )
    return _totals(rows)


def sales_upsert_from_topic(data_dir):
    updates = [
        sale for _, _, sale in _read_avro_sales(data_dir) if _is_storable_sale(sale)
    ]
    return _index_by_primary_key(
        read_rows(data_dir, "sales_transactions") + updates
    ).values()


def sales_formats_unify(data_dir):
    parsed_sales = [
        (record, "json", _parse_sale_strict(document))
        for record, document in _read_json_objects(data_dir)
    ]
    parsed_sales += [
        (record, "avro", sale) for record, _, sale in _read_avro_sales(data_dir)
    ]
    for record, fields in _read_csv_records(data_dir):
        ts_ms = (
            int(fields[5])
            if re.fullmatch(r"\s*[+-]?[0-9]+\s*", fields[5] or "")
            else None
        )
        parsed_sales.append(
            (record, "csv", (*_parse_csv_sale(fields)[1:], to_valid_timestamp(ts_ms)))
        )
    parsed_sales.sort(key=lambda entry: (entry[0].arrived_at, *entry[0][:2], entry[1]))
    valid_sales = [
        ((sale[0], sale[-1]), (*sale, source))
        for _, source, sale in parsed_sales
        if _is_storable_sale(sale)
    ]
    counts = Counter(key for key, _ in valid_sales)
    return [(*sale, counts[key]) for key, sale in dict(valid_sales).items()]


def _insert_transactions(data_dir, initial):
    table = _index_by_primary_key(initial)
    for record, _, (*leading_fields, price) in _read_valid_frames(
        data_dir, "transaction_records", (3,)
    ):
        sale = (
            *leading_fields,
            to_fixed_point(Decimal(price)),
            record.arrived_at.replace(microsecond=0),
        )
        if _is_storable_sale(sale):
            table.setdefault((sale[0], sale[-1]), sale)
    return table.values()


def transactions_topic_to_table(data_dir):
    return _insert_transactions(data_dir, read_rows(data_dir, "sales_transactions"))


def sales_end_to_end(data_dir):
    return _totals(
        (category, price * quantity)
        for _, _, category, quantity, price, _ in _insert_transactions(data_dir, [])
    )


def sales_table_to_json_topic(data_dir):
    for sale in read_rows(data_dir, "sales_transactions"):
        fields = sale._asdict() | {
            "price": formats.price_to_base64(sale.price),
            "timestamp": formats.to_ms(sale.ts),
        }
        del fields["ts"]
        text = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
        payload = re.sub(
            r"\\u(....)|\\.",
            lambda match: rf"\u{match[1].upper()}" if match[1] else match[0],
            text,
        )
        yield sale.transaction_id, sale.ts, "sales-json-sales_transactions", None, payload


def sales_table_to_avro_topic(data_dir):
    for sale in read_rows(data_dir, "sales_transactions"):
        payload = formats.encode_frame(
            4, *sale[:4], formats.cents_bytes(sale.price), formats.to_ms(sale.ts)
        )
        yield sale.transaction_id, sale.ts, "sales-transactions", payload.hex().upper()


def sales_existing_table_flow(data_dir):
    amounts = defaultdict(list)
    for _, _, category, quantity, price, ts in transactions_topic_to_table(data_dir):
        amounts[ts.replace(second=0, microsecond=0), category].append(price * quantity)
    return [(*key, len(revenues), sum(revenues)) for key, revenues in amounts.items()]


def sensor_avro_decode(data_dir):
    for record in read_rows(data_dir, "sensor_records"):
        outcome, schema_id, values = formats.decode_frame(record.payload, (1, 2))
        reading = (
            (*values[:2], float(values[2]), *values[3:]) if values else (None,) * 5
        )
        yield *record[:2], outcome, schema_id, *reading


def sensor_avro_publish(data_dir):
    for *reading, arrived_at in read_rows(data_dir, "sensor_telemetry"):
        if None not in reading:
            yield "sensor-telemetry", reading[0], arrived_at, formats.encode_frame(
                1, *reading
            ).hex().upper()


def sensor_topic_compaction(data_dir):
    for key, record in {
        record.record_key: record for record in read_rows(data_dir, "sensor_records")
    }.items():
        if key is not None and record.payload is not None:
            yield key, *record[:3], record.payload.hex().upper()


def _to_storable_reading(sensor_id, temperature, humidity, status, ts_ms):
    rounded_humidity = to_fixed_point(Decimal(humidity), 10, 0)
    fits_schema = (
        rounded_humidity is not None
        and formats.to_int32(int(rounded_humidity)) is not None
        and len(sensor_id) <= 50
        and len(status) <= 20
    )
    return (
        (sensor_id, temperature, int(rounded_humidity), status, ts_ms)
        if fits_schema and math.isfinite(temperature)
        else None
    )


def sensor_topic_to_table(data_dir):
    table = _index_by_primary_key(read_rows(data_dir, "sensor_readings"))
    for _, _, values in _read_valid_frames(data_dir, "sensor_records", (1, 2)):
        if reading := _to_storable_reading(*values):
            table.setdefault((reading[0], reading[-1]), reading)
    return table.values()


def sensor_archive_and_alerts(data_dir):
    first_record_by_key = {}
    for record, _, values in _read_valid_frames(data_dir, "sensor_records", (1, 2)):
        sensor_id, temperature, humidity, _, ts_ms = values
        is_archived = (
            bool(_to_storable_reading(*values))
            and first_record_by_key.setdefault((sensor_id, ts_ms), record) == record
        )
        yield *record[
            :2
        ], sensor_id, ts_ms, is_archived, temperature > 35 or humidity < 20


def topic_decoding_health(data_dir):
    def classify_json(payload):
        document = formats.parse_json(payload)
        if isinstance(document, dict):
            return "ok", None
        error_type = "null" if payload is None else "malformed"
        return (
            f"{'blank' if document is MISSING else error_type if document is MALFORMED else 'other'}_payload",
            None,
        )

    def classify_csv(payload):
        if payload is None:
            return "null_payload", None
        return (
            "bad_line"
            if _parse_csv_sale(payload.split(",") + [None] * 6)[0] == "bad"
            else "ok"
        ), None

    def classify_avro(known_ids, payload):
        outcome, schema_id, _ = formats.decode_frame(payload, known_ids)
        return outcome, schema_id if outcome == "ok" else None

    classifiers = {
        "sales_json_records": classify_json,
        "sales_csv_records": classify_csv,
        "sensor_records": partial(classify_avro, (1, 2)),
        "transaction_records": partial(classify_avro, (3,)),
        "sales_avro_records": partial(classify_avro, (4, 5, 6)),
    }
    counts = Counter(
        (topic, record.arrived_at.date(), *classify(record.payload))
        for topic, classify in classifiers.items()
        for record in read_rows(data_dir, topic)
    )
    return [(*group, count) for group, count in counts.items()]


def sensor_alerts_topic_to_topic(data_dir):
    for record, _, (_, temperature, humidity, *_) in _read_valid_frames(
        data_dir, "sensor_records", (1, 2)
    ):
        if temperature > 35 or humidity < 20:
            yield *record[:2], record.record_key, record.payload.hex().upper()


def sensor_schema_migration(data_dir):
    for record in read_rows(data_dir, "sensor_records"):
        outcome, _, values = formats.decode_frame(record.payload, (1, 2))
        if outcome in ("ok", "null_payload"):
            payload = (
                values
                and formats.encode_frame(101, values[-1], *values[:-1], "unknown")
                .hex()
                .upper()
            )
            yield *record[:2], record.record_key, payload


def sensor_quarantine_replay(data_dir):
    stored_keys = set(_index_by_primary_key(read_rows(data_dir, "sensor_readings")))
    records = [
        record
        for record in read_rows(data_dir, "sensor_records")
        if record.payload is not None
    ]
    results = {record[:2]: ("unreadable", None, None) for record in records}
    for schema_id, success_outcome in ((1, "loaded"), (2, "recovered")):
        for record, _, values in _read_valid_frames(
            data_dir, "sensor_records", (schema_id,)
        ):
            key = values[0], values[-1]
            outcome = (
                "unstorable"
                if not _to_storable_reading(*values)
                else "duplicate" if key in stored_keys else success_outcome
            )
            stored_keys |= {key} if outcome == success_outcome else set()
            results[record[:2]] = outcome, *key
    return [(*position, *result) for position, result in results.items()]


def load_valid_readings(data_dir, name="sensor_readings"):
    """Return a table's valid readings, sorted by sensor ID and timestamp."""
    complete_rows = (
        row
        for row in read_rows(data_dir, name)
        if None not in row[:3] and to_valid_timestamp(row.ts_ms)
    )
    valid_rows = (
        row
        for row in complete_rows
        if -10 <= row.temperature <= 50 and 10 <= row.humidity <= 90
    )
    return sorted(valid_rows, key=lambda row: (row.sensor_id, row.ts_ms))


def sensor_smoothed_alerts(data_dir, weight=0.25):
    averages = {}
    for sensor_id, *measurements, _, ts_ms in load_valid_readings(data_dir):
        previous = averages.get(sensor_id, map(float, measurements))
        temperature, humidity = averages[sensor_id] = [
            old + weight * (new - old) for old, new in zip(previous, measurements)
        ]
        yield sensor_id, ts_ms, temperature, humidity, round(
            temperature, 6
        ) > 35 or round(humidity, 6) < 20
