"""Tests for message encoding and decoding. All malformed payloads are synthetic."""

import json
import math
import random
from collections import Counter

import pytest

from tailwake.operators.shipments import messages
from tailwake.operators.shipments.messages import GRAPH_FIELDS, SHIPMENT_FIELDS
from tailwake.plans import shipments, streams
from tests import awkward
from tests.awkward import message, payload
from tests.support import (
    assert_results_equal,
    create_df,
    query,
    collect_sorted_rows,
    settings,
)

EDGE_CASE_PAYLOADS = [
    *(b"null", b"{}", b"[]", b"7", b'"text"', b" "),
    payload() + b" junk",
    payload() + payload(),
    payload() + b"," + payload(),
    payload() + b"]}",
    payload() + b',{"_end":0}]}',
    b"[" + payload() + b"]",
    b" \r\n\t" + payload() + b"\n",
    b"\xef\xbb\xbf" + payload(),
    payload().replace(b'"', b"'"),
    payload().replace(b"Acme", b"Ac\xe9me"),
    payload().replace(b"Acme", b"Ac\tme"),
    payload().replace(b'in_transit"', b"in_transit\t"),
    payload().replace(b"carrier", b"Carrier"),
    payload().replace(b"carrier", b"c\\u0061rrier"),
    payload().replace(b"}", b',"carrier":"Second"}'),
    payload().replace(b"}", b',"carrier":null}'),
    payload().replace(b"}", b',"weight_kg":"3"}'),
    payload().replace(b"}", b',"extra":{"a":1,"a":2,"carrier":"Nested"}}'),
    payload().replace(b"}", b',"corrupt":"x","list":1,"_end":"x"}'),
    payload().replace(b"}", b",}"),
    *(
        payload().replace(b"3.0", n)
        for n in (b"3", b"1e2", b"-5E-5", b"03", b"NaN", b"1e999", b"9" * 50)
    ),
    *(
        payload(order_id=value)
        for value in ("12", 12, 1.5e300, "true", True, "{", {}, [], "", "null", '"')
    ),
    payload().replace(b'"in_transit"', b'{"a":{"b":1,"b":2},"a":3}'),
    payload(weight_kg=True),
    payload(status=None, timestamp=7),
    payload(carrier='a"\\\n🚚\x00'),
]


def decode_in_python(value: bytes) -> tuple:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            value.decode(), parse_constant=reject_constant, parse_int=float
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return *[None] * 9, "malformed"
    fields = {name: parsed.get(name) for name in SHIPMENT_FIELDS}
    for name, field in fields.items():
        is_number = isinstance(field, float) and math.isfinite(field)
        if not (is_number if name == "weight_kg" else isinstance(field, str)):
            fields[name] = None
    return *fields.values(), (
        "incomplete" if any(fields[n] is None for n in GRAPH_FIELDS) else None
    )


def mutated_payloads(count: int) -> list[bytes]:
    rng, payloads = random.Random(8), []
    for _ in range(count):
        value = bytearray(payload(extra=[1, {"a": None}]))
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(value))
            value[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ 1e.-\n\xff', k=rng.randint(0, 2)
            )
        payloads.append(bytes(value))
    return payloads


def test_decoding_matches_strict_json_parser(spark):
    payloads = EDGE_CASE_PAYLOADS + mutated_payloads(5000)
    messages_df = create_df(
        spark,
        "shipment_messages",
        [message(n, value) for n, value in enumerate(payloads)],
    )
    for row in messages.decode_shipments(messages_df).collect():
        assert row[5:] == decode_in_python(row.msg_value), row.msg_value


@pytest.mark.parametrize("allow_repeats", ["false", "true"])
def test_decodes_valid_json_exceeding_spark_parser_limits(spark, allow_repeats):
    extra_fields = [
        b'"carrier":{"a":1,"a":2}',
        b'"extra":' + b"[" * 50_000 + b"]" * 50_000,
        b'"' + b"x" * 60_000 + b'":1',
        b'"extra":' + b"7" * 5_000,
    ]
    valid = [payload()] + [
        b"{" + field + b"," + payload()[1:] for field in extra_fields
    ]
    malformed = [
        valid[2].replace(b"[]", inner) for inner in (b"[1,]", b"[}", b"[", b"[NaN]")
    ]
    rows = [message(n, value) for n, value in enumerate(valid + malformed)]
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": allow_repeats}):
        decoded = collect_sorted_rows(
            messages.decode_shipments(create_df(spark, "shipment_messages", rows))
        )
    expected = [decode_in_python(payload())] * 5 + [decode_in_python(b"")] * 4
    assert [row[5:] for row in decoded] == expected


def test_decoding_preserves_signed_zero(spark):
    zeros = (b"0.0", b"-0.0", b"-0", b"-0e3")
    rows = [message(n, payload().replace(b"3.0", zero)) for n, zero in enumerate(zeros)]
    decoded_df = messages.decode_shipments(create_df(spark, "shipment_messages", rows))
    weights = collect_sorted_rows(decoded_df.select("msg_offset", "weight_kg"))
    assert [math.copysign(1, weight) for _, weight in weights] == [1, -1, -1, -1]


def test_encode_decode_round_trips_arbitrary_flat_schema(spark):
    schema = {"id": "bigint", "ok": "boolean", "share": "double", "note": "string"}
    rows = [(None, None, None, None), (2**62, False, 0.1 + 0.2, "7")]
    input_df = create_df(
        spark, ", ".join(f"{name} {dtype}" for name, dtype in schema.items()), rows
    )
    decoded_df = messages.decode_messages(
        messages.encode_messages(input_df), schema, required=["id"]
    )
    assert collect_sorted_rows(decoded_df.drop("msg_value")) == [
        (*rows[0], "incomplete"),
        (*rows[1], None),
    ]

    type_mismatch_df = create_df(
        spark,
        "msg_value binary",
        [(b'{"id": 1.5, "ok": "true", "share": "1", "note": 1}',)],
    )
    assert messages.decode_messages(type_mismatch_df, schema).first()[1:] == (None,) * 5


def expected_published_fields() -> Counter:
    return Counter(
        (*row[1:8], *(ts and ts.isoformat(timespec="microseconds") for ts in row[8:]))
        for row in awkward.tables()["shipment_events"]
    )


def test_encodes_every_report_with_all_fields_in_order(spark, awkward_dir):
    records = [
        json.loads(row.payload)
        for row in shipments.encode_messages(spark, awkward_dir).collect()
    ]
    assert {tuple(record) for record in records} == {tuple(SHIPMENT_FIELDS)}
    assert (
        Counter(tuple(record.values()) for record in records)
        == expected_published_fields()
    )


def test_published_reports_round_trip_through_topic(spark, awkward_dir):
    rows = streams.publish_shipments(spark, awkward_dir).collect()
    assert Counter(row[2:] for row in rows) == expected_published_fields()
    assert all(row[2:] == tuple(json.loads(row.payload).values()) for row in rows)
    assert {row.topic for row in rows} == {"shipments"}


@pytest.mark.parametrize("table", ["booked_returns", "shipment_events"])
def test_publish_preserves_dates_and_timestamps(spark, awkward_dir, table):
    published_df = streams.publish_messages(spark, awkward_dir, table=table)
    assert_results_equal(
        published_df, query(awkward_dir, f"SELECT '{table}' AS topic, * FROM {table}")
    )


@pytest.mark.parametrize("table", ["customer", "orders"])
def test_publish_preserves_all_columns_without_declared_schema(spark, small_dir, table):
    published_df = streams.publish_messages(spark, small_dir, table=table)
    assert_results_equal(
        published_df.drop("topic"), spark.read.parquet(f"{small_dir}/{table}.parquet")
    )


def test_publish_preserves_columns_that_collide_with_envelope_fields(spark, tmp_path):
    input_df = spark.sql(
        """SELECT 'news' AS topic, binary('x') AS msg_value, 1.50 AS `a.b`, array(1, null) AS error,
        named_struct('turn', double('NaN')) AS row, 7 AS _number,
        timestamp_ntz'2025-03-09 02:30:00.000001' AS msg_offset"""
    )
    input_df.write.parquet(f"{tmp_path}/notes.parquet")
    published_df = streams.publish_messages(spark, str(tmp_path), table="notes")
    assert published_df.columns == ["msg_topic", *input_df.columns]
    assert repr(tuple(published_df.first())) == repr(("notes", *input_df.first()))
