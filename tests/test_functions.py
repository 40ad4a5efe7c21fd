import re
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwake.functions.returns import is_tail_event
from tailwake.functions.sql import sql_name, sql_string
from tailwake.functions.status import normalized_status
from tailwake.functions.text import format_decimal, slug
from tailwake.functions.times import (
    format_iso_utc,
    parse_instant,
    utc_date,
    utc_hour,
    utc_week,
)
from tests.support import create_df


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = create_df(spark, f"x {data_type}", [(value,) for value in values])
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_slug_keeps_only_ascii_letters_and_digits(evaluate):
    texts = [
        "St. Louis, MO",
        "São Paulo, BR",
        "---",
        "_a__b_",
        "٣x²",
        "a\n🚚b",
        "",
        None,
    ]
    expected = ["St_Louis_MO", "S_o_Paulo_BR", "", "a_b", "x", "a_b", "", None]
    assert evaluate(slug("x"), "string", texts) == expected
    assert evaluate(slug("x"), "string", expected) == expected


def test_slug_matches_reference_regex_on_unicode_input(evaluate):
    text = "".join(f"{chr(code_point)}x" for code_point in range(0x3000))
    assert evaluate(slug("x"), "string", [text]) == [
        re.sub("[^A-Za-z0-9]+", "_", text).strip("_")
    ]


def test_format_decimal_returns_shortest_positional_form(evaluate):
    rng = np.random.default_rng(0)
    numbers = [
        3.0,
        0.0,
        -1.0,
        1e7,
        5e-5,
        0.1 + 0.2,
        2e23,
        1e23,
        2.82879384806159e17,
        5e-324,
        1.5e308,
    ]
    numbers += list(rng.normal(size=2000) * 10.0 ** rng.integers(-12, 12, 2000))
    numbers += list(rng.uniform(0, 30, 500).round(2))
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(format_decimal(F.col("x")), "double", [*numbers, None]) == [
        *expected,
        None,
    ]


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a \\ `test`\n${env:HOME}"
    row = (
        spark.range(1).selectExpr(f"{sql_string(text)} AS {sql_name('a`b.c')}").first()
    )
    assert row.asDict() == {"a`b.c": text}


def test_normalized_status_ignores_case_but_not_whitespace(evaluate):
    raw = ["IN_TRANSIT", "Delivered", "returned", "lost", None, " delivered"]
    expected = ["Shipped", "Delivered", "Booked", "Booked", "Booked", "Booked"]
    assert evaluate(normalized_status("x"), "string", raw) == expected
    assert evaluate(normalized_status("x"), "string", expected) == expected


def test_tail_event_threshold_is_exclusive(evaluate):
    flags = evaluate(is_tail_event("x"), "double", [0.04, -0.04, -0.041, 0.041, None])
    assert flags == [False, False, True, True, False]


def test_time_functions_use_utc_across_dst_and_before_epoch(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2025, 11, 2, 4, 0, 0, 120, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    iso_strings = [ts.isoformat(timespec="microseconds") for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    week_starts = [date(2025, 3, 3), date(2025, 10, 27), date(1969, 12, 29)]
    assert evaluate(format_iso_utc("x"), "timestamp", timestamps) == iso_strings
    assert evaluate(utc_hour("x"), "timestamp", timestamps) == hours
    assert evaluate(utc_date("x"), "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(utc_week("x"), "timestamp", timestamps) == week_starts


def test_parse_instant_accepts_only_valid_timestamps_with_offset(evaluate):
    valid = [
        "2025-03-04T05:06:07Z",
        "2025-03-04T05:06:07.5-03:30",
        "2025-03-04T05:06:07.123456+02:00",
    ]
    invalid = [
        "2025-04-31T10:00:00Z",
        "2025-03-04T05:06:07",
        "2025-03-04T05:06:07.1234567Z",
        "",
        "now",
    ]
    invalid += [
        "2025-03-04T05:06:07Z\n",
        "2025-03-04T24:00:00Z",
        "2025-03-04 05:06:07Z",
    ]
    parsed = evaluate(parse_instant(F.col("x")), "string", valid + invalid)
    assert parsed == [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
