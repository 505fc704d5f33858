"""Tests for parsing numeric strings, CSV lines and JSON requests. The malformed inputs are synthetic."""

import csv
import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col

from tillwatch.functions.records import csv_fields
from tillwatch.functions.text import (
    decimal_value,
    parse_rounded_leading_number,
    strip_to_numeric,
)
from tillwatch.functions.timestamps import (
    format_iso_timestamp,
    timestamp_ntz_literal,
    time_key,
)
from tillwatch.operators.requests import align_requests
from tillwatch.runtime import records_to_df
from tillwatch.schema import FEATURE_COLS, RAW_COLUMN_NAMES


@pytest.fixture
def evaluate(spark):
    def apply_column_fn(column_fn, texts):
        df = records_to_df(spark, ({"text": text} for text in texts), "text string")
        return dict(df.select("text", column_fn(col("text"))).collect())

    return apply_column_fn


def test_decimal_value_accepts_only_finite_ascii_decimals(evaluate):
    expected = {" -1.5e1 ": -15.0, ".5": 0.5, "5.": 5.0, "+3": 3.0}
    expected |= dict.fromkeys(
        ["", ".", "1d", "0x10", "NaN", "Infinity", "1e999", "1,5", "٣", "1\n", None]
    )
    assert evaluate(decimal_value, expected) == expected


def test_lenient_number_parsing_uses_decimal_rounding(evaluate):
    expected = {
        "$1,200.5.1": 1200.51,
        "12-3": 12.0,
        "1e3": 13.0,
        "1.005": 1.01,
        "-2.675": -2.68,
    }
    expected |= dict.fromkeys(["--4", "-.", "", "9" * 400, None])
    assert (
        evaluate(
            lambda text: parse_rounded_leading_number(strip_to_numeric(text)), expected
        )
        == expected
    )


def test_csv_fields_follow_rfc_4180(evaluate):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    }
    expected |= dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"a""'])
    assert evaluate(csv_fields, expected) == expected


def test_requests_are_aligned_or_rejected(spark):
    null_fields = (None, None, None, None)
    expected = {
        '{"Amount": " 49.99 ", "V1": true, "V2": null, "memo": [1]}': (
            "aligned",
            2,
            1,
            1.0,
            49.99,
        ),
        '{"V1": "x", "V1": 2}': ("aligned", 1, 0, 2.0, 0.0),
        '{"amount": 3}': ("aligned", 0, 1, 0.0, 0.0),
        '{"V1": "true"}': ("bad_value", *null_fields),
        '{"V1": 1e400}': ("bad_value", *null_fields),
        '{"V1": 1} {}': ("no_data", *null_fields),
        "{}": ("no_data", *null_fields),
    }
    aligned_df = align_requests(
        records_to_df(spark, ({"payload": text} for text in expected), "payload string")
    )
    rows = aligned_df.select(
        "payload", "status", "n_supplied", "n_ignored", "v1", "amount"
    ).collect()
    assert {payload: tuple(rest) for payload, *rest in rows} == expected


def test_align_requests_handles_long_tokens_and_deep_nesting(spark):
    def nest_deeply(inner):
        return '[{"k":' * 6000 + inner + "}]" * 6000

    long_key = "k" * 60_000
    expected = {
        '{"V1": 2.' + "0" * 1100 + "}": ("aligned", 0, 2.0),
        '{"V1": 2, "note": ' + "9" * 1100 + "}": ("aligned", 1, 2.0),
        '{"V1": 2, "note": ' + nest_deeply("1") + "}": ("aligned", 1, 2.0),
        f'{{"V1": 2, "{long_key}": 1, "{long_key}" : 2, "{long_key}x": 3}}': (
            "aligned",
            2,
            2.0,
        ),
        '{"V1": ' + nest_deeply("1") + "}": ("bad_value", None, None),
        '{"V1": 2, "note": ' + nest_deeply("01") + "}": ("no_data", None, None),
        '{"V1": 2, "note": ' + nest_deeply("NaN") + "}": ("no_data", None, None),
        '{"V1": 2, "note": ' + nest_deeply("1")[:-1] + "}": ("no_data", None, None),
    }
    aligned_df = align_requests(
        records_to_df(spark, ({"payload": text} for text in expected), "payload string")
    )
    actual = {
        row.payload: (row.status, row.n_ignored, row.v1) for row in aligned_df.collect()
    }
    assert [actual[payload] for payload in expected] == list(expected.values())


def generate_corrupted_variants(text, fragments, count):
    """Return `count` distinct variants of `text`, made by randomly deleting characters or splicing in `fragments`."""
    rng, variants = random.Random(0), set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(variant) + 1)
            variant = (
                variant[:start]
                + rng.choice(fragments)
                + variant[start + rng.choice([0, 0, 1, 4]) :]
            )
        variants.add(variant)
    return sorted(variants)


def reference_align_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        parsed = None
    if not (isinstance(parsed, dict) and parsed):
        return "no_data", [None] * len(FEATURE_COLS)
    values = [
        0 if (value := parsed.get(RAW_COLUMN_NAMES[name])) is None else value
        for name in FEATURE_COLS
    ]
    try:
        numbers = [
            math.nan if isinstance(x, str) and x.strip(" +-.eE0123456789") else float(x)
            for x in values
        ]
    except (TypeError, ValueError):
        numbers = [math.nan]
    return (
        ("aligned", numbers)
        if all(map(math.isfinite, numbers))
        else ("bad_value", [None] * len(FEATURE_COLS))
    )


def test_align_requests_matches_python_json_parser_on_corrupted_input(spark):
    valid_payload = (
        '{"V1": -1.5e1, "x": {"a": ["\\"", null]}, "V2": "2.5", "V3": true, "V1": 0.25}'
    )
    fragments = [
        "",
        *'{}[]",:\\ \t\n\x00/*-+.e01é',
        "null",
        "true",
        "NaN",
        '"end":0',
        "\\u0031",
        "e999",
        '"V2":',
    ]
    payloads = generate_corrupted_variants(valid_payload, fragments, 20_000)
    aligned_df = align_requests(
        records_to_df(spark, ({"payload": text} for text in payloads), "payload string")
    )
    for payload, *actual in aligned_df.select(
        "payload", "status", array(*FEATURE_COLS)
    ).collect():
        assert tuple(actual) == reference_align_payload(payload), payload


def test_corrupted_csv_lines_are_parsed_only_if_they_round_trip(evaluate):
    def build_field_pattern(field):
        quoted = '"' + re.escape(field).replace('"', '""') + '"'
        return quoted if '"' in field else f"({quoted}|{re.escape(field)})"

    lines = generate_corrupted_variants(
        '1,"a,b","say ""hi""",,x', ["", '"', '""', ",", " ", "é", "🧾", "\t"], 3000
    )
    for line, fields in evaluate(csv_fields, lines).items():
        [lenient] = csv.reader([line])
        assert fields == (
            lenient
            if re.fullmatch(",".join(map(build_field_pattern, lenient)), line)
            else None
        ), line


def test_timestamp_formats_ignore_session_time_zone(spark):
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = timestamp_ntz_literal(datetime(2026, 3, 8, 2, 30, 9, 999_999))
    formatted = (
        new_york_session.range(1)
        .select(format_iso_timestamp(dst_gap_ts), time_key(dst_gap_ts))
        .first()
    )
    assert tuple(formatted) == ("2026-03-08T02:30:09", "20260308_023009")
