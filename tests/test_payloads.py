"""Tests for payload validation against Python's JSON parser. Payloads are synthetic and most are deliberately malformed."""

import json
import math
import random

from pyspark.sql.functions import col, when

from candlewatch.functions.payloads import (
    count_candles,
    payload_error_reason,
    parse_candles,
)

TIMESTAMP_LITERALS = ["1722470400000"] * 12 + [
    "0",
    "-0",
    "-1",
    "1.5",
    "17e11",
    "1.0",
    "253402300799999",
    "253402300800000",
    "null",
]
VALUE_LITERALS = ["1.25"] * 90 + [
    "null",
    "-3",
    "2E-7",
    "1e308",
    "1e309",
    "9" * 320,
    "01",
    "1.",
    "+1",
    "NaN",
    "Infinity",
]
VALUE_LITERALS += [
    '"1"',
    "'1'",
    "true",
    "[1,2]",
    "{}",
    '{"a":1,"a":2}',
    '"],["',
    "\n 4\t",
    "",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    " [ ] ",
    "null",
    "7",
    '"[]"',
    "{}",
    "[[]]",
    "[null]",
    '[""]',
    "[{}]",
    "[1,2,3,4,5,6]",
]
EDGE_CASE_PAYLOADS += [
    "[]]",
    "[],[]",
    "[] x",
    "[[0,1,1,1,1,1],]",
    "[[0,1,1,1,1,1],7]",
    "[[0,1,1,1,1,1]]\n",
    "﻿[]",
]


def expected(payload: str | None) -> list | str:
    """Return the parsed candles, or the error reason if the payload is invalid."""
    if not payload:
        return "no_body"
    try:
        candles = json.loads(payload, parse_int=float, parse_constant=int)
    except ValueError:
        return "not_array"
    if not isinstance(candles, list):
        return "not_array"
    if not all(isinstance(candle, list) and len(candle) == 6 for candle in candles):
        return "bad_width"
    for timestamp_ms, *ohlcv in candles:
        numbers = [timestamp_ms, *(value for value in ohlcv if value is not None)]
        if not all(
            isinstance(value, float) and math.isfinite(value) for value in numbers
        ):
            return "bad_value"
        if not (timestamp_ms.is_integer() and 0 <= timestamp_ms <= 253_402_300_799_999):
            return "bad_value"
    return candles


def make_random_payload(rng: random.Random) -> str:
    def make_random_candle() -> str:
        return f"[{','.join([rng.choice(TIMESTAMP_LITERALS), *rng.choices(VALUE_LITERALS, k=rng.choice([5] * 12 + [4, 6]))])}]"

    text = f"[{', '.join(make_random_candle() for _ in range(rng.randint(1, 3)))}]"
    offset = rng.randrange(len(text))
    return rng.choice(
        [text] * 8
        + [text[:offset], text[:offset] + rng.choice('[],"e- ') + text[offset:]]
    )


def get_parse_results(spark, payloads: list) -> list:
    payload = col("payload")
    size = count_candles(payload)
    df = spark.createDataFrame([(text,) for text in payloads], "payload string")
    df = df.select(
        size.alias("size"),
        payload_error_reason(payload).alias("fault"),
        when(size >= 0, parse_candles(payload)),
    )
    to_arrays_expr = "transform(candles, c -> array(unix_millis(c.ts), c.open, c.high, c.low, c.close, c.volume))"
    results = (
        df.toDF("size", "fault", "candles")
        .selectExpr("size", "fault", to_arrays_expr)
        .collect()
    )
    assert all(size is None or size == len(candles) for size, _, candles in results)
    return [
        error_reason if size is None else candles
        for size, error_reason, candles in results
    ]


def test_error_reasons_and_values_match_strict_parser(spark):
    rng = random.Random(0)
    payloads = EDGE_CASE_PAYLOADS + [make_random_payload(rng) for _ in range(5_000)]
    assert [
        (text, actual)
        for text, actual in zip(payloads, get_parse_results(spark, payloads))
        if actual != expected(text)
    ] == []


def test_large_payload_is_fully_parsed_and_validated(spark):
    candles = [[3_600_000.0 * hour, 1.0, 2.0, 0.5, 1.5, None] for hour in range(30_000)]
    invalid_tail_payload = json.dumps([*candles, [0, 1, 1, 1, 1, "1"]])
    assert get_parse_results(spark, [json.dumps(candles), invalid_tail_payload]) == [
        candles,
        "bad_value",
    ]
