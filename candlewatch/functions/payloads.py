"""Validate and parse exchange response payloads: JSON arrays of ``[epoch ms, open, high, low, close, volume]``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    forall,
    lit,
    octet_length,
    replace,
    rint,
    struct,
    transform,
    when,
)

from candlewatch.config import OHLCV_COLUMNS
from candlewatch.functions import strict_json
from candlewatch.functions.market import is_true, is_finite
from candlewatch.functions.strict_json import NUMBER, WHITESPACE
from candlewatch.functions.times import from_epoch_ms

_CANDLE_FIELD_COUNT = 1 + len(OHLCV_COLUMNS)
_MAX_EPOCH_MS = 253_402_300_799_999

# Fast path: these patterns limit the digit count, so matching numbers are known to be in range without parsing.
_PLAIN_TIME = r"(?:0|[1-9]\d{0,13}+)"
_PLAIN_NUMBER = r"-?+(?:0|[1-9]\d{0,99}+)(?:\.\d++)?+(?:[eE][+-]?+\d\d?+)?+"


def count_candles(payload: Column) -> Column:
    """Return the number of candles in a payload, or null if it is malformed.

    One invalid candle invalidates the whole payload. An empty array is valid.
    """
    matches_fast_path = payload.rlike(
        _build_payload_pattern(_PLAIN_TIME, _PLAIN_NUMBER)
    )
    is_in_range = payload.rlike(_build_payload_pattern(NUMBER, NUMBER)) & forall(
        _numbers(payload), _is_in_range
    )
    n_arrays = octet_length(payload) - octet_length(replace(payload, lit("[")))
    return when(matches_fast_path | is_in_range, n_arrays - 1)


def parse_candles(payload: Column) -> Column:
    """Parse a valid payload into an array of structs with ``ts``, ``position`` and the OHLCV fields."""
    return transform(_numbers(payload), _candle_struct)


def payload_error_reason(payload: Column) -> Column:
    """Classify a malformed payload as ``no_body``, ``not_array``, ``bad_width`` or ``bad_value``."""
    elements = strict_json.parse(payload, "array<array<string>>")
    return (
        when(payload.isNull() | (payload == ""), "no_body")
        .when(~strict_json.is_single_value(payload, "["), "not_array")
        .when(
            ~is_true(
                forall(
                    elements, lambda values: array_size(values) == _CANDLE_FIELD_COUNT
                )
            ),
            "bad_width",
        )
        .otherwise("bad_value")
    )


def _build_payload_pattern(time_re: str, number_re: str) -> str:
    """Build the payload regex. Possessive quantifiers keep matching linear and avoid stack overflows on long input."""
    candle_re = rf"\[{WHITESPACE}{time_re}{WHITESPACE}(?:,{WHITESPACE}(?:{number_re}|null){WHITESPACE}){{{len(OHLCV_COLUMNS)}}}+\]{WHITESPACE}"
    return rf"\A{WHITESPACE}\[{WHITESPACE}(?:{candle_re}(?:,{WHITESPACE}{candle_re})*+)?+\]{WHITESPACE}\z"


def _numbers(payload: Column) -> Column:
    return strict_json.parse(payload, "array<array<double>>")


def _is_in_range(values: Column) -> Column:
    millis = values[0]
    is_valid_timestamp = (millis == rint(millis)) & millis.between(0, _MAX_EPOCH_MS)
    return (
        is_valid_timestamp & is_finite(array_min(values)) & is_finite(array_max(values))
    )


def _candle_struct(values: Column, position: Column) -> Column:
    ohlcv_fields = (
        values[index].alias(name) for index, name in enumerate(OHLCV_COLUMNS, start=1)
    )
    return struct(
        from_epoch_ms(values[0]).alias("ts"), position.alias("position"), *ohlcv_fields
    )
