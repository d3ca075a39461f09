"""Test screening, cleaning rules and features against hand-calculated results."""

import math
from dataclasses import replace

import pytest

from candlewatch.config import FEATURE_COLUMNS, FULL, SCREENED, Profile
from candlewatch.plans import screening
from candlewatch.plans import series as series_plans
from tests.support import (
    at,
    make_candle,
    column,
    make_tables,
    rows,
    make_series,
    make_spike_candle,
)

CONFIGS_WITHOUT_MIN_LENGTH = {
    "full": replace(FULL, min_candles=1),
    "screened": replace(SCREENED, min_candles=1, screen=False),
}


@pytest.fixture(scope="module")
def worked_series(tmp_path_factory):
    values = [
        (10.0, 100.0),
        (11.0, 200.0),
        (None, 100.0),
        (22.0, 0.0),
        (11.0, 400.0),
        (11.0, 200.0),
    ]
    candles = [
        make_candle(hour, close=close, volume=volume)
        for hour, (close, volume) in enumerate(values)
    ]
    return make_tables(tmp_path_factory.mktemp("worked"), stored_candles=candles[::-1])


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        (
            CONFIGS_WITHOUT_MIN_LENGTH["full"],
            [(1, 0.1, 1), (2, 0, -0.5), (3, 1, 1), (4, -0.5, 1), (5, 0, -0.5)],
        ),
        (CONFIGS_WITHOUT_MIN_LENGTH["screened"], [(1, 0.1, 1), (5, 0, -0.5)]),
        (
            replace(CONFIGS_WITHOUT_MIN_LENGTH["screened"], zero_volume="mean"),
            [(1, 0.1, 1), (4, -0.5, 1), (5, 0, -0.5)],
        ),
        (
            replace(CONFIGS_WITHOUT_MIN_LENGTH["full"], zero_volume="null"),
            [(1, 0.1, 1), (2, 0, -0.5), (3, 1, 0), (4, -0.5, 3), (5, 0, -0.5)],
        ),
    ],
)
def test_returns_respect_timestamp_order_and_profile(
    spark, worked_series, profile, expected
):
    actual = rows(
        series_plans.returns_full(spark, worked_series, profile=profile),
        "ts",
        "r_close",
        "r_volume",
    )
    assert actual == [
        (at(hour), pytest.approx(close), pytest.approx(volume))
        for hour, close, volume in expected
    ]


@pytest.mark.parametrize(
    ("name", "close", "volume"),
    [
        ("full", (0.12, 0.544977, -0.5, 1), (0.4, 0.821584, -0.5, 1)),
        ("screened", (0.05, 0.070711, 0, 0.1), (0.25, 1.060660, -0.5, 1)),
    ],
)
def test_features_match_model_input_order(spark, worked_series, name, close, volume):
    (actual,) = rows(
        series_plans.features_full(
            spark, worked_series, profile=CONFIGS_WITHOUT_MIN_LENGTH[name]
        ),
        *FEATURE_COLUMNS,
    )
    assert actual == pytest.approx((*close, *[0] * 12, *volume), abs=1e-6)


def test_returns_span_gaps_and_drop_row_after_zero_price(spark, tmp_path):
    candles = [
        make_candle(hour, low=low)
        for hour, low in [(0, 5.0), (1, 0.0), (2, 5.0), (9, 10.0)]
    ]
    candles += [make_candle(0, "ONE/USDT"), make_candle(1, "ONE/USDT")]
    locations = make_tables(tmp_path, stored_candles=candles)
    returns_df = series_plans.returns_full(
        spark, locations, profile=CONFIGS_WITHOUT_MIN_LENGTH["full"]
    )
    expected = [("A/USDT", at(1), -1), ("A/USDT", at(9), 1), ("ONE/USDT", at(1), 0)]
    assert rows(returns_df, "symbol", "ts", "r_low") == expected
    assert column(
        series_plans.features_full(
            spark, locations, profile=CONFIGS_WITHOUT_MIN_LENGTH["full"]
        ),
        "symbol",
    ) == ["A/USDT"]


def test_features_are_invariant_to_price_scale(spark, tmp_path):
    def make_scaled_series(symbol, scale):
        prices = ((hour, scale * (2 + math.sin(hour))) for hour in range(165))
        return [
            make_candle(hour, symbol, open=price, high=price, low=price, close=price)
            for hour, price in prices
        ]

    locations = make_tables(
        tmp_path,
        stored_candles=make_scaled_series("A/USDT", 1)
        + make_scaled_series("B/USDT", 1e-7),
    )
    unscaled, scaled = rows(
        series_plans.features_full(spark, locations), *FEATURE_COLUMNS
    )
    assert scaled == pytest.approx(unscaled)


def test_excludes_short_and_zero_volume_series(spark, tmp_path):
    candles = make_series("SHORT/USDT", hours=159) * 2 + make_series(
        "ENOUGH/USDT", hours=159
    )
    candles += [make_candle(159, "ENOUGH/USDT", close=None)]
    candles += [make_candle(hour, "BLANK/USDT", volume=math.nan) for hour in range(160)]
    candles += make_series("ELSEWHERE/USDT", "aurora", hours=3)
    excluded_df = series_plans.excluded_series(
        spark, make_tables(tmp_path, stored_candles=candles)
    )
    assert rows(excluded_df) == [
        ("mexc", "BLANK/USDT", 160, 0, True, False),
        ("mexc", "SHORT/USDT", 159, 15_900, False, True),
    ]


def test_screening_threshold_boundaries(spark, tmp_path):
    cases = {
        "exactly double": (dict(high=2.0, low=1.0, volume=10_000.0), True),
        "just under double": (dict(high=1.999, low=1.0, volume=10_000.0), False),
        "exactly the least notional": (dict(high=3.0, low=1.0, volume=5_000.0), False),
        "low of zero": (dict(high=1.0, low=0.0, volume=30_000.0), True),
        "high is not a number": (dict(high=math.nan, low=1.0, volume=30_000.0), False),
    }
    locations = make_tables(
        tmp_path,
        stored_candles=[
            make_candle(0, name, **values) for name, (values, _) in cases.items()
        ],
    )
    actual = rows(screening.peak_volume_candles(spark, locations), "symbol", "passes")
    assert dict(actual) == {name: passes for name, (_, passes) in cases.items()}


def test_screening_checks_only_peak_volume_candle_and_keeps_only_its_exchange(
    spark, tmp_path
):
    candles = [
        *(make_spike_candle(0, "HIDDEN"), make_candle(1, "HIDDEN", volume=1e6)),
        *(
            make_spike_candle(1, "TIED", "kucoin"),
            make_spike_candle(1, "TIED", "mexc"),
            make_candle(2, "TIED", "mexc"),
        ),
        *(
            make_spike_candle(2, "EARLIER", "mexc"),
            make_spike_candle(1, "EARLIER", "kucoin"),
        ),
        *(
            make_spike_candle(1, "LOST", "aurora", volume=1e6),
            make_spike_candle(1, "LOST", "mexc"),
        ),
        *(make_candle(1, "REWRITTEN"), make_spike_candle(1, "REWRITTEN")),
    ]
    screened_df = screening.screened_candles(
        spark, make_tables(tmp_path, stored_candles=candles)
    )
    assert rows(screened_df, "symbol", "exchange") == [
        ("EARLIER", "kucoin"),
        ("TIED", "mexc"),
        ("TIED", "mexc"),
    ]


def test_profile_rejects_unknown_zero_volume_strategy():
    with pytest.raises(ValueError, match="zero_volume"):
        Profile(screen=True, zero_volume="median", forward_fill=False)
