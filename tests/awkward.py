"""Small synthetic tables covering the data quality issues of the real tables, at higher rates."""

import json
import math
import random

from candlewatch.config import FEATURE_COLUMNS, OHLCV_COLUMNS
from tests.support import (
    SPIKE_MODEL,
    alert,
    at,
    make_candle,
    epoch_ms,
    listed,
    response,
    make_spike_candle,
    make_xgboost_json,
)

HOURS = 360
HOT = "HOT/USDT"
SYMBOLS = [
    HOT,
    "A/USDT",
    "a/USDT",
    'Q"\\ x/USDT',
    "雲/V2/USDT",
    "\U0001f680/USDT",
    "\uff21/USDT",
]
SYMBOLS += ["B/BTC", "C/usdt", "D/USDT "]
EXCHANGES = ["mexc", "kucoin", "aurora", "MEXC"]
BAD_VALUES = [None, None, None, 0.0, 0.0, -1.5, math.nan, math.inf, -math.inf]

# Deliberately malformed response payloads.
BAD_PAYLOADS = [
    None,
    "",
    "[]",
    "<html>",
    '{"code":1}',
    "[[1,2",
    "[[1,2,3]]",
    "[7]",
    "[[null,1,1,1,1,1]]",
]
BAD_PAYLOADS += [
    '[[0,"1",1,1,1,1]]',
    "[[1.5,1,1,1,1,1]]",
    "[[-1,1,1,1,1,1]]",
    "[[0,1,1,1,1,[1]]]",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "stored_candles": _make_candles(rng),
        "stored_alerts": _make_alerts(rng),
        "market_listings": _make_listings(rng),
        "fetch_runs": _make_runs(),
        "fetch_responses": _make_responses(rng),
        "candle_exports": _make_exports(rng),
        "model_trees": SPIKE_MODEL
        + [_make_tree(rng, name) for name in ("current", "candidate", "third") * 4],
        "model_files": [dict(file_name="classifier.json", content=make_xgboost_json())],
        "pump_labels": _make_labels(rng),
    }


def _make_candles(rng: random.Random) -> list[dict]:
    """Generate skewed candles: one symbol has over a third of the rows, not all hour-aligned. IDs only roughly follow arrival order."""
    candles = []
    for symbol in SYMBOLS:
        for exchange in (
            EXCHANGES[:3]
            if symbol == HOT
            else rng.sample(EXCHANGES[:2], rng.choice([1, 2]))
        ):
            hours = [
                hour
                for hour in range(rng.choice([0, 0, 0, 90]), HOURS)
                if rng.random() > 0.01
            ]
            hours += rng.sample(hours, 30)
            if symbol == HOT:
                hours += [rng.randrange(4 * HOURS) / 4 for _ in range(500)]
            candles += [_make_write(rng, hour, symbol, exchange) for hour in hours]
    candles += [_make_write(rng, hour, "A/USDT", "MEXC") for hour in range(0, HOURS, 9)]
    for symbol, exchange in zip(
        ["LATE/USDT", "LATER/USDT", "LAST/USDT"], ["mexc", "kucoin", "mexc"]
    ):
        candles += [
            _make_write(rng, hour, symbol, exchange)
            for hour in range(180, HOURS)
            if hour not in (185, 340)
        ]
        candles += [
            make_candle(185, symbol, exchange, volume=9e6),
            make_spike_candle(340, symbol, exchange, volume=5e6),
        ]
    candles += [
        make_candle(hour, "DEAD/USDT", volume=rng.choice([0.0, None]))
        for hour in range(170)
    ]
    candles += [make_candle(hour, "FLAT/USDT", volume=0.1) for hour in range(170)]
    candles += [
        make_candle(hour, "BLIND/USDT", close=None, high=5.0, volume=1e5)
        for hour in range(170)
    ]
    candles.sort(
        key=lambda candle: candle["stored_at"].timestamp() + rng.uniform(0, 40_000)
    )
    candles = [candle | {"candle_id": 7 * i - 100} for i, candle in enumerate(candles)]
    rng.shuffle(candles)
    return candles


def _make_write(rng: random.Random, hour: float, symbol: str, exchange: str) -> dict:
    price = rng.uniform(0.9, 1.1)
    values = dict(
        open=price,
        high=price * 1.1,
        low=price * 0.9,
        close=price * rng.uniform(0.9, 1.1),
    )
    values["volume"] = float(int(rng.lognormvariate(4, 1)) + 1)
    if rng.random() < (0.3 if hour % 50 == 20 else 0.02 if symbol == HOT else 0.001):
        values |= dict(
            high=price * rng.choice([1.5, 3, 4, 6]),
            volume=1e4 * rng.randint(1, 2 + int(hour) // 40),
        )
    if symbol == HOT and exchange == "kucoin" and 60 < hour < 300:
        values["low"] = None
    values |= {
        name: rng.choice(BAD_VALUES) for name in OHLCV_COLUMNS if rng.random() < 0.01
    }
    lag = (
        rng.choice([-0.3, 0.5, 1, 1, 1, 1.2, 2, 2.01])
        if rng.random() < 0.95
        else rng.uniform(0, 60)
    )
    return make_candle(hour, symbol, exchange, stored_at=at(hour + lag), **values)


def _make_alerts(rng: random.Random) -> list[dict]:
    symbols = [*SYMBOLS[2:5], "GONE/USDT"]
    hours = [-900, 12, 100, 100, 200, 200.5, 350]
    alerts = [
        alert(rng.choice(hours), rng.choice(symbols), rng.choice(EXCHANGES))
        for _ in range(40)
    ]
    return alerts + [
        alert(hour, f"FIRST{hour}/USDT", exchange)
        for hour in hours
        for exchange in EXCHANGES[1:]
    ]


def _make_listings(rng: random.Random) -> list[dict]:
    loads = [
        (exchange, hour)
        for exchange in EXCHANGES
        for hour in (5, 100, 100.5, 355 + rng.random())
    ]
    return [
        listed(symbol, *load)
        for load in loads
        for symbol in rng.choices([*SYMBOLS, "NEW/USDT"], k=14)
    ]


def _make_runs() -> list[dict]:
    from_dates = [
        None,
        None,
        None,
        "2024-08-01 05:00:07",
        "2024-02-30 00:00:00",
        "2024-8-1 05:00:00",
        "",
        "2024-08-01",
    ]
    hours = [1, 100, 356.9999, 358, 359, 360, 361, 362]
    return [
        dict(started_at=at(hour), from_date=from_date, n_candles=3)
        for hour, from_date in zip(hours, from_dates)
    ]


def _make_responses(rng: random.Random) -> list[dict]:
    responses = []
    for response_id in range(900):
        since = rng.randrange(HOURS - 8, HOURS + 8)
        hours = [since + rng.randint(-1, 4) for _ in range(rng.randint(1, 5))]
        body = [
            [epoch_ms(hour), 1, 1.25, 0.75, rng.choice([1.0, None]), rng.randint(1, 99)]
            for hour in hours
        ]
        responses.append(
            response(
                rng.choice(BAD_PAYLOADS) if rng.random() < 0.3 else json.dumps(body),
                HOT if rng.random() < 0.4 else rng.choice([*SYMBOLS, "UNLISTED/USDT"]),
                response_id=response_id,
                run_id=rng.randint(2, 5),
                exchange=rng.choice(EXCHANGES[:3]),
                since=at(since),
                n_candles=rng.choice([0, 1, 1, 2, 3]),
                attempt=rng.randint(-1, 5),
                error=rng.choice(
                    [
                        None,
                        None,
                        None,
                        None,
                        "Timeout: a: b",
                        "Timeout",
                        " Down\nagain",
                        ":",
                        "",
                    ]
                ),
                received_at=at(HOURS + response_id / 100),
            )
        )
    return responses + rng.sample(responses, 60)


def _make_exports(rng: random.Random) -> list[dict]:
    ohlcv_values = [1, 0.1, 2e-7, 1e300, "1", None, True, {"$numberDouble": "NaN"}]
    lines = []
    for _ in range(300):
        timestamp = at(rng.randrange(5)).isoformat() + rng.choice(
            ["Z", "Z", ".000Z", ".250Z", ".5Z", ""]
        )
        document = {
            "_id": {"$oid": rng.choice([f"{rng.randrange(40):024x}"] * 9 + [7])},
            "timestamp": {
                "$date": rng.choice([timestamp] * 9 + ["2024-02-30T00:00:00Z", 5, None])
            },
            "exchange": rng.choice([*EXCHANGES, 3]),
            "coinName": rng.choice(SYMBOLS[:6]),
            **{name: rng.choice(ohlcv_values) for name in OHLCV_COLUMNS},
        }
        fields = rng.sample(
            list(document.items()), len(document) - (rng.random() < 0.2)
        )
        text = json.dumps(dict(fields), ensure_ascii=rng.random() < 0.5)
        lines.append(
            dict(
                file_name="dump.json",
                line_text=rng.choice([text] * 9 + ["", text[:-1], f"[{text}]"]),
            )
        )
    return lines


def _make_tree(rng: random.Random, model_name: str) -> dict:
    """Build a tree in which two splits share a leaf, with thresholds near these candles' typical feature values."""

    def make_split(yes_pos: int, no_pos: int) -> dict:
        feature = rng.choice(FEATURE_COLUMNS)
        typical_values = (
            dict(mean=1.5, std=5, min=-0.99, max=150) if "volume" in feature else None
        )
        typical_values = typical_values or dict(
            mean=0.002, std=0.13, min=-0.9, max=0.33
        )
        threshold = typical_values[feature.split("_")[0]] * rng.uniform(0.9, 1.1)
        return dict(
            feature=feature, threshold=threshold, yes_pos=yes_pos, no_pos=no_pos
        )

    nodes = [make_split(1, 2), make_split(3, 4), make_split(5, 4), {}, {}, {}]
    return dict(
        model_name=model_name,
        nodes=[node | {"weight": rng.randint(-8, 8) / 8} for node in nodes],
    )


def _make_labels(rng: random.Random) -> list[dict]:
    return [
        dict(
            exchange=rng.choice(EXCHANGES[:3]),
            symbol=SYMBOLS[1] if rng.random() < 0.35 else rng.choice(SYMBOLS),
            as_of=at(rng.choice([20, 168, 169, 200.25, 264, 336, 359, 500])),
            pumped=rng.choice([0, 0, 1, None]),
            labelled_at=at(600),
        )
        for _ in range(260)
    ]
