"""Test the output, failure recovery and idempotency of the detection jobs."""

import math
from dataclasses import replace
from pathlib import Path

import pytest

from candlewatch import FULL, SCREENED, Locations
from candlewatch.models.trees import ModelError
from candlewatch.plans import alerting, detection, store
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse
from tests.support import (
    SPIKE_MODEL,
    alert,
    at,
    make_candle,
    column,
    listed,
    make_tables,
    payload,
    response,
    rows,
    make_series,
    make_spike_candle,
    fail_before_write,
    make_stump,
    make_xgboost_json,
)


def test_alerts_are_deduplicated_by_symbol_and_appear_in_feed(spark, tmp_path):
    candles = (
        make_series("NEW/USDT", spike_at=50)
        + make_series("OLD/USDT", spike_at=50)
        + make_series("CALM/USDT")
    )
    existing_alerts = [alert(-5000, "OLD/USDT", "kucoin")]
    locations = make_tables(
        tmp_path,
        stored_candles=candles,
        stored_alerts=existing_alerts,
        model_trees=SPIKE_MODEL,
    )
    assert rows(detection.detect_screened(spark, locations, run_time=at(181.78))) == [
        ("NEW/USDT", "mexc", at(181))
    ]
    assert rows(detection.detect_screened(spark, locations)) == []
    assert rows(alerting.alert_feed(spark, locations), "feed_rank", "headline") == [
        (1, "NEWUSDT - MEXC - August 01, 2024 at 01:00 PM"),
        (2, "OLDUSDT - KUCOIN - December 29, 2023 at 04:00 PM"),
    ]


def test_full_detection_prefers_mexc_and_tolerates_missing_alert_table(spark, tmp_path):
    candles = make_series("BOTH/USDT", "kucoin", spike_at=5) + make_series(
        "BOTH/USDT", "mexc", spike_at=9
    )
    data_dir = make_tables(
        tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL
    ).data
    locations = Locations(
        data_dir, tables={"stored_alerts": str(tmp_path / "not_written_yet")}
    )
    assert rows(alerting.alert_feed(spark, locations)) == []
    assert rows(detection.detect_full(spark, locations)) == [
        ("BOTH/USDT", "mexc", at(169))
    ]


def test_past_week_excludes_older_candles_in_history_table(spark, tmp_path):
    candles = [
        make_candle(31, "FREED/USDT", volume=1e9),
        *make_series("FREED/USDT", hours=200, spike_at=100),
    ]
    candles += [
        make_candle(32, "HIDDEN/USDT", volume=1e9),
        *make_series("HIDDEN/USDT", hours=200, spike_at=100),
    ]
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    store.candle_history(spark, locations)
    without_stored_candles = Locations(
        locations.data, locations.output, {"stored_candles": None}
    )
    assert column(
        detection.detect_past_week(spark, without_stored_candles), "symbol"
    ) == ["FREED/USDT"]


def test_hourly_run_recovers_from_failure_between_writes(spark, tmp_path):
    spike_response = response(payload(159, high=4.0, volume=50_000.0), since=at(159))
    tables = dict(
        stored_candles=make_series(hours=159),
        fetch_responses=[spike_response],
        market_listings=[listed()],
    )
    locations = make_tables(tmp_path, model_trees=SPIKE_MODEL, **tables)
    with fail_before_write(layouts.ALERTS):
        detection.hourly_run(spark, locations)

    assert rows(detection.hourly_run(spark, locations)) == [("A/USDT", "mexc", at(159))]
    assert rows(detection.hourly_run(spark, locations)) == []
    warehouse = Warehouse(spark, locations)
    assert column(warehouse.appended(layouts.HISTORY).read(), "ts") == [at(159)]
    assert column(warehouse.alerts(), "symbol") == ["A/USDT"]


@pytest.mark.parametrize("detect_first", [False, True])
def test_merges_alert_history_into_shared_alert_table(spark, tmp_path, detect_first):
    screened_out_candles = [
        make_candle(0, "FULL/USDT", volume=1e9),
        *make_series("FULL/USDT", spike_at=9),
    ]
    locations = make_tables(
        tmp_path,
        stored_candles=make_series("SCREENED/USDT", spike_at=9) + screened_out_candles,
        stored_alerts=[alert(3, "OLD/USDT"), alert(2, "OLD/USDT", "kucoin")],
        model_trees=SPIKE_MODEL,
    )
    if detect_first:
        detection.detect_screened(spark, locations)
    for _ in range(2):
        assert rows(detection.merge_alert_history(spark, locations)) == [
            ("FULL/USDT", "mexc", at(169), "full"),
            ("OLD/USDT", "kucoin", at(2), "stored"),
            ("SCREENED/USDT", "mexc", at(169), "screened"),
        ]
    without_stored_alerts = replace(locations, tables={"stored_alerts": None})
    assert column(alerting.alert_feed(spark, locations), "pair") == [
        "FULLUSDT",
        "OLDUSDT",
        "OLDUSDT",
        "SCREENEDUSDT",
    ]
    assert column(alerting.alert_feed(spark, without_stored_alerts), "pair") == [
        "FULLUSDT",
        "OLDUSDT",
        "SCREENEDUSDT",
    ]
    assert rows(detection.detect_full(spark, locations)) == []


def test_spike_in_final_candle_version_is_detected_only_in_settled_candles(
    spark, tmp_path
):
    candles = [
        *make_series(),
        make_candle(170, stored_at=at(170.1)),
        make_spike_candle(170),
    ]
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    store.upsert_open_candles(spark, locations)
    assert rows(detection.detect_screened(spark, locations)) == []
    assert rows(detection.detect_screened(spark, replace(locations, settled=True))) == [
        ("A/USDT", "mexc", at(170))
    ]
    assert column(alerting.alert_feed(spark, locations), "pair") == ["AUSDT"]


def test_external_model_emits_alerts_and_invalid_model_writes_nothing(spark, tmp_path):
    # The last two files are deliberately corrupted.
    contents = {
        "classifier.json": make_xgboost_json(),
        "cut.json": make_xgboost_json()[:99],
        "text.pkl": "no pickle",
    }
    locations = make_tables(
        tmp_path,
        stored_candles=[
            *make_series(spike_at=9),
            *make_series("CALM"),
            make_candle(9, "THIN", high=4.0),
            *make_series("THIN"),
        ],
        model_files=[
            dict(file_name=name, content=content) for name, content in contents.items()
        ],
    )
    for invalid_kwargs in (
        {"model_file": "cut.json"},
        {"model_file": "text.pkl"},
        {"model_file": "x"},
        {"model_path": "x.pkl"},
    ):
        with pytest.raises(ModelError):
            detection.detect_with_external_model(spark, locations, **invalid_kwargs)
    assert not Path(locations.output).exists()
    probability = pytest.approx(1 / (1 + 4 * math.exp(-6)))
    assert rows(detection.detect_with_external_model(spark, locations)) == [
        ("A/USDT", "mexc", at(169), probability)
    ]
    assert (
        rows(detection.detect_with_external_model(spark, locations, profile=FULL)) == []
    )
    assert column(alerting.alert_feed(spark, locations), "pair") == ["AUSDT"]


def test_exchange_filter_applies_to_ingestion_and_detection(spark, tmp_path):
    spike_payload = payload(159, high=4.0, volume=50_000.0)
    locations = make_tables(
        tmp_path,
        stored_candles=[
            *make_series(exchange="aurora", hours=159),
            make_spike_candle(9, "TIE"),
            *make_series("TIE", "aurora", 160, 9),
        ],
        fetch_responses=[
            response(spike_payload, exchange="aurora", since=at(159)),
            response(payload(200), since=at(200)),
        ],
        market_listings=[
            listed(),
            listed(exchange="aurora"),
            listed("UNASKED/USDT", "aurora"),
        ],
        model_trees=SPIKE_MODEL,
    )
    alerts_df = detection.hourly_run(
        spark, locations.data, profile=replace(SCREENED, exchanges=("aurora",))
    )
    assert rows(alerts_df) == [("A/USDT", "aurora", at(159))]
    for detected_at in (at(159), None):
        assert rows(
            detection.watch_chosen_exchanges(spark, locations, exchanges=("aurora",))
        ) == [
            ("aurora", "A/USDT", 160, 1, 1.0, detected_at),
            ("aurora", "TIE", 160, 0, None, None),
        ]
    warehouse = Warehouse(spark, locations)
    assert rows(warehouse.history.read(), "exchange", "ts") == [("aurora", at(159))]
    assert column(warehouse.snapshot(layouts.MISSING_MARKETS).read(), "symbol") == [
        "UNASKED/USDT"
    ]
    assert column(warehouse.alerts(), "symbol") == ["A/USDT"]


def test_resampling_detects_pump_spanning_two_hours(spark, tmp_path):
    pump_candles = [
        make_candle(100, high=1.7, volume=9e3),
        make_candle(101, low=1.7, high=3.0, volume=9e3),
    ]
    candles = [
        *pump_candles,
        *(
            row
            for row in make_series(hours=324)
            if row["ts"] not in (at(6), at(7), at(9))
        ),
        make_spike_candle(3, "SHORT"),
    ]
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    assert rows(detection.detect_screened(spark, locations)) == []
    for is_new in (True, False):
        assert rows(detection.detect_at_candle_size(spark, locations)) == [
            ("mexc", "A/USDT", at(100), 161, 1, 1.0, is_new),
            ("mexc", "SHORT", at(2), 1, 0, None, False),
        ]
    warehouse = Warehouse(spark, locations)
    assert rows(warehouse.alerts(), "symbol", "detected_at") == [("A/USDT", at(323))]
    resampled_df = (
        warehouse.snapshot(layouts.resampled_candles_layout(2))
        .read()
        .filter("high = 3")
    )
    assert rows(resampled_df) == [
        ("mexc", "A/USDT", at(100), 1.0, 3.0, 0.9, 1.0, 18_000)
    ]


@pytest.mark.parametrize(
    ("name", "message"),
    [("absent", "missing"), ("current", "unknown features: median_high")],
)
def test_rejects_missing_or_invalid_model(spark, tmp_path, name, message):
    locations = make_tables(
        tmp_path, model_trees=[make_stump("median_high", 1.0, -1.0, 1.0)]
    )
    with pytest.raises(ModelError, match=message):
        detection.detect_full(spark, locations, model_name=name)
