"""Tests for reports, using tables small enough to verify by hand."""

import pytest

from candlewatch.plans import alerting, detection, ingestion, learning, scoring, store
from candlewatch.plans.series import feature_drift
from tests.support import (
    SPIKE_MODEL,
    alert,
    at,
    make_candle,
    listed,
    make_tables,
    payload,
    response,
    rows,
    make_series,
    make_stump,
)

# Relative change in the high price at a spike.
SPIKE_RETURN = 4 / 1.1 - 1


def make_series_with_override(
    symbol: str, override_hour: int, **overrides
) -> list[dict]:
    """Build a flat series with field overrides applied to one candle."""
    return [
        make_candle(hour, symbol, **(overrides if hour == override_hour else {}))
        for hour in range(170)
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Create input tables with one coin for each path through the detection funnel."""
    candles = [
        *make_series("PUMP", spike_at=9),
        *make_series("PUMP", "aurora", hours=3),
        *make_series("OLD", spike_at=9),
        *make_series("CALM"),
        *make_series_with_override("THIN", 9, high=4.0, volume=200.0),
        *make_series_with_override("DIP", 9, low=0.5, volume=50_000.0),
        *make_series("SHORT", hours=159, spike_at=9),
        *(row | {"close": None} for row in make_series("BLIND", spike_at=9)),
        *(
            row | {"volume": {9: 5e4, 10: -5e4}.get(n, 0.0)}
            for n, row in enumerate(make_series("DEAD", spike_at=9))
        ),
        *make_series("BOTH", "kucoin", spike_at=5),
        *make_series("BOTH", spike_at=9),
        make_candle(0, "SHORT"),
    ]
    symbol_labels = [
        ("PUMP", 0),
        ("PUMP", 1),
        ("OLD", 1),
        ("THIN", 0),
        ("DIP", 1),
        ("CALM", 0),
        ("CALM", None),
    ]
    labels = [
        dict(exchange="mexc", symbol=s, as_of=at(168), pumped=p, labelled_at=at(200))
        for s, p in symbol_labels
    ]
    return make_tables(
        tmp_path_factory.mktemp("market"),
        stored_candles=candles,
        stored_alerts=[alert(12.5, "OLD")],
        model_trees=[*SPIKE_MODEL, make_stump("min_low", -0.25, 0.5, 0.0)],
        pump_labels=labels,
    ).data


def test_detection_funnel_reports_outcome_per_series(spark, market):
    assert rows(
        detection.detection_funnel(spark, market),
        "symbol",
        "exchange",
        "outcome",
        "margin",
    ) == [
        ("BLIND", "mexc", "no_features", None),
        ("BOTH", "kucoin", "alerted", 1),
        ("BOTH", "mexc", "no_peak", None),
        ("CALM", "mexc", "narrow", None),
        ("DEAD", "mexc", "dead", None),
        ("DIP", "mexc", "not_flagged", -0.5),
        ("OLD", "mexc", "already_alerted", 1),
        ("PUMP", "aurora", "other_exchange", None),
        ("PUMP", "mexc", "alerted", 1),
        ("SHORT", "mexc", "short", None),
        ("THIN", "mexc", "thin", None),
    ]


def test_profiles_differ_on_low_volume_spikes_and_ties(spark, market):
    assert rows(detection.profile_comparison(spark, market)) == [
        ("BOTH", "mexc", "kucoin", "other_exchange"),
        ("OLD", "mexc", "mexc", "same"),
        ("PUMP", "mexc", "mexc", "same"),
        ("THIN", "mexc", None, "full_only"),
    ]


def test_detect_as_stored_counts_duplicates_toward_minimum_length(spark, market):
    alerts = rows(detection.detect_as_stored(spark, market))
    assert alerts == [
        ("BOTH", "kucoin", at(169)),
        ("PUMP", "mexc", at(169)),
        ("SHORT", "mexc", at(169)),
    ]


def test_near_misses_are_ranked_by_margin(spark, market):
    assert rows(detection.near_miss_watchlist(spark, market)) == [
        ("mexc", 1, "DIP", -0.5),
        ("mexc", 2, "CALM", -1),
    ]


def test_spike_margin_is_attributed_entirely_to_max_high(spark, market):
    contributions_df = scoring.explain_scores(spark, market).filter("symbol = 'PUMP'")
    assert contributions_df.count() == 20
    assert rows(contributions_df.filter("contribution <> 0")) == [
        ("mexc", "PUMP", "max_high", pytest.approx(SPIKE_RETURN), 1)
    ]


def test_evaluation_uses_latest_non_null_labels(spark, market):
    # Positives have margins 1, 1 and -0.5; negatives have 1 and -1. Of six pairs, three are concordant and two tie.
    assert rows(learning.evaluate_models(spark, market)) == [
        ("current", 2, 1, 1, 1, pytest.approx(4 / 6))
    ]
    expected_curve = [
        (-1, 5, 3, 3 / 5, 1),
        (-0.5, 4, 3, 3 / 4, 1),
        (1, 3, 2, 2 / 3, 2 / 3),
    ]
    assert rows(learning.cutoff_curve(spark, market)) == expected_curve


def test_alert_outcome_is_measured_from_pump_hour(spark, market):
    assert rows(alerting.alert_outcomes(spark, market)) == [
        (1, "mexc", "OLD", at(9), 3, 3, 0.9 / 4 - 1)
    ]


def test_backtest_and_drift_track_spike_across_weekly_windows(spark, tmp_path):
    candles = make_series("EARLY", hours=336, spike_at=60) + make_series(
        "CALM", hours=336
    )
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=SPIKE_MODEL)
    assert rows(detection.alert_backtest(spark, locations)) == [
        ("EARLY", "mexc", at(168), at(216), 3)
    ]
    assert rows(
        feature_drift(spark, locations).filter("feature IN ('max_high', 'max_low')")
    ) == [
        ("mexc", "max_high", 2, 2, pytest.approx(SPIKE_RETURN / 2), 0, 0.5),
        ("mexc", "max_low", 2, 2, 0, 0, 0),
    ]


def test_single_precision_and_mean_imputation_each_flip_a_prediction(spark, tmp_path):
    # The first tree detects an increase that single precision rounds away. The second detects the volume spike,
    # which is missed if the previous hour has zero volume, unless that hour is imputed.
    trees = [
        make_stump("max_close", 1e-12, -1.0, 0.5),
        make_stump("max_volume", 10.0, -1.0, 0.25),
    ]
    candles = [
        make_candle(3, "FINE", close=1 + 1e-10),
        make_candle(8, "GAP", volume=0.0),
    ]
    candles += [make_candle(3, symbol, close=1.05) for symbol in ("GAP", "SURE")]
    candles += [
        row
        for symbol in ("FINE", "GAP", "SURE")
        for row in make_series(symbol, spike_at=9)
    ]
    locations = make_tables(tmp_path, stored_candles=candles, model_trees=trees)
    assert rows(detection.cleaning_sensitivity(spark, locations).drop("exchange")) == [
        ("FINE", 0.75, -0.75, 0.75, True),
        ("GAP", -0.5, -0.5, 0.75, True),
        ("SURE", 0.75, 0.75, 0.75, False),
    ]


def test_running_total_counts_only_first_alert_per_coin(spark, tmp_path):
    alerts = [
        alert(1, "A", "kucoin"),
        alert(1, "A"),
        alert(2, "B"),
        alert(30, "B"),
        alert(31, "C"),
    ]
    assert rows(
        alerting.alert_activity(spark, make_tables(tmp_path, stored_alerts=alerts))
    ) == [
        ("kucoin", at(0).date(), 0, 1, 0),
        ("mexc", at(0).date(), 2, 0, 2),
        ("mexc", at(24).date(), 1, 1, 3),
    ]


def test_gaps_coverage_and_changes_across_two_listing_snapshots(spark, tmp_path):
    listings = [
        listed("A/USDT", hour=1),
        listed("B/USDT", hour=1),
        listed("B/USDT", hour=1),
    ]
    listings += [listed("A/USDT", hour=2.5), listed("C/BTC", hour=2.5)]
    candles = [
        make_candle(0),
        make_candle(3.5),
        make_candle(1, "B/USDT"),
        make_candle(1, "B/USDT"),
    ]
    locations = make_tables(tmp_path, stored_candles=candles, market_listings=listings)
    expected_gaps = [
        ("mexc", "A/USDT", at(1), 2, False),
        ("mexc", "B/USDT", at(2), 2, True),
    ]
    assert rows(store.series_gaps(spark, locations)) == expected_gaps
    assert rows(store.hourly_coverage(spark, locations)) == [
        *(("kucoin", at(hour), 0, 0, None) for hour in range(4)),
        ("mexc", at(0), 0, 0, None),
        ("mexc", at(1), 2, 1, 0.5),
        ("mexc", at(2), 1, 0, 0),
        ("mexc", at(3), 1, 1, 1),
    ]
    expected_changes = [
        ("mexc", "B/USDT", at(2.5), at(1), "removed"),
        ("mexc", "C/BTC", at(2.5), at(1), "added"),
    ]
    assert rows(ingestion.listing_changes(spark, locations)) == expected_changes


def test_fetch_requests_start_from_run_hour_or_valid_from_date(spark, tmp_path):
    runs = [
        dict(started_at=at(5.5), from_date=text, n_candles=1)
        for text in (None, "1970-01-02 00:00:00", "today")
    ]
    listings = [listed(), listed("A/BTC"), listed("B/USDT", hour=6)]
    locations = make_tables(tmp_path, fetch_runs=runs, market_listings=listings)
    assert rows(ingestion.fetch_request_plan(spark, locations)) == [
        (
            1,
            "mexc",
            "A/USDT",
            1_721_883_600_000,
            "2024-07-25 05:00:00",
            "2024-07-25 05:30:00",
            1,
        ),
        (
            2,
            "mexc",
            "A/USDT",
            86_400_000,
            "1970-01-02 00:00:00",
            "2024-07-25 05:30:00",
            1,
        ),
    ]


def test_reports_fetch_errors_and_discrepancies_for_single_run(spark, tmp_path):
    responses = [
        response(None, error="Timeout: 5 s"),
        response(None, "B/USDT", error="Timeout"),
    ]
    responses += [
        response(None, "B/USDT", error="Ban: a: b"),
        response(payload(0, 1, 2, volume=7.0)),
        response(payload(0)),
    ]
    locations = make_tables(
        tmp_path,
        fetch_responses=responses,
        stored_candles=[make_candle(0), make_candle(1)],
    )
    expected_errors = [
        (1, "mexc", "Ban", 1, 1, 0, 0.2),
        (1, "mexc", "Timeout", 2, 2, 1, 0.4),
    ]
    assert rows(ingestion.fetch_errors(spark, locations)) == expected_errors
    assert rows(ingestion.reconcile_responses(spark, locations)) == [
        ("mexc", "A/USDT", at(1), "differs", 4, 7, 100),
        ("mexc", "A/USDT", at(2), "missing", 4, 7, None),
    ]
