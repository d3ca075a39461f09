"""Check that interval joins avoid reshuffling candles when the anchor table is too large to broadcast.

The market data and labels are synthetic.
"""

import re

import pytest

from candlewatch.models.training import BoostingParams
from candlewatch.operators import skew
from candlewatch.operators.features import series_features
from candlewatch.operators.intervals import AnchorInterval, transform_intervals
from candlewatch.operators.weeks import window_features
from candlewatch.plans import alerting, alerting_sql, learning, learning_sql
from candlewatch.session import BROADCAST_BYTES_CONF, HOT_ROWS_CONF
from tests.support import (
    SPIKE_MODEL,
    alert,
    assert_matches_sql,
    at,
    make_candle,
    make_tables,
    rows,
)

EXPECTED_SHUFFLE_KEYS = ["symbol", "symbol"]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, 0)
    return session


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    markets = [("A/USDT", "mexc"), ("A/USDT", "kucoin"), ("B/USDT", "mexc")]
    candles = [
        make_candle(
            hour,
            *market,
            high=4.0 if hour == 190 else 1.1,
            volume=float(hour % (7 + index)),
        )
        for index, market in enumerate(markets)
        for hour in range(350)
    ]
    labels = [
        dict(
            exchange=exchange,
            symbol=symbol,
            as_of=at(hour),
            pumped=int(hour > 190),
            labelled_at=at(999),
        )
        for symbol, exchange in [*markets, ("GONE/USDT", "mexc")]
        for hour in (167, 168, 200.5, 340, 900)
    ]
    alerts = [
        alert(hour, *market) for market in markets[:2] for hour in (100, 192, 192)
    ]
    tables = dict(
        stored_candles=candles,
        pump_labels=labels,
        stored_alerts=alerts,
        model_trees=SPIKE_MODEL,
    )
    return make_tables(tmp_path_factory.mktemp("stretches"), **tables).data


def get_shuffle_keys(df, capsys) -> list[str]:
    df.explain()
    shuffle_keys = re.findall(r"\bExchange \w+\((.*?), \d+\)", capsys.readouterr().out)
    return [re.sub(r"#\w+", "", keys) for keys in shuffle_keys]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (learning.labelled_features, learning_sql.LABELLED_FEATURES),
        (alerting.alert_chart_candles, alerting_sql.ALERT_CHART_CANDLES),
    ],
    ids=["labels", "alerts"],
)
def test_candles_are_shuffled_once_without_a_broadcast(
    session, folder, capsys, job, statement
):
    result = job(session, folder)
    assert get_shuffle_keys(result, capsys) == EXPECTED_SHUFFLE_KEYS
    assert_matches_sql(result, folder, statement)


def test_partition_count_scales_with_candle_count(session, folder, monkeypatch):
    monkeypatch.setattr(skew, "_SORTABLE_ROWS", 100)
    assert learning.labelled_features(session, folder).rdd.getNumPartitions() == 21


def test_interval_join_keeps_duplicate_anchors_and_drops_null_keys(session):
    writes = session.sql(
        "SELECT 'mexc' AS exchange, 'A' AS symbol, timestamp_seconds(0) AS ts, 7 AS candle_id"
    )
    anchor_rows = [
        ("mexc", "A", 5),
        ("mexc", "A", 5),
        (None, "A", 6),
        ("mexc", None, 7),
        ("mexc", "A", None),
    ]
    anchors = session.createDataFrame(
        anchor_rows, "exchange string, symbol string, second int"
    )
    anchors = anchors.selectExpr("*", "timestamp_seconds(second) AS as_of")
    joined_df = transform_intervals(
        writes, anchors, AnchorInterval("as_of", hours_before=1), lambda df: df
    )
    assert rows(joined_df, "candle_id", "second") == [(7, 5), (7, 5)]


@pytest.mark.parametrize(
    ("job", "options", "n_rows"),
    [
        (learning.calibrate_scores, {}, 12),
        (learning.cutoff_curve, {}, 2),
        (learning.evaluate_models, {}, 1),
        (learning.train_classifier, {"boosting": BoostingParams(n_trees=1)}, 12),
        (learning.unusual_weeks, {}, 12),
        (
            learning.tune_classifier,
            {"depths": (2,), "boosting": BoostingParams(n_trees=1)},
            12,
        ),
        (learning.retrain_and_detect, {"boosting": BoostingParams(n_trees=1)}, 3),
    ],
)
def test_labelled_week_features_shuffle_each_input_once(
    session, folder, monkeypatch, capsys, job, options, n_rows
):
    shuffle_keys = []

    def spy_window_features(writes, windows):
        features = window_features(writes, windows)
        shuffle_keys.extend(get_shuffle_keys(features, capsys))
        return features

    monkeypatch.setattr(learning, "window_features", spy_window_features)
    assert len(rows(job(session, folder, **options))) == n_rows
    assert shuffle_keys == EXPECTED_SHUFFLE_KEYS


@pytest.mark.parametrize("n_symbols", [20, 40])
def test_sort_partition_count_scales_with_past_week_size(
    spark, tmp_path, monkeypatch, n_symbols
):
    session, partition_counts = spark.newSession(), []
    # A threshold this low makes the size estimate sample every row.
    session.conf.set(HOT_ROWS_CONF, 100)
    candles = [
        make_candle(hour, f"C{index}/USDT")
        for index in range(n_symbols)
        for hour in range(168)
    ]
    folder = make_tables(tmp_path, stored_candles=candles).data

    def spy_series_features(writes, profile):
        features = series_features(writes, profile)
        partition_counts.append(features.rdd.getNumPartitions())
        return features

    monkeypatch.setattr(skew, "_SORTABLE_ROWS", 168)
    monkeypatch.setattr(learning, "series_features", spy_series_features)
    assert len(rows(learning.retrain_and_detect(session, folder))) == n_symbols
    assert partition_counts == [n_symbols]
