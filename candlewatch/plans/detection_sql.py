"""DuckDB SQL equivalents of the jobs in ``detection``."""

from candlewatch.config import OHLCV_COLUMNS, SMALLER_EXCHANGES
from candlewatch.plans.ingestion_sql import INGEST_CANDLES, ingested_candles_sql
from candlewatch.plans.shared_sql import (
    EXCHANGE_ORDER,
    DAILY_WEEK_FEATURES,
    FULL_FEATURES,
    HISTORY,
    IS_TRACKED,
    IS_UNALERTED,
    LATEST_TS,
    SCREENED_FEATURES,
    WRITES,
    eligible_candles_sql,
    features,
    xgboost_probabilities_sql,
    margins_sql,
    peaks,
    screened,
)


def _flagged_symbols_sql(feature_rows: str) -> str:
    return f"""(
SELECT symbol, first(exchange ORDER BY {EXCHANGE_ORDER}) AS exchange FROM {margins_sql(feature_rows)}
WHERE margin > 0 GROUP BY symbol)"""


def _new_alerts_sql(feature_rows: str, run_time: str = LATEST_TS) -> str:
    return f"SELECT *, date_trunc('hour', {run_time}) AS detected_at FROM {_flagged_symbols_sql(feature_rows)} WHERE {IS_UNALERTED}"


_HISTORY_WITH_INGESTED = f"(FROM {HISTORY} UNION ALL BY NAME {INGEST_CANDLES})"
_PAST_WEEK = f"(FROM {HISTORY} WHERE ts > {LATEST_TS} - INTERVAL 168 HOUR)"

HOURLY_RUN = _new_alerts_sql(
    features(screened(_HISTORY_WITH_INGESTED), fill=False),
    f"(SELECT max(ts) FROM {_HISTORY_WITH_INGESTED})",
)
DETECT_SCREENED = _new_alerts_sql(SCREENED_FEATURES)
DETECT_FULL = _new_alerts_sql(FULL_FEATURES)
DETECT_PAST_WEEK = _new_alerts_sql(features(screened(_PAST_WEEK), fill=False))
DETECT_AS_STORED = _new_alerts_sql(
    features(screened(WRITES, ties="candle_id"), fill=False, order="candle_id")
)

DETECT_WITH_EXTERNAL_MODEL = f"""
SELECT symbol, exchange, date_trunc('hour', {LATEST_TS}) AS detected_at, probability
FROM {xgboost_probabilities_sql(SCREENED_FEATURES)} WHERE probability > 0.5 AND {IS_UNALERTED}"""

_IS_CHOSEN = f"exchange IN {SMALLER_EXCHANGES}"
_CHOSEN_FEATURES = features(
    screened("enlarged", tracked=_IS_CHOSEN), fill=False, tracked=_IS_CHOSEN
)

WATCH_CHOSEN_EXCHANGES = f"""
WITH enlarged AS MATERIALIZED (FROM {HISTORY} UNION ALL BY NAME {ingested_candles_sql(_IS_CHOSEN)}), sizes AS (
  SELECT exchange, symbol, count(*) AS n_candles, count(response_id) AS n_fetched FROM enlarged
  WHERE {_IS_CHOSEN} GROUP BY ALL
)
SELECT sizes.*, margin,
       if(margin > 0 AND {IS_UNALERTED}, (SELECT date_trunc('hour', max(ts)) FROM enlarged), NULL) AS detected_at
FROM sizes LEFT JOIN {margins_sql(_CHOSEN_FEATURES)} USING (exchange, symbol)"""

DETECT_AT_CANDLE_SIZE = f"""
WITH resized AS MATERIALIZED (
  SELECT exchange, symbol, period AS ts, arg_min(open, hour) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, hour) AS close, sum(volume) AS volume
  FROM (SELECT * RENAME (ts AS hour), time_bucket(INTERVAL 2 HOUR, ts) AS period FROM {HISTORY}) GROUP BY ALL
), passing AS (
  SELECT exchange, symbol, first(ts ORDER BY volume DESC NULLS LAST, ts) AS peak_ts, count(*) AS n_candles,
         date_diff('hour', min(ts), max(ts)) // 2 + 1 - count(*) AS n_missing
  FROM {screened("resized")} GROUP BY ALL
)
SELECT passing.*, margin, coalesce(margin > 0 AND {IS_UNALERTED}, false) AS new_alert
FROM passing LEFT JOIN {margins_sql(features(screened("resized"), fill=False))} USING (exchange, symbol)"""

MERGE_ALERT_HISTORY = f"""
SELECT symbol, exchange, detected_at, origin FROM (
  SELECT coin_name AS symbol, exchange, ts AS detected_at, 'stored' AS origin, 1 AS step FROM stored_alerts
  UNION ALL SELECT *, 'screened', 2 FROM ({DETECT_SCREENED})
  UNION ALL SELECT *, 'full', 3 FROM ({DETECT_FULL}))
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY step, detected_at, {EXCHANGE_ORDER}) = 1"""

DETECTION_FUNNEL = f"""
WITH series AS (
  SELECT exchange, symbol, count(*) AS n_candles, coalesce(sum(volume), 0) AS total_volume FROM {HISTORY} GROUP BY ALL
)
SELECT exchange, symbol, CASE
  WHEN NOT {IS_TRACKED} THEN 'other_exchange'
  WHEN ts IS NULL THEN 'no_peak'
  WHEN high IS NULL OR low IS NULL OR high < 2 * low THEN 'narrow'
  WHEN volume * (high + low) / 2 <= 10000 THEN 'thin'
  WHEN n_candles < 160 THEN 'short'
  WHEN total_volume = 0 THEN 'dead'
  WHEN margin IS NULL THEN 'no_features'
  WHEN margin <= 0 THEN 'not_flagged'
  WHEN {IS_UNALERTED} THEN 'alerted'
  ELSE 'already_alerted' END AS outcome, margin
FROM series
LEFT JOIN {peaks(HISTORY)} USING (exchange, symbol)
LEFT JOIN {margins_sql(SCREENED_FEATURES)} USING (exchange, symbol)"""

PROFILE_COMPARISON = f"""
SELECT symbol, unscreened.exchange AS full_exchange, screened.exchange AS screened_exchange, CASE
  WHEN full_exchange = screened_exchange THEN 'same'
  WHEN full_exchange <> screened_exchange THEN 'other_exchange'
  WHEN full_exchange IS NULL THEN 'screened_only'
  ELSE 'full_only' END AS verdict
FROM {_flagged_symbols_sql(FULL_FEATURES)} unscreened FULL JOIN {_flagged_symbols_sql(SCREENED_FEATURES)} screened USING (symbol)"""

_FLOAT32_MEASURES = ", ".join(
    f"try_cast({name} AS FLOAT)::DOUBLE AS {name}" for name in OHLCV_COLUMNS
)
_MEAN_FILLED = "CASE WHEN volume = 0 THEN usual_volume ELSE volume END AS volume"


def _screened_margins_sql(replace_exprs: str) -> str:
    return margins_sql(
        features(
            f"(SELECT * REPLACE ({replace_exprs}) FROM {eligible_candles_sql(screened(HISTORY))})",
            fill=False,
        )
    )


CLEANING_SENSITIVITY = f"""
SELECT exchange, symbol, plain.margin, narrowed.margin AS float32_margin, filled.margin AS mean_filled_margin,
       len([m FOR m IN [plain.margin, narrowed.margin, filled.margin] IF m > 0]) IN (1, 2) AS label_changes
FROM {margins_sql(SCREENED_FEATURES)} plain
FULL JOIN {_screened_margins_sql(_FLOAT32_MEASURES)} narrowed USING (exchange, symbol)
FULL JOIN {_screened_margins_sql(_MEAN_FILLED)} filled USING (exchange, symbol)"""

ALERT_BACKTEST = f"""
SELECT symbol, first(exchange ORDER BY as_of, {EXCHANGE_ORDER}) AS exchange, min(as_of) AS first_as_of,
       max(as_of) AS last_as_of, count(DISTINCT as_of) AS n_days
FROM {margins_sql(DAILY_WEEK_FEATURES, "exchange, symbol, as_of")} WHERE margin > 0 GROUP BY symbol"""

NEAR_MISS_WATCHLIST = f"""
SELECT exchange, row_number() OVER (PARTITION BY exchange ORDER BY margin DESC, symbol)::INTEGER AS watch_rank,
       symbol, margin
FROM {margins_sql(FULL_FEATURES)} WHERE margin <= 0 AND {IS_UNALERTED} QUALIFY watch_rank <= 20"""
