"""DuckDB queries for the expected output of each stream after it has processed all its input."""

from candlewatch.plans.alerting_sql import ALERTS_WITH_CANDLES
from candlewatch.plans.shared_sql import (
    EXCHANGE_ORDER,
    HISTORY,
    IS_SPIKE,
    IS_TRACKED,
    IS_UNALERTED,
    MEASURE_LIST,
    PARSED_RESPONSES,
    WRITES,
    features,
    fetched_candles_sql,
    margins_sql,
    screened,
)

STREAM_CANDLE_HISTORY = f"""
SELECT exchange, symbol, ts, {MEASURE_LIST}, candle_id, stored_at > ts + INTERVAL 2 HOUR AS is_late FROM {HISTORY}"""

STREAM_RESPONSE_INGEST = f"FROM {fetched_candles_sql(IS_TRACKED, 'response_id')}"

_HISTORY_AT_EACH_HOUR = f"""(
FROM {WRITES}, (SELECT DISTINCT date_trunc('hour', stored_at) AS judged FROM stored_candles)
WHERE stored_at < judged + INTERVAL 1 HOUR AND symbol IN (SELECT symbol FROM {WRITES} WHERE {IS_SPIKE})
QUALIFY row_number() OVER (PARTITION BY judged, exchange, symbol, ts ORDER BY candle_id) = 1)"""
_SERIES_AT_HOUR = "exchange, symbol, judged"
_FEATURES_AT_EACH_HOUR = features(
    screened(_HISTORY_AT_EACH_HOUR, "symbol, judged"), fill=False, keys=_SERIES_AT_HOUR
)

STREAM_DETECT = f"""
SELECT symbol, arg_min(exchange, judged) AS exchange, min(judged) AS detected_at
FROM {margins_sql(_FEATURES_AT_EACH_HOUR, _SERIES_AT_HOUR)} WHERE margin > 0 AND {IS_UNALERTED} GROUP BY symbol"""

STREAM_FIRST_ALERTS = f"""
SELECT coin_name AS symbol, exchange, ts AS detected_at, alert_id FROM stored_alerts
QUALIFY row_number() OVER (PARTITION BY coin_name ORDER BY ts, {EXCHANGE_ORDER}, alert_id) = 1"""

STREAM_PEAK_SCREEN = f"""
SELECT candle_id, symbol, exchange, ts, volume, {IS_SPIKE} AS passes
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY volume DESC, ts, {EXCHANGE_ORDER}) AS place
      FROM {HISTORY} WHERE volume IS NOT NULL)
QUALIFY place = min(place) OVER (PARTITION BY symbol ORDER BY candle_id)"""

STREAM_SERIES_READINESS = f"""
SELECT exchange, symbol, candle_id, stored_at AS ready_at, n_candles
FROM (SELECT *, count(*) OVER so_far AS n_candles, sum(volume) OVER so_far AS total_volume
      FROM {HISTORY} WHERE {IS_TRACKED} WINDOW so_far AS (PARTITION BY exchange, symbol ORDER BY candle_id))
WHERE n_candles >= 160 AND total_volume <> 0
QUALIFY row_number() OVER (PARTITION BY exchange, symbol ORDER BY candle_id) = 1"""

STREAM_WEEK_TOTALS = f"""
SELECT exchange, symbol, date_trunc('day', ts) + to_days(ahead::INTEGER) AS week_end, count(*) AS n_candles,
       sum(volume) AS total_volume, max(high) AS top_high, min(low) AS bottom_low
FROM {HISTORY}, generate_series(1, 7) days(ahead) WHERE {IS_TRACKED} GROUP BY ALL"""

STREAM_ARRIVAL_LAG = """
SELECT exchange, date_trunc('hour', ts) AS hour_start, count(*) AS n_writes,
       count(*) FILTER (stored_at < ts + INTERVAL 1 HOUR) AS n_open,
       count(*) FILTER (stored_at > ts + INTERVAL 2 HOUR) AS n_late,
       floor(max(epoch(stored_at - ts)))::BIGINT AS max_lag_seconds
FROM stored_candles GROUP BY ALL"""

STREAM_FAILED_REQUESTS = f"""
SELECT run_id, exchange, symbol FROM {PARSED_RESPONSES}
WHERE attempt BETWEEN 0 AND 4 AND (error IS NOT NULL OR fault IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT attempt) = 5"""

STREAM_ALERT_FOLLOWUP = f"""
SELECT alert_id, exchange, symbol, detected_at, ts, low, close, volume FROM {ALERTS_WITH_CANDLES}
WHERE ts > detected_at"""
