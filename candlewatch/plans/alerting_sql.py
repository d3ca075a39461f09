"""DuckDB reference queries for the plans in ``alerting``."""

from candlewatch.plans.shared_sql import EXCHANGE_ORDER, HISTORY, MEASURE_LIST

ALERT_FEED = """
SELECT alert_id, row_number() OVER (ORDER BY ts DESC, coin_name, alert_id) AS feed_rank,
       replace(coin_name, '/', '') AS pair, upper(exchange) AS exchange_label,
       strftime(ts, '%B %d, %Y at %I:%M %p') AS detected, exchange_label || ':' || pair AS ticker,
       concat_ws(' - ', pair, exchange_label, detected) AS headline
FROM stored_alerts"""

ALERT_FEED_EXPORT = f"""
SELECT feed_rank AS line_no, json_array(pair, exchange_label, detected)::VARCHAR AS line_text,
       pair, exchange_label, detected
FROM ({ALERT_FEED})"""

ALERT_ACTIVITY = f"""
WITH days AS (
  SELECT exchange, ts::DATE AS alert_date, count(*) FILTER (nth = 1) AS n_first, count(*) FILTER (nth > 1) AS n_repeated
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_name ORDER BY ts, {EXCHANGE_ORDER}, alert_id) AS nth
        FROM stored_alerts)
  GROUP BY ALL
)
SELECT *, (sum(n_first) OVER (PARTITION BY exchange ORDER BY alert_date))::BIGINT AS n_coins_to_date FROM days"""

ALERTS_WITH_CANDLES = f"""(
FROM (SELECT alert_id, exchange, coin_name AS symbol, ts AS detected_at FROM stored_alerts)
JOIN {HISTORY} USING (exchange, symbol)
WHERE ts > detected_at - INTERVAL 168 HOUR AND ts <= detected_at + INTERVAL 24 HOUR)"""

ALERT_CHART_CANDLES = f"""
SELECT alert_id, exchange, symbol, ts, floor(epoch(ts - detected_at) / 3600)::INTEGER AS offset_hours, {MEASURE_LIST}
FROM {ALERTS_WITH_CANDLES}"""

ALERT_OUTCOMES = f"""
WITH pump AS (
  FROM {ALERTS_WITH_CANDLES} WHERE ts <= detected_at AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY volume DESC, ts) = 1
)
SELECT alert_id, exchange, symbol, ts AS pump_ts, floor(epoch(detected_at - ts) / 3600)::INTEGER AS delay_hours,
       high / nullif(open, 0) - 1 AS rise,
       (SELECT min(low) FROM {HISTORY} WHERE exchange = pump.exchange AND symbol = pump.symbol
        AND ts > pump.ts AND ts <= pump.ts + INTERVAL 24 HOUR) / nullif(high, 0) - 1 AS dump
FROM pump"""
