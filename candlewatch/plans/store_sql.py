"""DuckDB queries equivalent to the jobs in ``store``."""

from candlewatch.config import OHLCV_COLUMNS
from candlewatch.plans.shared_sql import HISTORY, LATEST_TS, MEASURE_LIST, WRITES

CANDLE_HISTORY = (
    f"SELECT exchange, symbol, ts, {MEASURE_LIST}, candle_id FROM {HISTORY}"
)

_TEXT_FIELDS = {
    "object_id": '_id."$oid"',
    "exchange": "exchange",
    "symbol": "coinName",
    "written": 'timestamp."$date"',
}
_TEXTS = ", ".join(
    f"CASE WHEN json_type(document, '$.{path}') = 'VARCHAR' THEN document ->> '$.{path}' END AS {name}"
    for name, path in _TEXT_FIELDS.items()
)
_NUMBERS = ", ".join(
    f"""CASE WHEN json_type(document, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             AND isfinite(try_cast(document ->> '{name}' AS DOUBLE))
        THEN (document ->> '{name}')::DOUBLE END AS {name}""" for name in OHLCV_COLUMNS
)

IMPORT_CANDLE_EXPORTS = f"""
WITH documents AS (SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text END AS document FROM candle_exports),
fields AS (SELECT line_id, {_TEXTS}, {_NUMBERS} FROM documents),
timed AS (SELECT *, try_strptime(written, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ']) AS ts FROM fields)
SELECT exchange, symbol, ts, {MEASURE_LIST}, object_id, line_id FROM timed
WHERE object_id IS NOT NULL AND exchange IS NOT NULL AND symbol IS NOT NULL
  AND written IN (strftime(ts, '%Y-%m-%dT%H:%M:%SZ'), strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'))
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY object_id, line_id) = 1"""

UPSERT_OPEN_CANDLES = f"""
SELECT exchange, symbol, ts, {MEASURE_LIST}, candle_id, stored_at >= ts + INTERVAL 1 HOUR AS is_closed,
       candle_id > min(candle_id) OVER (PARTITION BY exchange, symbol, ts) AS replaced
FROM {WRITES}
QUALIFY row_number() OVER (
  PARTITION BY exchange, symbol, ts ORDER BY CASE WHEN is_closed THEN candle_id END NULLS LAST, candle_id DESC) = 1"""

EXPIRE_OLD_CANDLES = f"""
SELECT exchange, ts::DATE AS candle_date, count(*) FILTER (is_live) AS n_live,
       count(*) FILTER (NOT is_live) AS n_archived
FROM (SELECT *, ts > {LATEST_TS} - INTERVAL 168 HOUR AS is_live FROM stored_candles) GROUP BY ALL"""

INVALID_CANDLES = f"""
SELECT candle_id, exchange, symbol, ts,
       {" OR ".join(f"{name} IS NULL" for name in OHLCV_COLUMNS)} AS no_value,
       (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0) IS TRUE AS bad_price,
       (volume < 0) IS TRUE AS bad_volume,
       (high < open OR high < low OR high < close OR low > open OR low > close) IS TRUE AS bad_range,
       ts <> date_trunc('hour', ts) AS off_hour
FROM {WRITES} WHERE no_value OR bad_price OR bad_volume OR bad_range OR off_hour"""

NARROW_CANDLES = f"""
SELECT exchange, symbol, ts, {", ".join(f"try_cast({name} AS FLOAT) AS {name}" for name in OHLCV_COLUMNS)} FROM {HISTORY}"""

CANDLE_RANGE = f"""
SELECT exchange, symbol, ts, row_number() OVER (PARTITION BY exchange, symbol ORDER BY ts)::INTEGER AS candle_no,
       {MEASURE_LIST}
FROM {HISTORY} WHERE ts >= TIMESTAMP '2024-07-28' QUALIFY candle_no <= 168"""

DAILY_CANDLES = f"""
SELECT exchange, symbol, ts::DATE AS candle_date, first(open ORDER BY ts) FILTER (open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY ts) FILTER (close IS NOT NULL) AS close,
       sum(volume) AS volume, count(*) AS n_candles
FROM {HISTORY} GROUP BY ALL"""

REPEATED_CANDLES = f"""
SELECT exchange, symbol, ts, count(*) AS n_writes, count(DISTINCT [{MEASURE_LIST}]) AS n_versions,
       min(candle_id) AS first_id, max(candle_id) AS last_id,
       first(volume ORDER BY candle_id) AS first_volume, last(volume ORDER BY candle_id) AS last_volume
FROM {WRITES} GROUP BY ALL HAVING count(*) > 1"""

SYMBOL_ROW_COUNTS = f"""
WITH written AS (
  SELECT symbol, count(*) AS writes, count(DISTINCT (exchange, ts)) AS candles, count(DISTINCT exchange) AS exchanges
  FROM {WRITES} GROUP BY ALL
), alerted AS (SELECT coin_name AS symbol, count(*) AS alerts FROM stored_alerts GROUP BY ALL)
SELECT symbol, coalesce(writes, 0) AS n_writes, coalesce(candles, 0) AS n_candles,
       coalesce(exchanges, 0) AS n_exchanges,
       n_writes / (SELECT nullif(count(*), 0) FROM stored_candles) AS write_share, coalesce(alerts, 0) AS n_alerts
FROM written FULL JOIN alerted USING (symbol)"""

SERIES_GAPS = f"""
WITH covered AS (SELECT exchange, symbol, date_trunc('hour', ts) AS start FROM {WRITES}),
uncovered AS (
  SELECT exchange, symbol, unnest(generate_series(min(start), {LATEST_TS}, INTERVAL 1 HOUR)) AS start
  FROM covered GROUP BY exchange, symbol
  EXCEPT FROM covered
), runs AS (
  SELECT *, start - to_hours(row_number() OVER (PARTITION BY exchange, symbol ORDER BY start)) AS run FROM uncovered
)
SELECT exchange, symbol, min(start) AS since, count(*) AS n_candles,
       max(start) = date_trunc('hour', {LATEST_TS}) AS still_open
FROM runs GROUP BY exchange, symbol, run"""

HOURLY_COVERAGE = f"""
WITH hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_start
  FROM stored_candles
), grid AS (
  SELECT *, (SELECT max(loaded_at) FROM market_listings
             WHERE exchange = tracked.exchange AND loaded_at < hour_start + INTERVAL 1 HOUR) AS loaded_at
  FROM hours, (VALUES ('mexc'), ('kucoin')) tracked(exchange)
), listed AS (SELECT DISTINCT * FROM market_listings WHERE ends_with(symbol, '/USDT')),
written AS (SELECT DISTINCT exchange, symbol, date_trunc('hour', ts) AS hour_start, true AS covered FROM {WRITES})
SELECT exchange, hour_start, count(symbol) AS n_listed, count(covered) AS n_covered,
       n_covered / nullif(n_listed, 0) AS coverage
FROM grid LEFT JOIN listed USING (exchange, loaded_at) LEFT JOIN written USING (exchange, symbol, hour_start)
GROUP BY exchange, hour_start"""
