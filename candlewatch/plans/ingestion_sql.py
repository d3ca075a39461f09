"""DuckDB SQL equivalents of the jobs in ``ingestion``."""

from candlewatch.config import OHLCV_COLUMNS
from candlewatch.plans.shared_sql import (
    HISTORY,
    IS_TRACKED,
    IS_USABLE,
    PARSED_RESPONSES,
    fetched_candles_sql,
    unnest_candles_sql,
)

_WAS_LISTED = "(exchange, symbol) IN (SELECT (exchange, symbol) FROM market_listings)"

_EXPECTED_REQUESTS = f"""(
SELECT DISTINCT runs.*, exchange, symbol FROM fetch_runs runs, market_listings listed
WHERE {IS_TRACKED} AND ends_with(symbol, '/USDT') AND loaded_at = (
  SELECT max(loaded_at) FROM market_listings WHERE exchange = listed.exchange AND loaded_at <= runs.started_at))"""


def ingested_candles_sql(exchange_filter: str) -> str:
    """Build a query for fetched candles missing from the history, on exchanges matching ``exchange_filter``."""
    return f"""
FROM {fetched_candles_sql(f"{exchange_filter} AND {_WAS_LISTED}", "attempt, response_id")}
ANTI JOIN {HISTORY} USING (exchange, symbol, ts)"""


INGEST_CANDLES = ingested_candles_sql(IS_TRACKED)

BACKFILL_CANDLES = f"""
FROM {fetched_candles_sql(f"n_candles > 1 AND len(candles) >= n_candles AND {_WAS_LISTED}", "attempt, response_id")}
ANTI JOIN {HISTORY} USING (exchange, symbol, ts)"""

MALFORMED_RESPONSES = f"""
SELECT response_id, run_id, exchange, symbol, fault AS reason FROM {PARSED_RESPONSES}
WHERE error IS NULL AND fault IS NOT NULL"""

TRACKED_MARKETS = f"""
WITH latest AS (
  SELECT DISTINCT exchange, symbol FROM market_listings WHERE {IS_TRACKED}
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY exchange) AND ends_with(symbol, '/USDT')
)
SELECT exchange, symbol, count(*) OVER (PARTITION BY symbol) = 2 AS on_both, first_listed
FROM latest JOIN (SELECT exchange, symbol, min(loaded_at) AS first_listed FROM market_listings GROUP BY ALL)
USING (exchange, symbol)"""

LISTING_CHANGES = """
WITH steps AS (
  SELECT *, lag(loaded_at) OVER (PARTITION BY exchange ORDER BY loaded_at) AS previous_at
  FROM (SELECT DISTINCT exchange, loaded_at FROM market_listings) QUALIFY previous_at IS NOT NULL
), later AS (
  SELECT exchange, symbol, loaded_at, previous_at FROM steps JOIN market_listings USING (exchange, loaded_at)
), earlier AS (
  SELECT steps.exchange, symbol, steps.loaded_at, previous_at
  FROM steps JOIN market_listings listed ON listed.exchange = steps.exchange AND listed.loaded_at = previous_at
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)"""

FETCH_REQUEST_PLAN = f"""
SELECT run_id, exchange, symbol, epoch_ms(since) AS since_ms, strftime(since, '%Y-%m-%d %H:%M:%S') AS since_text,
       strftime(started_at, '%Y-%m-%d %H:%M:%S') AS started_text, n_candles
FROM (SELECT *, CASE WHEN from_date IS NULL THEN date_trunc('hour', started_at)
                     ELSE try_strptime(from_date, '%Y-%m-%d %H:%M:%S') END AS since FROM {_EXPECTED_REQUESTS})
WHERE from_date IS NULL OR from_date = since_text"""

REQUEST_OUTCOMES = f"""
SELECT run_id, exchange, symbol, count(*) AS n_attempts,
       first(response_id ORDER BY attempt, response_id) FILTER ({IS_USABLE}) AS accepted_id,
       min(attempt) FILTER ({IS_USABLE}) AS accepted_attempt,
       first(len(candles)::INTEGER ORDER BY attempt, response_id) FILTER ({IS_USABLE}) AS n_received,
       first(response_id ORDER BY attempt, response_id)
         FILTER ({IS_USABLE} AND len(candles) >= n_candles) AS complete_id
FROM {PARSED_RESPONSES} GROUP BY ALL"""

MISSING_SYMBOLS = f"""
SELECT run_id, exchange, symbol, count(response_id) AS n_attempts,
       CASE WHEN n_attempts = 0 THEN 'never_asked' ELSE 'all_failed' END AS reason
FROM {_EXPECTED_REQUESTS} LEFT JOIN {PARSED_RESPONSES} USING (run_id, exchange, symbol)
GROUP BY run_id, exchange, symbol HAVING count(*) FILTER ({IS_USABLE}) = 0"""

FETCH_ERRORS = """
WITH attempts AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, exchange) AS n_responses,
         bool_or(error IS NULL) OVER (PARTITION BY run_id, exchange, symbol) AS recovered
  FROM (SELECT DISTINCT * FROM fetch_responses)
)
SELECT run_id, exchange, split_part(error, ':', 1) AS error_type, count(*) AS n_errors,
       count(DISTINCT symbol) AS n_symbols, count(DISTINCT symbol) FILTER (recovered) AS n_recovered,
       count(*) / max(n_responses) AS error_share
FROM attempts WHERE error IS NOT NULL GROUP BY ALL"""

RECONCILE_RESPONSES = f"""
WITH fetched AS (
  FROM {unnest_candles_sql(f"(FROM {PARSED_RESPONSES} WHERE error IS NULL AND fault IS NULL)")}
  QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY response_id DESC, place DESC) = 1
)
SELECT exchange, symbol, ts, CASE WHEN candle_id IS NULL THEN 'missing' ELSE 'differs' END AS finding, response_id,
       fetched.volume AS fetched_volume, history.volume AS stored_volume
FROM fetched LEFT JOIN {HISTORY} history USING (exchange, symbol, ts)
WHERE candle_id IS NULL OR {" OR ".join(f"fetched.{name} IS DISTINCT FROM history.{name}" for name in OHLCV_COLUMNS)}"""
