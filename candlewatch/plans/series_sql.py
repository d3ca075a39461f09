"""DuckDB SQL equivalents of the jobs in ``series`` that have exact results."""

from candlewatch.plans.shared_sql import (
    DAILY_WEEK_FEATURES,
    FEATURE_LIST,
    FULL_FEATURES,
    HISTORY,
    IS_TRACKED,
    LATEST_TS,
    SCREENED_FEATURES,
    WRITES,
    eligible_candles_sql,
    features,
    returns_sql,
    screened,
)

EXCLUDED_SERIES = f"""
SELECT exchange, symbol, count(*) AS n_candles, coalesce(sum(volume), 0) AS total_volume,
       total_volume = 0 AS is_dead, n_candles < 160 AS is_short
FROM {HISTORY} WHERE {IS_TRACKED} GROUP BY exchange, symbol HAVING is_dead OR is_short"""

REPAIR_ZERO_VOLUME = f"""
SELECT exchange, symbol, ts, volume, CASE WHEN volume = 0 THEN usual_volume ELSE volume END AS volume_filled,
       nullif(volume, 0) AS volume_masked
FROM {eligible_candles_sql(HISTORY)}"""

RETURNS_FULL = f"FROM {returns_sql(HISTORY, fill=True)}"
RETURNS_SCREENED = f"FROM {returns_sql(screened(HISTORY), fill=False)}"

FEATURES_FULL = f"SELECT * EXCLUDE (n_returns) FROM {FULL_FEATURES}"
FEATURES_SCREENED = f"SELECT * EXCLUDE (n_returns) FROM {SCREENED_FEATURES}"
FEATURES_AS_STORED = f"FROM {features(WRITES, fill=True, order='candle_id')}"

RETURNS_WITH_SERIES_STATS = f"""
WITH changes AS MATERIALIZED ({RETURNS_FULL}), described AS MATERIALIZED ({FEATURES_FULL})
FROM changes JOIN described USING (exchange, symbol)"""

ROLLING_WEEK_FEATURES = f"SELECT * EXCLUDE (n_returns) FROM {DAILY_WEEK_FEATURES}"
MODEL_INPUT_VECTORS = (
    f"SELECT exchange, symbol, [{FEATURE_LIST}] AS features FROM {FULL_FEATURES}"
)

_TWO_WEEKS = f"""(
SELECT *, ts > {LATEST_TS} - INTERVAL 168 HOUR AS recent FROM {HISTORY} WHERE ts > {LATEST_TS} - INTERVAL 336 HOUR)"""

FEATURE_DRIFT = f"""
WITH cells AS (
  FROM {features(_TWO_WEEKS, fill=True, keys="exchange, symbol, recent")} UNPIVOT (x FOR feature IN ({FEATURE_LIST}))
), steps AS (
  SELECT *, count(*) FILTER (recent) OVER below / count(*) FILTER (recent) OVER whole
            - count(*) FILTER (NOT recent) OVER below / count(*) FILTER (NOT recent) OVER whole AS gap
  FROM cells WINDOW whole AS (PARTITION BY exchange, feature), below AS (PARTITION BY exchange, feature ORDER BY x)
)
SELECT exchange, feature, count(*) FILTER (NOT recent) AS n_earlier, count(*) FILTER (recent) AS n_recent,
       avg(x) FILTER (NOT recent) AS mean_earlier, avg(x) FILTER (recent) AS mean_recent, max(abs(gap)) AS ks_distance
FROM steps GROUP BY ALL HAVING n_earlier > 0 AND n_recent > 0"""

CLIPPED_VOLUME_BASELINE = f"""
WITH RECURSIVE passes AS (
  SELECT exchange, symbol, list(volume) AS kept FROM {HISTORY} WHERE {IS_TRACKED} AND volume > 0 GROUP BY ALL
  UNION ALL
  SELECT exchange, symbol, [volume FOR volume IN kept IF volume <= bound]
  FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS bound FROM passes)
  WHERE list_max(kept) > bound AND list_max(kept) > list_min(kept)
)
SELECT exchange, symbol, arg_max(list_avg(kept), len(kept)) AS plain_mean,
       arg_min(list_avg(kept), len(kept)) AS baseline, min(len(kept)) AS n_kept,
       max(len(kept)) - min(len(kept)) AS n_removed
FROM passes GROUP BY ALL"""
