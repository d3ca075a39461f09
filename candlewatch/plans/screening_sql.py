"""DuckDB SQL equivalents of the jobs in ``screening``."""

from candlewatch.plans.shared_sql import (
    EXCHANGE_ORDER,
    HISTORY,
    IS_SPIKE,
    IS_TRACKED,
    IS_UNALERTED,
    MEASURE_LIST,
    peaks,
    screened,
)

_PEAKS = peaks(HISTORY)
_SPIKES = f"(FROM {HISTORY} WHERE {IS_TRACKED} AND {IS_SPIKE})"

PEAK_VOLUME_CANDLES = f"""
SELECT symbol, exchange, ts, high, low, volume, (high + low) / 2 AS mid_price, volume * mid_price AS notional,
       (high >= 2 * low) IS TRUE AS is_wide, (notional > 10000) IS TRUE AS is_liquid, is_wide AND is_liquid AS passes
FROM {_PEAKS}"""

SCREENED_CANDLES = (
    f"SELECT exchange, symbol, ts, {MEASURE_LIST} FROM {screened(HISTORY)}"
)

SCREEN_THRESHOLD_SWEEP = f"""
WITH limits AS (
  FROM unnest([1.25, 1.5, 2, 3, 5]::DOUBLE[]) ratios(min_ratio),
       unnest([0, 1000, 10000, 100000]::BIGINT[]) notionals(min_notional)
), tracked AS (SELECT *, NOT {IS_UNALERTED} AS alerted FROM {_PEAKS} WHERE {IS_TRACKED})
SELECT min_ratio, min_notional, count(symbol) AS n_passing, count(*) FILTER (alerted) AS n_alerted
FROM limits LEFT JOIN tracked ON high >= min_ratio * low AND volume * (high + low) / 2 > min_notional GROUP BY ALL"""

MISSED_SPIKES = f"""
SELECT exchange, symbol, ts, volume * (high + low) / 2 AS notional, peak_exchange, peak_ts,
       CASE WHEN exchange <> peak_exchange THEN 'peak_elsewhere' ELSE 'peak_fails' END AS reason
FROM {_SPIKES}
JOIN (SELECT symbol, exchange AS peak_exchange, ts AS peak_ts, {IS_SPIKE} AS passes FROM {_PEAKS}) USING (symbol)
WHERE NOT (exchange = peak_exchange AND passes)"""

CROSS_EXCHANGE_CHECK = f"""
SELECT peak.symbol, peak.exchange, peak.ts, count(peer.ts) AS n_peers,
       count(*) FILTER (peer.high >= 2 * peer.low) AS n_wide_peers,
       max(peer.high) AS peer_high, sum(peer.volume) AS peer_volume
FROM (FROM {_PEAKS} WHERE {IS_SPIKE}) peak
LEFT JOIN {HISTORY} peer ON peer.symbol = peak.symbol AND peer.ts = peak.ts AND peer.exchange <> peak.exchange
GROUP BY ALL"""

SPIKE_GROUPS = f"""
WITH RECURSIVE spikes AS MATERIALIZED {_SPIKES},
links AS (SELECT DISTINCT a.symbol AS member, b.symbol AS other FROM spikes a JOIN spikes b USING (exchange, ts)),
reach AS (SELECT symbol, symbol AS member FROM spikes UNION SELECT symbol, other FROM reach JOIN links USING (member))
FROM (SELECT symbol, count(*) AS n_spikes FROM spikes GROUP BY ALL)
JOIN (SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY ALL) USING (symbol)"""

REPEAT_SPIKE_EPISODES = f"""
WITH RECURSIVE spikes AS MATERIALIZED {_SPIKES}, starts AS (
  SELECT symbol, 1 AS episode_no, min(ts) AS started_at FROM spikes GROUP BY symbol
  UNION ALL
  SELECT symbol, episode_no + 1, min(ts) FROM starts JOIN spikes USING (symbol)
  WHERE ts >= started_at + INTERVAL 168 HOUR GROUP BY symbol, episode_no
)
SELECT symbol, episode_no, first(exchange ORDER BY ts, {EXCHANGE_ORDER}) AS exchange, started_at,
       max(ts) AS last_spike_at, count(*) AS n_spikes
FROM starts JOIN spikes USING (symbol) WHERE ts >= started_at AND ts < started_at + INTERVAL 168 HOUR
GROUP BY symbol, episode_no, started_at"""
