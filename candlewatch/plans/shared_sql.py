"""Subqueries shared by the jobs' DuckDB queries, written for readability rather than performance."""

from candlewatch.config import FEATURE_COLUMNS, OHLCV_COLUMNS, RETURN_COLUMNS

_SERIES_KEY = "exchange, symbol"
MEASURE_LIST = ", ".join(OHLCV_COLUMNS)
FEATURE_LIST = ", ".join(FEATURE_COLUMNS)

IS_TRACKED = "exchange IN ('mexc', 'kucoin')"
IS_SPIKE = "coalesce(high >= 2 * low AND volume * (high + low) / 2 > 10000, false)"
EXCHANGE_ORDER = "exchange <> 'mexc', exchange <> 'kucoin', exchange"
IS_UNALERTED = "symbol NOT IN (SELECT coin_name FROM stored_alerts)"
LATEST_TS = "(SELECT max(ts) FROM stored_candles)"

WRITES = f"""(
SELECT candle_id, exchange, coin_name AS symbol, ts, stored_at,
       {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in OHLCV_COLUMNS)}
FROM stored_candles)"""

HISTORY = f"""(
SELECT * FROM {WRITES} QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY candle_id) = 1)"""

PARSED_RESPONSES = """(
WITH documents AS (
  SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM fetch_responses
), arrays AS (
  SELECT *, [json_extract(element, '$[*]') FOR element IN json_extract(document, '$[*]')] AS candles FROM documents
)
SELECT *, CASE
  WHEN coalesce(payload, '') = '' THEN 'no_body'
  WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
  WHEN len([c FOR c IN candles IF len(c) IS DISTINCT FROM 6]) > 0 THEN 'bad_width'
  WHEN len([v FOR v IN flatten(candles) IF json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                                           OR NOT isfinite(try_cast(v AS DOUBLE))]) > 0
    OR len([ms FOR ms IN [try_cast(c[1] AS DOUBLE) FOR c IN candles]
            IF (ms = floor(ms) AND ms BETWEEN 0 AND 253402300799999) IS NOT TRUE]) > 0 THEN 'bad_value'
  END AS fault
FROM arrays)"""

IS_USABLE = "attempt BETWEEN 0 AND 4 AND error IS NULL AND fault IS NULL"


def unnest_candles_sql(responses: str) -> str:
    """Build SQL that unnests parsed responses into one row per candle."""
    return f"""(
SELECT exchange, symbol, response_id, since, n_candles, place, epoch_ms(candle[1]::DOUBLE::BIGINT) AS ts,
       {", ".join(f"candle[{n}]::DOUBLE AS {name}" for n, name in enumerate(OHLCV_COLUMNS, start=2))}
FROM (SELECT *, unnest(candles) AS candle, generate_subscripts(candles, 1) AS place FROM {responses}))"""


def fetched_candles_sql(condition: str, order_by: str) -> str:
    """Build SQL for requested candles, deduplicated, from each request's first usable response matching ``condition``."""
    responses = f"""(
SELECT * FROM {PARSED_RESPONSES} WHERE {IS_USABLE} AND ends_with(symbol, '/USDT') AND {condition}
QUALIFY row_number() OVER (PARTITION BY run_id, exchange, symbol ORDER BY {order_by}) = 1)"""
    return f"""(
SELECT exchange, symbol, ts, {MEASURE_LIST}, response_id
FROM (SELECT * FROM {unnest_candles_sql(responses)} WHERE ts >= since
      QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY ts, place) <= n_candles)
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, ts ORDER BY response_id, place) = 1)"""


def peaks(
    candles: str, partition_by: str = "symbol", ties: str = f"ts, {EXCHANGE_ORDER}"
) -> str:
    """Build SQL for the highest-volume candle in each ``partition_by`` group."""
    return f"""(
SELECT * FROM {candles} WHERE volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY volume DESC, {ties}) = 1)"""


def screened(
    candles: str,
    partition_by: str = "symbol",
    ties: str = f"ts, {EXCHANGE_ORDER}",
    tracked: str = IS_TRACKED,
) -> str:
    """Build SQL that filters candles to the tracked series containing a volume peak that qualifies as a spike."""
    return f"""(
WITH unscreened AS MATERIALIZED (FROM {candles})
SELECT * FROM unscreened
SEMI JOIN (FROM {peaks("unscreened", partition_by, ties)} WHERE {IS_SPIKE} AND {tracked}) USING (exchange, {partition_by}))"""


def eligible_candles_sql(
    candles: str, keys: str = _SERIES_KEY, tracked: str = IS_TRACKED
) -> str:
    """Build SQL that keeps tracked series with enough candles and non-zero volume, adding their mean non-zero volume."""
    return f"""(
SELECT *, avg(nullif(volume, 0)) OVER series AS usual_volume FROM {candles} WHERE {tracked}
WINDOW series AS (PARTITION BY {keys})
QUALIFY count(*) OVER series >= 160 AND sum(volume) OVER series <> 0)"""


def returns_sql(
    candles: str,
    fill: bool,
    keys: str = _SERIES_KEY,
    order: str = "ts",
    tracked: str = IS_TRACKED,
) -> str:
    """Build SQL for the finite returns of eligible series, optionally imputing zero volumes and forward-filling nulls."""
    window = f"WINDOW series AS (PARTITION BY {keys} ORDER BY {order})"
    subquery = f"""(
SELECT * REPLACE (CASE WHEN volume = 0 THEN {"usual_volume" if fill else "NULL"} ELSE volume END AS volume)
FROM {eligible_candles_sql(candles, keys, tracked)})"""
    if fill:
        fill_exprs = ", ".join(
            f"last_value({name} IGNORE NULLS) OVER series AS {name}"
            for name in OHLCV_COLUMNS
        )
        subquery = f"(SELECT * REPLACE ({fill_exprs}) FROM {subquery} {window})"
    return_exprs = ", ".join(
        f"{name} / nullif(lag({name}) OVER series, 0) - 1 AS r_{name}"
        for name in OHLCV_COLUMNS
    )
    all_finite = " AND ".join(f"isfinite({name})" for name in RETURN_COLUMNS)
    return f"(SELECT {keys}, ts, {return_exprs} FROM {subquery} {window} QUALIFY {all_finite})"


def features(
    candles: str,
    fill: bool,
    keys: str = _SERIES_KEY,
    order: str = "ts",
    tracked: str = IS_TRACKED,
) -> str:
    """Build SQL for the return count and the 20 features of each series with at least two returns."""
    agg_functions = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    agg_exprs = ", ".join(
        f"{agg_functions[name.split('_')[0]]}(r_{name.split('_')[1]}) AS {name}"
        for name in FEATURE_COLUMNS
    )
    return f"""(
SELECT {keys}, count(*) AS n_returns, {agg_exprs} FROM {returns_sql(candles, fill, keys, order, tracked)}
GROUP BY {keys} HAVING count(*) >= 2)"""


def tree_paths_sql(
    feature_rows: str, keys: str = _SERIES_KEY, models: str = "model_name = 'current'"
) -> str:
    """Build SQL for each row's decision path through each tree, listing every visited node with its parent."""
    value = f"CASE node.feature {' '.join(f'WHEN {name!r} THEN {name}' for name in FEATURE_COLUMNS)} END"
    is_below_threshold = (
        f"coalesce(try_cast({value} AS FLOAT) < node.threshold, {value} < 0)"
    )
    return f"""(
WITH RECURSIVE inputs AS MATERIALIZED (FROM {feature_rows}), walk AS (
  SELECT {keys}, model_name, tree_id, nodes[1] AS node, nodes[0] AS parent FROM inputs, model_trees WHERE {models}
  UNION ALL
  SELECT {keys}, model_name, tree_id, nodes[1 + CASE WHEN {is_below_threshold} THEN node.yes_pos ELSE node.no_pos END], node
  FROM walk JOIN inputs USING ({keys}) JOIN model_trees USING (model_name, tree_id) WHERE node.feature IS NOT NULL
)
FROM walk)"""


def margins_sql(
    feature_rows: str, keys: str = _SERIES_KEY, models: str = "model_name = 'current'"
) -> str:
    """Build SQL for each row's margin (sum of leaf weights) per model."""
    return f"""(
SELECT {keys}, model_name, sum(node.weight) AS margin FROM {tree_paths_sql(feature_rows, keys, models)}
WHERE node.feature IS NULL GROUP BY ALL)"""


def xgboost_probabilities_sql(feature_rows: str) -> str:
    """Build SQL that predicts each series' probability directly from the active XGBoost model's JSON arrays."""
    value = "inputs[splits[place] + 1]"
    return f"""(
WITH RECURSIVE learner AS (
  SELECT content::JSON -> 'learner' AS learner FROM model_files WHERE file_name = 'classifier.json'
), trees AS (
  SELECT (tree -> 'left_children')::INT[] AS lefts, (tree -> 'right_children')::INT[] AS rights,
         (tree -> 'split_indices')::INT[] AS splits, (tree -> 'split_conditions')::FLOAT[] AS conditions
  FROM (SELECT unnest(json_extract(learner, '$.gradient_booster.model.trees[*]')) AS tree FROM learner)
), walk AS (
  SELECT exchange, symbol, [{FEATURE_LIST}] AS inputs, trees.*, 1 AS place FROM {feature_rows}, trees
  UNION ALL
  SELECT * REPLACE (1 + if(coalesce(try_cast({value} AS FLOAT) < conditions[place], {value} < 0),
                           lefts[place], rights[place]) AS place)
  FROM walk WHERE lefts[place] >= 0
), base AS (
  SELECT (learner -> 'learner_model_param' ->> 'base_score')::DOUBLE AS base FROM learner
)
SELECT exchange, symbol, 1 / (1 + exp(-ln(base / (1 - base)) - sum(conditions[place]::DOUBLE))) AS probability
FROM walk, base WHERE lefts[place] < 0 GROUP BY exchange, symbol, base)"""


FULL_FEATURES = features(HISTORY, fill=True)
SCREENED_FEATURES = features(screened(HISTORY), fill=False)

_MIDNIGHTS = """(
SELECT unnest(generate_series(date_trunc('day', min(ts)), max(ts), INTERVAL 1 DAY)) AS as_of FROM stored_candles)"""
_IN_WEEK = "ts > as_of - INTERVAL 168 HOUR AND ts <= as_of"

DAILY_WEEK_FEATURES = features(
    f"(FROM {HISTORY}, {_MIDNIGHTS} WHERE {_IN_WEEK})",
    fill=True,
    keys="exchange, symbol, as_of",
)

LABELLED_WINDOW_COLUMNS = "exchange, symbol, as_of, pumped"
_LABELS = f"""(
SELECT {LABELLED_WINDOW_COLUMNS} FROM pump_labels WHERE pumped IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, as_of ORDER BY label_id DESC) = 1)"""

LABELLED_WEEK_FEATURES = features(
    f"(FROM {HISTORY} JOIN {_LABELS} USING (exchange, symbol) WHERE {_IN_WEEK})",
    fill=True,
    keys=LABELLED_WINDOW_COLUMNS,
)
