"""DuckDB SQL equivalents of the jobs in ``learning`` that have exact results."""

from candlewatch.plans.shared_sql import (
    LABELLED_WEEK_FEATURES,
    LABELLED_WINDOW_COLUMNS,
    margins_sql,
)

LABELLED_FEATURES = f"SELECT * EXCLUDE (n_returns) FROM {LABELLED_WEEK_FEATURES}"

EVALUATE_MODELS = f"""
WITH scored AS MATERIALIZED {margins_sql(LABELLED_WEEK_FEATURES, LABELLED_WINDOW_COLUMNS, models="true")}, pairs AS (
  SELECT model_name, avg((sign(pump.margin - calm.margin) + 1) / 2) AS auc
  FROM scored pump JOIN scored calm USING (model_name) WHERE pump.pumped = 1 AND calm.pumped = 0 GROUP BY ALL
)
SELECT model_name, count(*) FILTER (margin > 0 AND pumped = 1) AS true_pos,
       count(*) FILTER (margin > 0 AND pumped = 0) AS false_pos,
       count(*) FILTER (margin <= 0 AND pumped = 1) AS false_neg,
       count(*) FILTER (margin <= 0 AND pumped = 0) AS true_neg, auc
FROM (SELECT DISTINCT model_name FROM model_trees)
LEFT JOIN scored USING (model_name) LEFT JOIN pairs USING (model_name) GROUP BY ALL"""

CUTOFF_CURVE = f"""
SELECT DISTINCT cutoff, count(*) OVER above AS n_flagged, count(*) FILTER (pumped = 1) OVER above AS n_hits,
       n_hits / n_flagged AS precision_at, n_hits / nullif(count(*) FILTER (pumped = 1) OVER (), 0) AS recall_at
FROM (SELECT round(margin, 6) AS cutoff, pumped FROM {margins_sql(LABELLED_WEEK_FEATURES, LABELLED_WINDOW_COLUMNS)})
WINDOW above AS (ORDER BY cutoff DESC)"""
