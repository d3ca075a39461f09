"""DuckDB SQL equivalents of the jobs in ``scoring`` that have exact results."""

from candlewatch.plans.shared_sql import (
    FEATURE_LIST,
    FULL_FEATURES,
    xgboost_probabilities_sql,
    margins_sql,
    tree_paths_sql,
)

SCORE_SERIES = f"""
SELECT exchange, symbol, margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS pumped
FROM {margins_sql(FULL_FEATURES)}"""

SCORE_WITH_EXTERNAL_MODEL = f"SELECT *, (probability > 0.5)::INTEGER AS pumped FROM {xgboost_probabilities_sql(FULL_FEATURES)}"

EXPLAIN_SCORES = f"""
WITH described AS MATERIALIZED {FULL_FEATURES}, credits AS (
  SELECT exchange, symbol, parent.feature, sum(node.weight - parent.weight) AS credit FROM {tree_paths_sql("described")}
  GROUP BY ALL
)
SELECT exchange, symbol, feature, feature_value, coalesce(credit, 0) AS contribution
FROM (FROM described UNPIVOT (feature_value FOR feature IN ({FEATURE_LIST})))
JOIN {margins_sql("described")} USING (exchange, symbol) LEFT JOIN credits USING (exchange, symbol, feature)
WHERE margin > 0"""

COMPARE_MODELS = f"""
SELECT exchange, symbol, max(margin) FILTER (model_name = 'current') AS current_margin,
       max(margin) FILTER (model_name = 'candidate') AS candidate_margin,
       ['neither', 'current_only', 'candidate_only', 'both'][
         1 + (current_margin > 0)::INTEGER + 2 * (candidate_margin > 0)::INTEGER] AS verdict
FROM {margins_sql(FULL_FEATURES, models="true")} GROUP BY exchange, symbol"""
