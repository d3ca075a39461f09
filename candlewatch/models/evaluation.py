"""Evaluate model margins against labels.

All metrics are computed from *label counts*: per model and distinct margin, the number of windows labelled 1
(``positives``) and 0 (``negatives``). This handles tied margins as a group and avoids comparing windows pairwise.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from candlewatch.models.trees import TreeModel
from candlewatch.operators.skew import range_partition
from candlewatch.operators.windows import with_running_sums, with_group_aggregates
from candlewatch.session import checkpoint

_MODEL_KEY = ["model_name"]
_MAX_NEWTON_STEPS = 200
_STEP_TOLERANCE = 1e-9


def with_margins(labelled: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Explode each row into one row per model, adding ``model_name`` and ``margin``."""
    margins = (
        struct(lit(model.name).alias("model_name"), model.margin().alias("margin"))
        for model in models
    )
    return labelled.select("*", inline(array(*margins)))


def count_labels_by_margin(scored: DataFrame) -> DataFrame:
    """Count the positive and negative labels per model and distinct margin."""
    counts = expr("count_if(pumped = 1) AS positives"), expr(
        "count_if(pumped = 0) AS negatives"
    )
    return scored.groupBy(*_MODEL_KEY, "margin").agg(*counts)


def confusion_and_auc(label_counts: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix at a cutoff of 0 and its exact ROC AUC, counting ties as one half."""
    concordant_pairs = "sum(negatives * (hits - positives / 2))"
    total_pairs = "double(sum(positives)) * sum(negatives)"
    return (
        _with_cumulative_counts(label_counts)
        .groupBy(*_MODEL_KEY)
        .agg(
            expr("sum(if(margin > 0, positives, 0)) AS true_pos"),
            expr("sum(if(margin > 0, negatives, 0)) AS false_pos"),
            expr("sum(if(margin > 0, 0, positives)) AS false_neg"),
            expr("sum(if(margin > 0, 0, negatives)) AS true_neg"),
            expr(f"try_divide({concordant_pairs}, {total_pairs}) AS auc"),
        )
    )


def precision_and_recall(label_counts: DataFrame) -> DataFrame:
    """Compute each model's precision-recall curve, using every distinct margin as an inclusive ``cutoff``."""
    curve = with_group_aggregates(
        _with_cumulative_counts(label_counts),
        _MODEL_KEY,
        {"all_hits": F.sum("positives")},
    )
    return curve.selectExpr(
        *_MODEL_KEY,
        "margin AS cutoff",
        "flags AS n_flagged",
        "hits AS n_hits",
        "hits / flags AS precision_at",
        "try_divide(hits, all_hits) AS recall_at",
    )


def fit_calibration(label_counts: DataFrame) -> tuple[float, float]:
    """Fit ``a`` and ``b`` in ``1 / (1 + exp(-(a * margin + b)))`` by minimizing log loss plus ``(a^2 + b^2) / 2``.

    The L2 penalty keeps the problem strictly convex, even with separable labels or empty input. It is solved by
    Newton's method with one aggregation per step, halving any step that increases the loss.
    """
    label_counts = checkpoint(label_counts)
    params = np.zeros(2)
    loss, step = _newton_step(label_counts, params)
    for _ in range(_MAX_NEWTON_STEPS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            a, b = params + step
            return float(a), float(b)
        next_loss, next_step = _newton_step(label_counts, params + step)
        if next_loss <= loss * (1 + 1e-12):
            params = params + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise ArithmeticError("the calibration did not converge")


def _with_cumulative_counts(label_counts: DataFrame) -> DataFrame:
    """Add the number of windows (``flags``) and of positive windows (``hits``) at or above each margin."""
    partitioned = range_partition(
        label_counts.withColumn("descent", expr("-margin")), *_MODEL_KEY, "descent"
    )
    sum_exprs = {"flags": expr("positives + negatives"), "hits": col("positives")}
    return with_running_sums(partitioned, _MODEL_KEY, "descent", sum_exprs)


def _newton_step(
    label_counts: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray]:
    df = label_counts.selectExpr(
        "*",
        f"{params[0]:.17e} * margin + {params[1]:.17e} AS z",
        "positives + negatives AS n",
    )
    df = df.selectExpr("*", "1 / (1 + exp(-z)) AS p")
    terms = (
        "n * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z",
        "(n * p - positives) * margin",
        "n * p - positives",
        "n * p * (1 - p) * margin * margin",
        "n * p * (1 - p) * margin",
        "n * p * (1 - p)",
    )
    loss, grad_a, grad_b, hess_aa, hess_ab, hess_bb = df.selectExpr(
        *(f"coalesce(sum({t}), 0)" for t in terms)
    ).collect()[0]
    gradient = np.array([grad_a, grad_b]) + params
    hessian = np.array([[hess_aa, hess_ab], [hess_ab, hess_bb]]) + np.eye(2)
    return loss + params @ params / 2, -np.linalg.solve(hessian, gradient)
