"""Jobs that train and evaluate classifiers on analyst-labelled weeks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from candlewatch.config import (
    CURRENT_MODEL,
    DAY_HOURS,
    FULL,
    SERIES_KEY,
    WEEK_HOURS,
    WINDOW,
)
from candlewatch.functions.market import exchange_rank
from candlewatch.functions.times import timestamp_literal
from candlewatch.models import evaluation, labels, training, trees, unsupervised
from candlewatch.models.training import DEFAULT_BOOSTING_PARAMS, BoostingParams
from candlewatch.operators import alerts
from candlewatch.operators.features import series_features
from candlewatch.operators.history import filter_trailing_window
from candlewatch.operators.weeks import window_features
from candlewatch.operators.windows import with_group_aggregates
from candlewatch.plans.detection import load_model, record_alerts
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import layouts
from candlewatch.sources.warehouse import Warehouse, LocationsLike

TRAINED_MODEL = "trained"


def labelled_features(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the training dataset: the latest label and twenty features for each labelled week."""
    return _build_labelled_features(Warehouse(spark, where))


def evaluate_models(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute the confusion matrix and ROC AUC on the labelled weeks for every model in the model table."""
    tables = Warehouse(spark, where)
    model_trees = tables.input(layouts.MODEL_TREES)
    scored = evaluation.with_margins(
        _build_labelled_features(tables), trees.load_models(model_trees)
    )
    metrics = evaluation.confusion_and_auc(evaluation.count_labels_by_margin(scored))
    all_model_metrics = (
        model_trees.select("model_name").distinct().join(metrics, "model_name", "left")
    )
    return all_model_metrics.fillna(
        0, ["true_pos", "false_pos", "false_neg", "true_neg"]
    )


def cutoff_curve(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Compute precision and recall at each margin, rounded to six decimals, to help choose an alert threshold."""
    tables = Warehouse(spark, where)
    scored = evaluation.with_margins(
        _build_labelled_features(tables), [load_model(tables, model_name)]
    )
    label_counts = evaluation.count_labels_by_margin(
        scored.withColumn("margin", F.round("margin", 6))
    )
    return evaluation.precision_and_recall(label_counts).drop("model_name")


def calibrate_scores(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Calibrate a model's margins to probabilities using the labels, and save the coefficients to ``calibrations``."""
    tables = Warehouse(spark, where)
    scored = evaluation.with_margins(
        _build_labelled_features(tables), [load_model(tables, model_name)]
    )
    scored = checkpoint(scored.select(*WINDOW, "pumped", "margin", "model_name"))
    slope, intercept = evaluation.fit_calibration(
        evaluation.count_labels_by_margin(scored)
    )
    calibrations = tables.snapshot(layouts.CALIBRATIONS)
    new_calibration = spark.sql(
        "SELECT :name AS model_name, :a AS a, :b AS b",
        {"name": model_name, "a": slope, "b": intercept},
    )
    calibrations.publish(
        calibrations.read()
        .filter(col("model_name") != model_name)
        .unionByName(new_calibration)
    )
    return scored.drop("model_name").withColumn(
        "probability", 1 / (1 + exp(-(slope * col("margin") + intercept)))
    )


def train_classifier(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = TRAINED_MODEL,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train boosted trees on three quarters of the symbols, save them to ``trained_model``, and score every window.

    The saved table follows the model table schema, so any detection job can use it.
    """
    tables = Warehouse(spark, where)
    windows = checkpoint(
        _build_labelled_features(tables).withColumn("held_out", labels.is_held_out())
    )
    model = _train_and_save(
        tables, windows.filter("NOT held_out"), model_name, boosting
    )
    scored = trees.score(windows.withColumnRenamed("pumped", "label"), model)
    prediction_expr = "int(probability > 0.5) AS predicted"
    return scored.selectExpr(
        *WINDOW, "held_out", "label AS pumped", "probability", prediction_expr
    )


def tune_classifier(
    spark: SparkSession,
    where: LocationsLike,
    *,
    depths: tuple[int, ...] = (2, 4, 6),
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Tune tree depth using cross-validation with folds grouped by symbol."""
    return training.cross_validate(
        checkpoint(_build_labelled_features(Warehouse(spark, where))), depths, boosting
    )


def retrain_and_detect(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_name: str = TRAINED_MODEL,
    run_time: datetime | None = None,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Retrain on the labelled weeks that ended at least a day ago, score the past week, and record new alerts."""
    tables = Warehouse(spark, where)
    run_time = run_time or tables.latest_time()
    recent_writes = tables.writes(run_time - timedelta(hours=WEEK_HOURS), run_time)
    label_cutoff = run_time - timedelta(hours=DAY_HOURS)
    model, past_week_features = run_concurrently(
        spark,
        lambda: _train_and_save(
            tables,
            checkpoint(_build_labelled_features(tables, until=label_cutoff)),
            model_name,
            boosting,
        ),
        lambda: checkpoint(
            series_features(
                filter_trailing_window(recent_writes, run_time, WEEK_HOURS), FULL
            )
        ),
    )
    series = alerts.with_alert_status(
        trees.score(past_week_features, model), tables.alerts()
    )
    series = series.withColumn(
        "rank", when(expr("probability > 0.5 AND NOT already_alerted"), exchange_rank())
    )
    series = with_group_aggregates(series, ["symbol"], {"best_rank": F.min("rank")})
    new_alert_expr = "coalesce(rank = best_rank, false) AS new_alert"
    result = checkpoint(
        series.selectExpr(*SERIES_KEY, "probability", "already_alerted", new_alert_expr)
    )
    record_alerts(tables, alerts.to_alerts(result.filter("new_alert"), run_time), FULL)
    return result


def unusual_weeks(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute an unsupervised anomaly score for each labelled week, as a cross-check independent of the labels."""
    windows = checkpoint(_build_labelled_features(Warehouse(spark, where)))
    return unsupervised.with_anomaly_score(windows).select(
        *WINDOW, "pumped", "anomaly_score"
    )


def _build_labelled_features(
    tables: Warehouse, until: datetime | None = None
) -> DataFrame:
    pump_labels = tables.input(layouts.PUMP_LABELS)
    if until:
        pump_labels = pump_labels.filter(col("as_of") <= timestamp_literal(until))
    return window_features(tables.writes(), labels.get_latest_labels(pump_labels))


def _train_and_save(
    tables: Warehouse, windows: DataFrame, name: str, boosting: BoostingParams
) -> trees.TreeModel:
    """Train and save a model, then reload it so that scoring uses the persisted version."""
    model_rows = training.train(windows, name, boosting).to_rows(tables.spark)
    return trees.load_models(
        tables.snapshot(layouts.TRAINED_MODEL).replace(model_rows), [name]
    )[0]
