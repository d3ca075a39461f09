"""Jobs that import models and score every eligible series under the full profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length

from candlewatch.config import CURRENT_MODEL, CURRENT_MODEL_FILE, FULL, SERIES_KEY
from candlewatch.models import external, neighbors, trees, unsupervised, xgboost_json
from candlewatch.operators.alerts import with_alert_status
from candlewatch.operators.features import series_features
from candlewatch.operators.skew import Transform
from candlewatch.session import checkpoint, run_concurrently
from candlewatch.sources import files, layouts
from candlewatch.sources.warehouse import Warehouse, LocationsLike


def score_series(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Return the margin, probability and label of every eligible series using a model from the model table."""
    features, (model,) = _load_features_and_models(Warehouse(spark, where), model_name)
    return trees.score(features, model).select(
        *SERIES_KEY, "margin", "probability", "pumped"
    )


def score_with_external_model(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_file: str = CURRENT_MODEL_FILE,
    model_path: str | None = None,
) -> DataFrame:
    """Return the probability and label of every eligible series using a user-supplied serialized classifier.

    Loads the XGBoost JSON, ONNX or pickle file at ``model_path`` if given, otherwise ``model_file`` from ``model_files``.
    """
    tables = Warehouse(spark, where)
    classify = load_external_classifier(tables, model_file, model_path)
    return classify(_compute_features(tables)).select(
        *SERIES_KEY, "probability", "pumped"
    )


def import_xgboost_model(
    spark: SparkSession,
    where: LocationsLike,
    *,
    model_path: str,
    model_name: str = CURRENT_MODEL,
    stop_at_best: bool = True,
) -> DataFrame:
    """Import an XGBoost JSON file into the model table ``imported_model``, which any detection job can use."""
    content = files.read_small_file(spark, model_path, external.MAX_MODEL_BYTES)
    model = xgboost_json.read_model(content, model_name, stop_at_best)
    return (
        Warehouse(spark, where)
        .snapshot(layouts.IMPORTED_MODEL)
        .replace(model.to_rows(spark))
    )


def explain_scores(
    spark: SparkSession, where: LocationsLike, *, model_name: str = CURRENT_MODEL
) -> DataFrame:
    """Compute each feature's contribution to the margin of every flagged series."""
    features, (model,) = _load_features_and_models(Warehouse(spark, where), model_name)
    return trees.compute_contributions(
        trees.filter_flagged(features, model), model, SERIES_KEY
    )


def compare_models(
    spark: SparkSession,
    where: LocationsLike,
    *,
    current: str = CURRENT_MODEL,
    candidate: str = "candidate",
) -> DataFrame:
    """Compare a candidate model with the current one and report which series would change label."""
    features, (current_model, candidate_model) = _load_features_and_models(
        Warehouse(spark, where), current, candidate
    )
    margins = current_model.margin().alias(
        "current_margin"
    ), candidate_model.margin().alias("candidate_margin")
    verdict = """CASE WHEN current_margin > 0 AND candidate_margin > 0 THEN 'both'
                      WHEN current_margin > 0 THEN 'current_only'
                      WHEN candidate_margin > 0 THEN 'candidate_only'
                      ELSE 'neither' END"""
    return features.select(*SERIES_KEY, *margins).withColumn("verdict", expr(verdict))


def similar_series(
    spark: SparkSession,
    where: LocationsLike,
    *,
    count: int = 5,
    recall: float = neighbors.TARGET_RECALL,
) -> DataFrame:
    """Find the nearest neighbors of alerted symbols among other symbols' series, using standardized features.

    The search is approximate and expands until it reaches ``recall``, the target fraction of true nearest neighbors.
    """
    tables = Warehouse(spark, where)
    features = checkpoint(_compute_features(tables))
    vectors = features.select(
        *SERIES_KEY, unsupervised.standardize_features(features).alias("vector")
    )
    alerted = with_alert_status(vectors, tables.alerts()).filter("already_alerted")
    return neighbors.nearest(alerted, vectors, count, recall)


def cluster_series(
    spark: SparkSession, where: LocationsLike, *, count: int = 8
) -> DataFrame:
    """Cluster series by market behavior so that analysts can review similar ones together."""
    return unsupervised.clusters(
        checkpoint(_compute_features(Warehouse(spark, where))), count
    )


def load_external_classifier(
    tables: Warehouse, model_file: str, model_path: str | None
) -> Transform:
    """Load a classifier from ``model_path`` if given, otherwise ``model_files``. Raises ``ModelError`` if missing or unreadable."""
    if model_path:
        if not files.glob_paths(tables.spark, model_path):
            raise trees.ModelError(f"the classifier {model_path} is missing")
        content = files.read_small_file(
            tables.spark, model_path, external.MAX_MODEL_BYTES
        )
        return external.load_classifier(model_path, content)
    matching_files = tables.input(layouts.MODEL_FILES).filter(
        col("file_name") == model_file
    )
    rows = matching_files.filter(
        octet_length("content") <= external.MAX_MODEL_BYTES
    ).take(2)
    if len(rows) != 1:
        raise trees.ModelError(
            f"the classifier {model_file} is missing from model_files, too large or there twice"
        )
    return external.load_classifier(model_file, rows[0].content.encode())


def _compute_features(tables: Warehouse) -> DataFrame:
    return series_features(tables.writes(), FULL)


def _load_features_and_models(
    tables: Warehouse, *model_names: str
) -> tuple[DataFrame, list[trees.TreeModel]]:
    features, models = run_concurrently(
        tables.spark,
        lambda: _compute_features(tables),
        lambda: trees.load_models(tables.input(layouts.MODEL_TREES), model_names),
    )
    return features, models
