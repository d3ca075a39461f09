"""Train gradient-boosted trees with MLlib and convert them to a ``TreeModel`` for detection."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from candlewatch.config import FEATURE_COLUMNS, WINDOW
from candlewatch.models.labels import NUM_FOLDS, fold
from candlewatch.models.trees import Node, TreeModel
from candlewatch.session import checkpoint, run_concurrently, new_temp_path

_ROWS_PER_PARTITION = 20_000
_MAX_PARTITIONS = 8_192


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Labels are noisy, so the defaults use a few shallow trees."""

    n_trees: int = 10
    max_depth: int = 3
    step_size: float = 0.1
    min_leaf_rows: int = 5


DEFAULT_BOOSTING_PARAMS = BoostingParams()


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition, sort and checkpoint ``df`` so that its partitioning and row order depend only on the data.

    MLlib samples by partition and row position, so its seeded algorithms need this to be reproducible.
    """
    num_partitions = min(
        max(math.ceil(df.count() / _ROWS_PER_PARTITION), 1), _MAX_PARTITIONS
    )
    return checkpoint(df.repartition(num_partitions, *keys).sortWithinPartitions(*keys))


def train(
    labelled_df: DataFrame, name: str, params: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> TreeModel:
    """Fit a model to labelled windows. If the input is empty, the model predicts a probability of 0.5 for every row."""
    gbt_model = _fit(_prepare_training_data(labelled_df), params)
    return TreeModel(
        name,
        (
            _extract_trees(labelled_df.sparkSession, gbt_model)
            if gbt_model
            else [[Node.leaf(0.0)]]
        ),
    )


def cross_validate(
    labelled_df: DataFrame,
    depths: Sequence[int],
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Return out-of-fold probabilities per window and depth. ``chosen`` marks the depth with the lowest Brier score."""
    examples_df = _prepare_training_data(labelled_df).withColumn("fold", fold())

    def predict_out_of_fold(depth: int, holdout_fold: int) -> DataFrame:
        gbt_model = _fit(
            examples_df.filter(f"fold <> {holdout_fold}"),
            replace(params, max_depth=depth),
        )
        holdout_df = examples_df.filter(f"fold = {holdout_fold}")
        if gbt_model is None:
            holdout_df = holdout_df.withColumn("probability", lit(0.5))
        else:
            holdout_df = gbt_model.transform(holdout_df).withColumn(
                "probability", vector_to_array("probability")[1]
            )
        return holdout_df.selectExpr(
            *WINDOW, f"{depth} AS max_depth", "fold", "pumped", "probability"
        )

    trials = (
        partial(predict_out_of_fold, depth, holdout_fold)
        for depth, holdout_fold in product(depths, range(NUM_FOLDS))
    )
    predictions_df = checkpoint(
        reduce(DataFrame.union, run_concurrently(labelled_df.sparkSession, *trials))
    )
    brier_scores = (
        predictions_df.groupBy("max_depth")
        .agg(expr("avg(pow(probability - pumped, 2))"))
        .collect()
    )
    best_score = min((score for _, score in brier_scores), default=0.0)
    best_depth = min(
        (
            depth
            for depth, score in brier_scores
            if math.isclose(score, best_score, rel_tol=1e-12)
        ),
        default=depths[0],
    )
    return predictions_df.withColumn("chosen", col("max_depth") == best_depth)


def _prepare_training_data(labelled_df: DataFrame) -> DataFrame:
    """Assemble feature vectors in float32 to match scoring. Values are clamped because MLlib rejects infinities."""
    float32_max = float(np.finfo(np.float32).max)
    clamped_exprs = (
        f"float(least(greatest({name}, {-float32_max}), {float32_max}))"
        for name in FEATURE_COLUMNS
    )
    feature_vector = array_to_vector(expr(f"array({', '.join(clamped_exprs)})"))
    return repartition_deterministically(
        labelled_df.select(*WINDOW, "pumped", feature_vector.alias("features")), WINDOW
    )


def _fit(train_df: DataFrame, params: BoostingParams) -> GBTClassificationModel | None:
    if train_df.isEmpty():
        return None
    return GBTClassifier(
        labelCol="pumped",
        maxIter=params.n_trees,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        minInstancesPerNode=params.min_leaf_rows,
        seed=0,
    ).fit(train_df)


def _extract_trees(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[list[Node]]:
    """Read the trees from MLlib's saved format, which numbers nodes in preorder. ``BoostingParams`` bounds their size."""
    model_path = new_temp_path(spark)
    gbt_model.save(model_path)
    # MLlib's probability is the logistic function of twice its weighted sum.
    scales = [2 * weight for weight in gbt_model.treeWeights]
    trees = defaultdict(list)
    for tree_id, node_data in sorted(
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id].append(_convert_node(node_data, scales[tree_id]))
    return list(trees.values())


def _convert_node(node_data: Row, scale: float) -> Node:
    weight = scale * node_data.prediction
    if node_data.leftChild < 0:
        return Node.leaf(weight)
    threshold = _least_float32_above(node_data.split.leftCategoriesOrThreshold[0])
    return Node(
        FEATURE_COLUMNS[node_data.split.featureIndex],
        threshold,
        node_data.leftChild,
        node_data.rightChild,
        weight,
    )


def _least_float32_above(bound: float) -> float:
    """Return the smallest float32 above ``bound``. MLlib branches left on ``<=``, whereas a ``Node`` uses ``<``."""
    nearest = np.float32(bound)
    return float(
        nearest if float(nearest) > bound else np.nextafter(nearest, np.float32("inf"))
    )
