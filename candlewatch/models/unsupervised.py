"""Unsupervised analysis of the features: clustering market behavior and scoring anomalous weeks."""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from candlewatch.config import FEATURE_COLUMNS, SERIES_KEY
from candlewatch.models.training import repartition_deterministically

_MAX_KMEANS_ITERATIONS = 100
# Quartiles are estimated from a log-scale histogram in which each bin is 0.5% wider than the previous one.
_BIN_WIDTH = 0.005


def standardize_features(features: DataFrame) -> Column:
    """Return each row's features as an array of z-scores computed over ``features``. Constant features map to 0."""
    stat_exprs = (
        f"struct(avg({name}), stddev_samp({name}), min({name}) < max({name}))"
        for name in FEATURE_COLUMNS
    )
    z_score_exprs = (
        (
            f"({name} - {_sql_double(mean)}) / {_sql_double(stddev)}"
            if has_variance and 0 < stddev < math.inf
            else "0D"
        )
        for name, (mean, stddev, has_variance) in zip(
            FEATURE_COLUMNS, features.selectExpr(*stat_exprs).collect()[0]
        )
    )
    return expr(f"array({', '.join(z_score_exprs)})")


def clusters(features: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster the standardized series with k-means and compute each one's distance to its cluster centroid."""
    points_df = repartition_deterministically(
        features.select(*SERIES_KEY, standardize_features(features).alias("features")),
        SERIES_KEY,
    )
    # MLlib needs at least two distinct points. If all standardized points are equal, they are all zero.
    if points_df.filter("array_max(features) > 0 OR array_min(features) < 0").isEmpty():
        return points_df.selectExpr(*SERIES_KEY, "0 AS cluster_id", "0D AS distance")
    points_df = points_df.withColumn("vector", array_to_vector("features"))
    kmeans = KMeans(
        k=n_clusters,
        featuresCol="vector",
        predictionCol="cluster_id",
        maxIter=_MAX_KMEANS_ITERATIONS,
        seed=0,
    )
    clustered_df = kmeans.fit(points_df).transform(points_df)
    mean_sql = f"array({', '.join(f'avg(features[{index}])' for index in range(len(FEATURE_COLUMNS)))})"
    centroids = clustered_df.groupBy("cluster_id").agg(expr(mean_sql)).collect()
    centroid_sql = f"map({', '.join(f'{cluster}, {_sql_double_array(values)}' for cluster, values in centroids)})[cluster_id]"
    squared_distance_sql = f"aggregate(zip_with(features, {centroid_sql}, (x, y) -> (x - y) * (x - y)), 0D, (sum, square) -> sum + square)"
    return clustered_df.selectExpr(
        *SERIES_KEY, "cluster_id", f"sqrt({squared_distance_sql}) AS distance"
    )


def with_anomaly_score(features: DataFrame) -> DataFrame:
    """Add ``anomaly_score``: the mean log-scaled distance of the features from their medians.

    Distances are scaled by the interquartile range, which is robust to the outliers that pumps produce.
    """
    distance_exprs = (
        f"log1p(least(abs({name} - {_sql_double(median)}) / {_sql_double(q3 - q1 or 1.0)}, {sys.float_info.max}))"
        for name, q1, median, q3 in sorted(_compute_quartiles(features).collect())
    )
    return features.withColumn(
        "anomaly_score",
        expr(f"({' + '.join(distance_exprs) or '0D'}) / {len(FEATURE_COLUMNS)}"),
    )


def _compute_quartiles(features: DataFrame) -> DataFrame:
    """Estimate each feature's quartiles from a histogram, which unlike a quantile sketch is independent of row order."""
    unpivoted_df = features.unpivot([], list(FEATURE_COLUMNS), "feature", "value")
    bin_sql = f"if(value = 0, 0, sign(value) * exp(rint(ln(abs(value)) / {_BIN_WIDTH}) * {_BIN_WIDTH})) AS value"
    histogram_df = unpivoted_df.groupBy("feature", expr(bin_sql)).agg(
        expr("count(*) AS n")
    )
    cdf_sql = "sum(n) OVER (PARTITION BY feature ORDER BY value) / sum(n) OVER (PARTITION BY feature) AS share"
    quartile_exprs = (
        expr(f"min(value) FILTER (WHERE share >= {quantile})")
        for quantile in (0.25, 0.5, 0.75)
    )
    return histogram_df.selectExpr("*", cdf_sql).groupBy("feature").agg(*quartile_exprs)


def _sql_double(value: float) -> str:
    return f"double('{value!r}')"


def _sql_double_array(values: Sequence[float]) -> str:
    return f"array({', '.join(map(_sql_double, values))})"
