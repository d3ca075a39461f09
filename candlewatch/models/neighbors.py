"""Approximate nearest-neighbor search using a join on k-means inverted lists (IVF).

Each point is assigned to its nearest centroid's list, and each query probes the lists of its nearest centroids.
The number of probes is calibrated on sample queries that probe every list. Spark groups points and queries
by list, and salts large or hot lists so that each task compares a bounded number of both.
"""

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    lit,
    pandas_udf,
    pmod,
    xxhash64,
)

from candlewatch.config import EXCHANGES, SERIES_KEY
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.operators.windows import top_n_per_group
from candlewatch.session import checkpoint
from candlewatch.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_RECALL = 0.97

# Sample sizes: points per centroid for k-means, and queries for measuring recall.
_SAMPLES_PER_LIST = 64
_TRIAL_QUERIES = 512
_KMEANS_ITERATIONS = 3

_ROWS_PER_TASK = 4_096
_PAIR_BATCH_SIZE = 1 << 18
# Relative tolerance on distance thresholds, to allow for rounding error in matrix products.
_TOLERANCE = 1e-12

_NEIGHBOR_KEY = ("neighbor_exchange", "neighbor_symbol")
_PAIR_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in (*SERIES_KEY, *_NEIGHBOR_KEY)),
        "distance double",
        "list long",
    ]
)


def nearest(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    list_size: int = 256,
) -> DataFrame:
    """For each series in ``queries``, find ``count`` approximate nearest neighbors in ``points`` with another symbol.

    Both inputs have an exchange, a symbol and a ``vector``. The fraction of results that are true nearest neighbors
    is roughly ``recall`` or higher. Distances are exact, and ties are broken by neighbor exchange, then symbol.
    There is one list per ``list_size`` points, capped at the square root of the point count. Only the centroids
    are collected to the driver, and they take just 16 MB even for ten billion series.
    """
    # Cap duplicate vectors, since only the first few can ever be returned as neighbors.
    points = checkpoint(
        top_n_per_group(
            points.select(*SERIES_KEY, "vector"),
            ["vector"],
            SERIES_KEY,
            count + len(EXCHANGES),
            "copy",
        )
    )
    queries = checkpoint(queries.select(*SERIES_KEY, "vector"))
    n_points = points.count()
    if n_points == 0:
        return _rank_neighbors(
            files.empty(points.sparkSession, _PAIR_SCHEMA), count
        ).drop("list")
    centroids = _fit_centers(
        points, n_points, min(math.ceil(n_points / list_size), math.isqrt(n_points))
    )
    points = checkpoint(points.withColumn("list", _nearest_lists(centroids, 1)[0]))
    list_sizes = dict(points.groupBy("list").count().collect())

    def search(query_df: DataFrame) -> DataFrame:
        return _rank_neighbors(
            _search_lists(query_df.withColumn("list", explode("lists")), points, count),
            count,
        )

    sample = queries.orderBy(xxhash64(*SERIES_KEY)).limit(_TRIAL_QUERIES)
    sample = checkpoint(
        sample.withColumn(
            "lists", _nearest_lists(centroids, len(list_sizes), list_sizes)
        )
    )
    probe_ranks = (
        search(sample)
        .join(sample, list(SERIES_KEY))
        .selectExpr("array_position(lists, list) AS place")
    )
    required_probes = (
        probe_ranks.selectExpr(
            f"percentile_disc({recall}) WITHIN GROUP (ORDER BY place)"
        ).first()[0]
        or 0
    )
    # No list is empty, so this many probes always cover enough series with other symbols.
    n_probes = min(max(int(required_probes), count + len(EXCHANGES)), len(list_sizes))
    return search(
        checkpoint(
            queries.withColumn("lists", _nearest_lists(centroids, n_probes, list_sizes))
        )
    ).drop("list")


def _fit_centers(points: DataFrame, n_points: int, n_lists: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm on a sample of the points. They are only used to assign rows to lists."""
    key_hash = xxhash64(*SERIES_KEY)
    centroids = np.array(
        [
            vector
            for (vector,) in points.orderBy(key_hash).select("vector").take(n_lists)
        ]
    )
    sample = points.filter(pmod(key_hash, lit(n_points)) < _SAMPLES_PER_LIST * n_lists)
    mean = array(*(avg(col("vector")[dim]) for dim in range(centroids.shape[1])))
    for _ in range(_KMEANS_ITERATIONS):
        assigned = sample.withColumn("list", _nearest_lists(centroids, 1)[0])
        for list_id, centroid in assigned.groupBy("list").agg(mean).collect():
            centroids[list_id] = centroid
    return centroids


def _nearest_lists(
    centroids: np.ndarray, count: int, candidate_ids: Iterable[int] | None = None
) -> Column:
    """Return the list ids of the ``count`` centroids nearest to each row's vector, nearest first."""
    list_ids = (
        np.arange(len(centroids))
        if candidate_ids is None
        else np.array(sorted(candidate_ids))
    )
    # Center on the median to preserve precision for typical points, even with extreme outliers.
    origin = np.median(centroids, axis=0)
    centered = centroids[list_ids] - origin

    @pandas_udf("array<long>")
    def find_lists(vectors: pd.Series) -> pd.Series:
        squared_norms = np.square(centered).sum(axis=1)
        blocks = np.array_split(
            np.stack(vectors) - origin,
            math.ceil(len(vectors) * len(list_ids) / _PAIR_BATCH_SIZE),
        )
        ranked = [
            list_ids[
                np.argsort(squared_norms - 2 * block @ centered.T, kind="stable")[
                    :, :count
                ]
            ]
            for block in blocks
        ]
        return pd.Series(list(np.concatenate(ranked)))

    return find_lists("vector")


def _search_lists(probes: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """Find the nearest points in each probed list, cogrouping every batch of probes with every slice of points."""

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("list").agg(
            expr(f"ceil(count(*) / {_ROWS_PER_TASK}) AS {alias}")
        )

    split_counts = checkpoint_with_size(
        count_splits(probes, "n_batches").join(count_splits(points, "n_slices"), "list")
    )
    hash_sql = "pmod(xxhash64(symbol, exchange), {})"
    replicate_sql = "explode(sequence(0, {} - 1))"

    def group_by_block(df: DataFrame, batch_sql: str, slice_sql: str) -> GroupedData:
        block_keys = (
            "list",
            f"{batch_sql.format('n_batches')} AS batch",
            f"{slice_sql.format('n_slices')} AS piece",
        )
        keyed = df.join(split_counts.join_side(), "list").selectExpr(
            *block_keys, *SERIES_KEY, "vector"
        )
        return keyed.toDF(*keyed.columns).groupBy("list", "batch", "piece")

    blocks = group_by_block(probes, hash_sql, replicate_sql).cogroup(
        group_by_block(points, replicate_sql, hash_sql)
    )
    return blocks.applyInPandas(
        lambda query_pdf, point_pdf: pd.concat(
            _find_nearest_points(query_pdf, point_pdf, count)
        ),
        _PAIR_SCHEMA,
    )


def _find_nearest_points(
    queries: pd.DataFrame, points: pd.DataFrame, count: int
) -> Iterator[pd.DataFrame]:
    """Shortlist each query's nearest points, including ties, with a matrix product, then compute exact distances."""
    if queries.empty or points.empty:
        yield pd.DataFrame()
        return
    points = points.sort_values(list(SERIES_KEY))
    point_vectors = np.stack(points["vector"])
    origin = np.median(point_vectors, axis=0)
    squared_norms = np.square(point_vectors - origin).sum(axis=1)
    symbol_codes, symbols = pd.factorize(points["symbol"])
    kth = min(count, len(points)) - 1
    batch_size = max(_PAIR_BATCH_SIZE // len(points), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries.iloc[start : start + batch_size]
        query_vectors = np.stack(batch["vector"])
        scale = np.square(query_vectors - origin).sum(axis=1)[:, None] + squared_norms
        approx_sq_dist = (
            scale - 2 * (query_vectors - origin) @ (point_vectors - origin).T
        )
        approx_sq_dist[
            symbols.get_indexer(batch["symbol"])[:, None] == symbol_codes
        ] = np.inf
        thresholds = np.partition(approx_sq_dist + _TOLERANCE * scale, kth, axis=1)[
            :, kth
        ]
        query_idx, point_idx = np.nonzero(
            np.isfinite(approx_sq_dist)
            & (approx_sq_dist - _TOLERANCE * scale <= thresholds[:, None])
        )
        pair_keys = np.hstack(
            (
                batch[list(SERIES_KEY)].to_numpy()[query_idx],
                points[list(SERIES_KEY)].to_numpy()[point_idx],
            )
        )
        pairs = pd.DataFrame(pair_keys, columns=[*SERIES_KEY, *_NEIGHBOR_KEY])
        pairs = pairs.assign(
            distance=np.linalg.norm(
                query_vectors[query_idx] - point_vectors[point_idx], axis=1
            ),
            list=points["list"].iloc[0],
        )
        yield pairs.sort_values("distance", kind="stable").groupby(
            list(SERIES_KEY)
        ).head(count)


def _rank_neighbors(pairs: DataFrame, count: int) -> DataFrame:
    ranked = top_n_per_group(
        pairs, SERIES_KEY, ("distance", *_NEIGHBOR_KEY), count, "neighbor_rank"
    )
    return ranked.select(
        *SERIES_KEY, "neighbor_rank", *_NEIGHBOR_KEY, "distance", "list"
    )
