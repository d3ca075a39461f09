import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from candlewatch.llm import jobs, jobs_sql, vector_search
from candlewatch.llm.vector_search import (
    BLOCK_VALUES,
    compute_block_grid,
    find_nearest_vectors,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_stride, k):
    norms = np.sqrt(np.square(vectors).sum(axis=1))
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        neighbors = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbors[:k], 1)
        )


@pytest.mark.parametrize("block_values", [4_000, BLOCK_VALUES])
def test_knn_matches_brute_force_with_exact_and_near_duplicates(spark, block_values):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(9_000, 16)) * rng.lognormal(size=(9_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(size=(1_000, 16)) * 1e-4
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbors_df = find_nearest_vectors(
        vectors_df, col("vec_id") % 20 == 0, 5, block_values
    )
    assert sorted(neighbors_df.collect()) == list(brute_force_knn(vectors, 20, 5))


def test_knn_has_full_recall_on_sample_embeddings(spark, sample_tables):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                jobs.read_table(spark, sample_tables, "embeddings").collect()
            )
        ]
    )
    neighbors_df = jobs.nearest_embeddings(spark, sample_tables)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(neighbors_df.collect()) == list(brute_force_knn(vectors, 50, 5))


def test_knn_matches_reference_sql_on_sample_embeddings(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
        "embeddings"
    )
    sql_rows = sorted(connection.sql(jobs_sql.NEAREST_EMBEDDINGS).fetchall())
    expected = [(*ids, pytest.approx(score, abs=1e-12)) for *ids, score in sql_rows]
    assert (
        sorted(jobs.nearest_embeddings(spark, sample_tables).collect())
        == expected
        != []
    )


def test_block_grid_maximizes_block_size_unless_partitions_would_idle():
    assert compute_block_grid(
        3 * BLOCK_VALUES, 150 * BLOCK_VALUES + 1, n_partitions=200
    ) == (3, 151)
    assert compute_block_grid(
        3 * BLOCK_VALUES, 150 * BLOCK_VALUES, n_partitions=900
    ) == (3, 300)
    assert compute_block_grid(64, 3_200, n_partitions=200) == (1, 1)


@pytest.mark.parametrize("width", [64, 1_500])
def test_pruning_keeps_nearest_neighbors_and_drops_most_candidates(width):
    vectors = np.random.default_rng(0).normal(size=(2_000, width))
    tile = vector_search._Tile.of(
        pa.table({"id": np.arange(2_000), "vector": list(vectors)})
    )
    rows, columns = vector_search._prune_candidates(
        tile[::100], tile, np.full(20, -np.inf), 5
    )
    assert {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, 100, 5)
    } <= set(zip(100 * rows, columns))
    assert len(rows) < 0.06 * 20 * 2_000


def test_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (-2, [3e300, 4e300]),
        (1, [-1e-320, 0.0]),
        (None, [1.0, 0.0]),
        (2, [1.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
    ).selectExpr("*", "1 AS asks", "2 AS id")
    neighbors_df = find_nearest_vectors(vectors_df, ~col("vec_id").isin(-2, 1), 5)
    assert sorted(neighbors_df.collect()) == [
        (0, 1, -2, pytest.approx(0.6)),
        (0, 2, 1, -1.0),
    ]
    assert find_nearest_vectors(vectors_df.limit(0), lit(True), 5).collect() == []
