"""Nearest-neighbor search by cosine similarity, using a block matrix join with int8 candidate pruning."""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from candlewatch.llm.frames import partition_count
from candlewatch.session import materialize

# Approximate limit on vector components per block. A task holds one query block and one candidate block.
BLOCK_VALUES = 1 << 23

# Candidates are split into blocks this small only to use partitions that would otherwise be idle.
_SMALL_BLOCK_VALUES = 1 << 20
_TILE_QUERIES = 256
_TILE_CANDIDATES = 4_096
_VALUE_BATCH_SIZE = 1 << 20
_ROW_BATCH_SIZE = 10_000
_MAX_QUANTIZED_VALUE = 127
# Covers single-precision rounding error in the estimates and their bounds.
_TOLERANCE = 1e-5

# Min-heap of (score, ~id). The id is bitwise inverted so that the smallest entry is the worst neighbor.
_Heap = list[tuple[float, int]]

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the ``k`` nearest other rows for each row of ``vectors`` (``vec_id``, ``embedding``) matching ``is_query``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double precision.
    Ties are broken by the smaller id.

    Each pair of query block and candidate block is compared in one task. Dot products of int8 codes estimate each
    similarity within a guaranteed error bound, and only pairs that could still reach the top k are scored exactly.
    Results are merged with heaps across tiles and then blocks. Pruning never drops a true neighbor, so recall is 1.

    Rows are excluded if their id is null, or their vector is null, empty, zero or has a null or non-finite
    component. Vectors of different dimensions are never neighbors. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("count must be at least 1")
    embedding_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast(embedding_type),
        is_query.alias("asks"),
    )
    is_finite = "forall(embedding, value -> nvl(abs(value) < double('inf'), false))"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value <> 0)"
    )
    points = materialize(
        valid_rows.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding"), F.max("asks").alias("asks")
        )
    )

    sizes = points.selectExpr(
        "sum(if(asks, size(embedding), 0))", "sum(size(embedding))"
    ).first()
    n_query_blocks, n_candidate_blocks = compute_block_grid(
        *(size or 1 for size in sizes),
        partition_count(points.sparkSession),
        block_values,
    )
    hash_sql = "pmod(xxhash64(vec_id), {})"
    replicate_sql = "explode(sequence(0L, {} - 1))"

    def group_by_block(
        df: DataFrame, query_sql: str, candidate_sql: str
    ) -> GroupedData:
        block_keys = (
            f"{query_sql.format(n_query_blocks)} AS asking",
            f"{candidate_sql.format(n_candidate_blocks)} AS offered",
        )
        keyed = df.selectExpr(
            *block_keys,
            "size(embedding) AS width",
            "vec_id AS id",
            "embedding AS vector",
        )
        return keyed.groupBy("asking", "offered", "width")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        heaps = (
            _search_block(queries, candidates, k)
            if len(queries) and len(candidates)
            else ()
        )
        return pa.Table.from_batches(_to_ranked_batches(heaps), _RESULT_SCHEMA)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        return _to_ranked_batches(
            (
                query_id,
                heapq.nlargest(
                    k, ((score, ~vec_id) for _, vec_id, score in query_matches)
                ),
            )
            for query_id, query_matches in groupby(matches, itemgetter(0))
        )

    schema = from_arrow_schema(_RESULT_SCHEMA)
    blocks = group_by_block(points.filter("asks"), hash_sql, replicate_sql).cogroup(
        group_by_block(points, replicate_sql, hash_sql)
    )
    block_matches = blocks.applyInArrow(search, schema).drop("rank")
    return (
        block_matches.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge, schema)
    )


def compute_block_grid(
    query_values: int,
    candidate_values: int,
    n_partitions: int,
    block_values: int = BLOCK_VALUES,
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks, given each side's total component count.

    Each side is shuffled once per block of the other side, so blocks are as large as a task can hold.
    """
    n_query_blocks = math.ceil(query_values / block_values)
    min_candidate_blocks = min(
        math.ceil(n_partitions / n_query_blocks),
        math.ceil(candidate_values / _SMALL_BLOCK_VALUES),
    )
    return n_query_blocks, max(
        math.ceil(candidate_values / block_values), min_candidate_blocks
    )


@dataclass(frozen=True)
class _Tile:
    """Quantized vectors. ``steps * codes`` approximates each unit vector, with a residual of norm ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Tile":
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(np.square(vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        steps = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - steps[:, None] * codes, axis=1).astype(
            np.float32
        )
        return cls(table["id"].to_numpy(), vectors, norms, codes, steps, errors)

    def __getitem__(self, rows: slice | np.ndarray) -> "_Tile":
        return _Tile(*(array[rows] for array in vars(self).values()))

    def first_copies(self, max_copies: int) -> "_Tile":
        """Keep the ``max_copies`` smallest ids among bitwise-equal vectors. The rest would lose every tie-break."""
        row_bytes = self.vectors.view(f"V{self.vectors.strides[0]}").ravel()
        return self[
            _top_k_per_group(
                np.unique(row_bytes, return_inverse=True)[1], (self.ids,), max_copies
            )
        ]


def _quantize_tiles(block: pa.Table, tile_size: int) -> Iterator[_Tile]:
    """Quantize ``tile_size`` rows at a time, so that working memory does not grow with the block."""
    return (
        _Tile.of(block.slice(start, tile_size))
        for start in range(0, len(block), tile_size)
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[int, _Heap]]:
    candidate_tiles = [
        tile.first_copies(k + 1)
        for tile in _quantize_tiles(candidates, _TILE_CANDIDATES)
    ]
    for query_tile in _quantize_tiles(queries, _TILE_QUERIES):
        heaps: list[_Heap] = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps],
                np.float32,
            )
            rows, columns = _prune_candidates(query_tile, candidate_tile, thresholds, k)
            scores = _cosine_similarities(query_tile, rows, candidate_tile, columns)
            ids = candidate_tile.ids[columns]
            top_k = _top_k_per_group(rows, (-scores, ids), k)
            for row, entry in zip(
                rows[top_k].tolist(),
                zip(scores[top_k].tolist(), (~ids[top_k]).tolist()),
            ):
                (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
                    heaps[row], entry
                )
        yield from zip(query_tile.ids.tolist(), heaps)


def _prune_candidates(
    queries: _Tile, candidates: _Tile, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose similarity upper bound exceeds a lower bound on the query's ``k``-th best score."""
    # BLAS has no integer matrix multiply, but floating point is exact as long as the sums fit in the mantissa.
    dtype = (
        np.float32
        if candidates.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 1 << 24
        else np.float64
    )
    estimates = (
        queries.codes.astype(dtype)
        @ candidates.codes.astype(dtype).T
        * queries.steps[:, None]
        * candidates.steps
    )
    estimates[queries.ids[:, None] == candidates.ids] = -np.inf
    # For unit vectors u and v with residuals e and f, Cauchy-Schwarz bounds the error by |e| + (1 + |e|) |f|.
    bounds = (queries.errors + _TOLERANCE)[:, None] + np.outer(
        1 + queries.errors, candidates.errors
    )
    if len(candidates.ids) >= k and np.isinf(thresholds).any():
        thresholds = np.maximum(
            thresholds, np.partition(estimates - bounds, -k, axis=1)[:, -k]
        )
    return np.nonzero(estimates + bounds > thresholds[:, None])


def _cosine_similarities(
    left: _Tile, rows: np.ndarray, right: _Tile, columns: np.ndarray
) -> np.ndarray:
    """Compute exact similarities, summing each pair separately so that equal vectors tie exactly across tiles."""
    dot_products = np.empty(len(rows))
    batch_size = max(_VALUE_BATCH_SIZE // left.vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            left.vectors[rows[batch]] * right.vectors[columns[batch]]
        ).sum(axis=1)
    return dot_products / (left.norms[rows] * right.norms[columns])


def _top_k_per_group(
    groups: np.ndarray, sort_keys: tuple[np.ndarray, ...], k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` elements of each group, ordered by ``sort_keys``."""
    indices = np.lexsort((*reversed(sort_keys), groups))
    sorted_groups = groups[indices]
    return indices[
        np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
        < k
    ]


def _to_ranked_batches(heaps: Iterable[tuple[int, _Heap]]) -> Iterator[pa.RecordBatch]:
    rows = (
        (query_id, rank, ~inverted_id, score)
        for query_id, heap in heaps
        for rank, (score, inverted_id) in enumerate(sorted(heap, reverse=True), 1)
    )
    for batch in batched(rows, _ROW_BATCH_SIZE):
        yield pa.record_batch(list(map(list, zip(*batch))), schema=_RESULT_SCHEMA)
