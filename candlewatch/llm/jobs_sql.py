"""DuckDB queries for the corpus jobs that can be expressed entirely in SQL."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
      AND list_bool_or([value <> 0 FOR value IN embedding])
), points AS (
    SELECT *, sqrt(list_sum([value * value FOR value IN vector])) AS norm FROM usable
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           list_dot_product(asking.vector, offered.vector) / (asking.norm * offered.norm) AS score
    FROM points asking JOIN points offered ON len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 50 = 0 AND asking.vec_id <> offered.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
