"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"

# Maximum bytes of text sent to a Python worker per Arrow batch.
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_PARTITION = 128 << 20
_HOT_GROUPS_PER_PARTITION = 4


def document_key() -> Column:
    """Build a join key from a document's id and text hash. It is safe even if ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text()).alias("text_hash")
    )


def text(column: str = "text") -> Column:
    """Return a document's text, converting null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``, so other input columns cannot conflict with an operator's own."""
    return docs_df.select(document_key().alias("key"), text().alias("text"))


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``key`` and the full input as a ``row`` struct. Selecting ``row.*`` restores the input columns."""
    return docs_df.select(document_key().alias("key"), struct("*").alias("row"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Full documents fill batches up to Spark's much larger default, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def partition_count(spark: SparkSession, n_bytes: float = 0) -> int:
    """Return the session's shuffle partition count, raised if ``n_bytes`` would exceed the target partition size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / _BYTES_PER_PARTITION),
    )


def join_skewed_groups(df: DataFrame, groups_df: DataFrame, *keys: str) -> DataFrame:
    """Join ``df`` on skewed keys to ``groups_df``, which has one row per group with its size in ``n_rows``.

    A fixed number of the largest groups is broadcast to avoid shuffling their rows. No remaining group
    can then exceed a quarter of the average partition size. Both inputs are read twice.
    """
    n_hot = _HOT_GROUPS_PER_PARTITION * partition_count(df.sparkSession)
    hot_groups_df = broadcast(groups_df.orderBy(desc("n_rows"), *keys).limit(n_hot))
    non_skewed_df = df.join(hot_groups_df.select(*keys), list(keys), "left_anti").join(
        groups_df, list(keys)
    )
    return non_skewed_df.unionByName(df.join(hot_groups_df, list(keys))).drop("n_rows")
