"""Group near-duplicate documents by SimHash fingerprint, using pigeonhole blocking to find candidate pairs."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
)

from candlewatch.llm.batches import slice_text_batches
from candlewatch.llm.frames import (
    KEY_SCHEMA,
    join_skewed_groups,
    select_keyed_rows,
    select_keyed_texts,
    limit_arrow_batch_size,
)
from candlewatch.operators.components import connected_components
from candlewatch.operators.joins import checkpoint_with_size
from candlewatch.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets with more distinct fingerprints than this are split further instead of being sent to a single task.
BUCKET_SIZE = 2_048

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000
_BUCKET_KEY = ["mask", "bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, and the smallest id in its group as ``component_id``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are grouped like any other. Duplicate rows are
    preserved. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    grouped_df = _assign_groups(docs, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group, choosing one with the smallest id.

    Texts are shuffled only if the measured size of the ids to remove is too large to broadcast.
    """
    key_counts_df = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("key", expr("key = keeper AS kept"))
        .count()
    )
    duplicate_keys = checkpoint_with_size(
        key_counts_df.filter("NOT kept OR count > 1").drop("count")
    )
    deduplicated_df = select_keyed_rows(docs).join(
        duplicate_keys.join_side(), "key", "left_anti"
    )
    keys_to_restore = checkpoint_with_size(duplicate_keys.rows.filter("kept"))
    if keys_to_restore.n_rows:
        deduplicated_df = deduplicated_df.union(
            select_keyed_rows(docs)
            .join(keys_to_restore.join_side(), "key", "left_semi")
            .dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints, with the same connectivity as all near-duplicate pairs.

    Bits are assigned round-robin to ``max_distance + 1`` blocks, so any pair within ``max_distance`` matches on
    at least one block and shares that block's bucket. The same holds for the remaining bits of an oversized
    bucket, so it is split repeatedly until small enough. This bounds task size for both large corpora and large
    near-duplicate clusters without losing connectivity. Each bucket emits at most one edge per member.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "bucket_size must be at least 2 to the power of max_distance, which cannot be negative"
        )
    n_blocks = max_distance + 1
    block_masks = np.uint64(
        [
            sum(1 << bit for bit in range(block, 64, n_blocks))
            for block in range(n_blocks)
        ]
    )
    members_df = fingerprints.select(
        "fingerprint", lit(block_masks.view(np.int64)).alias("masks")
    )
    edge_dfs = []
    while True:
        members_df = members_df.select("fingerprint", explode("masks").alias("mask"))
        members_df = members_df.withColumn("bits", expr("fingerprint & mask"))
        oversized = checkpoint_with_size(
            members_df.groupBy(*_BUCKET_KEY)
            .count()
            .filter(col("count") > bucket_size)
            .drop("count")
        )
        edge_dfs.append(
            _compare_within_buckets(
                members_df.join(oversized.join_side(), _BUCKET_KEY, "left_anti"),
                max_distance,
            )
        )
        if not oversized.n_rows:
            return reduce(DataFrame.union, edge_dfs)
        members_df = materialize(
            members_df.join(oversized.join_side(), _BUCKET_KEY, "left_semi")
        )
        members_df = join_skewed_groups(
            members_df, materialize(_refine_masks(members_df, n_blocks)), *_BUCKET_KEY
        )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its group's canonical document as ``keeper``."""
    fingerprints_df = materialize(
        _compute_fingerprints(select_keyed_texts(docs), shingle_words)
    )
    min_key = expr("min((key.doc_id IS NULL AS unnamed, key)).key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            min_key.alias("key"), count("*").alias("n_rows")
        )
    )

    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members_df = materialize(
        components_df.join(distinct_df.drop("n_rows"), "fingerprint")
    )
    canonical_df = materialize(
        members_df.groupBy("component").agg(
            min_key.alias("keeper"), count("*").alias("n_rows")
        )
    )
    assignments_df = join_skewed_groups(
        members_df.drop("key"), canonical_df, "component"
    )
    groups_df = distinct_df.join(assignments_df, "fingerprint", "left").selectExpr(
        "fingerprint", "n_rows", "nvl(keeper, key) AS keeper"
    )
    return join_skewed_groups(fingerprints_df, materialize(groups_df), "fingerprint")


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": np.array(fingerprints, np.uint64).view(np.int64),
                }
            )

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(fingerprint_batches, f"{KEY_SCHEMA}, fingerprint long")


def _refine_masks(members_df: DataFrame, n_blocks: int) -> DataFrame:
    """Return ``masks`` for each bucket, each extending its current mask by one of ``n_blocks`` blocks of unused bits.

    Near duplicates differ in only a few bits. Those are assigned first so that every block helps split the bucket.
    """
    bit_counts = array(*(F.sum(getbit("fingerprint", lit(bit))) for bit in range(64)))
    buckets_df = members_df.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("n_rows"), bit_counts.alias("ones")
    )
    bit_imbalance = "transform(ones, (count, place) -> (abs(2 * count - n_rows) AS imbalance, place AS place))"
    unused_bits = (
        f"filter(sort_array({bit_imbalance}).place, place -> getbit(mask, place) = 0)"
    )
    block_bits = f"filter({unused_bits}, (place, turn) -> turn % {n_blocks} = block)"
    extended_mask = (
        f"aggregate({block_bits}, mask, (wider, place) -> wider | shiftleft(1L, place))"
    )
    return buckets_df.selectExpr(
        *_BUCKET_KEY,
        "n_rows",
        f"transform(sequence(0, {n_blocks - 1}), block -> {extended_mask}) masks",
    )


def _compare_within_buckets(members_df: DataFrame, max_distance: int) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values, offsets = (
                batch["members"].values.to_numpy(),
                batch["members"].offsets.to_pylist(),
            )
            a, b = np.hstack(
                [
                    _spanning_edges(values[start:end], max_distance)
                    for start, end in pairwise(offsets)
                ]
            )
            yield pa.record_batch({"a": a, "b": b})

    buckets_df = members_df.groupBy(*_BUCKET_KEY).agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        buckets_df.filter("size(members) > 1")
        .select("members")
        .mapInArrow(build_edges, "a long, b long")
    )


def _spanning_edges(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a 2 x N edge array linking each non-root fingerprint in a bucket to the smallest in its component."""
    fingerprints = np.sort(fingerprints)
    bits = fingerprints.view(np.uint64)
    left, right = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    roots = np.arange(len(fingerprints))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[left], roots[right])
        roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return fingerprints[np.stack((non_roots, roots[non_roots]))]
