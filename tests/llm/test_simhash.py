import re

import numpy as np
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from candlewatch.llm import jobs
from candlewatch.llm.simhash import (
    find_near_duplicate_edges,
    fingerprint,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm.corpus import collect_multiset, documents, make_random_text, words


def reference_simhash(text):
    tokens = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(adjacency):
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def build_adjacency_matrix(fingerprints, max_distance):
    bits = np.array(fingerprints).astype(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


@settings(deadline=None)
@given(st.text("aAÉé \t\n\x0b\x1c\xa0", max_size=40))
@example("a b " * 70_000)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("max_distance, bucket_size", [(4, 2_048), (4, 100), (2, 16)])
def test_blocking_matches_all_pairs_components_even_with_split_buckets(
    spark, max_distance, bucket_size
):
    rng = np.random.default_rng(0)

    def make_bit_masks(count, flip_rate):
        return (
            np.packbits(rng.random((count, 64)) < flip_rate, axis=1)
            .view(np.int64)
            .ravel()
        )

    uniform = make_bit_masks(500, 0.5)
    cluster = ~make_bit_masks(600, 0.07)
    chain = np.bitwise_xor.accumulate(make_bit_masks(400, 0.05))
    fingerprints = np.unique(np.concatenate((uniform, cluster, chain)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints.tolist()], "fingerprint long"
    )
    src, dst = np.searchsorted(
        fingerprints,
        find_near_duplicate_edges(fingerprints_df, max_distance, bucket_size).collect(),
    ).T
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    assert label_connected_components(adjacency) == label_connected_components(
        build_adjacency_matrix(fingerprints, max_distance)
    )


def test_sample_groups_match_brute_force(spark, sample_tables, sample_docs):
    docs = sorted(sample_docs.collect())
    simhashes = np.array([reference_simhash(row.text) for row in docs], np.uint64)
    groups = label_connected_components(build_adjacency_matrix(simhashes, 4))
    expected = [
        (row.doc_id, f"{simhash:016x}", docs[group].doc_id)
        for row, simhash, group in zip(docs, simhashes, groups)
    ]
    assert sorted(jobs.near_duplicates(spark, sample_tables).collect()) == expected
    assert len(set(groups)) < len(set(simhashes)) < len(docs)


def test_deduplicates_large_group_to_one_document(spark):
    original = make_random_text(0, 3_000)
    texts = [
        make_random_text(1, 50),
        *(f"{original} {word}" for word in words(2, 100)),
        *[original.upper()] * 100,
        make_random_text(3, 50),
    ]
    assert sorted(
        row.doc_id for row in remove_near_duplicates(documents(spark, texts)).collect()
    ) == [0, 1, 201]


def test_handles_edge_case_inputs(odd_docs, no_docs):
    groups = collect_multiset(
        find_near_duplicate_groups(odd_docs).selectExpr(
            "doc_id", "component_id", "fingerprint = repeat('0', 16)"
        )
    )
    assert groups == {(doc_id, 1, True): 1 for doc_id in (1, 2, 3, None)} | {
        (4, 4, False): 1,
        (5, 5, False): 3,
        (-8, -8, False): 1,
        (None, None, False): 1,
    }
    deduplicated_df = remove_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_multiset(deduplicated_df) == {
        row: 1
        for row in collect_multiset(odd_docs)
        if row[0] == 1 or (row[1] or "").strip()
    }
    assert remove_near_duplicates(no_docs).collect() == []
