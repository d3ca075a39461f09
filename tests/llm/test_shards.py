import json
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from candlewatch.llm import jobs
from candlewatch.llm.shards import permute, read_sequences, write_shards
from candlewatch.llm.vocabulary import Encoder, VocabularyError, read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, load_reference_tokenizer

END = 50_256


@pytest.fixture(scope="module")
def ordinary():
    """Return the reference tokenizer, configured to encode special tokens as plain text."""
    tokenizer = load_reference_tokenizer()
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(read_vocabulary(spark, jobs.TOKEN_RANKS))


def read_token_stream(shard_dir, index):
    sequences = list(read_sequences(str(shard_dir)))
    sorted_index = sorted(index, key=lambda row: row.sequence_id)
    return [
        token
        for row in sorted_index
        for token in sequences[row.slot][: row.n_tokens].tolist()
    ]


def build_expected_token_stream(tokenizer, docs):
    encodings = tokenizer.encode_batch(
        [row.text or "" for row in docs.collect()], add_special_tokens=False
    )
    return [token for encoding in encodings for token in (*encoding.ids, END)]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_uncorrelated_and_deterministic_per_key():
    first, second = (permute(np.arange(5_000), 5_000, key) for key in "ab")
    assert (
        np.abs(
            np.corrcoef([first, second, np.roll(first, 1), np.arange(5_000)])
            - np.eye(4)
        ).max()
        < 0.06
    )
    assert permute(np.array([4_321]), 5_000, "a") == first[4_321]
    assert 0 <= permute(np.array([2**61]), 2**62 + 1, "a") <= 2**62


@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(encoder, ordinary, texts):
    expected = [
        [*ordinary.encode(text, add_special_tokens=False).ids, END] for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped ", *texts])[1:])
    ] == expected


@pytest.mark.parametrize("run", [" ", "\n", "ab"])
def test_encodes_runs_over_one_million_characters(encoder, ordinary, run):
    text = run * 1_100_001 + "x"
    assert (
        encoder.encode(pa.array([text]))[0][:-1].tolist() == ordinary.encode(text).ids
    )


def test_shards_round_trip_corpus_and_support_resumed_reads(
    spark, sample_docs, ordinary, tmp_path
):
    docs = sample_docs.repartition(5, "doc_id").sortWithinPartitions("doc_id")
    shard_dir = tmp_path / "token shards"
    index_df = write_shards(
        docs,
        str(shard_dir),
        jobs.TOKEN_RANKS,
        key="k",
        sequence_length=512,
        shard_sequences=100,
    )
    index = sorted(index_df.collect())
    assert read_token_stream(shard_dir, index) == build_expected_token_stream(
        ordinary, docs
    )
    assert permute(
        np.array([row.sequence_id for row in index]), len(index), "k"
    ).tolist() == list(range(len(index)))

    files = {file.name: file.read_bytes() for file in sorted(shard_dir.glob("*.bin*"))}
    assert [len(content) // 1_024 for content in files.values()] == [100] * (
        len(index) // 100
    ) + [len(index) % 100]
    assert all(
        zlib.crc32(files[row.shard][row.byte_offset : row.byte_offset + 1_024])
        == row.crc32
        for row in index
    )
    sequences = np.array(list(read_sequences(str(shard_dir))))
    assert np.array_equal(list(read_sequences(str(shard_dir), 234)), sequences[234:])
    assert all(
        sequences[row.slot, start - 1] == END
        for row in index
        for start in row.doc_starts[1:]
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        row.doc_id for row in docs.collect()
    }


def test_reread_yields_same_stream_and_existing_output_is_rejected(
    spark, sample_tables, sample_docs, ordinary, tmp_path
):
    index = jobs.training_shards(spark, sample_tables, folder=str(tmp_path)).collect()
    assert read_token_stream(tmp_path, index) == build_expected_token_stream(
        ordinary, sample_docs
    )
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.training_shards(spark, sample_tables, folder=str(tmp_path), key="another")


def test_handles_edge_case_inputs(odd_docs, no_docs, ordinary, tmp_path):
    index = write_shards(
        odd_docs, str(tmp_path / "odd"), jobs.TOKEN_RANKS, reread=True
    ).collect()
    assert read_token_stream(tmp_path / "odd", index) == build_expected_token_stream(
        ordinary, odd_docs
    )
    assert (
        write_shards(no_docs, str(tmp_path / "none"), jobs.TOKEN_RANKS).collect() == []
    )
    assert json.loads((tmp_path / "none/manifest.json").read_text())["n_tokens"] == 0
    assert list(read_sequences(str(tmp_path / "none"))) == []
    with pytest.raises(VocabularyError):
        write_shards(odd_docs, str(tmp_path / "unknown"), "absent.tiktoken")
