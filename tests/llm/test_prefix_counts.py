import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candlewatch.llm import jobs
from candlewatch.llm.prefix_bpe import PrefixCounter
from candlewatch.llm.prefix_counts import (
    count_prefixes,
    longest_prefix,
    tokens_in_prefix,
)
from candlewatch.llm.vocabulary import VocabularyError, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    make_random_text,
)


@pytest.fixture(scope="module")
def counted():
    tokenizer = load_reference_tokenizer()
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def counter(spark):
    return PrefixCounter(read_vocabulary(spark, jobs.TOKENIZER))


def iter_prefixes(text):
    return (text[:length] for length in range(len(text) + 1))


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=30), min_size=1, max_size=4))
@example(
    ["-" * 300 + "=" * 70 + "\n" * 9 + "0" * 40 + "a" * 33, "it'", "s ", "it'l", "l"]
)
@example([make_random_text(0, 100).replace(" ", "")])
def test_prefix_counts_match_reference_tokenizer(counter, counted, texts):
    actual = [
        [0, *np.frombuffer(deltas, np.int8).cumsum()]
        for deltas in counter.steps([text.encode() for text in texts])
    ]
    assert actual == [counted(iter_prefixes(text)) for text in texts]


def test_counts_very_long_pretokens_in_linear_time(counter, counted):
    texts = ["a" * 300_001, "ab" * 200_000, " " * 300_000 + "x", "7" * 300_000]
    deltas_per_text = counter.steps([text.encode() for text in texts])
    assert [
        np.frombuffer(deltas, np.int8).sum() for deltas in deltas_per_text
    ] == counted(texts)


def test_prefix_queries_on_stored_deltas_match_reference_tokenizer(
    spark, counted, tmp_path
):
    text = "We're  international\n\n😀 travellers"
    count_prefixes(documents(spark, [text]), jobs.TOKENIZER).write.parquet(
        f"{tmp_path}/counts"
    )
    queries_df = spark.read.parquet(f"{tmp_path}/counts").selectExpr(
        "steps", "explode(sequence(0, 40) || array(NULL)) n"
    )
    result_df = queries_df.select(
        tokens_in_prefix(col("steps"), col("n")), longest_prefix(col("steps"), col("n"))
    )
    counts = counted(iter_prefixes(text))
    max_lengths = [
        max(length for length, count in enumerate(counts) if count <= budget)
        for budget in range(41)
    ]
    assert result_df.collect() == [
        *zip(counted(text[:length] for length in range(41)), max_lengths),
        (None, None),
    ]
    assert counts != sorted(counts)


def test_sample_counts_match_reference_tokenizer(
    spark, sample_tables, sample_docs, counted
):
    docs = sorted(sample_docs.collect())
    actual = sorted(jobs.token_counts(spark, sample_tables).collect())
    counts = counted(row.text for row in docs)
    assert [row[:4] for row in actual] == [
        (d.doc_id, len(d.text.encode()), n, n > 512) for d, n in zip(docs, counts)
    ]
    truncated_counts = counted(
        doc.text[: row.n_chars_within_limit] for doc, row in zip(docs, actual)
    )
    assert all(
        min(full_count, 510) <= truncated_count <= 512
        for full_count, truncated_count in zip(counts, truncated_counts)
    )


def test_handles_edge_case_rows(odd_docs, no_docs, counted):
    rows = [(row.doc_id, row.text or "") for row in odd_docs.collect()]
    expected = [
        (doc_id, len(text.encode()), *counted([text]), len(text))
        for doc_id, text in rows
    ]
    assert (
        count_prefixes(odd_docs, jobs.TOKENIZER)
        .withColumn("steps", F.length("steps"))
        .collect()
        == expected
    )
    assert count_prefixes(no_docs, jobs.TOKENIZER).collect() == []
    with pytest.raises(VocabularyError):
        count_prefixes(odd_docs, "word_bpe_49k.json")
