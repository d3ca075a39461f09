"""Compute exact token counts for every prefix of a text by dynamic programming over a byte-level BPE vocabulary."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from candlewatch.llm.batches import slice_text_batches
from candlewatch.llm.frames import BATCH_BYTES, limit_arrow_batch_size, text
from candlewatch.llm.prefix_bpe import PrefixCounter, parse_tokenizer
from candlewatch.llm.vocabulary import read_vocabulary


def count_prefixes(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and delta-encoded prefix token counts (``steps``) for each row.

    ``steps`` holds one signed byte per code point: the change in token count when it is appended to the prefix.
    A delta can be negative, as a longer prefix may merge into fewer tokens. Each count matches the ``tokenizers``
    library on that prefix alone. No special tokens are added, and each one in the text counts as one token.
    Use ``tokens_in_prefix`` and ``longest_prefix`` to query ``steps`` without a tokenizer.

    ``tokenizer_path`` points to a byte-level BPE ``.json`` file. Null text is treated as empty, null ids and
    duplicate rows are preserved, and other columns are ignored. No shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = read_vocabulary(docs.sparkSession, tokenizer_path)
    parse_tokenizer(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(tokenizer_broadcast.value)
        for batch in slice_text_batches(batches, BATCH_BYTES):
            steps = counter.steps(batch["text"].cast(pa.large_binary()).to_pylist())
            token_counts = np.array(
                [np.frombuffer(deltas, np.int8).sum() for deltas in steps], np.int64
            )
            columns = [
                batch["doc_id"],
                batch["n_bytes"],
                token_counts,
                pa.array(steps, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens", "steps"])

    texts = docs.select(col("doc_id").cast("long"), text().alias("text"))
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    return texts.mapInArrow(
        count_prefix_tokens, "doc_id long, n_bytes long, n_tokens long, steps binary"
    )


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if shorter. Nulls propagate."""
    return _query_steps(
        steps,
        n_chars,
        lambda counts, length: counts[min(max(length, 0), len(counts) - 1)],
    )


def longest_prefix(steps: Column, budget: Column) -> Column:
    """Return the length in code points of the longest prefix that fits in ``budget`` tokens. Nulls propagate."""
    return _query_steps(
        steps,
        budget,
        lambda counts, max_tokens: np.flatnonzero(counts <= max(max_tokens, 0))[-1],
    )


def _query_steps(
    steps: Column, query_arg: Column, query_fn: Callable[[np.ndarray, int], int]
) -> Column:
    def query_row(deltas: bytes | None, value: int | None) -> int | None:
        if deltas is None or value is None:
            return None
        return query_fn(
            np.frombuffer(b"\0" + deltas, np.int8).cumsum(dtype=np.int32), value
        )

    @arrow_udf("long")
    def query_batch(batch_steps: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                query_row(deltas.as_py(), value)
                for deltas, value in zip(batch_steps, values.to_pylist())
            ],
            pa.int64(),
        )

    return query_batch(steps, query_arg.cast("long"))
