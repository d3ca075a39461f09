"""Find approximate matches of benchmark items in documents using pigeonhole filtering and Myers' algorithm."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from candlewatch.llm.batches import HashIndex, sizes_to_offsets, slice_text_batches
from candlewatch.llm.frames import document_key, limit_arrow_batch_size, text
from candlewatch.llm.words import WordSplitter
from candlewatch.session import checkpoint, materialize

# The benchmark is broadcast in parts of about this many bytes of text. Each part requires one corpus scan.
PART_BYTES = 8 << 20

_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int32()})
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    Attributes:
        error_rate: an item of n words allows ``floor(error_rate * n)`` word insertions, deletions or substitutions.
        min_words: minimum item length. Shorter items, such as a bare answer, are no evidence of a leak and never match.
    """

    error_rate: float = 0.25
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "error_rate must be at least 0 and below 1, and min_words at least 1"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks``: the benchmark items found in its text.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item that allows k edits
    is split into k + 1 pieces, at least one of which must appear unchanged in a match. Only the windows around
    these hits are verified, with no false negatives. A single-part benchmark needs one scan and no shuffle;
    matches from any additional parts are joined back.

    Each leak has the ``item_id``, the minimum edit ``distance`` and ``end_word``, the exclusive end offset in
    words of the first passage at that distance. Null and empty texts never match, null ids are preserved, and
    benchmark rows are deduplicated.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    first, *rest = (
        _leaks_column(docs_df.sparkSession, part, config)
        for part in _split_benchmark(benchmark_df, part_bytes)
    )
    df = docs_df.select(
        document_key().alias("key"), struct("*").alias("row"), first.alias("leaks")
    )
    if rest:
        extra_df = reduce(
            DataFrame.union,
            (
                docs_df.select(document_key().alias("key"), explode(leaks))
                for leaks in rest
            ),
        )
        df = df.join(
            materialize(extra_df.groupBy("key").agg(collect_set("col").alias("more"))),
            "key",
            "left",
        )
        df = df.withColumn("leaks", expr("leaks || nvl(more, array())"))
    return df.select("row", sort_array("leaks").alias("leaks"))


def build_leak_report(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated``, matched ``item_ids`` and ``least_distance`` (null if none)."""
    exprs = ("leaks.item_id AS item_ids", "array_min(leaks.distance) AS least_distance")
    return find_leaks(docs_df, benchmark_df, config).selectExpr(
        "row.doc_id", "size(leaks) > 0 AS contaminated", *exprs
    )


def remove_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a benchmark item, returning the other rows unchanged."""
    return (
        find_leaks(docs_df, benchmark_df, config)
        .filter("size(leaks) = 0")
        .select("row.*")
    )


def find_closest_passage(
    pattern: Sequence[int], sequence: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any slice of ``sequence``, and the first such slice's end.

    Uses Myers' bit-parallel algorithm (JACM 1999): each column of the distance matrix is stored as two
    bit vectors that mark its positive and negative vertical deltas.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for i, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(sequence, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


@dataclass(frozen=True)
class _Pieces:
    """Word hashes and maximum edit counts of the benchmark items, with their pieces sorted by hash."""

    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], config: MatchConfig) -> "_Pieces":
        splitter = WordSplitter()
        tokens = splitter.split(texts)
        words = tokens.hashes()
        n_words = np.diff(tokens.offsets)
        max_edits = (n_words * config.error_rate).astype(int)
        n_pieces = np.where(n_words >= config.min_words, max_edits + 1, 0)
        items = np.repeat(np.arange(len(texts)), n_pieces)
        piece_indices = np.arange(len(items)) - sizes_to_offsets(n_pieces)[items]
        starts, ends = (
            boundary * n_words[items] // n_pieces[items]
            for boundary in (piece_indices, piece_indices + 1)
        )
        hashes = splitter.range_hashes(words)(
            tokens.offsets[items] + starts, tokens.offsets[items] + ends
        )
        order = np.argsort(hashes)
        return cls(
            words,
            tokens.offsets,
            max_edits,
            hashes[order],
            items[order],
            starts[order],
            np.unique(ends - starts),
        )

    def verify(
        self, item: int, candidate_starts: set[int], words: np.ndarray
    ) -> tuple[int, int]:
        """Find the closest passage starting near any of ``candidate_starts``. Overlapping windows are merged."""
        pattern = self.words[self.offsets[item] : self.offsets[item + 1]].tolist()
        max_edits = int(self.budgets[item])
        windows: list[list[int]] = []
        for candidate_start in sorted(candidate_starts):
            if not windows or candidate_start - max_edits > windows[-1][1]:
                windows.append([max(candidate_start - max_edits, 0), 0])
            windows[-1][1] = candidate_start + len(pattern) + max_edits
        matches = (
            (start, find_closest_passage(pattern, words[start:end].tolist()))
            for start, end in windows
        )
        return min((distance, start + end) for start, (distance, end) in matches)


def _split_benchmark(benchmark_df: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split the distinct items into parts of at most ``part_bytes`` in measured size, excluding the longest item."""
    items_df = checkpoint(
        benchmark_df.select(
            col("item_id").cast("long"), text().alias("text")
        ).distinct()
    )
    item_bytes = octet_length("text") + 8
    n_parts = 1
    while True:
        part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
        part_sizes_df = items_df.groupBy(part_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_part_bytes = part_sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_part_bytes <= part_bytes:
            return (items_df.filter(part_id == i).toArrow() for i in range(n_parts))
        n_parts = math.ceil(n_parts * largest_part_bytes / part_bytes)


def _leaks_column(spark: SparkSession, items: pa.Table, config: MatchConfig) -> Column:
    """Broadcast ``items`` and return a column listing those found in each document's text."""
    fields = vars(_Pieces.of(items["text"].to_pylist(), config))
    broadcast_items = spark.sparkContext.broadcast(
        (items["item_id"].to_pylist(), fields)
    )

    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = broadcast_items.value[0]
        pieces = _Pieces(**broadcast_items.value[1])
        splitter = WordSplitter()
        index = HashIndex(pieces.hashes)
        for texts in batches:
            results = (
                _find_matches(chunk.to_pylist(), pieces, index, splitter)
                for chunk in slice_text_batches([texts])
            )
            leaks = [
                [(item_ids[item], *best) for item, best in matches]
                for matches in chain.from_iterable(results)
            ]
            yield pa.array(leaks, _LEAKS_TYPE)

    return find_leaks_udf(text())


def _find_matches(
    texts: list[str], pieces: _Pieces, index: HashIndex, splitter: WordSplitter
) -> list[list[tuple[int, tuple[int, int]]]]:
    """Return the items matched in each text, with the edit distance and end offset of their closest passage."""
    tokens = splitter.split(texts)
    words = tokens.hashes()
    hash_ranges = splitter.range_hashes(words)
    candidate_starts: dict[tuple[int, int], set[int]] = defaultdict(set)
    for length in pieces.lengths:
        positions, piece_indices = index.find(
            hash_ranges(slice(None, -length), slice(length, None))
        )
        rows = np.searchsorted(tokens.offsets, positions, "right") - 1
        starts = positions - tokens.offsets[rows] - pieces.starts[piece_indices]
        for row, item, start in zip(
            rows.tolist(), pieces.items[piece_indices].tolist(), starts.tolist()
        ):
            candidate_starts[row, item].add(start)
    matches = [[] for _ in texts]
    for (row, item), starts in candidate_starts.items():
        best = pieces.verify(
            item, starts, words[tokens.offsets[row] : tokens.offsets[row + 1]]
        )
        if best[0] <= pieces.budgets[item]:
            matches[row].append((item, best))
    return matches
