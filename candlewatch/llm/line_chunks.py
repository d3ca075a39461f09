"""Deduplicate passages across a corpus using line-level content-defined chunking."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlewatch.llm import frames
from candlewatch.llm.batches import slice_text_batches
from candlewatch.llm.frames import (
    KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    limit_arrow_batch_size,
)
from candlewatch.session import materialize

_MODULUS = (1 << 61) - 1
_HASH_BASE = 0x1F3D5B79A1C3E5F
_LOCATION_COLUMNS = ["key", "first", "n_lines"]


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks whose boundaries depend only on nearby lines.

    Every non-blank line gets a rolling hash over the last ``window`` line hashes. A line is a boundary if its
    hash is the minimum of some ``span`` consecutive hashes, so boundaries are at most ``span`` lines apart and
    an insertion shifts only adjacent ones. A chunk extends from one boundary line to the next, inclusive. It
    therefore has at least two lines, and the chunks cover a long passage without gaps.

    Attributes:
        min_bytes: shorter chunks extend to a later boundary, so trivial lines like closing braces never match alone.
        paragraph_words: a passage above this word count may have too few lines to contain two boundaries.
            Its lines are then emitted as an additional chunk, even if there is only one line.
    """

    window: int = 2
    span: int = 2
    min_bytes: int = 40
    paragraph_words: int = 50

    def __post_init__(self) -> None:
        if min(self.window, self.span, self.paragraph_words) < 1:
            raise ValueError("window, span and paragraph_words must be at least 1")

    @property
    def margin(self) -> int:
        """Maximum number of lines at either end of a passage whose chunks may include surrounding text."""
        return self.window + self.span - 2

    def chunks(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield the zero-based start line, line count and bytes of each chunk."""
        lines = text.split(b"\n")
        offsets = [0, *accumulate(len(line) + 1 for line in lines)]
        nonblank = [line_no for line_no, line in enumerate(lines) if line.strip()]
        boundaries = [
            nonblank[i]
            for i in self._boundaries(
                [xxhash.xxh3_64_intdigest(lines[n]) for n in nonblank]
            )
        ]
        ranges = {
            (nonblank[first], nonblank[last])
            for first, last in self._paragraphs([lines[n] for n in nonblank])
        }
        for i, first in enumerate(boundaries):
            for j in range(i + 1, len(boundaries)):
                if offsets[boundaries[j] + 1] - offsets[first] > self.min_bytes:
                    ranges.add((first, boundaries[j]))
                    break
        for first, last in sorted(ranges):
            yield first, last + 1 - first, text[offsets[first] : offsets[last + 1] - 1]

    def digest(self, content: bytes) -> int:
        """Return the hash used to find candidate duplicates before comparing their bytes."""
        return xxhash.xxh3_64_intdigest(content) >> 1

    def _paragraphs(self, lines: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the inclusive line ranges that fit within two margins and just exceed ``paragraph_words``."""
        word_counts = [len(line.split(None, self.paragraph_words)) for line in lines]
        first = n_words = 0
        for last, word_count in enumerate(word_counts):
            n_words += word_count
            while n_words > self.paragraph_words:
                n_words -= word_counts[first]
                if n_words <= self.paragraph_words and last - first < max(
                    2 * self.margin, 1
                ):
                    yield first, last
                first += 1

    def _boundaries(self, line_hashes: list[int]) -> list[int]:
        rolling_hashes, rolling_hash, base_power = (
            [],
            0,
            pow(_HASH_BASE, self.window, _MODULUS),
        )
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * base_power
            ) % _MODULUS
            rolling_hashes.append(rolling_hash)
        span_minima = list(
            map(min, zip(*(rolling_hashes[shift:] for shift in range(self.span))))
        )
        return [
            i
            for i, rolling_hash in enumerate(rolling_hashes)
            if i in (0, len(rolling_hashes) - 1)
            or rolling_hash in span_minima[max(i + 1 - self.span, 0) : i + 1]
        ]


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove chunks from ``text`` that occur earlier in the corpus, and add an ``n_removed_lines`` count.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line within a text, so the first occurrence
    of any line is always kept. At each end of a duplicate passage, at most ``chunker.margin`` lines and
    ``paragraph_words`` words are missed.

    All rows and other columns are preserved; an existing ``n_removed_lines`` column is replaced. Null and empty
    texts are unchanged, and a text with all its lines removed becomes empty. Rows with the same id and text
    count as one document: they get the same result and are not deduplicated against each other.

    Chunks are compared by hash first, and by bytes only when hashes match. Neither step uses chunk content as
    a join key, so a passage that appears in every document causes no skew. The documents are shuffled once,
    and the shuffle output is read twice: to extract the candidate bytes and to remove the duplicate lines.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed_docs = select_keyed_rows(docs)
    candidates = _suspects(materialize(_hash_chunks(select_keyed_texts(docs), chunker)))
    first_seen = (
        _extract_chunk_contents(keyed_docs.join(candidates, "key"))
        .groupBy("content")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    duplicates = candidates.select("key", inline("places")).join(
        first_seen.select("place.*"), _LOCATION_COLUMNS, "left_anti"
    )
    duplicate_lines = duplicates.selectExpr(
        "key", "explode(sequence(first, first + n_lines - 1)) AS line"
    )

    keyed_docs = keyed_docs.join(
        duplicate_lines.groupBy("key").agg(collect_set("line").alias("cut")),
        "key",
        "left",
    )
    keyed_docs = keyed_docs.withColumn(
        "lines", when(isnotnull("cut"), split(col("row.text").cast("string"), "\n"))
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), cut), line -> lines[line])"
    )
    row = col("row").withField(
        "text",
        when(isnull("cut"), col("row.text")).otherwise(
            array_join(retained_lines, "\n")
        ),
    )
    row = row.withField("n_removed_lines", coalesce(array_size("cut"), lit(0)))
    return keyed_docs.select(row.alias("row")).select("row.*")


def _suspects(chunks: DataFrame) -> DataFrame:
    """Collect the locations (``places``) of chunks with a non-unique hash for each document ``key``."""
    hash_counts = chunks.groupBy("hash").agg(
        count("*").alias("n"),
        struct(
            *(F.min(f"key.{field}").alias(field) for field in ("doc_id", "text_hash"))
        ).alias("key"),
        *(F.min(name).alias(name) for name in ("first", "n_lines")),
    )
    candidates = chunks.join(
        hash_counts.filter("n = 1"), _LOCATION_COLUMNS, "left_anti"
    )
    return materialize(
        candidates.groupBy("key").agg(
            collect_set(struct("first", "n_lines")).alias("places")
        )
    )


def _extract_chunk_contents(keyed_docs: DataFrame) -> DataFrame:
    """Extract the bytes at each row's ``places``. Takes full rows so Spark can reuse the shuffle for line removal."""

    def extract_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            records = []
            for row in batch.drop_columns("row").to_pylist():
                lines = row["text"].split("\n")
                for location in row["places"]:
                    content = "\n".join(
                        lines[
                            location["first"] : location["first"] + location["n_lines"]
                        ]
                    )
                    records.append(
                        {"key": row["key"], **location, "content": content.encode()}
                    )
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    schema = StructType.fromDDL(f"{KEY_SCHEMA}, first int, n_lines int, content binary")
    arrow_schema = to_arrow_schema(schema)
    return keyed_docs.withColumn("text", frames.text("row.text")).mapInArrow(
        extract_contents, schema
    )


def _hash_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    def chunk_and_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 << 20):
            records = [
                (row_index, first, n_lines, chunker.digest(content))
                for row_index, text in enumerate(
                    batch["text"].cast(pa.large_binary()).to_pylist()
                )
                for first, n_lines, content in chunker.chunks(text)
            ]
            if records:
                row_indices, starts, lengths, hashes = zip(*records)
                arrays = (
                    pa.array(starts, pa.int32()),
                    pa.array(lengths, pa.int32()),
                    pa.array(hashes, pa.int64()),
                )
                yield pa.record_batch(
                    [batch["key"].take(pa.array(row_indices)), *arrays],
                    [*_LOCATION_COLUMNS, "hash"],
                )

    return texts.mapInArrow(
        chunk_and_hash, f"{KEY_SCHEMA}, first int, n_lines int, hash long"
    )
