"""Write a corpus as fixed-stride binary shards of token ids, already in training order."""

import hashlib
import json
import math
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from candlewatch.llm.batches import sizes_to_offsets, mix64, slice_text_batches
from candlewatch.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    partition_count,
    text,
)
from candlewatch.llm.vocabulary import Encoder, read_vocabulary
from candlewatch.session import materialize
from candlewatch.sources.files import qualify_path

MANIFEST_FILE = "manifest.json"
INDEX_DIR = "index"

_FEISTEL_ROUNDS = 6
_ENCODED_SCHEMA = "part long, start long, n_tokens long, doc_id long, tokens binary"
_FRAGMENT_SCHEMA = "slot long, sequence_id long, start long, doc_id long, tokens binary"
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "shard": pa.string(),
        "byte_offset": pa.int64(),
    }
    | {
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int32()),
        "crc32": pa.int64(),
    }
)


@dataclass(frozen=True)
class Manifest:
    """Metadata that a reader needs to locate any slot. It is written last, so it also serves as a success marker."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def token_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, position = divmod(slot, self.shard_sequences)
        return f"shard-{shard:08d}.bin", position * self.stride


def write_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary_path: str,
    *,
    key: str = "",
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    reread: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, write the shards to ``output_dir``, and return the shard index.

    Documents are concatenated in input order, each followed by the end-of-text id. The stream is split into
    sequences, and only the last is padded, using that same id. A Feistel permutation seeded by ``key`` assigns
    each sequence a slot, its position in training order. Each task streams one range of slots into files of
    little-endian ids. Files are moved to their final names only once complete, so task retries are safe.

    The index has a row for each ``slot``: its ``sequence_id`` in the stream, ``shard``, ``byte_offset``,
    ``n_tokens`` before padding, the ``doc_ids`` in it, their ``doc_starts``, and the ``crc32`` of its bytes.

    Null or empty text produces only the end-of-text id. Duplicate rows and null ids are preserved, and
    other columns are ignored. Empty input produces a manifest and no shards.

    Args:
        output_dir: a new directory that must be accessible from every executor.
        vocabulary_path: a ``.tiktoken`` rank file.
        reread: tokenize twice instead of materializing the tokens. Slots depend on the total token count, so two
            passes are needed. If ``docs`` is a plain file scan, this option saves a third of the disk space.
    """
    if min(sequence_length, shard_sequences) < 1:
        raise ValueError("sequence_length and shard_sequences must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    output_dir, rank_file = qualify_path(spark, output_dir), read_vocabulary(
        spark, vocabulary_path
    )
    source_df = docs.select(col("doc_id").cast("long"), text().alias("text"))
    encode = _encoding(spark, rank_file)
    encoded_df = source_df.mapInArrow(encode, _ENCODED_SCHEMA)
    if not reread:
        source_df = encoded_df = materialize(encoded_df)

    # This collects only one row per input partition.
    partition_totals = dict(
        sorted(encoded_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    partition_offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    encoder = Encoder(rank_file)
    manifest = Manifest(
        sum(partition_totals.values()),
        sequence_length,
        shard_sequences,
        encoder.dtype.str,
        encoder.end_of_text,
        key,
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(
            encode(batches) if reread else batches, 4 << 20, "tokens"
        ):
            yield _split_into_fragments(batch, partition_offsets, manifest)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_fragments in groupby(
            fragments, lambda fragment: fragment["slot"] // shard_sequences
        ):
            yield pa.RecordBatch.from_pylist(
                _write_shard(output_dir, manifest, shard, shard_fragments),
                _INDEX_SCHEMA,
            )

    n_shards = max(math.ceil(manifest.n_sequences / shard_sequences), 1)
    n_partitions = min(
        partition_count(spark, manifest.n_sequences * manifest.stride), n_shards
    )
    partition_id = expr(
        f"CAST(slot DIV {shard_sequences} * {n_partitions} DIV {n_shards} AS int)"
    )
    fragments_df = source_df.mapInArrow(
        split_documents, _FRAGMENT_SCHEMA
    ).repartitionById(n_partitions, partition_id)
    written_df = fragments_df.sortWithinPartitions("slot", "start").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    written_df.write.parquet(f"{output_dir}/{INDEX_DIR}")

    index_df = spark.read.schema(written_df.schema).parquet(f"{output_dir}/{INDEX_DIR}")
    if index_df.selectExpr("count(*)", "nvl(sum(n_tokens), 0)").first() != (
        manifest.n_sequences,
        manifest.n_tokens,
    ):
        raise RuntimeError("the documents changed between their two readings")
    fs, root = _resolve_file_system(output_dir)
    with fs.open_output_stream(f"{root}/{MANIFEST_FILE}") as file:
        file.write(json.dumps(asdict(manifest), indent=2).encode())
    return index_df


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order without requiring Spark. Resuming at ``first_slot`` costs one seek."""
    fs, root = _resolve_file_system(shard_dir)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as file:
        manifest = Manifest(**json.loads(file.read()))
    for shard, locations in groupby(
        map(manifest.locate, range(first_slot, manifest.n_sequences)), itemgetter(0)
    ):
        with fs.open_input_file(f"{root}/{shard}") as file:
            file.seek(next(locations)[1])
            yield from np.frombuffer(file.read(), manifest.dtype).reshape(
                -1, manifest.sequence_length
            )


def permute(indices: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes a domain rounded up to a power of four. Out-of-range values are permuted again until
    they are in range (cycle walking), which takes fewer than four passes on average and keeps the map a bijection.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _encoding(
    spark: SparkSession, rank_file: bytes
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that emits each document's tokens, partition id and offset in that partition."""
    ranks_broadcast = spark.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_broadcast.value)
        offset = 0
        for batch in slice_text_batches(batches, BATCH_BYTES):
            tokens = encoder.encode(batch["text"])
            starts = offset + sizes_to_offsets([len(ids) for ids in tokens])
            offset = starts[-1]
            yield pa.record_batch(
                {
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                    "doc_id": batch["doc_id"],
                    "tokens": pa.array([ids.tobytes() for ids in tokens], pa.binary()),
                }
            )

    return encode


def _split_into_fragments(
    encoded: pa.RecordBatch, partition_offsets: dict[int, int], manifest: Manifest
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, giving each fragment a ``slot`` and a ``start`` offset within it."""
    length = manifest.sequence_length
    token_bytes = manifest.token_bytes
    doc_offsets = encoded["start"].to_numpy() + [
        partition_offsets[part] for part in encoded["part"].to_pylist()
    ]
    n_fragments = (
        (doc_offsets + encoded["n_tokens"].to_numpy() - 1) // length
        - doc_offsets // length
        + 1
    )
    row_indices = np.repeat(np.arange(len(encoded)), n_fragments)
    sequence_ids = (
        doc_offsets[row_indices] // length
        + np.arange(len(row_indices))
        - sizes_to_offsets(n_fragments)[row_indices]
    )
    # Offset of each sequence relative to the start of its document.
    relative_offsets = sequence_ids * length - doc_offsets[row_indices]
    tokens = encoded["tokens"].to_pylist()
    fragments = [
        tokens[row][max(offset, 0) * token_bytes : (offset + length) * token_bytes]
        for row, offset in zip(row_indices, relative_offsets.tolist())
    ]
    return pa.record_batch(
        {
            "slot": permute(sequence_ids, manifest.n_sequences, manifest.key),
            "sequence_id": sequence_ids,
            "start": np.maximum(-relative_offsets, 0),
            "doc_id": encoded["doc_id"].take(row_indices),
            "tokens": pa.array(fragments, pa.binary()),
        }
    )


def _write_shard(
    output_dir: str, manifest: Manifest, shard: int, fragments: Iterable[dict]
) -> list[dict]:
    """Write one shard from its sorted fragments and return its index rows."""
    fs, root = _resolve_file_system(output_dir)
    file_name, _ = manifest.locate(shard * manifest.shard_sequences)
    temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
    index_rows = []
    padding = np.full(
        manifest.sequence_length, manifest.end_of_text, manifest.dtype
    ).tobytes()
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for (slot, sequence_id), slot_fragments in groupby(
            fragments, itemgetter("slot", "sequence_id")
        ):
            doc_ids, starts, chunks = zip(
                *map(itemgetter("doc_id", "start", "tokens"), slot_fragments)
            )
            *expected_starts, n_tokens = accumulate(
                (len(chunk) // manifest.token_bytes for chunk in chunks), initial=0
            )
            if list(starts) != expected_starts:
                raise RuntimeError("the documents changed between their two readings")
            content = b"".join((*chunks, padding[n_tokens * manifest.token_bytes :]))
            file.write(content)
            row = (
                slot,
                sequence_id,
                *manifest.locate(slot),
                n_tokens,
                doc_ids,
                starts,
                zlib.crc32(content),
            )
            index_rows.append(dict(zip(_INDEX_SCHEMA.names, row)))
    fs.move(temp_path, f"{root}/{file_name}")
    return index_rows


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if "://" not in path or path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
