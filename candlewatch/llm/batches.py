"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def slice_text_batches(
    batches: Iterable[Rows], n_bytes: int = 1 << 19, column: str = "text"
) -> Iterator[Rows]:
    """Split text arrays, or batches with a text ``column``, into chunks of about ``n_bytes`` to bound task memory."""
    for batch in batches:
        texts = batch[column] if isinstance(batch, pa.RecordBatch) else batch
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts``, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 bit mixer in which every input bit affects every output bit."""
    # The multipliers and shifts come from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


class HashIndex:
    """Index over sorted, well-mixed unsigned hashes. A bitmap prefilter skips the binary search for most misses."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._ordered = sorted_hashes
        self._mask = (1 << min(len(sorted_hashes).bit_length() + 7, 26)) - 1
        self._bitmap = np.zeros(self._mask + 1, bool)
        self._bitmap[sorted_hashes & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of positions in ``hashes`` and positions in the sorted array."""
        candidates = np.flatnonzero(self._bitmap[hashes & self._mask])
        lo, hi = (
            np.searchsorted(self._ordered, hashes[candidates], side)
            for side in ("left", "right")
        )
        offsets = sizes_to_offsets(hi - lo)
        return np.repeat(candidates, hi - lo), np.repeat(
            lo - offsets[:-1], hi - lo
        ) + np.arange(offsets[-1])
