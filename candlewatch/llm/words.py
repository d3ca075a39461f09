"""Vectorized word splitting and 64-bit word hashing for batches of text."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from candlewatch.llm.batches import sizes_to_offsets, mix64

# Scripts written without spaces, in which each character counts as a word: Thai and Lao, kana, and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x3FFFF),
)
_JOINING, _ALONE = 1, 2
_HASH_BASE = 0x9E3779B97F4A7C15

# Maps the start and end offsets of ranges in a sequence to the hashes of those ranges.
RangeHashes = Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray]


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``n`` spans words ``offsets[n]`` up to ``offsets[n + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hash_letters: RangeHashes

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.hash_letters(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


class WordSplitter:
    """Splits texts into alphanumeric runs, ignoring case, punctuation, whitespace and Unicode normalization form."""

    def __init__(self) -> None:
        self._kinds = np.strings.isalnum(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        ).astype(np.uint8)
        for first, last in _UNSPACED_SCRIPT_RANGES:
            self._kinds[first : last + 1] *= _ALONE
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: Sequence[str]) -> Words:
        """Split ``texts`` into words."""
        normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
        code_points = np.frombuffer(
            " ".join(("", *normalized, "")).encode("utf-32-le"), "<u4"
        )
        char_classes = self._kinds.take(code_points)
        is_boundary = (char_classes[1:] & char_classes[:-1]) != _JOINING
        starts = np.flatnonzero(is_boundary & (char_classes[1:] > 0)) + 1
        ends = np.flatnonzero(is_boundary & (char_classes[:-1] > 0)) + 1
        offsets = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in normalized])
        )
        return Words(offsets, starts, ends, self.range_hashes(code_points))

    def range_hashes(self, values: np.ndarray) -> RangeHashes:
        """Return a function that computes position-independent polynomial hashes of ranges of ``values``."""
        if len(self._powers) <= len(values):
            self._powers = np.cumprod(
                np.full(len(values) * 5 // 4 + 1, _HASH_BASE, np.uint64)
            )
            self._inverse_powers = np.cumprod(
                np.full(len(self._powers), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        inverse_powers = self._inverse_powers[: len(values) + 1]
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        return lambda starts, ends: mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )
