"""Read vocabulary files and use them to tokenize batches of text."""

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from candlewatch.llm.batches import unflatten_bytes, flatten_bytes, sizes_to_offsets
from candlewatch.sources.files import read_small_file

MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization pattern for byte-level BPE. The \s{64} group does not change what matches: it consumes very long
# whitespace runs in chunks, which keeps them from overflowing the regex engine's stack.
BYTE_LEVEL_PATTERN = r"(?>'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?>\s{64}(?=\s\s))*\s+(?!\S)|\s"
# The possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


class VocabularyError(ValueError):
    """Raised when a vocabulary file is missing or has a format that the operator does not support."""


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or URI. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if "://" in path:
        return read_small_file(spark, path, MAX_VOCABULARY_BYTES)
    if not os.path.dirname(path):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    if not os.path.isfile(path) or os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise VocabularyError(
            f"{path} is not a vocabulary file; give a path or set TOKENIZER_DIR"
        )
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Byte-level BPE encoder built from a ``.tiktoken`` rank file. The id after the highest rank is end-of-text.

    Most words in a batch are duplicates, so each distinct word is encoded once and its tokens are reused.
    """

    def __init__(self, rank_file: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._encoding = tiktoken.Encoding(
            "bpe", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(self.end_of_text, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._is_ink = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids, followed by ``end_of_text``. Special tokens are encoded as plain text."""
        data, offsets = flatten_bytes(texts)
        # A space followed by non-whitespace always starts a new token, so these words can be encoded in any order.
        is_word_start = np.append(
            (data[:-1] == ord(" ")) & self._is_ink[data[1:]], [False, False]
        )[: len(data) + 1]
        is_word_start[offsets[offsets > 0] - 1] = False
        is_boundary = is_word_start.copy()
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            unflatten_bytes(data, boundaries)
            .filter(is_word_start[boundaries[:-1]])
            .dictionary_encode()
        )
        tokens = self._encode_words(words.dictionary).take(words.indices)

        word_starts = np.append(np.flatnonzero(is_word_start), len(data))
        first_words = np.searchsorted(word_starts, offsets)
        prefix_ends = np.minimum(word_starts[first_words[:-1]], offsets[1:])
        ids = tokens.values.to_numpy()
        token_offsets = tokens.offsets.to_numpy()[first_words]
        end_token = np.array([self.end_of_text], self.dtype)
        return [
            np.concatenate(
                (
                    self._encode_bytes(data[start:prefix_end]),
                    ids[token_start:token_stop],
                    end_token,
                )
            )
            for start, prefix_end, token_start, token_stop in zip(
                offsets, prefix_ends, token_offsets, token_offsets[1:]
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = flatten_bytes(words)
        ids = self._encode_bytes(data)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._sizes[ids]), offsets), ids
        )

    def _encode_bytes(self, text: np.ndarray) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            str(text, "utf-8"), disallowed_special=()
        ).astype(self.dtype)
