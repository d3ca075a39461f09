"""Count the byte-level BPE tokens in every prefix of a batch of texts using dynamic programming."""

import json
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from candlewatch.llm.batches import unflatten_bytes, flatten_bytes
from candlewatch.llm.vocabulary import VocabularyError

# One representative character per character class. The pre-tokenizer splits text into runs of a single class.
_CHAR_CLASSES = "a1!\t"
_SPACE = _CHAR_CLASSES.index("\t")
_UNKNOWN = len(_CHAR_CLASSES)
# Contractions that the pre-tokenizer emits as separate pieces.
_CONTRACTIONS = (b"'s", b"'t", b"'m", b"'d", b"'re", b"'ve", b"'ll")
# Bytes that a vocabulary file encodes as characters starting at U+0100. All other bytes map to themselves.
_REMAPPED_BYTES = (*range(33), *range(127, 161), 173)

_CACHE_SIZE = 1 << 18


def parse_tokenizer(content: bytes) -> dict:
    """Parse a ``tokenizers`` JSON file, raising ``VocabularyError`` unless it is plain byte-level BPE."""
    spec = json.loads(content)
    model = spec.get("model") or {}
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec.get("added_tokens", ()):
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise VocabularyError(
            "prefix counts need a plain byte-level BPE tokenizer, without a normalizer"
        )
    return spec


class PrefixCounter:
    """Counts the tokens of all prefixes in one pass.

    A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is. Among the tokens
    ending at a position, only one is therefore compatible with the last token of the preceding prefix, and the
    count at that position is that prefix's count plus one. Each distinct prefix of a batch's pre-tokenized
    pieces is computed once.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        spec = parse_tokenizer(tokenizer_json)
        # Identify each token by the rank of the merge that creates it. Single bytes rank before all merges.
        ranks = {
            token: -1 - token_id
            for token, token_id in spec["model"]["vocab"].items()
            if len(token) == 1
        }
        self._halves: list[tuple[int, int]] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._halves.append((ranks[left], ranks[right]))
            ranks[left + right] = rank
        self._merges = {pair: rank for rank, pair in enumerate(self._halves)}
        byte_decoder = dict(enumerate(_REMAPPED_BYTES, 0x100))
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in ranks.items()
        }
        self._beginnings = {
            token[:end] for token in self._ranks for end in range(len(token) + 1)
        }

        special_tokens = sorted(
            (token["content"].encode() for token in spec["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        )
        self._kind_of = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)
        self._advance = lru_cache(_CACHE_SIZE)(self._tokens_ending)
        self._follows = lru_cache(_CACHE_SIZE)(self._stay_apart)

    def steps(self, texts: list[bytes]) -> list[bytes]:
        """Return the prefix token count deltas of each UTF-8 text, as one signed byte per code point."""
        # An incomplete special token is tokenized as ordinary text, together with the text that precedes it.
        splits = list(map(self._special.split, texts))
        segments = [
            parts[i - 1] + part if i % 2 else part
            for parts in splits
            for i, part in enumerate(parts)
        ]
        segment_deltas = iter(
            self._ordinary_steps(pa.array(segments, pa.large_binary())).to_pylist()
        )

        def consume_through_special_token() -> bytes:
            text_deltas = array("b", next(segment_deltas))
            partial_deltas = array("b", next(segment_deltas)[:-1])
            return bytes(
                partial_deltas
                + array("b", [sum(text_deltas) + 1 - sum(partial_deltas)])
            )

        return [
            b"".join(
                [
                    *(consume_through_special_token() for _ in parts[1::2]),
                    next(segment_deltas),
                ]
            )
            for parts in splits
        ]

    def _ordinary_steps(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        piece_offsets, space_runs, apostrophes = _pretokenize(
            data, text_offsets, self._kinds(data, continuation_offsets)
        )
        deltas = flatten_bytes(self._piece_steps(unflatten_bytes(data, piece_offsets)))[
            0
        ].view(np.int8)
        # The int8 cumulative sums can overflow, but wraparound preserves their small differences.
        totals = np.insert(deltas, 0, 0).cumsum(dtype=np.int8)

        # A prefix is pre-tokenized differently from the full text in two cases: if it ends inside a contraction,
        # the apostrophe and the letter are separate pieces, and if it ends with a whitespace run, the run is not split.
        totals[apostrophes + 2] = totals[apostrophes] + 2
        run_deltas = self._piece_steps(
            pa.array(
                [data[start:end].tobytes() for start, end in space_runs],
                pa.large_binary(),
            )
        )
        totals[space_runs[:, 1]] = totals[space_runs[:, 0]] + [
            sum(array("b", run)) for run in run_deltas.to_pylist()
        ]
        return unflatten_bytes(
            np.diff(np.delete(totals, continuation_offsets)),
            text_offsets - np.searchsorted(continuation_offsets, text_offsets),
        )

    def _kinds(self, data: np.ndarray, continuation_offsets: np.ndarray) -> np.ndarray:
        """Return the character class of each byte. Classes come from ``tokenizers`` to match its Unicode version."""
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_classes = self._kind_of[code_points]
        is_unknown = char_classes == _UNKNOWN
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in pc.unique(code_points[is_unknown]).to_pylist():
            self._kind_of[code_point] = [
                len(split(class_char + chr(code_point))) for class_char in _CHAR_CLASSES
            ].index(1)
        char_classes[is_unknown] = self._kind_of[code_points[is_unknown]]
        insert_positions = continuation_offsets - np.arange(len(continuation_offsets))
        return np.insert(
            char_classes, insert_positions, char_classes[insert_positions - 1]
        )

    def _piece_steps(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's per-byte token count deltas. Pieces are sorted to reuse results for common prefixes."""
        encoded = pieces.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        advance = self._advance
        is_compatible = self._follows
        states = [(b"", None, 0)]
        deltas = array("b")
        prev_piece = b""
        results = []
        for piece in encoded.dictionary.take(order).to_pylist():
            diff_bits = int.from_bytes(piece[: len(prev_piece)]) ^ int.from_bytes(
                prev_piece[: len(piece)]
            )
            common_length = (
                min(len(piece), len(prev_piece)) - (diff_bits.bit_length() + 7) // 8
            )
            del states[common_length + 1 :], deltas[common_length:]
            for byte in piece[common_length:]:
                suffix, _, count = states[-1]
                suffix, candidates = advance(suffix, byte)
                for token, size in candidates:
                    _, prev_token, prev_count = states[-size]
                    if prev_token is None or is_compatible(prev_token, token):
                        break
                states.append((suffix, token, prev_count + 1))
                deltas.append(prev_count + 1 - count)
            results.append(deltas.tobytes())
            prev_piece = piece
        return (
            pa.array(results, pa.large_binary())
            .take(np.argsort(order))
            .take(encoded.indices)
        )

    def _tokens_ending(
        self, tail: bytes, byte: int
    ) -> tuple[bytes, list[tuple[int, int]]]:
        """Append ``byte`` to ``tail`` and match its suffixes against the vocabulary.

        Returns the longest suffix that is a token prefix, and the rank and size of each suffix that is a full token.
        """
        tail += bytes([byte])
        suffixes = [
            tail[start:]
            for start in range(len(tail))
            if tail[start:] in self._beginnings
        ]
        return suffixes[0], [
            (self._ranks[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._ranks
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two tokens as that same pair.

        Undoes their merges in reverse order, looking for a merge across the boundary that would take priority.
        """
        rank_limit = len(self._halves)
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            if left < 0 and right < 0:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so here the boundary merge also wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def _pretokenize(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return piece offsets, the start and end of each split whitespace run, and offsets of two-letter contractions."""
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run that precedes other text. A plain space attaches to that text.
    is_space = char_classes == _SPACE
    starts = np.flatnonzero(is_space & is_split[:-1])
    ends = np.flatnonzero(is_space & is_split[1:]) + 1
    starts = starts[~is_text_boundary[ends]]
    ends = ends[~is_text_boundary[ends]]
    last_char_offsets = ends - 1
    while (is_continuation := data[last_char_offsets] >> 6 == 0b10).any():
        last_char_offsets -= is_continuation
    is_split[last_char_offsets], is_split[ends] = True, data[last_char_offsets] != ord(
        " "
    )

    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    long_contractions = []
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1], is_split[matches + len(contraction)] = False, True
        long_contractions += [matches] * (len(contraction) > 2)
    return (
        np.flatnonzero(is_split),
        np.column_stack((starts, ends))[last_char_offsets > starts],
        np.concatenate(long_contractions),
    )
