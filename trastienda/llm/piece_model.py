"""Shared-prefix Viterbi segmentation using the vocabulary of a SentencePiece model.

Iterating over sorted words is equivalent to a depth-first traversal of their trie. The best segmentation of a prefix
does not depend on the suffix, so the traversal keeps one forward state per depth and only computes the states beyond
the prefix shared with the previous word.

For a unigram model, the best path maximizes the sum of piece scores. BPE scores are merge ranks, so summing them
would not reproduce the tokenizer's output. For BPE, a transition between two pieces is valid only if encoding their
concatenation yields the same two pieces. Exactly one path consists of valid transitions, and it is the BPE encoding
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from trastienda.llm.arrays import (
    to_list_array,
    strings_from_offsets,
    segment_sums,
    utf8_bytes,
)

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

_CACHED_STEPS = 1 << 16
_WORD_BATCH_SIZE = 1 << 14

# Best segmentation of a prefix: (previous state, last piece, cumulative score).
_State = tuple["_State | None", str, float]
_MergeStages = list[tuple[float, str, str]]


class PieceModel:
    """Batch encoder and decoder that matches the output of the SentencePiece tokenizer."""

    def __init__(self, model_proto: bytes) -> None:
        sections = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(piece))
            for field, piece in sections
            if field == _PIECES
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(sections).get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        texts = [piece[_TEXT].decode() for piece in pieces]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or not set(kinds) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )

        self._ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", text) for text in self._ids
        ):
            raise ValueError("The model has pieces that span two words.")
        self._scores = {
            text: struct.unpack("<f", pieces[i].get(_SCORE, bytes(4)))[0]
            for text, i in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._unknown_id = kinds.index(_UNKNOWN)
        self._byte_ids = {
            int(text[3:5], 16): i for i, text in enumerate(texts) if kinds[i] == _BYTE
        }
        self._longest = max(map(len, self._ids))
        self._surfaces = pa.array(map(_decode_piece, texts, kinds), pa.binary())
        self._hides_a_space = np.array(
            [text.startswith(SPACE_MARKER) for text in texts]
        ) & bool(normalizer.get(_ADD_DUMMY_PREFIX, True))
        self._is_control = np.array(kinds) == _CONTROL
        self._normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self._is_bpe = model_type == _BPE
        # The caches must not reference the model, or they would outlive the task in a reused worker.
        stages = lru_cache(_CACHED_STEPS)(partial(_trace_merges, self._scores))
        self._may_follow = lru_cache(_CACHED_STEPS)(
            partial(_is_valid_bpe_pair, self._scores, stages)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, segmenting each distinct word in the batch only once."""
        normalized = pa.array(
            [self._normalize(text or "") for text in texts.to_pylist()], pa.string()
        )
        words, word_offsets = _split_on_space_markers(normalized)
        dict_encoded = words.dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary).to_numpy()
        sorted_words = dict_encoded.dictionary.take(sort_order)
        segmented = self.segment(
            word
            for start in range(0, len(sorted_words), _WORD_BATCH_SIZE)
            for word in sorted_words[start : start + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
        )
        ids_per_word = segmented.take(np.argsort(sort_order)).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each id list, skipping control, null and out-of-range ids. Invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        decodable = (ids >= 0) & (ids < len(self._surfaces))
        decodable[decodable] = ~self._is_control[ids[decodable]]
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = ids[decodable]
        surfaces = to_list_array(
            self._surfaces.take(ids),
            segment_sums(decodable, np.append(0, np.cumsum(lengths))),
        )
        offsets = surfaces.offsets.to_numpy()
        texts = [
            (
                data[int(self._hides_a_space[ids[offset]]) :].decode(errors="replace")
                if data
                else ""
            )
            for data, offset in zip(pc.binary_join(surfaces, b"").to_pylist(), offsets)
        ]
        return pa.array(texts, pa.string())

    def segment(self, words: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each normalized word. Sorting the input is optional but maximizes prefix reuse."""
        next_state = self._best_by_merges if self._is_bpe else self._best_by_score
        lookup_id = self._ids.get
        path: list[_State] = [(None, "", 0.0)]
        prev_word = ""
        ids = array("i")
        lengths = array("i")
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(next_state(path, word, end))

            reversed_ids: list[int] = []
            state, piece, _ = path[-1]
            while piece:
                if (piece_id := lookup_id(piece)) is not None:
                    reversed_ids.append(piece_id)
                elif self._byte_ids:
                    reversed_ids.extend(
                        self._byte_ids[byte] for byte in reversed(piece.encode())
                    )
                elif reversed_ids[-1:] != [self._unknown_id]:
                    reversed_ids.append(self._unknown_id)
                state, piece, _ = state
            ids.extend(reversed(reversed_ids))
            lengths.append(len(reversed_ids))
            prev_word = word
        return to_list_array(np.array(ids, np.int32), np.array(lengths, np.int64))

    def _best_by_score(self, path: list[_State], word: str, end: int) -> _State:
        char = word[end - 1]
        best = (
            path[-1],
            char,
            path[-1][2] + self._scores.get(char, self._unknown_score),
        )
        for start in range(end - 2, max(end - self._longest, 0) - 1, -1):
            piece = word[start:end]
            if (
                piece in self._scores
                and (score := path[start][2] + self._scores[piece]) >= best[2]
            ):
                best = (path[start], piece, score)
        return best

    def _best_by_merges(self, path: list[_State], word: str, end: int) -> _State:
        is_valid_pair, vocab = self._may_follow, self._ids
        start = end - 1
        piece = word[start]
        while not is_valid_pair(path[start][1], piece):
            start -= 1
            while (piece := word[start:end]) not in vocab:
                start -= 1
        return path[start], piece, 0.0


def _is_valid_bpe_pair(
    scores: Mapping[str, float],
    stages: Callable[[str], _MergeStages],
    left: str,
    right: str,
) -> bool:
    """Check that BPE encodes ``left + right`` as these two pieces, with no merge across their boundary."""
    if not (right_stages := stages(right)) or not left:
        return bool(right_stages)
    left_stages, i, j = stages(left), 0, 0
    while True:
        (left_score, _, last_symbol), (right_score, first_symbol, _) = (
            left_stages[i],
            right_stages[j],
        )
        if left_score < scores.get(last_symbol + first_symbol, -inf) >= right_score:
            return False
        if left_score < right_score:
            j += 1
        elif left_score > -inf:
            i += 1
        else:
            return True


def _trace_merges(scores: Mapping[str, float], piece: str) -> _MergeStages:
    """Return ``(next merge score, first symbol, last symbol)`` for each BPE merge stage of a piece.

    The highest-scoring adjacent pair is merged first, with ties going to the leftmost. Returns an empty list if the
    merges never produce the piece.
    """
    symbols, stages = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]
        if (best_score := max(pair_scores)) == -inf:
            return []
        stages.append((best_score, symbols[0], symbols[-1]))
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*stages, (-inf, piece, piece)]


def _split_on_space_markers(normalized: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each run of space markers, returning the words and each text's offset into them."""
    data, offsets = utf8_bytes(normalized)
    first, second, third = SPACE_MARKER.encode()
    marker_starts = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_offsets(data, boundaries), np.searchsorted(boundaries, offsets)


def _decode_piece(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return (
        _UNKNOWN_TEXT if kind == _UNKNOWN else text.replace(SPACE_MARKER, " ")
    ).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte = message[pos]
            value, shift, pos = value | (byte & 0x7F) << shift, shift + 7, pos + 1
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field, message[pos : pos + size]
            pos += size
