"""Segmentation lattice for a SentencePiece model, with Viterbi search for the best path.

In a unigram model, a path's weight is the sum of its pieces' scores. A BPE model has no such scores, but its output
is the only path on which every adjacent pair of pieces is unchanged when encoded in isolation (Berglund and van der
Merwe, 2023). Weighting those transitions 0 and all others minus infinity makes BPE a best-path problem too.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from riskframe.llm.batches import (
    flatten_binary,
    group_indices_by_key,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from riskframe.llm.unit_cache import TokenizationCache

# A boundary state: an offset into a chunk, and the id of the piece before it (entry) or after it (exit).
State = Sequence[int]

# Outside the Unicode range, so no piece can contain it.
_SENTINEL_CODE_POINT = 0x1FFFFF
_CODE_POINT_BITS = 21
_HASH_TABLE_BITS = 21
# SentencePiece scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
# Protobuf fields that, when appended to a model, disable its dummy prefix and whitespace trimming.
_VERBATIM_NORMALISER_SPEC = b"\x1a\x04\x18\x00\x20\x00"


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceLattice:
    """Lattice over normalised text. The unknown piece id also represents "no piece" at either end of a text."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        piece_texts = [
            (
                ""
                if any(check(piece) for check in special_checks)
                else processor.id_to_piece(piece)
            )
            for piece in range(processor.get_piece_size())
        ]
        self._pieces = {
            piece_text: piece
            for piece, piece_text in enumerate(piece_texts)
            if piece_text
        }
        self._lengths = np.array([len(piece_text) or 1 for piece_text in piece_texts])
        self.longest = int(self._lengths.max())
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._weigh = _build_transition_weights(processor, model, piece_texts)

        prefixes = sorted(
            {
                piece_text[:length]
                for piece_text in self._pieces
                for length in range(len(piece_text) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._piece_at = np.array(
            [self._pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )

        # It is safe to split between characters that are never adjacent in a piece. A hash collision only misses a split.
        bigrams = to_code_points(
            "".join(
                left + right
                for piece_text in self._pieces
                for left, right in pairwise(piece_text)
            )
        )
        self._separate = np.ones(1 << _HASH_TABLE_BITS, bool)
        self._separate[_hash_to_slot(bigrams[::2], bigrams[1::2])] = False
        self._cache = TokenizationCache(self._encode_units)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete texts and return their concatenated token ids and per-text offsets."""
        code_points = to_code_points("".join(texts))
        return self._cache.encode(
            code_points,
            lengths_to_offsets([len(text) for text in texts]),
            self._cuts(code_points),
        )

    def states_at(self, text: str, boundary: int) -> list[tuple[int, int, int]]:
        """Return (start, end, id) for each piece that could cover the character before ``boundary``. Every path uses one."""
        states = [
            (start, end, self._pieces[text[start:end]])
            for start in range(boundary - self.longest, boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if text[start:end] in self._pieces
        ]
        return (
            states
            if text[boundary - 1] in self._pieces
            else [*states, (boundary - 1, boundary, self.unknown)]
        )

    def transfer(
        self, chunk: str, entries: Sequence[State], exits: Sequence[State]
    ) -> np.ndarray:
        """Return the best path weight from each entry state to each exit state, up to a shared additive constant."""
        code_points = to_code_points(chunk)
        (entry_offsets, before), (exit_offsets, after) = (
            np.array(entries).T,
            np.array(exits).T,
        )
        first_split, last_split = self._shared_stretch(
            code_points, entry_offsets.max(), exit_offsets.min()
        )
        if first_split < last_split:
            code_points = np.concatenate(
                [
                    code_points[:first_split],
                    [_SENTINEL_CODE_POINT],
                    code_points[last_split:],
                ]
            )
            exit_offsets = exit_offsets - (last_split - first_split - 1)
        best_weights, last_pieces = self._forward(
            code_points,
            np.arange(len(code_points)),
            entry_offsets[:, None],
            before[:, None],
        )
        return best_weights[:, exit_offsets] + self._weigh(
            last_pieces[:, exit_offsets], after
        )

    def trace(
        self, chunks: Sequence[str], entries: Sequence[State], exits: Sequence[State]
    ) -> list[np.ndarray]:
        """Return the token ids on each chunk's best path, excluding the entry piece and including the exit piece.

        Only a chunk's head depends on the entry state. The tails are encoded in one batch, like complete texts.
        """
        head_ids, tail_texts, exit_ids = [], [], []
        for chunk, (start, before), (end, after) in zip(chunks, entries, exits):
            code_points = to_code_points(chunk)
            first_split, _ = self._shared_stretch(code_points, start, end)
            head_ids.append(
                self._best_paths(
                    code_points[start:first_split],
                    np.array([0, first_split - start]),
                    before,
                )[0]
            )
            tail_texts.append(chunk[first_split:end])
            # The last chunk of a text has no exit piece, so this slice is empty.
            exit_code_point = code_points[end : end + 1]
            exit_ids.append(
                self._with_bytes(
                    np.full(len(exit_code_point), after, np.int32), exit_code_point
                )[0]
            )
        ids, offsets = self.encode(tail_texts)
        return [
            np.concatenate(parts)
            for parts in zip(head_ids, np.split(ids, offsets[1:-1]), exit_ids)
        ]

    def _cuts(self, code_points: np.ndarray) -> np.ndarray:
        return self._separate.take(_hash_to_slot(code_points[:-1], code_points[1:]))

    def _shared_stretch(
        self, code_points: np.ndarray, start: int, end: int
    ) -> tuple[int, int]:
        """Return the first and last offsets in a range that every path passes through, or ``(end, end)`` if none."""
        split_points = start + 1 + np.flatnonzero(self._cuts(code_points[start:end]))
        return (split_points[0], split_points[-1]) if len(split_points) else (end, end)

    def _encode_units(self, units: pa.Array) -> pa.Array:
        data, offsets = flatten_binary(units)
        return to_list_array(
            *self._best_paths(data.view("<u4"), offsets // 4, self.unknown)
        )

    def _best_paths(
        self, code_points: np.ndarray, offsets: np.ndarray, before: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one forward pass over the texts delimited by ``offsets``, with a sentinel after each, then backtrack."""
        code_points = np.insert(code_points, offsets[1:], _SENTINEL_CODE_POINT)
        starts = offsets + np.arange(len(offsets))
        _, (last_pieces,) = self._forward(
            code_points, concat_ranges(0, np.diff(starts)), starts[None, :-1], before
        )

        path_pieces = np.full(len(code_points), -1, np.int32)
        cursors, text_starts = starts[1:] - 1, starts[:-1]
        while (active := cursors > text_starts).any():
            cursors = cursors[active]
            text_starts = text_starts[active]
            piece = last_pieces[cursors]
            cursors = cursors - self._lengths[piece]
            path_pieces[cursors] = piece
        piece_starts = np.flatnonzero(path_pieces >= 0)
        ids, id_offsets = self._with_bytes(
            path_pieces[piece_starts], code_points[piece_starts]
        )
        return ids, id_offsets[np.searchsorted(piece_starts, starts)]

    def _forward(
        self,
        code_points: np.ndarray,
        time_steps: np.ndarray,
        entry_offsets: np.ndarray,
        before: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and last piece of the best path to each offset, for each row of ``entry_offsets``.

        This is the Viterbi forward pass. Edges that start at the same time step are relaxed together.
        """
        best_weights = np.full((len(entry_offsets), len(code_points) + 1), -np.inf)
        last_pieces = np.full(best_weights.shape, self.unknown, np.int32)
        np.put_along_axis(best_weights, entry_offsets, 0, axis=1)
        np.put_along_axis(last_pieces, entry_offsets, before, axis=1)
        starts, pieces = self._edges(code_points)
        ends = starts + self._lengths[pieces]
        # Drop edges that lead from a text's trailing sentinel into the next text.
        within_text = np.append(time_steps, 1)[ends] > 0
        starts = starts[within_text]
        ends = ends[within_text]
        pieces = pieces[within_text]
        for _, edges in group_indices_by_key(
            time_steps.astype(np.min_scalar_type(time_steps.max(initial=0)))[starts]
        ):
            start = starts[edges]
            end = ends[edges]
            piece = pieces[edges]
            candidate_weights = best_weights[:, start] + self._weigh(
                last_pieces[:, start], piece
            )
            row, edge = np.nonzero(candidate_weights > best_weights[:, end])
            best_weights[row, end[edge]], last_pieces[row, end[edge]] = (
                candidate_weights[row, edge],
                piece[edge],
            )
        return best_weights, last_pieces

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every matching piece, walking the trie from all positions at once."""
        terminated = np.append(code_points, _SENTINEL_CODE_POINT)
        start = np.arange(len(code_points))
        node = np.zeros(len(code_points), np.int64)
        starts, pieces = [], []
        for depth in count():
            node = (
                self._trie.get_indexer(
                    node << _CODE_POINT_BITS | terminated[start + depth]
                )
                + 1
            )
            piece = self._piece_at[node]
            if depth == 0:
                piece[piece < 0] = self.unknown
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            start, node = start[node > 0], node[node > 0]
            if not len(start):
                return np.concatenate(starts), np.concatenate(pieces)

    def _with_bytes(
        self, pieces: np.ndarray, first_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unknown characters. Return the token ids and each piece's offset into them."""
        is_unknown = pieces == self.unknown
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], first_code_points[is_unknown], side="right"
        )
        utf8_bytes = (
            first_code_points[is_unknown]
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )
        ids = np.repeat(pieces, token_counts)
        ids[ids == self.unknown] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(token_counts)


class _UnigramWeights:
    """Unigram transition weights: each piece's score, independent of the previous piece."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._scores = np.array(
            [processor.get_score(piece) for piece in range(processor.get_piece_size())]
        )
        self._scores[processor.unk_id()] = self._scores.min() - _UNKNOWN_PENALTY

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores[pieces]


class _BpeWeights:
    """Cached BPE transition weights. A transition is valid if re-encoding the two pieces' text gives the same pair."""

    def __init__(self, model: bytes, piece_texts: Sequence[str]) -> None:
        self._verbatim = SentencePieceProcessor(
            model_proto=model + _VERBATIM_NORMALISER_SPEC
        )
        self._spellings = piece_texts
        self._pairs = np.full(1 << _HASH_TABLE_BITS, -1)
        self._is_open = np.zeros(1 << _HASH_TABLE_BITS, bool)

    def __call__(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pairs = before.astype(np.int64) << 32 | pieces
        slots = _hash_to_slot(before, pieces)
        is_valid = self._is_open[slots]
        cache_miss = self._pairs[slots] != pairs
        if cache_miss.any():
            uncached_pairs, inverse = np.unique(pairs[cache_miss], return_inverse=True)
            is_valid[cache_miss] = np.array(
                [
                    self._stay_apart(*divmod(pair, 1 << 32))
                    for pair in uncached_pairs.tolist()
                ]
            )[inverse]
            self._pairs[slots[cache_miss]], self._is_open[slots[cache_miss]] = (
                pairs[cache_miss],
                is_valid[cache_miss],
            )
        return np.where(is_valid, 0, -np.inf)

    def _stay_apart(self, left: int, right: int) -> bool:
        expected_ids = [piece for piece in (left, right) if self._spellings[piece]]
        return (
            self._verbatim.encode(self._spellings[left] + self._spellings[right])
            == expected_ids
        )


def _build_transition_weights(
    processor: SentencePieceProcessor, model: bytes, piece_texts: Sequence[str]
) -> _UnigramWeights | _BpeWeights:
    """Select weights by model type. SentencePiece does not expose it, but only unigram models support n-best encoding."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return _BpeWeights(model, piece_texts)
    return _UnigramWeights(processor)


def _hash_to_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map pairs of integers to hash table slots."""
    mixed = left.astype(np.uint32, copy=False) * np.uint32(0x85EBCA6B) + right.astype(
        np.uint32, copy=False
    )
    return mixed * np.uint32(0x9E3779B1) >> 32 - _HASH_TABLE_BITS
