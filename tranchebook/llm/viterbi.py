"""Vectorized Viterbi segmentation of equal-length words into vocabulary pieces.

A unigram model selects the segmentation with the highest total score. A byte-pair (BPE) model uses
greedy merging, whose result is a path through the same lattice: the only one on which every pair of
adjacent pieces stays separate when merged in isolation. All other BPE paths score minus infinity.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Sentinel id for a missing piece. Arrays indexed by piece id have an extra trailing entry for it.
NO_PIECE = -1

_MULTIPLIER = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
_DIRECTORY_BITS = 18


class Lattice:
    """A segmentation lattice over vocabulary pieces, indexed by sorted 64-bit polynomial hashes."""

    def __init__(
        self, piece_to_id: Mapping[str, int], scores: list[float], is_bpe: bool
    ):
        ids = np.fromiter(piece_to_id.values(), np.int32)
        self._lengths = np.zeros(len(scores) + 1, np.int64)
        self._lengths[ids] = [len(piece) for piece in piece_to_id]
        self._longest = int(self._lengths.max())
        self._scores = np.full(len(scores) + 1, -np.inf)
        self._scores[ids] = np.array(scores)[ids]
        self._hashes = np.zeros(len(scores) + 1, np.uint64)
        self._hashes[ids] = np.fromiter(map(_hash, piece_to_id), np.uint64)

        self._ids = np.append(ids[np.argsort(self._hashes[ids])], np.int32(NO_PIECE))
        self._keys = np.append(self._hashes[self._ids[:-1]], np.uint64(_MODULUS - 1))
        prefixes = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, prefixes).astype(np.int32)

        self._merges_greedily = is_bpe
        if is_bpe:
            self._record_merges(piece_to_id)

    def split(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words, returning the flattened piece ids and the piece count per word.

        ``words`` has one row of code points per word. The count is 0 if a word cannot be segmented.
        """
        n_words, length = words.shape
        char_codes = words.T.astype(np.uint64, order="C") + 1
        word_indices = np.arange(n_words)
        hashes = np.zeros((length, n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), NO_PIECE, np.int32)
        for end in range(1, length + 1):
            starts = slice(max(end - self._longest, 0), end)
            hashes[starts] += char_codes[end - 1]
            hashes[starts] *= np.uint64(_MULTIPLIER)
            piece_ids = self._find(hashes[starts].ravel())
            path_scores = best_scores[starts].ravel() + self._scores[piece_ids]
            if self._merges_greedily:
                prev_ids = backpointers[starts].ravel()
                candidates = np.flatnonzero(
                    (path_scores > -np.inf) & (prev_ids != NO_PIECE)
                )
                path_scores[
                    candidates[self._fuse(prev_ids[candidates], piece_ids[candidates])]
                ] = -np.inf
            best_indices = (
                path_scores.reshape(-1, n_words).argmax(axis=0) * n_words + word_indices
            )
            best_scores[end], backpointers[end] = (
                path_scores[best_indices],
                piece_ids[best_indices],
            )

        on_path = np.zeros((n_words, length + 1), bool)
        ends = np.where(best_scores[length] > -np.inf, length, 0)
        while ends.any():
            on_path[word_indices, ends] = ends > 0
            ends -= self._lengths[backpointers[ends, word_indices]]
        return backpointers.T[on_path], on_path.sum(axis=1)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash, scanning the sorted keys from each hash prefix's offset."""
        slots = self._directory[
            (hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < hashes[pending]]
        return np.where(self._keys[slots] == hashes, self._ids[slots], NO_PIECE)

    def _record_merges(self, piece_to_id: Mapping[str, int]) -> None:
        """Precompute the sequence of greedy merge states that builds each piece."""
        scores = dict(
            zip(piece_to_id, self._scores[list(piece_to_id.values())].tolist())
        )
        self._first_states = np.zeros(len(self._scores), np.int64)
        states = []
        for piece, piece_id in piece_to_id.items():
            self._first_states[piece_id] = len(states)
            symbols = list(piece)
            while True:
                merge_scores = [
                    scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(merge_scores, default=-np.inf)
                head, tail = [piece_to_id.get(symbols[i], NO_PIECE) for i in (0, -1)]
                states.append((head, tail, best_score))
                if best_score == -np.inf:
                    break
                i = merge_scores.index(best_score)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            if len(symbols) > 1:
                self._scores[piece_id] = -np.inf
        self._heads, self._tails, self._next_gains = map(np.array, zip(*states))
        powers = [
            pow(_MULTIPLIER, length, _MODULUS) for length in range(self._longest + 1)
        ]
        self._shifts = np.array(powers, np.uint64)[self._lengths]

    def _fuse(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether greedy merging would cross the boundary between each pair of pieces.

        The merges of both pieces are replayed together, highest score first and left first on ties.
        """
        pairs = pa.array(
            left_ids.astype(np.int64) << 32 | right_ids
        ).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        left = self._first_states[distinct_pairs >> 32]
        right = self._first_states[distinct_pairs & 0xFFFFFFFF]
        is_merged = np.zeros(len(distinct_pairs), bool)
        pending = np.arange(len(distinct_pairs))
        while len(pending):
            tail, head = self._tails[left], self._heads[right]
            merged_hash = self._hashes[tail] * self._shifts[head] + self._hashes[head]
            cross_score = self._scores[self._find(merged_hash)]
            left_score = self._next_gains[left]
            right_score = self._next_gains[right]
            is_merged[pending] = crosses = (cross_score > left_score) & (
                cross_score >= right_score
            )
            is_active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_merged[pairs.indices.to_numpy()]


def _hash(piece: str) -> int:
    value = 0
    for char in piece:
        value = (value + ord(char) + 1) * _MULTIPLIER % _MODULUS
    return value
