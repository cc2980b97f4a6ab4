"""Subword lattices: the probability of a word over all its segmentations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The byte that opens a word; no word contains it.
OPENS = 32
_PRIME = np.uint64(0x100000001B3)
# Words times bytes worked through at once.
_CELLS = 1 << 20


class Lattice:
    """Unigram pieces over bytes. Every single byte is a piece, so any word has a path."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        known = {piece: i for i, piece in enumerate(pieces)}
        prefixes = {piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}
        keys = {}
        for prefix in prefixes:
            h = 0xCBF29CE484222325
            for byte in prefix:
                h = ((h ^ (byte + 1)) * int(_PRIME)) & ((1 << 64) - 1)
            keys[h] = known.get(prefix, -1)
        self.keys = np.array(sorted(keys), np.uint64)
        self.piece = np.array([keys[int(k)] for k in self.keys])
        self.reweigh(weights)

    def reweigh(self, weights: np.ndarray) -> None:
        self.logs = np.log(weights / weights.sum())

    def _arcs(self, text: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(end, rows, pieces) of the pieces that begin at `start`."""
        rows = np.arange(len(text))
        h = np.full(len(text), 0xCBF29CE484222325, np.uint64)
        for end in range(start, text.shape[1]):
            h = (h ^ (text[rows, end].astype(np.uint64) + np.uint64(1))) * _PRIME
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            alive = self.keys[at] == h
            rows, h, piece = rows[alive], h[alive], self.piece[at[alive]]
            if not len(rows):
                return
            whole = piece >= 0
            if whole.any():
                yield end + 1, rows[whole], piece[whole]

    def _forward(self, text: np.ndarray) -> tuple[np.ndarray, list]:
        sums = np.full((text.shape[1] + 1, len(text)), -np.inf)
        sums[0] = 0
        arcs = []
        for start in range(text.shape[1]):
            for end, rows, piece in self._arcs(text, start):
                sums[end, rows] = np.logaddexp(sums[end, rows], sums[start, rows] + self.logs[piece])
                arcs.append((start, end, rows, piece))
        return sums, arcs

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Natural logarithm of each word's probability."""
        result = np.zeros(len(words))
        for rows, text in _by_length(words):
            result[rows] = self._forward(text)[0][-1]
        return result

    def expected_pieces(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of counted words."""
        used = np.zeros(len(self.logs))
        for of, text in _by_length(words):
            sums, arcs = self._forward(text)
            back = np.full_like(sums, -np.inf)
            back[-1] = 0
            for start, end, rows, piece in reversed(arcs):
                path = self.logs[piece] + back[end, rows]
                back[start, rows] = np.logaddexp(back[start, rows], path)
                share = np.exp(sums[start, rows] + path - sums[-1, rows])
                used += np.bincount(piece, share * counts[of[rows]], len(used))
        return used


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and a byte matrix of words of equal length, opened by OPENS."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"\0", np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        if len(group):
            size = int(sizes[group[0]])
            for rows in np.array_split(group, len(group) * (size + 1) // _CELLS + 1):
                text = np.full((len(rows), size + 1), OPENS, np.uint8)
                text[:, 1:] = data[offsets[rows][:, None] + np.arange(size)]
                yield rows, text
