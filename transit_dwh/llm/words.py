"""Vectorised word handling inside Arrow batches.

A word is a run of bytes other than ASCII white space. Words and word
sequences are compared by 64-bit fingerprints that depend on content alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked through in slices of about this many bytes, which bounds the
# temporary arrays of a task; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_PLACES = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _reserve(n: int) -> None:
    """Make the tables of powers cover positions 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps)


def span_hashes(
    codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Fingerprints of the byte spans [start, end) of data."""
    _reserve(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


@dataclass
class Words:
    """The words of consecutive texts: word i of all is data[starts[i]:ends[i]]."""

    data: np.ndarray
    bounds: np.ndarray  # byte offset of each text in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> Words:
    """Find and fingerprint the words; fold_case treats A-Z as a-z."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    return Words(
        data, bounds, starts, ends, np.searchsorted(starts, bounds),
        span_hashes(codes, data, starts, ends),
    )


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(from, to, bytes, byte offsets) of runs of texts; a NULL text has no bytes."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_slices(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, int, Words]]:
    for at, to, data, bounds in text_slices(texts):
        yield at, to, split_words(data, bounds, fold_case)


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of the `size` consecutive words that start at each word.

    The last size - 1 positions would run over the end and are left out.
    """
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for place in range(size):
        total += hashes[place : place + n] * _PLACES[place]
    return mix(total)


def whole_sequence(hashes: np.ndarray) -> np.uint64:
    """Fingerprint of a sequence shorter than a shingle, apart from any shingle's."""
    total = (hashes * _PLACES[: len(hashes)]).sum(dtype=np.uint64) + np.uint64(len(hashes))
    return mix(np.array([total ^ np.uint64(0x5851F42D4C957F2D)]))[0]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return np.zeros(len(keys), bool)
    at = np.searchsorted(again, keys)
    return again[np.minimum(at, len(again) - 1)] == keys
