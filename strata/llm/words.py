"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

Texts are read in slices of half a megabyte, so memory does not depend on the
size of a batch; one text longer than a slice makes a slice of its own. A word
is a run of bytes outside a set of separators, which are all ASCII, so this
agrees with splitting the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256)
SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = (_BYTES < 128) & ~np.isin(_BYTES, [ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])
NEW_LINE = _BYTES == 0x0A
AS_IS = _BYTES.astype(np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2 ** 64, kept for the next slices unless one is very long."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    made = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= 2 * SLICE_BYTES:
        _powers = made[0], made[1]
    return made[0], made[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The number of flagged bytes of each text."""
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[self.bounds])

    def words(self, separators: np.ndarray = SPACE, letters: np.ndarray = LOWER) -> Words:
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        change = inside[1:] != inside[:-1]
        # A text border ends one word and begins another where both sides are inside.
        borders = np.unique(self.bounds[1:-1])
        borders = borders[inside[borders] & inside[borders + 1]] if len(borders) else borders
        edges = np.sort(np.concatenate((np.flatnonzero(change), borders, borders)))
        return Words(self, edges[::2], edges[1::2], letters)


@dataclass
class Words:
    """Words in order; those of text ``i`` are ``first[i]`` to ``first[i + 1] - 1``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        data = self.texts.data
        powers, inverse = _grown_powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.letters[data].astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words inside one text, and the word that each begins with."""
        if len(self.starts) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.flatnonzero(self.text_of[: len(self.starts) - n + 1] == self.text_of[n - 1 :])
        value = self.hashes[at]
        for k in range(1, n):
            value = value * _GRAM_BASE + self.hashes[at + k]
        return mix(value), at


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Consecutive rows with their texts, about ``SLICE_BYTES`` of text at a time. Null counts as empty."""
    for batch in batches:
        text = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(text):
            continue
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        begin = 0
        while begin < len(text):
            end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1
            end = min(max(end, begin + 1), len(text))
            yield batch.slice(begin, end - begin), Texts(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            begin = end
