"""Words, and hashes of word windows, of whole Arrow text columns at once.

A word is a run of characters other than the space and U+0009 to U+000D.
Texts are read as their UTF-8 buffers, so no Python string is made per word;
work is done in blocks of rows of about BLOCK_BYTES, whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Random values that stand for the bytes in a hash; the seed fixes them for all tasks.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS[:] = [powers(_BASE, size), powers(_BASE_INVERSE, size)]
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a block of texts: `hashes` of all words in order, and `starts`,
    where text i has the words starts[i] to starts[i + 1]. `begin` and `end` are
    the words' byte positions in `data`, where text i begins at offsets[i]."""

    first_row: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans; equal for equal bytes."""
        return mix((self.sums[end] - self.sums[begin]) * _power_tables(len(self.data) + 1)[1][begin])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def all_windows(self, k: int) -> np.ndarray:
        """Hashes of the k words from each word on, across the ends of texts too."""
        n = max(len(self.hashes) - k + 1, 0)
        acc = self.hashes[:n].copy()
        for i in range(1, k):
            acc *= np.uint64(_BASE)
            acc += self.hashes[i : n + i]
        return mix(acc)

    def window_starts(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The first words of all windows of k words that lie in one text, and their
        bounds by text, like `starts`."""
        counts = np.maximum(np.diff(self.starts) - k + 1, 0)
        bounds = np.append(0, np.cumsum(counts))
        return np.repeat(self.starts[:-1] - bounds[:-1], counts) + np.arange(bounds[-1]), bounds

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows in `window_starts`, and their bounds by text."""
        first, bounds = self.window_starts(k)
        return self.all_windows(k)[first], bounds


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 positions where texts begin; a null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes; a longer text is a range of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(stop, n)
        row = stop


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of each block of texts; `lower` takes A-Z as a-z."""
    data, offsets = text_buffers(texts)
    for first, stop in blocks(offsets):
        part = data[offsets[first] : offsets[stop]]
        yield _hashed(first, _LOWER[part] if lower else part, offsets[first : stop + 1] - offsets[first])


def _hashed(first_row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < n)]  # texts lie side by side; a word ends with its text
    opens[edge] = inside[edge + 1]
    closes[edge - 1] = inside[edge]
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power = _power_tables(n + 1)[0]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:n], out=sums[1:])
    words = Words(first_row, data, sums[:0], np.searchsorted(begin, offsets), begin, end, offsets, sums)
    words.hashes = words.spans(begin, end)
    return words
