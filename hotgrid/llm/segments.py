"""Array helpers shared by the text operators: blocks of texts and hashes of their segments.

Texts are handled as flat NumPy arrays, so that splitting and hashing words costs
a few vector operations per block instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hotgrid.session import ship_by_value

ship_by_value(__name__)

#: Characters or bytes that one step of array work handles; longer texts make a block of their own.
BLOCK = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 5
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def text_blocks(lengths: np.ndarray, block: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges (first, last) whose summed length stays near `block`; every row is in one range."""
    first, total = 0, 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > block:
            yield first, i
            first, total = i, 0
        total += n
    if first < len(lengths):
        yield first, len(lengths)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 * BLOCK) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of about `size` bytes of text, so that memory does not follow the batch."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for a, b in text_blocks(length, size):
            yield batch.slice(a, b - a)


def runs(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value that occurs, in ascending order, and where."""
    order = np.argsort(values, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(values[order]) != 0]) if len(order) else order
    yield from zip(values[order[first]].tolist(), np.split(order, first[1:]))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble uint64 values so that all bits depend on all bits (a one-to-one function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(31))


class SegmentHash:
    """64-bit hashes of slices of an array, equal for equal slices wherever they start.

    A slice's hash is its polynomial in a fixed odd base modulo 2**64, read off
    prefix sums, then scrambled.
    """

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            n = max(n, BLOCK + 1)
            for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.add(values, 1, out=sums[1:], casting="unsafe")
        sums[1:] *= self.power[:len(values)]
        np.add.accumulate(sums, out=sums)
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all runs (start, length), one after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)


class PairTable:
    """Lookup from pairs of symbol numbers to a value, for whole arrays at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]) -> None:
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.array(list(pairs.values()), np.int64)[order]

    def __call__(self, left: np.ndarray, right: np.ndarray, missing: int) -> np.ndarray:
        """The value of each (left, right); `missing` for unknown pairs and negative symbols."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.values[at], missing)


class WordNumbers:
    """Numbers distinct segments in order of appearance, by their hashes."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of each segment, positions of the first segment of each number not seen before)."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        before, known = len(self.known), self.known
        numbers = np.fromiter((known.setdefault(h, len(known)) for h in distinct.tolist()), np.int64, len(distinct))
        new = numbers >= before
        return numbers[inverse], first[new]


_IS_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8) + np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), 32, 0).astype(np.uint8)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: (all bytes with A-Z lower-cased, starts, ends, text number of each word).

    Words are what ASCII white space separates.
    """
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    white = _IS_WHITE[data]
    starts = np.flatnonzero(~white & np.r_[True, white[:-1]])
    ends = np.flatnonzero(white & np.r_[False, ~white[:-1]])
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    return data, starts, ends, np.searchsorted(np.cumsum(length + 1), starts, "right")
