"""Words and word windows of text batches as 64-bit codes.

Words are runs of characters other than space, tab and line breaks.  They are
hashed straight from the UTF-8 bytes of an Arrow column, so no Python string
is made per word.  Equal words have equal codes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rillet.session import ship_by_value

# Text is hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_WORD_STEP = 0x9E3779B97F4A7C15 | 3
_WINDOW_STEP = 0xC2B2AE3D27D4EB4F | 3
_U = np.uint64


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``code``: hash per word; ``start`` and ``end``: byte bounds in ``data``;
    ``first``: per text the index of its first word, with one closing entry.
    """

    data: np.ndarray
    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code; one-to-one."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x *= _U(0xC4CEB9FE1A85EC53)
    x ^= x >> _U(33)
    return x


def _powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd step and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, step: int):
        self._steps = step, pow(step, -1, 1 << 64)
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def take(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(self._up):
            return self._up[:n], self._down[:n]
        up, down = (_powers(s, n) for s in self._steps)
        if n <= 2 * SLICE_BYTES:
            self._up, self._down = up, down
        return up, down


class Hasher:
    """Hashes words and word windows; holds tables that a task reuses for all its batches."""

    def __init__(self) -> None:
        self._byte = mix(np.arange(1, 257, dtype=np.uint64) * _U(_WINDOW_STEP))
        self._gap = np.zeros(256, dtype=bool)
        self._gap[[9, 10, 11, 12, 13, 32]] = True
        self._of_bytes = _Powers(_WORD_STEP)
        self._of_words = _Powers(_WINDOW_STEP)

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Words of the texts ``data[bounds[i]:bounds[i + 1]]``."""
        n = len(data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return Words(data, none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
        inside = ~self._gap[data]
        cut = np.zeros(n + 1, dtype=bool)
        cut[bounds] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | cut[1:n]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | cut[1:n]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = self._of_bytes.take(n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self._byte[data] * up, out=total[1:])
        code = mix((total[end] - total[start]) * down[start])
        return Words(data, code, start, end, np.searchsorted(start, bounds))

    def windows(self, code: np.ndarray, size: int) -> np.ndarray:
        """A code for each run of ``size`` entries of ``code``, by its first entry."""
        n = len(code)
        if n < size:
            return np.zeros(0, dtype=np.uint64)
        up, down = self._of_words.take(n)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(code * up, out=total[1:])
        return mix((total[size:] - total[:-size]) * down[: n - size + 1])


def inside_text(words: Words, size: int) -> np.ndarray:
    """For each possible window start: whether all ``size`` words belong to one text."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    last = np.repeat(words.first[1:], words.counts())
    return np.arange(n) + size <= last[:n]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of each text; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into row ranges of about ``most`` bytes: first row, row after, bytes, bounds."""
    if not len(column):
        return
    data, bounds = column_bytes(column)
    row = 0
    while row < len(bounds) - 1:
        after = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most, side="right")) - 1)
        yield row, after, data[bounds[row] : bounds[after]], bounds[row : after + 1] - bounds[row]
        row = after


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``first[i] .. first[i] + count[i] - 1``."""
    total = int(count.sum())
    shift = np.repeat(first - np.concatenate(([0], np.cumsum(count)[:-1])), count) if total else 0
    return np.arange(total) + shift


ship_by_value(__name__)
