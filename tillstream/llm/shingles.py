"""Words, lines and word shingles of Arrow text columns, as numpy arrays.

A column's UTF-8 bytes lie one after another in one buffer, so whole groups of
texts are split and hashed at once instead of text by text. A word is a run of
bytes other than the space and the control characters 9 to 13. Equal words,
lines and shingles get equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SHINGLE_WORDS = 5
GROUP_BYTES = 1 << 19

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ORDER_CODES = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; kept for groups of the usual size."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * GROUP_BYTES:
            _powers[base] = table
    return table[:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits; one to one."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@dataclass
class TextGroup:
    """Neighbouring texts: ``data`` holds their bytes, text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table(BASE, len(self.data)), out=sums[1:])
        return sums

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per byte span; equal for equal bytes."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        inverse = _power_table(BASE_INVERSE, len(self.data) + 1)
        spans = (self._prefix[ends] - self._prefix[starts]) * inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))

    def runs(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs between break bytes, and each text's first run (one more entry than texts).

        A run never crosses from one text into the next.
        """
        inside = ~breaks
        first, last = inside.copy(), inside.copy()
        first[1:] &= breaks[:-1]
        last[:-1] &= breaks[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes per text."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(sums[self.offsets])

    def take(self, rows: np.ndarray) -> TextGroup:
        """The texts at ``rows`` as a group of their own."""
        parts = [self.data[self.offsets[i] : self.offsets[i + 1]] for i in rows]
        ends = np.cumsum([0, *map(len, parts)])
        return TextGroup(self.first_row, np.concatenate(parts) if parts else self.data[:0], ends)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(SPACE[self.data])

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the five-word shingles in text order, and each text's first one.

        A text of one to four words has one shingle, its whole word sequence.
        """
        starts, ends, bounds = self.words
        hashes = self.hash_spans(starts, ends)
        counts = np.diff(bounds)
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], sizes)
        padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
        sums = np.zeros(len(at), dtype=np.uint64)
        for step, code in enumerate(_ORDER_CODES):
            sums += padded[at + step] * code
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            own = hashes[bounds[i] : bounds[i + 1]]
            sums[firsts[i]] = (own * _ORDER_CODES[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        return mix(sums), firsts


def text_groups(column: pa.Array | pa.ChunkedArray, lower: bool = False, group_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """Splits a string column into groups of about ``group_bytes``; a longer text is a group of its own.

    Null texts count as empty. ``lower`` turns A-Z into a-z.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    row = 0
    for chunk in chunks:
        chunk = chunk.fill_null("").cast(pa.large_string())
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1] if len(chunk) else np.zeros(1, np.int64)
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + group_bytes, side="right")) - 1)
            part = data[offsets[i] : offsets[j]]
            yield TextGroup(row + i, LOWER[part] if lower else part, offsets[i : j + 1] - offsets[i])
            i = j
        row += len(chunk)


def hash_texts(column: pa.Array) -> np.ndarray:
    """One hash for each text of a column; equal for equal texts."""
    groups = [group.hash_spans(group.offsets[:-1], group.offsets[1:]) for group in text_groups(column)]
    return np.concatenate([np.zeros(0, dtype=np.uint64), *groups])
