"""Words and word hashes of whole Arrow text columns, computed on the raw UTF-8 bytes.

Separators and A-Z are ASCII, so no text has to be decoded: one pass over the byte buffer of a
slice of rows finds every word and hashes it. Slices hold about a megabyte of text (or one
longer document), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.int64).astype(_U)
_powers: dict[str, np.ndarray] = {}


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table over the 256 byte values, true inside any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for lo, hi in ranges:
        table[lo : hi + 1] = True
    return table


#: Everything but space and the control characters tab to carriage return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class TextSlice:
    """Consecutive rows [first, first + rows) of a column: their bytes and where each row's begin."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``limit`` bytes; nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offs, offs[first] + limit, "right")) - 1)
        yield TextSlice(first, raw[offs[first] : offs[last]], offs[first : last + 1] - offs[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finalizer of a multiply-xorshift generator)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=_U)
    return _powers["up"], _powers["down"]


def find_words(text: TextSlice, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of ``word_bytes`` within a row, and each row's first word index."""
    offs = text.offsets
    if not len(text.data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(text.rows + 1, np.int64)
    inside = word_bytes[text.data]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    begins, ends = offs[:-1], offs[1:]
    held = ends > begins
    before[begins[held]] = False
    after[ends[held] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    stops = np.flatnonzero(inside & ~after) + 1
    return starts, stops, np.searchsorted(starts, offs)


def hash_words(text: TextSlice, starts: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> np.ndarray:
    """64-bit hash of every word found by ``find_words``; A-Z count as a-z if ``lower``."""
    if not len(starts):
        return np.zeros(0, _U)
    up, down = _power_tables(len(text.data))
    values = np.where(word_bytes, _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES, _U(0))
    return mix(np.add.reduceat(values[text.data] * up[: len(text.data)], starts) * down[starts])


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; entry i covers words i to i + width - 1."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, _U)
    for k in range(width):
        out = out * _U(_BASE) + words[k : k + n]
    return mix(out)
