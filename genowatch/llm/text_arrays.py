"""Words and word hashes of whole Arrow text columns, computed with numpy.

Texts stay as one UTF-8 byte buffer per slice of rows; words are found from
byte classes, so nothing is created per word in Python. Slices bound the memory
of a task: a slice holds about ``SLICE_BYTES`` of text, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words end at a blank or at one of the control characters tab to carriage return.
SPACE_SEPARATED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) of a string column; null rows are empty texts."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, int(offsets[row]) + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        at = offsets[row:stop + 1].astype(np.int64)
        yield slice(row, stop), data[at[0]:at[-1]], at - at[0]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text number of every word; words never cross texts."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(inside & (~after[1:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    ones = np.ones(size, np.uint64)
    ones[1:] = _BASE
    up = np.cumprod(ones)
    ones[1:] = inverse
    return up, np.cumprod(ones)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hasher(data: np.ndarray, fold_case: bool = True):
    """A function (starts, ends) -> 64-bit hashes of those byte ranges of ``data``."""
    size = max(SLICE_BYTES, len(data)) + 1
    up, down = _powers(1 << (size - 1).bit_length())
    codes = _byte_codes()[LOWER] if fold_case else _byte_codes()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:len(data)], out=sums[1:])

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return hashes


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = words[:count].copy()
    for k in range(1, size):
        total = total * _BASE + words[k:k + count]
    return mix(total + np.uint64(size))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct word shingles of each text.

    A text with fewer than ``size`` words, but not none, has its whole word
    sequence as its only shingle; a text without words has an empty set.
    """
    starts, ends, text = word_spans(data, offsets, SPACE_SEPARATED)
    words = span_hasher(data)(starts, ends)
    windows = window_hashes(words, size)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    out = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= size:
            out.append(np.unique(windows[first:last - size + 1]))
        else:
            out.append(window_hashes(words[first:last], last - first) if last > first else np.zeros(0, np.uint64))
    return out
