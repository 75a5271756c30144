"""Vectorised splitting and hashing of Arrow text columns with numpy.

Texts are handled as UTF-8 bytes in blocks of whole rows, so a task's memory
follows the block size (or its longest single text), not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything but ASCII letters and the bytes of non-ASCII characters.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**64, size=256, dtype=np.uint64)
_powers = {True: np.ones(1, dtype=np.uint64), False: np.ones(1, dtype=np.uint64)}


class Block(NamedTuple):
    """Rows ``first``.. of a column: their bytes, and where each row starts and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of the words of a block, and the first word of each row."""

    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Whole rows of a text or binary column, about ``block_bytes`` at a time; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offset_buffer, data_buffer = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offset_buffer, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
        to = min(to, len(texts))
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def split_words(block: Block, separators: np.ndarray = SPACE) -> Words:
    """The maximal runs of bytes that aren't separators; no word crosses a row."""
    inside = ~separators[block.data]
    n = len(inside)
    first, last = np.zeros(n + 1, dtype=bool), np.zeros(n + 1, dtype=bool)
    first[block.offsets], last[block.offsets] = True, True
    first[1:n] |= ~inside[:-1]
    last[1:n] |= ~inside[1:]
    start = np.flatnonzero(first[:n] & inside)
    end = np.flatnonzero(last[1:] & inside) + 1
    return Words(start, end, np.searchsorted(start, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int, inverse: bool) -> np.ndarray:
    """The powers 0 to n - 1 of the base, or of its inverse, modulo 2**64."""
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, BLOCK_BYTES), pow(_BASE, -1, 2**64) if inverse else _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers[inverse] = np.multiply.accumulate(steps)
    return _powers[inverse][:n]


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of ascending byte ranges that don't overlap."""
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, side="right")))
        low, high = start[at], end[to - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[low:high]] * _power(high - low, False), out=sums[1:])
        own = start[at:to] - low
        out[at:to] = (sums[end[at:to] - low] - sums[own]) * _power(high - low, True)[own]
        at = to
    return mix(out)


def hash_overlapping(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of any byte ranges; needs 24 bytes of memory for each byte of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power(len(data), False), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(len(data), True)[start])


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``size`` consecutive units; the caller drops those that cross rows."""
    n = max(0, len(units) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_BASE)
        out += units[k : k + n]
    return mix(out)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each unit, the row it belongs to, from the first unit of each row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sliding(x: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The least (or, with np.maximum, the greatest) of every ``size`` consecutive values."""
    if len(x) < size:
        return x[:0]
    span = 1
    while span * 2 <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = size - span
    return pick(x[: len(x) - rest], x[rest:]) if rest else x
