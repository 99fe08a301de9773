"""Texts of an Arrow batch as flat NumPy arrays: bytes, word spans, rolling hashes.

Tasks that look at every byte of every text handle many texts in one go: the
texts of a chunk lie behind each other in one byte array, and ``offsets[i]`` to
``offsets[i + 1]`` is text ``i``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20

# Lower-cases A-Z and leaves every other byte as it is.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

# Space, tab, newline, vertical tab, form feed and carriage return end a word.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[32, *range(9, 14)]] = False


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the UTF-8 bytes and offsets of ``column``.

    A slice holds ``max_bytes`` of text at most, or a single longer text. A null
    text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        texts = texts.cast(pa.large_string()).fill_null("")
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (
                batch.slice(first, last - first),
                data[ends[first] : ends[last]],
                ends[first : last + 1] - ends[first],
            )
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never reach across texts."""
    inside = WORD_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, behind each other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; a bijection, so no values fall together."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _power_table(base: int, size: int) -> np.ndarray:
    return _powers(base, max(1 << (size - 1).bit_length(), CHUNK_BYTES))[:size]


class RollingHash:
    """Prefix sums of a polynomial hash modulo 2**64, for the hash of any span of ``data``.

    Byte ``c`` at position ``i`` adds ``value[c] * base**i``. The difference of two
    prefix sums, divided by ``base**start``, depends on the span's bytes alone.
    """

    def __init__(self, data: np.ndarray):
        terms = _BYTE_VALUES[data]
        terms *= _power_table(_BASE, len(data) + 1)[:-1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = _power_table(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        count = max(len(self.sums) - width, 0)
        return mix((self.sums[width:] - self.sums[:count]) * self.inverse[:count])
