"""Vectorised reading of words from Arrow string columns.

Texts stay in Arrow's own byte buffers: a block of texts is one byte array with
document offsets, and words, lower-casing and hashes are computed over the whole
block at once. Nulls read as empty texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Words are runs of bytes other than space and the controls from tab to return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE = 1 << 17

#: The number of this setting in the C library's mallopt, and the bytes of a large array.
_MMAP_THRESHOLD, _LARGE_ARRAY = -3, 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_ODD, _SLICE), _powers(_ODD_INVERSE, _SLICE)


@dataclass
class TextBlock:
    """Consecutive texts: their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        return TextBlock(self.first, _LOWER[self.data], self.offsets)


def give_back() -> None:
    """Return freed memory to the system; Python workers outlive their tasks and would keep it.

    From the first call on, large arrays go back as soon as they are freed.
    """
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.mallopt(_MMAP_THRESHOLD, _LARGE_ARRAY)
        libc.malloc_trim(0)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield TextBlock(row, data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end
    give_back()


@dataclass
class Words:
    """Words of a block: byte ranges, the text each belongs to, and each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: TextBlock, inside: np.ndarray = SPACED) -> Words:
    """Runs of bytes for which ``inside`` holds; no word crosses two texts."""
    word = inside[block.data]
    n = len(word)
    edge = np.ones(n + 1, dtype=bool)
    edge[1:n] = word[1:] != word[:-1]
    edge[block.offsets] = True
    cuts = np.flatnonzero(edge)
    keep = word[cuts[:-1]] if n else np.zeros(0, dtype=bool)
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    bounds = np.searchsorted(starts, block.offsets)
    doc = np.repeat(np.arange(block.size), np.diff(bounds))
    return Words(starts, ends, doc, bounds)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; ``starts`` must ascend."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(starts, low + _SLICE // 2)))
        high = int(ends[i:j].max())
        up, down = _UP, _DOWN
        if high - low >= _SLICE:
            up, down = _powers(_ODD, int(high - low) + 1), _powers(_ODD_INVERSE, int(high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        out = (out ^ values[k : k + n]) * _ODD
        out ^= out >> np.uint64(29)
    return mix(out)
