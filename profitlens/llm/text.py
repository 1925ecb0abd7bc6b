"""UTF-8 texts of Arrow batches as numpy arrays, and polynomial hashes over them."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer document is hashed alone.  Hashing takes some 70
#: times as much memory.
BLOCK_BYTES = 1 << 20
#: Odd, so that its powers can be inverted modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: A random 64-bit value for every byte.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Powers computed beyond those asked for, as the next block may be a little longer.
POWERS_AHEAD = 1 << 17

_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` or more; kept for blocks, not for longer texts."""
    if base in _powers and len(_powers[base]) >= n:
        return _powers[base]
    out = np.full(n + POWERS_AHEAD, base, np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if n <= BLOCK_BYTES + 1024:
        _powers[base] = out
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (one more entry: the end)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes together, or one longer row."""
    row, n = 0, len(starts) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
        yield row, min(end, n)
        row = end


def frees_memory(work: Callable) -> Callable:
    """``work``, a function over batches, so that a task that ends gives its free memory back to the
    system.  Spark keeps idle Python workers, which would else hold it beside the next stage's."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
            trim(0)

    return run


def segments(starts: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int, int]]:
    """Rows and bytes to work on at a time: :func:`blocks`, with a longer row in several parts that share
    ``overlap`` bytes, so that every longer string starts in exactly one of them."""
    for lo, hi in blocks(starts):
        first, end = int(starts[lo]), int(starts[hi])
        step = BLOCK_BYTES if hi == lo + 1 else max(1, end - first)
        for at in range(first, max(end - overlap, first + 1), step):
            yield lo, hi, at, min(at + step + overlap, end)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of ``values``, modulo 2**64; the empty one comes first."""
    out = np.empty(len(values) + 1, np.uint64)
    out[0] = 0
    np.cumsum(values * powers(BASE, len(values))[:len(values)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the span from ``start`` to ``end``, equal for equal spans wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(BASE_INVERSE, len(prefix))[start]
