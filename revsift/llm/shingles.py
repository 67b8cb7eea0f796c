"""Word shingles of texts as sorted arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All words of an
Arrow batch are hashed together with numpy: a running sum of byte codes times powers of an
odd base gives the hash of any byte span by one subtraction and one multiplication
(arithmetic modulo 2**64). Batches are worked through in small blocks, so that temporary
arrays do not depend on the length of a text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
# Text that Python workers turn into results at a time.
SLICE_BYTES = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_codes() -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_WEIGHTS = np.random.default_rng(21).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``length`` positions."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(length, _BASE), np.full(length, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _return_memory() -> None:
    """Hand unused memory back to the system. Python workers wait for later tasks, beside those
    that work now, and would hold on to all they ever needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes or is one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        done = 0
        while done < len(ends):
            before = int(ends[done - 1]) if done else 0
            stop = max(done + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(done, stop - done)
            done = stop
    _return_memory()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column and the offsets of each text (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(max(len(data), BLOCK_BYTES))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text's start."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        hashes[done:stop] = _span_hashes(
            data[low : ends[stop - 1]], starts[done:stop] - low, ends[done:stop] - low
        )
        done = stop
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``words``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words (or a null) has none.
    """
    data, offsets = text_bytes(column)
    done = 0
    while done < len(column):
        stop = max(done + 1, int(np.searchsorted(offsets, offsets[done] + 4 * BLOCK_BYTES, "right")) - 1)
        part = offsets[done : stop + 1] - offsets[done]
        hashes, bounds = word_hashes(data[offsets[done] : offsets[stop]], part)
        joined = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            joined += hashes[k : k + len(joined)] * _WEIGHTS[k]
        joined = mix(joined)
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if high - low >= words:
                yield np.unique(joined[low : high - words + 1])
            elif high > low:
                whole = hashes[low:high] * _WEIGHTS[words : words + high - low]
                yield mix(whole.sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low))
            else:
                yield np.zeros(0, dtype=np.uint64)
        done = stop
