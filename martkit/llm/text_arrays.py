"""Texts of an Arrow batch as flat numpy arrays: bytes, words, hashes.

Everything here works on one block of rows at a time, so memory follows the block (or its one
longest text), never the batch or the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: ASCII letters, digits and every byte of a non-ASCII character belong to words.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[48:58] = WORD_BYTE[65:91] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it


def release_memory() -> None:
    """Give the memory of earlier batches back to the system.

    Python workers live on between the tasks of an executor. Without this, each would hold on to the most
    that any of its batches needed.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, joined, and the offset of each text (one more than rows); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return joined[bounds[0]:bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive rows as (bytes, offsets), each block of ``limit`` bytes at most or of one text."""
    release_memory()
    data, offsets = utf8(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    release_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit values (the finaliser of SplitMix64)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if size <= BLOCK_BYTES + 1:  # larger ones aren't kept between batches
            _powers[base] = table
    return table


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end] for many spans, from one running sum of the whole array."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_MULTIPLIER, len(values))[:len(values)],
              out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts]
                 + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word of a block."""
    inside = WORD_BYTE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values[offset:next offset] along the first axis, zero for empty rows."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
