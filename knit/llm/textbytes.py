"""Texts as flat UTF-8 byte arrays: words, spans and their hashes in numpy.

Operators that read every byte of a corpus work on Arrow's own buffers.  A
column of texts is one byte array and the offsets of its rows; words are
``starts, ends`` positions in it; a span's hash comes from prefix sums, so all
spans of a block are hashed at once, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts of about this many bytes are worked on at a time (one longer text: by itself).
BLOCK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
#: A random odd 64-bit number for each byte value.
_BYTE_CODES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Byte codes that read A-Z as a-z.
FOLDED_CODES = _BYTE_CODES.copy()
FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' bytes end to end, and ``len(column) + 1`` offsets; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts in ``column`` hold about ``limit`` bytes, so memory stays bounded."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sized_powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(21, int(size).bit_length()))


def prefix_sums(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Sums from which ``span_hashes`` hashes any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _sized_powers(_ODD, len(data) + 1)[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes have equal hashes wherever they stand."""
    inverse = _sized_powers(pow(_ODD, -1, 1 << 64), len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends`` of the words between bytes that ``apart`` marks, and each row's first word (plus the total)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~apart[data]
    new_row = np.zeros(len(data) + 1, dtype=bool)
    new_row[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_row))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_row))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z read as a-z) of the rows, and each row's first word (plus the total)."""
    data, offsets = flat_bytes(column)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_sums(data, FOLDED_CODES), starts, ends), first


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values
