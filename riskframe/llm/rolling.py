"""Hashes of any span of many texts at once, with numpy.

Texts are taken from an Arrow column in slices of about a megabyte. Running sums of
``code * base ** position`` over a slice give the hash of every span by one subtraction
and one multiplication, all modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x5851F42D4C957F2D
_INVERSE = pow(BASE, -1, 1 << 64)

#: A random code for each byte value.
CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(np.multiply.accumulate(
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (BASE, _INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def running_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][:len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end); equal contents give equal hashes at any position."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if len(column) else np.zeros(1)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def cut(columns: list[pa.Array], limit: int = SLICE_BYTES
        ) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """(first row, end row, [(bytes, bounds) per column]) for runs of rows of about ``limit``
    bytes. A single longer text is a slice of its own. The columns hold no nulls."""
    held = [column_bytes(c) for c in columns]
    total = sum(offsets for offsets, _ in held)
    first, rows = 0, len(columns[0])
    while first < rows:
        end = max(first + 1, int(np.searchsorted(total, total[first] + limit, "right")) - 1)
        yield first, end, [(data[o[first]:o[end]], o[first:end + 1] - o[first]) for o, data in held]
        first = end
