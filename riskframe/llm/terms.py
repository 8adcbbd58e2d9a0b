"""Runs of letters of many texts at once, as Arrow strings, and sums over them.

Texts are taken in slices of about a megabyte. A longer text is cut between two runs, so
memory does not grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from riskframe.llm.rolling import CODES, SLICE_BYTES, column_bytes, cut, mix, running_sums, span_hashes

_BYTES = np.arange(256, dtype=np.uint8)
_ASCII_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_LOWER = np.where(_ASCII_LETTER, _BYTES | 32, _BYTES).astype(np.uint8)
#: Bytes that are part of no run, whatever letters count.
_GAP = ~_ASCII_LETTER & (_BYTES < 128)
#: Distinct rows that a task holds before it gives them out.
HELD_ROWS = 1_000_000


def any_letter(data: np.ndarray) -> np.ndarray:
    """Bytes of ASCII letters and of all characters outside ASCII."""
    return ~_GAP[data]


def latin_letter(data: np.ndarray) -> np.ndarray:
    """Bytes of ASCII letters and of U+00C0 to U+00FF, which UTF-8 writes as 0xC3 and one more byte."""
    lead = data == 0xC3
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    return inside


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds) of runs of rows. A long text comes in several slices of one row."""
    for first, end, [(data, bounds)] in cut([column]):
        if end - first > 1 or len(data) <= 2 * SLICE_BYTES:
            yield first, data, bounds
            continue
        start = 0
        while start < len(data):
            rest = _GAP[data[start + SLICE_BYTES:]]
            stop = start + SLICE_BYTES + int(np.argmax(rest)) if rest.any() else len(data)
            yield first, data[start:stop], np.array([0, stop - start])
            start = stop


def letter_runs(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of all runs of bytes that are ``inside``, by place."""
    before = np.append(False, inside[:-1])
    after = np.append(inside[1:], False)
    before[bounds[bounds < len(data)]] = False
    after[bounds[bounds > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return np.searchsorted(bounds, starts, "right") - 1, starts, ends


def run_strings(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray
                ) -> pa.StringArray:
    """The runs with A-Z in lower case."""
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets),
                                       pa.py_buffer(_LOWER[data[inside]]))


def string_hashes(strings: pa.Array) -> np.ndarray:
    offsets, data = column_bytes(strings)
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    return span_hashes(running_sums(CODES[data]), offsets[:-1], offsets[1:])


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _summed(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    total = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum")])
    return total.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def sum_by(keys: list[str], tables: Iterable[pa.Table], limit: int = HELD_ROWS
           ) -> Iterator[pa.RecordBatch]:
    """Sums of ``n`` by ``keys`` over many small tables.

    At most about ``limit`` rows are held; sums given out before the end are partial.
    """
    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows > limit:
            held = [_summed(held, keys)]
            rows = len(held[0])
            if rows > limit // 2:
                yield from held[0].to_batches()
                held, rows = [], 0
    if held:
        yield from _summed(held, keys).to_batches()


def per_batch(fn: Callable[[pa.RecordBatch], Iterator[pa.Table]], keys: list[str]
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that sums the tables that ``fn`` makes of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_by(keys, (table for batch in batches for table in fn(batch)))
    return run
