"""Whole columns of text as numpy arrays, inside Spark tasks.

Arrow hands a task its rows as one byte buffer with offsets.  The operators
here work on runs of rows of a few megabytes at a time, so memory depends on
neither the batch nor the table; only a single text longer than a run makes
one larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 21


def byte_runs(column: pa.Array, run_bytes: int = RUN_BYTES
              ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds) of consecutive rows; a null text is empty.

    ``bounds`` has one entry more than rows: row i is ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    column = column.cast(pa.large_binary())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + run_bytes, "right")) - 1
        high = min(n, max(low + 1, high))
        bounds = offsets[low:high + 1] - offsets[low]
        yield low, high, data[offsets[low]:offsets[high]], bounds
        low = high


def code_points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes and the row bounds counted in them."""
    text = data.tobytes().decode("utf-8", "surrogatepass")
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(points) == len(data):
        return points, bounds
    leads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points, leads[bounds]


@lru_cache(maxsize=1)
def lower_letters() -> np.ndarray:
    """By code point below 0x3000: the lower-case letter, or a space for what is no letter."""
    table = np.full(0x3000, 32, np.uint32)
    for point in range(0x3000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def fold_letters(points: np.ndarray) -> np.ndarray:
    """Letters in lower case, everything else a space; letters past 0x3000 stay as they are."""
    table = lower_letters()
    if len(points) and points.max() < len(table):
        return table[points]
    return np.where(points < len(table), table[np.minimum(points, len(table) - 1)], points)


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (along the first axis) over each row; 0 for an empty row."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.float64))
    filled = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=out.dtype)
    return out
