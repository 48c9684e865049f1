"""Vectorised words and windows over Arrow string columns.

Text reaches Python tasks as Arrow batches. The functions here work on the
UTF-8 bytes of a whole batch at once: word bounds, one 64-bit hash per word,
and hashes of runs of consecutive words. Nothing is decoded and no Python code
runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes that one step of a task holds in its arrays (a longer document is a step of its own).
BLOCK_BYTES = 2 << 20
_SPAN = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)

#: Byte classes: white space as in ``[\x20\x09-\x0D]``, and all ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALNUM = np.zeros(256, bool)
NOT_ALNUM[:0x80] = True
NOT_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POW = _powers(int(_BASE), _SPAN)
_INV = _powers(pow(int(_BASE), -1, 1 << 64), _SPAN)
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[0x41:0x5B] = _BYTES[0x61:0x7B]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that order and remainders look random."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of some texts, in order; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Split every text at the bytes marked in ``gaps`` and hash each word (A-Z as a-z if ``lower``)."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~gaps[data]
    step = np.diff(inside)
    start, end = step[:-1] == 1, step[1:] == -1  # by byte: a word starts here; ends after this byte
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # two texts meet inside a run of word bytes
    start[cuts] = True
    end[cuts - 1] = True
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), _hash(data, start, end, _LOWER if lower else _BYTES))


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Polynomial hashes of data[start:end] from prefix sums, so the cost is per byte, not per word."""
    low, high, back = np.empty(len(start), np.uint64), np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
    total, scale, unscale = np.uint64(0), np.uint64(1), np.uint64(1)
    whole, undo = np.uint64(pow(int(_BASE), _SPAN, 1 << 64)), np.uint64(pow(int(_BASE), -_SPAN, 1 << 64))
    sums = np.zeros(_SPAN + 1, np.uint64)
    edges = np.arange(0, len(data) + _SPAN, _SPAN)
    by_start, by_end = np.searchsorted(start, edges), np.searchsorted(end, edges, "right")
    with np.errstate(over="ignore"):
        for k, at in enumerate(edges[:-1]):
            part = table[data[at : at + _SPAN]]
            n = len(part)
            part *= _POW[:n]
            np.cumsum(part, out=sums[1 : n + 1])
            i, j = by_start[k], by_start[k + 1]
            local = start[i:j] - at
            low[i:j] = sums[local] * scale + total
            back[i:j] = _INV[local] * unscale
            i, j = by_end[k], by_end[k + 1]
            high[i:j] = sums[end[i:j] - at] * scale + total
            total = total + sums[n] * scale
            scale, unscale = scale * whole, unscale * undo
        return mix((high - low) * back)


def runs(values: np.ndarray, n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of values[i:i + n] for every i that has n values, by doubling the length."""
    if len(values) < n:
        return np.zeros(0, np.uint64)
    out, have, part, width = None, 0, values, 1
    power = lambda k: np.uint64(pow(base, k, 1 << 64))
    with np.errstate(over="ignore"):
        while True:
            if n & width:
                out = part if out is None else out[: len(part) - have] + part[have:] * power(have)
                have += width
            if have == n:
                return out[: len(values) - n + 1].copy()
            part = part[: len(part) - width] + part[width:] * power(width)
            width *= 2


def lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of values[i:i + n] for every i that has n values."""
    if len(values) < n:
        return values[:0]
    width = 1
    while 2 * width <= n:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


def markers(values: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``n`` values inside one text: where it starts, and the value that represents it.

    That is the lowest hash among the window's runs of half its length. Equal windows
    have equal markers, and neighbouring windows mostly share one.
    """
    part = (n + 1) // 2
    low = lowest(mix(runs(values, part)), n - part + 1)
    counts = np.maximum(np.diff(first) - n + 1, 0)
    starts = np.repeat(first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return starts, low[starts]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, for hashes of byte strings."""
    return _BYTES[data]


def blocks(batch: pa.RecordBatch, text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have ``limit`` bytes at most, or one row."""
    _, offsets = utf8(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def by_block(
    docs: DataFrame, work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch] | pa.RecordBatch], schema: str, text: str = "text", limit: int = BLOCK_BYTES
) -> DataFrame:
    """Run ``work`` on every block of texts inside Spark's tasks."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text, limit):
                found = work(block)
                yield from [found] if isinstance(found, pa.RecordBatch) else found

    return docs.mapInArrow(task, schema)
