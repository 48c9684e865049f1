"""A count-min sketch of hashed values, built in parts by Spark tasks and merged by cell range.

The sketch answers one question: may this value occur more than once? Counts
stop at two, and a value is estimated repeated if all its cells reached two, so
the answer errs only towards yes. The size is fixed by parameters (two rows of
2**26 cells: 16 MB as broadcast bits). With more values than cells the sketch
lets more single values through; results that follow an exact second look stay
the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

from cellarlab.llm.tables import partitions
from cellarlab.llm.words import BLOCK_BYTES, blocks

_SLAB = 20  # log2 of the cells that one row of the exchange covers
_HOLD = 1 << 21  # values that a task gathers before it writes a part of the sketch


def _cells(values: np.ndarray, bits: int, rows: int) -> Iterator[np.ndarray]:
    for r in range(rows):
        yield r, (values >> np.uint64(r * bits if (r + 1) * bits <= 64 else 64 - bits)) & np.uint64((1 << bits) - 1)


def repeated_values(docs: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], bits: int = 26, rows: int = 2, text: str | None = "text", limit: int = BLOCK_BYTES) -> Broadcast:
    """Sketch what ``values`` gives for each block of texts, or each batch if ``text`` is None (well mixed 64-bit hashes, once per
    document and value where possible). Returns the broadcast bits that :func:`maybe_repeated` reads."""
    slab = min(bits, _SLAB)

    def part(held: list[np.ndarray]) -> pa.RecordBatch:
        names, payloads = [], []
        for r, cell in _cells(np.concatenate(held), bits, rows):
            cell, n = np.unique(cell, return_counts=True)
            cut = np.searchsorted(cell, np.arange(0, (1 << bits) + 1, 1 << slab, dtype=np.uint64))
            packed = ((cell & np.uint64((1 << slab) - 1)) << np.uint64(1) | (n > 1)).astype(np.uint32)
            for k in np.flatnonzero(np.diff(cut)):
                names.append((r << (bits - slab)) + int(k))
                payloads.append(packed[cut[k] : cut[k + 1]].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(payloads, pa.binary())], ["slab", "cells"])

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for block in blocks(batch, text, limit) if text else [batch]:
                held.append(values(block))
                n += len(held[-1])
                if n >= _HOLD:
                    yield part(held)
                    held, n = [], 0
        if n:
            yield part(held)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, payload in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packed = np.frombuffer(payload.as_buffer(), np.uint32)
                count = counts.setdefault(k, np.zeros(1 << slab, np.uint8))
                cell = packed >> 1
                count[cell] = np.minimum(count[cell] + 1 + (packed & 1), 2)
        for k, count in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([np.packbits(count > 1, bitorder="little").tobytes()], pa.binary())], ["slab", "bits"])

    spark = docs.sparkSession
    parts = docs.mapInArrow(partial, "slab int, cells binary")
    found = parts.repartition(min(partitions(spark), rows << (bits - slab)), "slab").mapInArrow(merge, "slab int, bits binary")
    out = np.zeros(rows << (bits - 3), np.uint8)
    size = 1 << (slab - 3)
    for row in found.toLocalIterator():
        out[row[0] * size : (row[0] + 1) * size] = np.frombuffer(row[1], np.uint8)
    return spark.sparkContext.broadcast((bits, rows, out))


def maybe_repeated(sketch: Broadcast, values: np.ndarray) -> np.ndarray:
    """Whether each value is estimated to occur at least twice; never false for one that does."""
    bits, rows, table = sketch.value
    out = np.ones(len(values), bool)
    for r, cell in _cells(values, bits, rows):
        out &= table[(r << (bits - 3)) + (cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 1
    return out
