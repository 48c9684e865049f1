"""Counts over whole texts and their lines, from the bytes of a block of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.llm.words import _BYTES, Words, _hash, mix, runs, words

#: Names of the shares that :func:`shares` gives for a line or a text, in order.
SHARES = ("words", "word length", "symbols", "capitals", "marks", "digits", "doubled words", "repeated passages", "repeated lines")


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS = _class(b"#*$%&|<>")
CAPITALS = _class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
MARKS = _class(b"!?;:")
DIGITS = _class(b"0123456789")
LETTERS = np.ones(256, bool)
LETTERS[0x80:0xC0] = False  # continuation bytes, so that each character counts once


@dataclass
class Lines:
    """Counted texts of a block: lines that have a word, and totals for any cut of the bytes or words."""

    found: Words
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    dup: np.ndarray
    repeated: np.ndarray


def _again(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it has occurred before."""
    with np.errstate(over="ignore"):
        _, at, inverse, n = np.unique(value + mix(doc.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(value), bool)
    before[at] = False
    return n[inverse] > 1, before


def lines(column: pa.Array) -> Lines:
    """Split texts at newlines; find repeated lines, and words in 8-word windows that a text has twice or more."""
    found = words(column)
    breaks = np.flatnonzero(found.data == 10)
    start = np.unique(np.concatenate([found.offsets[:-1], breaks + 1]))
    start = start[start < len(found.data)]
    end = np.append(start[1:], len(found.data))
    end = end - (found.data[end - 1] == 10) if len(end) else end
    first, last = np.searchsorted(found.start, start), np.searchsorted(found.start, end)
    used = last > first
    start, end, first, last = start[used], end[used], first[used], last[used]
    doc = np.searchsorted(found.offsets, start, "right") - 1
    dup = _again(doc, _hash(found.data, start, end, _BYTES))[1] if len(start) else np.zeros(0, bool)
    counts = np.maximum(found.counts - 7, 0)
    at = np.repeat(found.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    edge = np.zeros(len(found.hash) + 1, np.int64)
    if len(at):
        twice = at[_again(np.repeat(np.arange(len(counts)), counts), runs(found.hash, 8)[at])[0]]
        np.add.at(edge, twice, 1)
        np.add.at(edge, twice + 8, -1)
    return Lines(found, doc, first, last, dup, np.cumsum(edge)[:-1] > 0)


def total(marked: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many of marked[low:high] are true, for every pair of bounds."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return sums[high] - sums[low]


def shares(x: Lines, first: np.ndarray, last: np.ndarray, dup: np.ndarray) -> np.ndarray:
    """A row of :data:`SHARES` for each run of words first:last, on scales where usual values lie near each other."""
    f = x.found
    n = np.maximum(last - first, 1)
    used = last > first
    low = np.where(used, f.start[np.minimum(first, len(f.start) - 1)], 0) if len(f.start) else first * 0
    high = np.where(used, f.end[np.maximum(last, 1) - 1], 0) if len(f.start) else last * 0
    size = np.maximum(high - low, 1)
    double = np.zeros(len(f.hash), bool)
    double[1:] = f.hash[1:] == f.hash[:-1]
    count = lambda table: total(table[f.data], low, high)
    return np.stack(
        [
            np.log1p(last - first), np.log1p(size / n), np.sqrt(count(SYMBOLS) / n), np.sqrt(count(CAPITALS) / size), np.sqrt(count(MARKS) / n),
            np.sqrt(count(DIGITS) / size), np.sqrt(total(double, first, last) / n), np.sqrt(total(x.repeated, first, last) / n), dup,
        ], axis=1,
    ).astype(float)


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``docs`` (column ``id``) with a 0 or 1 in ``label``, drawn by a hash of the id."""
    known = labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    drawn = known.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(most)
    return docs.join(F.broadcast(drawn), "id")
