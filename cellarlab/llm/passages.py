"""Remove word passages that an earlier document already has.

A window is a fixed number of consecutive words. Identical windows contain
identical shorter runs, so each window is represented by the lowest hash among
its half-length runs; neighbours mostly share it, which leaves about one value
for thirteen words. A count-min sketch of these values, merged from all
partitions, tells which windows can occur twice. Only those are grouped exactly,
by a 96-bit fingerprint, after each task has settled the repeats it sees itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.sketch import maybe_repeated, repeated_values
from cellarlab.llm.tables import attach_spans, covered, free, merged, partitions, read
from cellarlab.llm.words import by_block, markers, mix, runs, words

#: One window on its way to the task that compares it.
_WINDOW = np.dtype([("a", "<u8"), ("b", "<u4"), ("at", "<i4"), ("id", "<i8")])


def _settle(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that an earlier document in the same lot has, and of those that none has."""
    order = np.lexsort((window["at"], window["id"], window["b"], window["a"]))
    s = window[order]
    new = np.ones(len(s), bool)
    new[1:] = (s["a"][1:] != s["a"][:-1]) | (s["b"][1:] != s["b"][:-1])
    owner = s["id"][new][np.cumsum(new) - 1]
    return order[s["id"] > owner], order[s["id"] == owner]


def repeated_passages(docs: DataFrame, n_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of words (``id, first, last``, end open) covered by a window that also starts in a document with a smaller id."""
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")

    def values(block: pa.RecordBatch) -> np.ndarray:
        found = words(block.column("text"))
        at, low = markers(found.hash, found.first, n_words)
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (at[1:] != at[:-1] + 1)
        return low[new]

    sketch = repeated_values(docs, values)
    lots = 4 * partitions(docs.sparkSession)

    def ship(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = words(block.column("text"))
        at, low = markers(found.hash, found.first, n_words)
        hit = maybe_repeated(sketch, low)
        at, low = at[hit], low[hit]
        row = found.doc()[at] if len(at) else at
        window = np.empty(len(at), _WINDOW)
        window["a"] = runs(found.hash, n_words)[at] if len(at) else 0
        window["b"] = runs(found.hash, n_words, 0xA0761D6478BD642F)[at] >> np.uint64(32) if len(at) else 0
        window["id"], window["at"] = np.asarray(block.column("id"))[row], at - found.first[row]
        late, first = _settle(window)
        # equal windows have the same marker, and neighbours mostly too, so runs stay together; markers are
        # minima, hence mixed again
        lot = (mix(low[first]) % np.uint64(lots)).astype(np.int64)
        late, first = window[late], window[first]
        order = np.argsort(lot, kind="stable")
        lot, first = lot[order], first[order]
        cut = np.searchsorted(lot, np.arange(lots + 1))
        used = np.flatnonzero(np.diff(cut))
        spans = merged(late["id"], late["at"], n_words)
        names = [*used.tolist(), *(k % lots for k in range(min(1, spans.num_rows)))]
        payload = [first[cut[k] : cut[k + 1]].tobytes() for k in used] + [None] * (len(names) - len(used))
        done = [None] * len(used) + [np.stack([np.asarray(c) for c in spans.columns]).tobytes()] * (len(names) - len(used))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(payload, pa.binary()), pa.array(done, pa.binary())], ["lot", "windows", "spans"])

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = []
        for batch in batches:
            for payload, done in zip(batch.column(1), batch.column(2), strict=True):
                if payload.is_valid:
                    lot.append(np.frombuffer(payload.as_buffer(), _WINDOW))
                if done.is_valid:
                    ready = np.frombuffer(done.as_buffer(), np.int64).reshape(3, -1)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in ready], ["id", "first", "last"])
        if lot:
            window = np.concatenate(lot)
            late = window[_settle(window)[0]]
            yield merged(late["id"], late["at"], n_words)

    shipped = by_block(docs, ship, "lot int, windows binary, spans binary")
    return shipped.repartition(partitions(docs.sparkSession), "lot").mapInArrow(resolve, "id long, first long, last long")


def remove_repeated_passages(docs: DataFrame, n_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word that a repeated window covers; the document with the smallest id keeps the passage.

    Returns the documents with ``text`` as its kept words joined by single
    spaces, and the counts ``n_words`` and ``n_removed`` (columns with these names
    are replaced). Words are runs of bytes other than white space.

    A null text has no words and stays null. Texts shorter than a window lose
    nothing, nor does a row whose id is null; such a row isn't compared either.
    Rows that share an id count as one document: they don't repeat each other, and
    a span found in one is cut from all. An empty table gives an empty result.
    """
    mark = free(docs, "spans")
    joined = attach_spans(docs, repeated_passages(docs, n_words, key, text), key, mark)
    keep = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    schema = T.StructType([docs.schema[c] for c in keep]).add("n_words", "long").add("n_removed", "long")

    def cut(block: pa.RecordBatch) -> pa.RecordBatch:
        found = words(block.column(text))
        gone = covered(block.column(mark), found.first, len(found.start))
        stays = np.zeros(len(found.data) + 1, np.int8)
        np.add.at(stays, found.start[~gone], 1)
        np.add.at(stays, found.end[~gone], -1)
        stays = np.cumsum(stays[:-1], dtype=np.int8).astype(bool)
        data = found.data.copy()
        after = found.end[~gone]
        after = after[~np.isin(after, found.offsets)]  # a word's last byte may be its text's last
        data[after], stays[after] = 0x20, True
        size = np.concatenate([[0], np.cumsum(stays)])[found.offsets]
        data = data[stays].tobytes()
        texts = [data[a:b].removesuffix(b" ").decode() for a, b in zip(size, size[1:])]
        lost = np.concatenate([[0], np.cumsum(gone)])[found.first]
        texts = pa.array(texts, pa.string()) if not block.column(text).null_count else pa.array([t if v else None for t, v in zip(texts, block.column(text).is_valid().to_pylist())], pa.string())
        out = {c: block.column(c) for c in keep} | {text: texts, "n_words": pa.array(found.counts), "n_removed": pa.array(np.diff(lost))}
        return pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return by_block(joined.select(*[F.col(f"`{c}`") for c in keep], mark), cut, schema, text)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 50-word passage removal leaves of every document, as counts and a digest of the kept words."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
