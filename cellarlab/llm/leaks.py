"""Find and cut benchmark passages in documents.

Every block of texts that a task holds is a shard with its own full-text index.
The index is built over the benchmark's own vocabulary: words that no phrase has
only separate stretches, and stretches shorter than the shortest phrase are left
out, which loses no occurrence. All phrases are searched at once. Tasks turn the
benchmark into blocks of phrases of bounded size in the shared folder. Each block is a
further step over the same rows, whose tasks read it from there, so no document is
shuffled and Spark's driver holds only the blocks' names, whatever the benchmark's size.
"""

from __future__ import annotations

import pickle
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.fm_index import FmIndex
from cellarlab.llm.tables import covered, free, read
from cellarlab.llm.words import NOT_ALNUM, by_block, runs, words
from cellarlab.session import checkpoint_root

#: Benchmark text that one block of phrases is made of.
PHRASE_BYTES = 8 << 20


@dataclass
class Phrases:
    """Distinct phrases by length, as symbols of a sorted vocabulary of word hashes, with the items that have them."""

    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    names: list[str | None]


def phrases(names: list[str | None], texts: list[str | None], n: int) -> Phrases:
    """The windows of ``n`` words of each text; a shorter text is one window, one without words is none."""
    found = words(pa.array(texts, pa.string()), lower=True, gaps=NOT_ALNUM)
    vocabulary, symbol = np.unique(found.hash, return_inverse=True)
    symbol = symbol.astype(np.int64) + 1
    lots: dict[int, tuple[list, list]] = {}
    for item, (a, b) in enumerate(zip(found.first.tolist(), found.first[1:].tolist(), strict=False)):
        if b > a:
            width = min(n, b - a)
            windows, owner = lots.setdefault(width, ([], []))
            windows.append(np.lib.stride_tricks.sliding_window_view(symbol[a:b], width))
            owner.append(np.full(b - a - width + 1, item))
    by_length, owners = {}, {}
    for width, (windows, owner) in lots.items():
        by_length[width], row = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([row.ravel(), np.concatenate(owner)]), axis=1)
        owners[width] = np.searchsorted(pairs[0], np.arange(len(by_length[width]) + 1)), pairs[1]
    return Phrases(vocabulary, by_length, owners, names)


def _blocks(items: DataFrame, n: int) -> list[str]:
    """Write the phrases of all items (``name, text``) to the shared folder in blocks; returns the blocks' addresses."""
    spark, limit = items.sparkSession, PHRASE_BYTES
    checkpoint_root(spark)
    folder = posixpath.join(spark.sparkContext.getCheckpointDir(), f"phrases-{uuid.uuid4().hex}")

    def write(names: list, texts: list) -> pa.RecordBatch:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = uuid.uuid4().hex  # a task that runs again writes a block of its own
        with store.open_output_stream(posixpath.join(path, name)) as out:
            pickle.dump(phrases(names, texts, n), out, protocol=5)
        return pa.RecordBatch.from_arrays([pa.array([posixpath.join(folder, name)])], ["block"])

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if names and size + len(text or "") > limit:
                    yield write(names, texts)
                    names, texts, size = [], [], 0
                names.append(name)
                texts.append(text)
                size += len(text or "")
        if names:
            yield write(names, texts)

    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = items.repartition(1 + int(1.25 * total / limit))  # a little room, as lots of rows differ in size
    return [row[0] for row in dealt.mapInArrow(build, "block string").collect()]


def _load(block: str) -> Phrases:
    store, path = fs.FileSystem.from_uri(block)
    with store.open_input_file(path) as source:
        return pickle.loads(source.read())


def search(found, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences in a block: first word and length of each hit, then distinct (text, item) pairs."""
    empty = np.zeros(0, np.int64)
    if not wanted.by_length or not len(found.hash):
        return empty, empty, empty, empty
    at = np.minimum(np.searchsorted(wanted.vocabulary, found.hash), len(wanted.vocabulary) - 1)
    known = wanted.vocabulary[at] == found.hash
    doc = found.doc()
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | ~known[:-1]
    stretch = np.cumsum(new)[known]
    known = np.flatnonzero(known)
    known = known[np.bincount(stretch)[stretch] >= min(wanted.by_length)] if len(known) else known
    if not len(known):
        return empty, empty, empty, empty
    gap = np.zeros(len(known), np.int64)
    gap[1:] = (np.diff(known) > 1) | (doc[known[1:]] != doc[known[:-1]])
    place = np.arange(len(known)) + np.cumsum(gap)
    text, origin = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    text[place], origin[place] = at[known] + 1, known
    index = FmIndex(text)
    starts, lengths, docs, items = [], [], [], []
    for width, rows in wanted.by_length.items():
        which, position = index.find(rows)
        first = origin[position]
        starts.append(first)
        lengths.append(np.full(len(first), width))
        cut, owner = wanted.owners[width]
        pairs = np.unique(np.stack([doc[first], which]), axis=1)
        n = (cut[1:] - cut[:-1])[pairs[1]]
        docs.append(np.repeat(pairs[0], n))
        items.append(owner[np.repeat(cut[pairs[1]] - np.cumsum(n) + n, n) + np.arange(n.sum())])
    pairs = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1)
    return np.concatenate(starts), np.concatenate(lengths), pairs[0], pairs[1]


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, n_words: int = 10, item: str = "item_id", text: str = "text"
) -> DataFrame:
    """Cut every occurrence of ``n_words`` consecutive benchmark words from the documents' texts.

    Words are runs of ASCII letters and digits and of bytes from 0x80 on, A-Z as a-z.
    A benchmark text with fewer words counts as a whole. Returns the documents with
    the cut ``text`` and ``n_words``, ``n_hit`` (words inside occurrences) and ``items``
    (sorted names of the items found); columns with these names are replaced.

    Null and empty texts have no words and stay as they are. Benchmark rows that repeat
    count once; one with a null name cuts text but isn't named. Empty tables are fine:
    without a benchmark nothing is cut. The result reads the benchmark's phrases from
    ``spark.checkpoint.dir``, in a store that pyarrow can open.
    """
    spans = free(docs, "spans")
    keep = [c for c in docs.columns if c.lower() not in ("n_words", "n_hit", "items")]
    own = T.StructType([docs.schema[c] for c in keep])
    middle = T.StructType(own.fields + [T.StructField(spans, T._parse_datatype_string("array<struct<first:bigint,last:bigint>>")), T.StructField("items", T.ArrayType(T.StringType()))])
    final = T.StructType(own.fields + [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))])
    lots = _blocks(benchmark.select(F.col(item).cast("string").alias("name"), F.col(text).alias("text")), n_words) or [None]
    frame = docs.select(*[F.col(f"`{c}`") for c in keep], F.lit(None).cast(middle[spans].dataType).alias(spans), F.lit(None).cast("array<string>").alias("items"))
    for k, lot in enumerate(lots):
        frame = _step(frame, lot, text, spans, keep, final if k == len(lots) - 1 else middle)
    return frame


def _step(frame: DataFrame, lot: str | None, text: str, spans: str, keep: list[str], schema: T.StructType) -> DataFrame:
    last = spans not in schema.names
    held: list[Phrases] = []  # filled once in each task

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        if not held:
            held.append(_load(lot) if lot else phrases([], [], 1))
        wanted = held[0]
        found = words(block.column(text), lower=True, gaps=NOT_ALNUM)
        start, length, doc, item = search(found, wanted)
        hit = covered(block.column(spans), found.first, len(found.start))
        edge = np.zeros(len(hit) + 1, np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, start + length, -1)
        hit |= np.cumsum(edge)[:-1] > 0
        names = [set(x or ()) for x in block.column("items").to_pylist()]
        for d, i in zip(doc.tolist(), item.tolist(), strict=True):
            names[d].add(wanted.names[i])
        names = pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string()))
        out = {c: block.column(c) for c in keep}
        owner = found.doc()
        new = hit.copy()
        new[1:] &= ~hit[:-1] | (owner[1:] != owner[:-1])
        end = hit.copy()
        end[:-1] &= ~hit[1:] | (owner[1:] != owner[:-1])
        new, end = np.flatnonzero(new), np.flatnonzero(end)
        if last:
            out[text] = _without(block.column(text), found, new, end)
            hits = np.concatenate([[0], np.cumsum(hit)])[found.first]
            out |= {"n_words": pa.array(found.counts), "n_hit": pa.array(np.diff(hits)), "items": names}
        else:
            at = np.searchsorted(new, found.first).astype(np.int32)
            base = found.first[owner[new]]
            out[spans] = pa.ListArray.from_arrays(pa.array(at), pa.StructArray.from_arrays([pa.array(new - base), pa.array(end + 1 - base)], ["first", "last"]))
            out["items"] = names
        return pa.RecordBatch.from_arrays(list(out.values()), list(out))

    return by_block(frame, work, schema, text)


def _without(column: pa.Array, found, new: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the bytes from word ``new[i]`` to word ``end[i]``."""
    if not len(new):
        return column
    out = column.to_pylist()
    doc = np.searchsorted(found.first, new, "right") - 1
    for d in np.unique(doc).tolist():
        a, b = found.offsets[d], found.offsets[d + 1]
        parts, at = [], a
        for k in np.flatnonzero(doc == d).tolist():
            parts.append(found.data[at : found.start[new[k]]].tobytes())
            at = found.end[end[k]]
        out[d] = b"".join([*parts, found.data[at:b].tobytes()]).decode()
    return pa.array(out, column.type)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, how many words, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = remove_benchmark_passages(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
