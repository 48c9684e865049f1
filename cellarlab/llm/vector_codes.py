"""Compress vectors to short codes: one codebook entry for each part of a vector.

Codebooks are fitted by Lloyd's method over member-resident parts. Blocks of parts lie
with the entry that owns them, partitioned by (position, entry, salt), so a popular entry
has many owners. A round sums each entry's members where they lie; only these sums leave
the tasks. Parts whose nearest entry has changed then move to their new owner in one
shuffle, and all others stay in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.tables import partitions, read, settled

#: Components become integers in steps of 1 / SCALE.
SCALE = 256
#: Largest component (as an integer) whose squared distances are exact here.
LIMIT = 1 << 24
#: Vectors that one step of a task holds.
ROWS = 8192

_BLOCK = "position int, entry int, salt int, n long, parts binary"


def _integers(vectors: pa.Array) -> np.ndarray:
    """A row of integers for each vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if len(np.unique(np.asarray(vectors.value_lengths()))) > 1:
        raise ValueError("all vectors must have the same number of components")
    flat = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * SCALE)
    if len(flat) and np.abs(flat).max() > LIMIT:
        raise ValueError(f"components beyond {LIMIT // SCALE} are not supported: their distances would not be exact")
    return flat.astype(np.int64).reshape(len(vectors), -1)


def _nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and the squared distance to it.

    All values are whole and below 2**53, so floating point gives exact results.
    """
    parts, book = parts.astype(np.float64), book.astype(np.float64)
    far = (book * book).sum(axis=1) - 2 * parts @ book.T
    best = far.argmin(axis=1)
    return best, (far[np.arange(len(parts)), best] + (parts * parts).sum(axis=1)).astype(np.int64)


def _owned(position: int, entries: np.ndarray, parts: np.ndarray, salt: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """A block for each entry that has some of the parts."""
    order = np.argsort(entries, kind="stable")
    found, at = np.unique(entries[order], return_index=True)
    for entry, rows in zip(found.tolist(), np.split(order, at[1:]), strict=True):
        yield position, entry, salt, len(rows), parts[rows].astype("<i4").tobytes()


def _batch(rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["position", "entry", "salt", "n", "parts"])


def _sums(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The books with each entry moved to the floor of its members' mean; entries without members stay."""
    width = books.shape[2]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for position, entry, n, parts in zip(*(batch.column(c).to_pylist() for c in ("position", "entry", "n", "parts")), strict=True):
                total[position, entry, 0] += n
                total[position, entry, 1:] += np.frombuffer(parts, "<i4").reshape(n, width).sum(axis=0, dtype=np.int64)
        position, entry = np.nonzero(total[:, :, 0])
        if len(position):
            yield pa.RecordBatch.from_arrays([pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(total[position, entry].tolist(), pa.list_(pa.int64()))], ["position", "entry", "total"])

    sums = members.mapInArrow(add, "position int, entry int, total array<long>")
    columns = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(width + 1)]
    out = books.copy()
    for position, entry, n, *total in sums.groupBy("position", "entry").agg(*columns).collect():  # a row for each codebook entry
        out[position, entry] = [t // n for t in total]
    return out


def fit_codebooks(vectors: DataFrame, positions: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks (position, entry, component) after some rounds of Lloyd's method over all vectors.

    The vectors must be usable (see :func:`usable`). A codebook starts as that part of the
    ``entries`` vectors with the smallest keys; with fewer vectors, it is smaller. No
    vectors give empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    first = vectors.orderBy(key, vector).select(vector).limit(entries).toPandas()[vector]
    if not len(first):
        return np.zeros((positions, 0, 0), np.int64)
    books = _integers(pa.array(first.tolist(), pa.list_(pa.float64()))).reshape(len(first), positions, -1).transpose(1, 0, 2)
    width = books.shape[2]
    salts = partitions(vectors.sparkSession)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                block = _integers(batch.column(0).slice(at, ROWS)).reshape(-1, positions, width)
                salt = int(block.view(np.uint64).sum(dtype=np.uint64) % np.uint64(salts))  # of the content, so a repeated task deals alike
                yield _batch([b for p in range(positions) for b in _owned(p, _nearest(block[:, p], books[p])[0], block[:, p], salt)])

    owner = ("position", "entry", "salt")
    members = settled(vectors.select(vector).mapInArrow(deal, _BLOCK).repartition(salts, *owner))
    for k in range(rounds):
        books = _sums(members, books)
        if k + 1 < rounds:
            members = _migrated(members, books, salts, owner)
    return books


def _migrated(members: DataFrame, books: np.ndarray, salts: int, owner: tuple[str, ...]) -> DataFrame:
    """The members by their nearest entry in changed books: those of the same entry stay in their partition."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, moves = [], []
            for position, entry, salt, n, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = np.frombuffer(parts, "<i4").reshape(n, -1)
                dealt = list(_owned(position, _nearest(parts, books[position])[0], parts, salt))
                blocks += dealt
                moves += [block[1] != entry for block in dealt]
            found = _batch(blocks)
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(moves, pa.bool_())], [*found.schema.names, "moves"])

    found = settled(members.mapInArrow(split, _BLOCK + ", moves boolean"))
    return found.where("not moves").drop("moves").union(found.where("moves").drop("moves").repartition(salts, *owner))


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor holds null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~odd)


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (an entry for each part, a byte each) and ``error`` (squared distances in all).

    Vectors must be usable. Columns named like the new ones are replaced; an empty table
    gives an empty result. Repeated rows each get the same code.
    """
    keep = [c for c in vectors.columns if c.lower() not in ("code", "error")]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                block = _integers(part.column(vector)).reshape(part.num_rows, *books.shape[::2])
                found = [_nearest(block[:, p], books[p]) for p in range(len(books))]
                code = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                error = np.sum([f[1] for f in found], axis=0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error, pa.int64())], [*keep, "code", "error"])

    schema = vectors.select(*[F.col(f"`{c}`") for c in keep]).schema.add("code", "binary").add("error", "long")
    return vectors.select(*[F.col(f"`{c}`") for c in keep]).mapInArrow(assign, schema)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    vectors = usable(read(spark, tables_dir, "embeddings")).select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = settled(encode_vectors(vectors, books).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    out = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
