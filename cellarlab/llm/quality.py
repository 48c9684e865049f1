"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.stats import SHARES, labelled, lines, shares
from cellarlab.llm.tables import read, settled
from cellarlab.llm.words import by_block

#: Labelled documents that the class densities are fitted on, at most.
SAMPLE = 20_000


def statistics(docs: DataFrame) -> DataFrame:
    """``id`` and ``x``, the transformed statistics of the whole text (see :func:`stats.shares`), and of its distinct words."""

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        x = lines(block.column("text"))
        f = x.found
        repeats = np.bincount(x.doc, x.dup, block.num_rows) / np.maximum(np.bincount(x.doc, minlength=block.num_rows), 1)
        doc = f.doc()
        pairs = np.lexsort((f.hash, doc))
        new = np.ones(len(pairs), bool)
        new[1:] = (f.hash[pairs][1:] != f.hash[pairs][:-1]) | (doc[pairs][1:] != doc[pairs][:-1])
        kinds = np.bincount(doc[pairs][new], minlength=block.num_rows)
        rows = np.column_stack([shares(x, f.first[:-1], f.first[1:], np.sqrt(repeats)), np.log1p(kinds) / np.maximum(np.log1p(f.counts), 0.1)])
        at = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
        return pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(at, pa.array(rows.ravel()))], ["id", "x"])

    return by_block(docs, work, "id long, x array<double>")


class Discriminant:
    """Two Gaussian densities with shrunk covariances; their Cholesky factors are kept for scoring."""

    def __init__(self, x: np.ndarray, y: np.ndarray, shrink: float = 0.1):
        self.center, self.spread = x.mean(0), x.std(0) + 1e-3
        x = (x - self.center) / self.spread
        pooled = sum(np.cov(x[y == k].T, bias=True) * (y == k).mean() for k in (0, 1))
        self.classes = []
        for k in (0, 1):
            own = np.cov(x[y == k].T, bias=True)
            mixed = (1 - shrink) * own + shrink * (0.5 * pooled + 0.5 * np.trace(pooled) / len(pooled) * np.eye(len(pooled)))
            root = np.linalg.cholesky(mixed)
            self.classes.append((x[y == k].mean(0), np.linalg.inv(root), np.log(np.diag(root)).sum() - np.log((y == k).mean())))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1, from the difference of the log densities."""
        x = (x - self.center) / self.spread
        low, high = (-0.5 * (((x - mean) @ root.T) ** 2).sum(1) - size for mean, root, size in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = None) -> DataFrame:
    """Score each document (columns ``id, text``) for quality, from 0 to 1, with a model fitted on labelled ones.

    Labels are learned only where crc32 of the id as text, modulo 3, isn't ``held_out``.
    A null or empty text has statistics of zero words and gets a score like any other.
    Without labels of both classes every score is 0.5. Repeated rows score alike; an
    empty table gives an empty result. Returns ``id, score``.
    """
    table = settled(statistics(docs.select(F.col("id").cast("long").alias("id"), "text")))
    if held_out is not None:
        labels = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != held_out)
    rows = labelled(table, labels, "quality", SAMPLE).select("x", "label").collect()
    y = np.array([r[1] for r in rows], int)
    enough = min((y == 0).sum(), (y == 1).sum()) > 1
    model = Discriminant(np.array([r[0] for r in rows]), y) if enough else None

    def score(batches):
        for batch in batches:
            x = np.asarray(batch.column("x").flatten()).reshape(-1, len(SHARES) + 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(x) if model else np.full(len(x), 0.5))], ["id", "score"])

    return table.mapInArrow(score, "id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and class of every document; a third of the labels, by a hash of the id, stays unseen for testing."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    scored = quality_scores(docs, read(spark, tables_dir, "labels"), held_out=1)
    rest = F.crc32(F.col("id").cast("string").cast("binary")) % 3
    return scored.select(F.col("id").alias("doc_id"), (rest == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
