"""Quality rules: fixed limits, then the share of a text's words in lines that read as content.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate. It is trained here, on a bounded sample of labelled documents, whose lines
take their document's quality as label; Viterbi decoding then labels every line of
every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.stats import LETTERS, SHARES, SYMBOLS, labelled, lines, shares, total
from cellarlab.llm.tables import read
from cellarlab.llm.words import by_block

#: Labelled documents that the line model is fitted on, at most.
SAMPLE = 2000
#: Lines of one chain in training; a longer text is trained as several chains.
CHAIN = 100
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LineModel:
    """Weights for content against boilerplate: one per line feature, and one for each change of label."""

    def __init__(self, center: np.ndarray, spread: np.ndarray):
        self.center, self.spread = center, spread
        self.weights, self.change = np.zeros(len(center) + 1), np.zeros((2, 2))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return (features - self.center) / self.spread @ self.weights[:-1] + self.weights[-1]

    def decode(self, scores: np.ndarray) -> list[int]:
        """The most likely labels of one text's lines (1: content)."""
        (a, b), (c, d) = self.change.tolist()
        bad, good, back = 0.0, 0.0, []
        for k, s in enumerate(scores.tolist()):
            if k:
                back.append((int(good + c > bad + a), int(good + d >= bad + b)))
                bad, good = max(bad + a, good + c), max(bad + b, good + d)
            good += s
        label = int(good >= bad)
        out = [label]
        for step in reversed(back):
            label = step[label]
            out.append(label)
        return out[::-1]


def fit(features: list[np.ndarray], labels: np.ndarray, steps: int = 300, decay: float = 1e-3) -> LineModel | None:
    """Maximise the chains' likelihood by gradient steps; all chains go forwards and backwards together."""
    chains = [(x[at : at + CHAIN], label) for x, label in zip(features, labels, strict=True) for at in range(0, len(x), CHAIN)]
    features, labels = [x for x, _ in chains], np.array([label for _, label in chains], int)
    if len(set(labels.tolist())) < 2:
        return None
    flat = np.concatenate(features)
    model = LineModel(flat.mean(0), flat.std(0) + 1e-3)
    size = np.array([len(x) for x in features])
    order = np.argsort(-size)
    size, labels = size[order], labels[order]
    x = np.zeros((len(size), size[0], flat.shape[1] + 1))
    for k, o in enumerate(order):
        x[k, : size[k], :-1] = (features[o] - model.center) / model.spread
        x[k, : size[k], -1] = 1
    live = [int(np.searchsorted(-size, -t, "left")) for t in range(size[0])]  # chains longer than t
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) / size
    rate, speed = [np.zeros(x.shape[2]), np.zeros((2, 2))], 0.3
    for _ in range(steps):
        s = np.stack([np.zeros(x.shape[:2]), x @ model.weights], axis=2)
        ahead = np.zeros_like(s)
        ahead[:, 0] = s[:, 0]
        for t in range(1, size[0]):
            n = live[t]
            ahead[:n, t] = s[:n, t] + np.logaddexp.reduce(ahead[:n, t - 1, :, None] + model.change, axis=1)
        behind = np.zeros_like(s)
        pairs = np.zeros((len(size), 2, 2))
        whole = np.logaddexp.reduce(ahead[np.arange(len(size)), size - 1], axis=1)
        for t in range(size[0] - 1, 0, -1):
            n = live[t]
            step = model.change + (s[:n, t] + behind[:n, t])[:, None, :]
            behind[:n, t - 1] = np.logaddexp.reduce(step, axis=2)
            pairs[:n] += np.exp(ahead[:n, t - 1, :, None] + step - whole[:n, None, None])
        good = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole[:, None])
        gap = (labels[:, None] - good) * (np.arange(size[0]) < size[:, None]) * weight[:, None]
        seen = np.zeros((len(size), 2, 2))
        seen[np.arange(len(size)), labels, labels] = size - 1
        gradients = [np.einsum("ij,ijk->k", gap, x) - decay * model.weights, ((seen - pairs) * weight[:, None, None]).sum(0) - decay * model.change]
        for k, g in enumerate(gradients):
            rate[k] += g**2
        model.weights += speed * gradients[0] / np.sqrt(rate[0] + 1e-12)
        model.change += speed * gradients[1] / np.sqrt(rate[1] + 1e-12)
    return model


def line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit on :data:`SAMPLE` labelled documents (columns ``id, text``); None without labels of both kinds."""

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        x = lines(block.column("text"))
        rows = shares(x, x.first, x.last, x.dup)
        cut = np.searchsorted(x.doc, np.arange(block.num_rows + 1))
        return pa.RecordBatch.from_arrays([block.column("label"), pa.array([rows[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], ["label", "lines"])

    rows = by_block(labelled(docs, labels, "quality", SAMPLE).select("text", "label"), work, "label int, lines binary").collect()
    return fit([np.frombuffer(r[1]).reshape(-1, len(SHARES)) for r in rows], np.array([r[0] for r in rows], int))


def judge(docs: DataFrame, model: LineModel | None, text: str = "text", share: float = 0.5) -> DataFrame:
    """Add the counts, ``base_failed``, ``content_share`` and ``kept`` to every document.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in 8-word windows that
    the text has twice or more. ``kept``: not failed, and at least ``share`` of the words in
    content lines; without a model every line is content. Null, empty and blank texts have
    no words and fail. Columns with the new names are replaced; repeated rows are judged
    alike, and an empty table gives an empty result.
    """
    new = (*_COUNTS, "base_failed", "content_share", "kept")
    keep = [c for c in docs.columns if c.lower() not in new]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        x = lines(block.column(text))
        f, model = x.found, sent.value
        n = f.counts
        inside = np.zeros(len(f.data) + 1, np.int8)
        inside[f.start] = 1
        np.subtract.at(inside, f.end, 1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        rows = np.arange(len(n))
        cut = np.searchsorted(x.doc, np.append(rows, len(n)))
        repeats = total(x.repeated, f.first[:-1], f.first[1:])
        counts = [n, total(inside & LETTERS[f.data], f.offsets[:-1], f.offsets[1:]), total(SYMBOLS[f.data], f.offsets[:-1], f.offsets[1:]), total(x.dup, cut[:-1], cut[1:]), repeats]
        failed = (n < 20) | (100 * repeats > 30 * n)
        good = np.ones(len(x.doc), bool)
        if model is not None and len(x.doc):
            scores = model.scores(shares(x, x.first, x.last, x.dup))
            for a, b in zip(cut[:-1][~failed].tolist(), cut[1:][~failed].tolist(), strict=True):
                good[a:b] = model.decode(scores[a:b])
        content = np.bincount(x.doc, (x.last - x.first) * good, len(n)) / np.maximum(n, 1)
        columns = [*(block.column(c) for c in keep), *(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), pa.array(content), pa.array(~failed & (content >= share))]
        return pa.RecordBatch.from_arrays(columns, [*keep, *new])

    schema = T.StructType([docs.schema[c] for c in keep])
    for c in _COUNTS:
        schema = schema.add(c, "long")
    schema = schema.add("base_failed", "boolean").add("content_share", "double").add("kept", "boolean")
    return by_block(docs.select(*[F.col(f"`{c}`") for c in keep]), work, schema, text)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by its share of content lines."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = line_model(docs.withColumnRenamed("doc_id", "id"), read(spark, tables_dir, "labels"))
    return judge(docs, model).drop("text")
