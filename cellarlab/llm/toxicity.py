"""Toxicity by a small convolutional text classifier, trained in numpy on labelled documents.

Words are hashed to embedding rows. Filters of one to three words slide over the whole
text, each keeps its highest answer, and a logistic layer reads these. The threshold is
calibrated for each language; the language is told from the text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.stats import labelled
from cellarlab.llm.tables import read
from cellarlab.llm.words import NOT_ALNUM, Words, by_block, words

#: Labelled documents used for training and calibration, at most (each class is drawn up to half).
SAMPLE = 6000
BITS, SIZE, WIDTHS, FILTERS = 16, 8, (1, 2, 3), 4
PAD = 1 << BITS  # the row that stands between texts
#: Frequent function words that tell the languages apart.
LANGUAGES = {
    "en": "the of and to in is that it for with",
    "de": "der die und den von zu das mit ist auch",
    "fr": "le les et des du une est dans qui pour",
    "es": "el los las que del por una con se su",
}


def padded(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with zeros after each, and where each text starts."""
    gap = max(WIDTHS)
    first = found.first + gap * np.arange(len(found.first))
    out = np.zeros(first[-1], np.uint64)
    out[np.arange(len(found.hash)) + gap * found.doc()] = found.hash
    return out, first


def slots(hashes: np.ndarray) -> np.ndarray:
    return np.where(hashes == 0, PAD, (hashes >> np.uint64(64 - BITS)).astype(np.int64))


@dataclass
class Network:
    owners: np.ndarray  # the word hash that each embedding row belongs to; other words count as padding
    embedding: np.ndarray  # PAD + 1 rows
    filters: list[np.ndarray]  # by width: (width, SIZE, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    offset: float
    thresholds: np.ndarray  # by language, the last for texts of none
    steepness: float = 1.0

    def pooled(self, rows: np.ndarray, first: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest answer of every filter in every text, and where it was found."""
        out, places = [], []
        for k, width in enumerate(WIDTHS):
            table = np.einsum("ve,wef->wvf", self.embedding, self.filters[k])
            answer = table[0][rows]
            for j in range(1, width):
                answer[:-j] += table[j][rows[j:]]
            best = np.maximum.reduceat(answer, first[:-1])
            out.append(best)
            if where:
                place = np.empty(best.shape, np.int64)
                for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist(), strict=False)):
                    place[i] = a + answer[a:b].argmax(0)
                places.append(place)
        return np.maximum(np.concatenate(out, axis=1) + self.bias, 0), places

    def score(self, found: Words) -> np.ndarray:
        hashes, first = padded(found)
        rows = slots(hashes)
        logit = self.pooled(np.where(self.owners[rows] == hashes, rows, PAD), first)[0] @ self.output + self.offset
        return 1 / (1 + np.exp(np.clip(self.steepness * (self.thresholds[language(rows, first)] - logit), -500, 500)))


def _function_words() -> np.ndarray:
    table = np.zeros((PAD + 1, len(LANGUAGES)), np.float32)
    for k, text in enumerate(LANGUAGES.values()):
        table[(words(pa.array([text]), lower=True, gaps=NOT_ALNUM).hash >> np.uint64(64 - BITS)).astype(np.int64), k] = 1
    return table


_FUNCTION_WORDS = _function_words()


def language(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language whose function words a text has most, or the number of languages if none."""
    hits = np.add.reduceat(_FUNCTION_WORDS[rows], first[:-1])
    return np.where(hits.max(1) > 0, hits.argmax(1), len(LANGUAGES))


def train(texts: list[np.ndarray], y: np.ndarray, epochs: int = 12, seed: int = 5) -> Network:
    """Fit on three quarters of the texts (word hashes of each), calibrate thresholds on the rest.

    The first embedding column starts as the word's log odds between the classes, as
    far as they are certain, so that rare insults are found within few passes.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(texts))
    cut = max(1, len(texts) // 4)
    test, fit = order[:cut], order[cut:]
    word, uses = np.unique(np.concatenate([np.unique(texts[i]) for i in fit]), return_counts=True)
    common = uses >= max(5, len(fit) // 500)  # words of few texts would only let the network learn these by heart
    word = word[common][np.argsort(uses[common], kind="stable")]
    owners = np.zeros(PAD + 1, np.uint64)
    owners[slots(word)] = word  # the most common word of a row comes last and stays
    ids = [np.where(owners[slots(x)] == x, slots(x), PAD) for x in texts]
    seen = np.zeros((2, PAD + 1))
    for i in fit:
        seen[y[i], np.unique(ids[i])] += 1
    n = np.array([(y[fit] == 0).sum(), (y[fit] == 1).sum()]) + 1
    odds = np.log((seen[1] + 0.5) / n[1]) - np.log((seen[0] + 0.5) / n[0])
    doubt = np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    embedding = draw.normal(0, 0.05, (PAD + 1, SIZE)).astype(np.float32)
    embedding[:, 0] = 2 * np.sign(odds) * np.maximum(np.abs(odds) - 3 * doubt, 0)
    embedding[owners == 0] = 0
    filters = [draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[0, 0, : FILTERS // 2] += 1
    size = len(WIDTHS) * FILTERS
    net = Network(owners, embedding, filters, np.zeros(size, np.float32), draw.normal(0.3, 0.05, size).astype(np.float32), -1.0, np.zeros(len(LANGUAGES) + 1))
    rates = [np.full(p.shape, 1e-6, np.float32) for p in (net.embedding, *filters, net.bias, net.output)]
    offset_rate, speed = 1e-6, 0.05

    def joined(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gap = np.full(max(WIDTHS), PAD)
        return np.concatenate([x for i in which for x in (ids[i], gap)]), np.cumsum([0, *(len(ids[i]) + len(gap) for i in which)])

    for _ in range(epochs):
        for which in np.array_split(draw.permutation(fit), max(1, len(fit) // 256)):
            rows, first = joined(which)
            hidden, places = net.pooled(rows, first, where=True)
            weight = np.where(y[which] == 1, n.sum() / n[1], n.sum() / n[0]) / 2
            gap = (y[which] - 1 / (1 + np.exp(-np.clip(hidden @ net.output + net.offset, -60, 60)))) * weight / len(which)
            back = gap[:, None] * net.output * (hidden > 0)
            steps = [np.zeros_like(net.embedding), *map(np.zeros_like, filters), back.sum(0), hidden.T @ gap]
            rows = np.append(rows, np.full(max(WIDTHS), PAD))
            for k, width in enumerate(WIDTHS):
                part = back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(width):
                    row = rows[places[k] + j]
                    steps[1 + k][j] = np.einsum("df,dfe->ef", part, net.embedding[row])
                    np.add.at(steps[0], row, part[:, :, None] * filters[k][j].T)
            steps[0][owners == 0] = 0
            for p, rate, step in zip((net.embedding, *filters, net.bias, net.output), rates, steps, strict=True):
                rate += step**2
                p += speed * step / np.sqrt(rate)
            offset_rate += gap.sum() ** 2
            net.offset += speed * gap.sum() / np.sqrt(offset_rate)

    rows, first = joined(test)
    logit = net.pooled(rows, first)[0] @ net.output + net.offset
    tongue = np.concatenate([language(slots(np.append(texts[i], np.uint64(0))), np.array([0, len(texts[i]) + 1])) for i in test])
    overall = _threshold(logit, y[test])
    for k in range(len(LANGUAGES) + 1):
        own = tongue == k
        enough = min((y[test][own] == 1).sum(), (y[test][own] == 0).sum()) >= 10
        net.thresholds[k] = _threshold(logit[own], y[test][own]) if enough else overall
    return net


def _threshold(logit: np.ndarray, y: np.ndarray) -> float:
    """The middle of the widest stretch of cuts that err least, each class counting the same."""
    if len(set(y.tolist())) < 2:
        return 0.0
    order = np.argsort(logit)
    s, good = logit[order], y[order] == 1
    missed = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    false = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    wrong = missed + false
    edges = np.concatenate([[s[0] - 1], s, [s[-1] + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    k = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[k] + edges[k + 1]) / 2)


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = None) -> DataFrame:
    """Score each document (columns ``id, text``) for toxicity, from 0 to 1; 0.5 is its language's threshold.

    Labels are learned only where crc32 of the id as text, modulo 5, isn't ``held_out``.
    Whole texts are read. A null or empty text has no words and scores as such. Without
    labels of both classes every score is 0. Repeated rows score alike; an empty table
    gives an empty result. Returns ``id, score``.
    """
    docs = docs.select(F.col("id").cast("long").alias("id"), "text")
    if held_out is not None:
        labels = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != held_out)

    def sampled(block: pa.RecordBatch) -> pa.RecordBatch:
        found = words(block.column("text"), lower=True, gaps=NOT_ALNUM)
        packed = [found.hash[a:b].tobytes() for a, b in zip(found.first, found.first[1:], strict=False)]
        return pa.RecordBatch.from_arrays([block.column("label"), pa.array(packed, pa.binary())], ["label", "words"])

    known = [labelled(docs, labels.where(F.col("toxic") == k), "toxic", SAMPLE // 2) for k in (0, 1)]
    rows = by_block(known[0].union(known[1]).select("text", "label"), sampled, "label int, words binary").collect()
    y = np.array([r[0] for r in rows], int)
    net = train([np.frombuffer(r[1], np.uint64) for r in rows], y) if len(set(y.tolist())) == 2 else None
    sent = docs.sparkSession.sparkContext.broadcast(net)

    def score(block: pa.RecordBatch) -> pa.RecordBatch:
        found = words(block.column("text"), lower=True, gaps=NOT_ALNUM)
        scores = sent.value.score(found) if sent.value else np.zeros(block.num_rows)
        return pa.RecordBatch.from_arrays([block.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return by_block(docs, score, "id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and class of every document; a fifth of the labels, by a hash of the id, stays unseen for testing."""
    docs = read(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    scored = toxicity_scores(docs, read(spark, tables_dir, "labels"), held_out=0)
    rest = F.crc32(F.col("id").cast("string").cast("binary")) % 5
    return scored.select(F.col("id").alias("doc_id"), (rest == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
