"""Group the spelling variants of a corpus: words that one edit turns into a far more common word.

Words are arranged in a trie by how often they hold each group of letters, one group a
level. An edit adds at most one letter and takes away at most one, so a depth-first search
with a surplus and a deficit of one letter each meets all words that are one edit away;
those at the leaves are then compared letter by letter.

The top of the trie is cut where a branch holds few enough words for one task. Each word
lies in its own branch and visits the others that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlab.llm.tables import partitions, settled

#: Letters with a level of their own, in the order of the levels; all others share the last ones.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
LEVELS = 32
#: Levels that a branch may be cut at, and the words that it should hold at most.
TOP = 10
BRANCH = 5_000
#: Words of a leaf.
LEAF = 16


def document_words(docs: DataFrame, text: str = "text", word: str = "word") -> DataFrame:
    """A row for each run of Latin letters in whole texts, A-Z as a-z, beside the other columns.

    Null texts and texts without such letters have no rows. A column named like ``word``
    is replaced.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text.lower(), word.lower())]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lower = F.translate(F.col(f"`{text}`"), upper, upper.lower())
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit("[a-z\\u00C0-\\u00FF]+"), F.lit(0))).alias(word))


def word_counts(words: DataFrame, shortest: int = 6, rarest: int = 5, word: str = "word") -> DataFrame:
    """Distinct words of at least ``shortest`` letters with at least ``rarest`` rows: ``word, n``."""
    counts = words.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    return counts.where((F.col("n") >= rarest) & (F.char_length("word") >= shortest))


def _letter_counts(words: pa.Array) -> np.ndarray:
    """How often each word has the letters of each level, 255 at most (which only brings words closer)."""
    texts = words.to_pylist()
    code = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    level = len(LETTERS) + code % (LEVELS - len(LETTERS))
    own = np.full(128, -1)
    own[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    ascii_ = code < 128
    known = own[code[ascii_]]
    level[ascii_] = np.where(known >= 0, known, level[ascii_])
    row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    return np.minimum(np.bincount(row * LEVELS + level, minlength=len(texts) * LEVELS), 255).reshape(-1, LEVELS).astype(np.uint8)


def _search(trie: np.ndarray, asked: np.ndarray, leaf: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Depth first, the leaves that each asked vector reaches: first and last row, who reaches them, and what they spent.

    ``trie`` has sorted rows. All vectors that reach a node visit it together.
    """
    asked = asked.astype(np.int16)
    none = np.zeros(len(asked), np.int16)
    stack = [(0, 0, len(trie), np.arange(len(asked)), none, none)]
    while stack:
        level, low, high, who, surplus, deficit = stack.pop()
        if high - low <= leaf or level == trie.shape[1]:
            yield low, high, who, surplus + deficit
            continue
        column = trie[low:high, level]
        starts = np.flatnonzero(np.diff(column, prepend=column[:1].astype(np.int16) - 1))
        more = asked[who, level]
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), high - low], strict=True):
            step = more - int(column[a])
            over, under = surplus + np.maximum(step, 0), deficit + np.maximum(-step, 0)
            fits = np.flatnonzero((over <= 1) & (under <= 1))
            if len(fits):
                stack.append((level + 1, low + a, low + b, who[fits], over[fits], under[fits]))


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]
    return len(b) == len(a) + 1


def _branches(words: DataFrame, most: int) -> np.ndarray:
    """The first row of each branch: letter counts on the top levels, such that a branch has ``most`` words where that can be."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top, n = np.unique(_letter_counts(batch.column(0))[:, :TOP], axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in top], pa.binary()), pa.array(n, pa.int64())], ["top", "n"])

    # as many rows as the letters of the top levels have combinations in words, not as there are words
    found = words.select("word").mapInArrow(count, "top binary, n long").groupBy("top").agg(F.sum("n").alias("n")).orderBy("top").toPandas()
    top = np.frombuffer(b"".join(map(bytes, found["top"])), np.uint8).reshape(-1, TOP)
    total = np.concatenate([[0], np.cumsum(found["n"].to_numpy(np.int64))])
    cuts, stack = [], [(0, 0, len(top))]
    while stack:
        level, low, high = stack.pop()
        if total[high] - total[low] <= most or level == TOP:
            cuts.append(low)
            continue
        starts = low + np.flatnonzero(np.diff(top[low:high, level].astype(np.int16), prepend=-1))
        stack += [(level + 1, a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), high], strict=True)]
    return top[np.sort(np.array(cuts, int))] if len(top) else top


def near_words(words: DataFrame, branch: int = BRANCH) -> DataFrame:
    """All pairs of distinct words that one edit sets apart, both ways round: ``word, n, near, near_n``.

    ``words`` has each word once (``word, n``); rows without a word have no pairs. Words
    may be of any letters and length. An empty table gives an empty result.
    """
    words = words.where("word is not null").select("word", F.col("n").cast("long").alias("n"))
    branches = _branches(words, branch)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = _letter_counts(batch.column("word"))[:, :TOP]
            home = np.zeros(len(asked), np.int64)
            found = []
            for low, _, who, spent in _search(branches, asked, 1):
                home[who[spent == 0]] = low
                found.append((np.full(len(who), low), who))
            to, who = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (home[:0], home[:0])
            keep = to >= home[who]  # of two words, the one in the earlier branch visits the other
            to, who = to[keep], who[keep]
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), *batch.take(pa.array(who)).columns, pa.array(to == home[who])], ["branch", "word", "n", "home"])

    def pairs(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        word, n, home = table["word"].to_pylist(), np.asarray(table["n"]), np.asarray(table["home"])
        counts = _letter_counts(table["word"])
        there = np.flatnonzero(home)
        there = there[np.lexsort(counts[there].T[::-1])]
        trie = counts[there]
        a, b = [], []
        for low, high, who, _ in _search(trie, counts, LEAF):
            for at in range(low, high, LEAF):
                own = there[at : min(high, at + LEAF)]
                step = counts[who].astype(np.int16)[:, None] - counts[own].astype(np.int16)
                i, j = np.nonzero((np.maximum(step, 0).sum(axis=2) <= 1) & (np.maximum(-step, 0).sum(axis=2) <= 1))
                i, j = who[i], own[j]
                once = ~home[i] | (i < j)
                for x, y in zip(i[once].tolist(), j[once].tolist(), strict=True):
                    if one_edit(word[x], word[y]):
                        a += x, y
                        b += y, x
        text = table["word"].combine_chunks()
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return pa.Table.from_arrays([text.take(pa.array(a)), pa.array(n[a]), text.take(pa.array(b)), pa.array(n[b])], ["word", "n", "near", "near_n"])

    visits = words.mapInArrow(visit, "branch int, word string, n long, home boolean")
    # the search costs far more than its few bytes suggest, so the number of tasks is set here
    return visits.repartition(partitions(words.sparkSession), "branch").groupBy("branch").applyInArrow(pairs, "word string, n long, near string, near_n long")


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has each word once (``word, n``). A form is the word's most common near word
    (see :func:`near_words`; among equals, the first in code-point order) if that has at
    least ``times`` as many occurrences; else null, and so is ``form_n``. ``root`` follows
    forms to the last one; it is the word itself if it has no form. An empty table gives
    an empty result.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common as its variant, or forms could run in circles")
    words = settled(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = settled(found)
    # each step doubles how far a root looks ahead; counts grow along forms, so chains are short
    roots = settled(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = settled(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
