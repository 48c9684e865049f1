"""Sequence packing, spelling variants and vector codes against brute force, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarlab.llm import packing, spelling, vector_codes


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def _texts() -> list[str | None]:
    draw = random.Random(3)
    odd = [chr(c) for c in [*range(1, 0x250), 0x301, 0x3A3, 0x130, 0x212B, 0x3000, 0x4E2D, 0x1F600]] + ["'s", "<|endoftext|>", "<|", "'LL"]
    texts = ["".join(draw.choice(odd + [" "] * 200) for _ in range(draw.randint(0, 90))) for _ in range(300)]
    return [None, "", " \t ", "a", "a", "word " * 9000, "x" * 3000, "na " * 1_000_000, *texts]


def test_pieces_and_sequences(spark, tokenizer):
    """Every id lies in one piece, and every piece in one place; the long text has over 2 MB. ``offset`` and ``data`` clash with inner names."""
    texts = _texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc long, text string, offset long, data string").repartition(5)
    pieces = packing.token_pieces(docs, size=512)
    packed = packing.pack_sequences(pieces, ["doc", "start"], size=512)
    assert packed.columns == ["doc", "data", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    rows = packed.collect()
    found: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.doc, r.start)):
        assert len(found.get(r.doc, b"")) == 4 * r.start and len(r.ids) == 4 * r.length
        found[r.doc] = found.get(r.doc, b"") + r.ids
    for i, text in enumerate(texts):
        times = 1_000_000 if text == texts[7] else 1  # the library takes minutes for the long one
        ids = tokenizer.encode("na" if times > 1 else text or "", add_special_tokens=False).ids
        assert found[i] == np.array(ids * times + [2], "<u4").tobytes()
    filled: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512 and sorted(filled) == list(range(len(filled)))


@pytest.mark.parametrize("lengths", [np.exp(np.random.default_rng(0).normal(5.8, 1.1, 3000)), np.random.default_rng(1).integers(1200, 1360, 3000), np.full(500, 300), np.arange(1, 4097), np.array([9])])
def test_sequences_are_few(lengths):
    """Close to the bound that whole pieces allow: all tokens, or three pieces of over 1,199 tokens a sequence."""
    lengths, counts = np.unique(np.clip(lengths.astype(int), 1, 4096), return_counts=True)
    plan = packing.plan_sequences(lengths, counts, 4096)
    fill: Counter = Counter()
    for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
        own = plan[plan[:, 0] == length]
        for rank in range(count):
            row = own[np.searchsorted(own[:, 1], rank, "right") - 1]
            fill[row[2] + (rank - row[1]) // row[3]] += length
    assert max(fill.values()) <= 4096
    fits = 4096 // lengths.min() * lengths.min() if len(lengths) == 1 else 3 * lengths.mean() if lengths.min() >= 1200 else 4096
    assert len(fill) <= 1.02 * (lengths @ counts) / fits + 2


def test_packing_nothing(spark, tokenizer):
    empty = spark.createDataFrame([], "doc long, text string")
    assert packing.pack_sequences(packing.token_pieces(empty), ["doc", "start"]).collect() == []


def _near(a: str, b: str) -> bool:
    """By the definition: some deletion, insertion or replacement gives the other word."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_forms(spark):
    """Also with branches of a few words, letters beyond ASCII, a long word, and chains of forms."""
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))) for _ in range(250)} | {"x" * 700, "x" * 701, "", "中文字", "中文"}
    counts = {w: draw.choice([1, 2, 5, 9, 30, 200, 5000]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    pairs = {(r.word, r.near) for r in spelling.near_words(table, branch=7).collect()}
    assert pairs == {(a, b) for a in words for b in words if _near(a, b)}
    form = {}
    for w in words:
        best = min((v for v in words if _near(v, w)), key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 5 * counts[w] else None
    found = {r.word: r for r in spelling.spelling_forms(table.where("word is not null")).collect()}
    assert found.keys() == words
    for w, r in found.items():
        root = w
        while form[root] is not None:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[w], root, counts[w], sum(_near(w, v) for v in words), counts.get(form[w]))


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Äb ÉCLAIR don't Zoo2zoo"), (2, None), (3, ""), (4, "zoo zoo")], "word long, text string")
    words = spelling.document_words(docs)
    assert Counter(r.word for r in words.collect()) == Counter(["Äb", "Éclair", "don", "t", "zoo", "zoo", "zoo", "zoo"])
    assert [tuple(r) for r in spelling.word_counts(words, shortest=3, rarest=2).collect()] == [("zoo", 4)]
    assert spelling.spelling_forms(spelling.word_counts(words)).collect() == []


def test_vector_codes(spark):
    """A third of the rows are copies; ``code`` clashes with a new column."""
    draw = np.random.default_rng(2)
    vectors = [draw.normal(size=8).tolist() for _ in range(400)] + [[0.5] * 8] * 200
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [None] + [1.0] * 7, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, 1)]
    table = vector_codes.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, code int").repartition(6))
    books = vector_codes.fit_codebooks(table, positions=4, entries=10, rounds=3)
    whole = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), 4, 2)
    own = whole[:10].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - own[None]) ** 2).sum(axis=3)
    for _ in range(3):
        best = nearest().argmin(axis=2)
        for p in range(4):
            for k in set(best[:, p].tolist()):
                own[p, k] = whole[best[:, p] == k, p].sum(axis=0) // (best[:, p] == k).sum()
    assert np.array_equal(books, own)
    coded = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(table, books).collect()}
    far = nearest()
    assert coded == {i: (bytes(far[i].argmin(axis=1).tolist()), far[i].min(axis=1).sum()) for i in range(len(vectors))}


def test_vector_codes_of_nothing_and_of_few(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [3.0, -0.001])], "vec_id long, embedding array<double>")
    assert vector_codes.fit_codebooks(table, positions=2).tolist() == [[[768], [256]], [[-1], [512]]]
    books = vector_codes.fit_codebooks(table.limit(0))
    assert books.size == 0 and vector_codes.encode_vectors(table.limit(0), books).collect() == []
    with pytest.raises(Exception, match="same number"):
        vector_codes.fit_codebooks(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], table.schema), positions=1)


def test_queries_over_tables(spark, data_root):
    """The registered packing gives the checksum of the very ids that the general operator returns."""
    folder = os.path.join(data_root, "sf0.001")
    sums = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packed_documents(spark, folder).collect()}
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert sums == {(r.doc_id, r.start): zlib.crc32(r.ids) for r in packing.token_pieces(docs).select("doc_id", "start", "ids").collect()}
    codes = vector_codes.compressed_vectors(spark, folder)
    assert codes.where(F.length("code") != 32).isEmpty() and codes.count() == spark.read.parquet(os.path.join(folder, "embeddings.parquet")).count()
