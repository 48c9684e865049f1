"""Byte-pair encoding with the vocabulary file of a public byte-level tokenizer, and decoding.

A piece of text starts as a doubly linked list of byte symbols. A priority queue
holds the merges that are possible by rank and place; entries whose symbols have
changed meanwhile are skipped. Each task keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.tables import read
from cellarlab.llm.words import by_block

#: The split pattern of byte-level tokenizers of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a task remembers (about 100 bytes each) before it starts anew.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary strings: itself if visible, else from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Codec(dict):
    """Encodes texts to ids and back; as a dictionary, it maps a piece to its packed ids."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        letters = byte_letters()
        model = spec["model"]
        raw = {name: bytes(letters[c] for c in name) for name in model["vocab"]}
        ids = {raw[name]: i for name, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take white space or whole words only are not supported")
        self.strings = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.symbol = [ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[raw[a]], ids[raw[b]]] = rank, ids[raw[a] + raw[b]]
        self.pieces = regex.compile(PIECES).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else None

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece: always the merge of lowest rank next, the leftmost first."""
        ids = [self.symbol[b] for b in piece]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        merges = self.merges

        def offer(i: int, j: int) -> None:
            found = merges.get((ids[i], ids[j]))
            if found:
                heapq.heappush(queue, (found[0], i, j, ids[i], ids[j], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, left, right, new = heapq.heappop(queue)
            if ids[i] != left or ids[j] != right or after[i] != j:
                continue  # one of the two has merged since
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[piece] = np.array(self.merged(piece.encode()), "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, each as a little-endian unsigned 32-bit integer."""
        if self.split is None or not any(t in text for t in self.special):
            return b"".join(map(self.__getitem__, self.pieces(text)))
        parts = self.split(text)
        return b"".join(self.special[p].to_bytes(4, "little") if k % 2 else b"".join(map(self.__getitem__, self.pieces(p))) for k, p in enumerate(parts))

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of the ids, joined; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode(errors="replace")


def _definition(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class _Held:
    """The codec of a definition, made once in each Python worker."""

    made: dict[int, Codec] = {}

    @classmethod
    def of(cls, definition: str) -> Codec:
        key = hash(definition)
        if key not in cls.made:
            cls.made = {key: Codec(definition)}
        return cls.made[key]


def encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers in one binary value.

    ``tokenizer`` is the path of a byte-level BPE definition in JSON; without it, that
    of 50k tokens in the folder ``TOKENIZER_DIR``. Strings of special tokens in a text
    become those tokens. A null text counts as empty and has no ids. A column named
    like ``ids`` is replaced; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))
    keep = [c for c in docs.columns if c.lower() != ids.lower()]

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        codec = _Held.of(sent.value)
        packed = pa.array([codec.encode(t or "") for t in block.column(text).to_pylist()], pa.binary())
        return pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), packed], [*keep, ids])

    return by_block(docs.select(*[F.col(f"`{c}`") for c in keep]), work, T.StructType([docs.schema[c] for c in keep]).add(ids, "binary"), text)


def decode(encoded: DataFrame, tokenizer: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the string that the ids of :func:`encode` stand for; null ids give an empty one."""
    sent = encoded.sparkSession.sparkContext.broadcast(_definition(tokenizer))
    keep = [c for c in encoded.columns if c.lower() != text.lower()]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Held.of(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [codec.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else "" for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string())], [*keep, text])

    return encoded.select(*[F.col(f"`{c}`") for c in keep]).mapInArrow(task, T.StructType([encoded.schema[c] for c in keep]).add(text, "string"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of the ids and of the decoded text."""
    coded = encode(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "ids")
    return decode(coded).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
