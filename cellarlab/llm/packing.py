"""Pack tokenised documents into training sequences of fixed length.

Packing is a cutting-stock problem over the histogram of lengths, whose size doesn't
grow with the corpus. A linear program chooses how often each pattern of lengths is
used; column generation adds patterns, priced by a knapsack over the sequence length.
The patterns, rounded down, are then dealt to documents by their rank within a length,
so Spark ranks and places the documents and the driver only sees counts.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlab.llm.bpe import byte_letters
from cellarlab.llm.tables import partitions, read, settled
from cellarlab.llm.words import by_block

#: Distinct lengths that the linear program tells apart; similar ones share a class, as long as its longest.
CLASSES = 256
#: How far above the optimum column generation may stop, as a share of all sequences (or by one sequence).
TOLERANCE = 1e-3
#: Word parts whose ids a task remembers (about 150 bytes each) before it starts anew.
REMEMBERED = 600_000
#: The split pattern of the default tokenizer, whose tokens never span two matches, and the space between words.
PARTS = r" |'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_BETWEEN = b"\xff\xff\xff\xff"


class WordIds(dict):
    """Ids of texts by the tokenizers library, asked once for each distinct word part.

    As a dictionary, it maps a lower-case word part to its packed ids. Words with special
    tokens, or with letters beyond Latin, take the library's whole path each time.
    """

    held: dict[int, WordIds] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__({" ": _BETWEEN})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.part = self.whole.model.tokenize
        self.letters = {b: c for c, b in byte_letters().items()}
        self.split = regex.compile(PARTS).findall

    @classmethod
    def of(cls, definition: str) -> WordIds:
        """The one made in this Python worker before, or a new one."""
        key = hash(definition)
        if key not in cls.held:
            cls.held = {key: cls(definition)}
        return cls.held[key]

    def __missing__(self, part: str) -> bytes:
        found = self.part(part.encode().decode("latin-1").translate(self.letters))
        packed = self[part] = b"".join([t.id.to_bytes(4, "little") for t in found])
        return packed

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and the number of each word's ids."""
        plain = pc.and_(pc.match_substring_regex(words, "^[\x21-\x7E\u00A1-\u02FF]+$"), pc.invert(pc.match_substring(words, "<|")))
        if len(self) > REMEMBERED:
            self.clear()
            self[" "] = _BETWEEN
        parts = self.split(" ".join(words.filter(plain).to_pylist()).lower())
        fast = b"".join(map(self.__getitem__, parts))
        slow = [np.array(e.ids, "<u4").tobytes() for e in self.whole.encode_batch_fast(words.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        ids = np.frombuffer(_BETWEEN.join([fast, *slow]), "<u4")
        between = np.flatnonzero(ids == 0xFFFFFFFF)
        n = np.diff(np.concatenate([[-1], between, [len(ids)]])) - 1
        # back into the order of the words
        plain = np.asarray(plain)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        n = n if plain.any() else n[1:]
        ids = np.delete(ids, between)
        size, start = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        size[order], start[order] = n, np.cumsum(n) - n
        return ids, np.stack([start, size])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        word = coded.indices.to_numpy(zero_copy_only=False)
        if not len(word):
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        flat, (start, size) = self._words(coded.dictionary)
        n = size[word]
        end = np.cumsum(n)
        ids = flat[np.repeat(start[word] - end + n, n) + np.arange(end[-1])]
        to = np.cumsum(np.asarray(split.value_lengths()).astype(np.int64))
        return ids, np.diff(np.concatenate([[0], end])[np.concatenate([[0], to])])


def token_pieces(docs: DataFrame, size: int = 4096, end_id: int = 2, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id``, and cut them every ``size`` tokens.

    Returns a row per piece: the other columns of its document, then ``start`` (tokens of
    the document before it), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers in one binary value). Columns named like these are replaced, and the
    text is left out. A null or blank text has only its end. Repeated rows each give their
    own pieces; an empty table gives an empty result. ``tokenizer`` is the path of a
    definition in JSON whose tokens never span white space; without it, the lower-case one
    of 49k tokens in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    new = {"start": "long", "length": "long", "doc_tokens": "long", "ids": "binary"}
    keep = [c for c in docs.columns if c.lower() not in new and c.lower() != text.lower()]
    slot = "text"
    while slot.lower() in {c.lower() for c in keep}:
        slot += "_"

    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, n = WordIds.of(sent.value).encode(block.column(slot))
        out = np.full(len(ids) + len(n), end_id, "<u4")
        out[np.arange(len(ids)) + np.repeat(np.arange(len(n)), n)] = ids
        n = n + 1
        pieces = -(-n // size)
        row = np.repeat(np.arange(len(n)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(n[row] - start, size)
        at = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * np.int32(4)
        binary = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(at), pa.py_buffer(out)])
        kept = block.select(keep).take(pa.array(row)).columns if keep else []
        return pa.RecordBatch.from_arrays([*kept, pa.array(start), pa.array(length), pa.array(n[row]), binary], [*keep, *new])

    schema = T.StructType([docs.schema[c] for c in keep])
    for name, kind in new.items():
        schema = schema.add(name, kind)
    return by_block(docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias(slot)), work, schema, slot, 4 << 20)


def _best_fill(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The highest total value of items (each any number of times) for every capacity up to the given one."""
    best = np.zeros(capacity + 1)
    for size, value in zip(sizes.tolist(), values.tolist(), strict=True):
        if value <= 0:
            continue
        rows = -(-(capacity + 1) // size)
        grid = np.full(rows * size, -np.inf)
        grid[: capacity + 1] = best
        taken = value * np.arange(rows)[:, None]
        best = (np.maximum.accumulate(grid.reshape(rows, size) - taken, axis=0) + taken).ravel()[: capacity + 1]
    return best


def _pattern(sizes: np.ndarray, values: np.ndarray, best: np.ndarray, room: int, first: int) -> np.ndarray:
    """How often a best fill that has item ``first`` uses each item."""
    out = np.zeros(len(sizes))
    out[first] = 1
    room -= int(sizes[first])
    while room > 0 and best[room] > 1e-12:
        fits = np.searchsorted(sizes, room, "right")
        i = int(np.argmax(best[room - sizes[:fits]] + values[:fits]))
        times = np.arange(1, room // int(sizes[i]) + 1)  # as many at once as a best fill has
        short = np.flatnonzero(best[room] - best[room - times * sizes[i]] - times * values[i] > 1e-9)
        n = max(1, int(short[0]) if len(short) else len(times))
        out[i] += n
        room -= n * int(sizes[i])
    return out


def _first_patterns(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """As many patterns as sizes that together cover the demand exactly, longest sizes first, and their inverse.

    Each pattern uses up one size, which later ones lack, so the patterns are a triangular basis.
    """
    inverse = np.zeros((len(sizes), len(sizes)))
    left, there, patterns = wanted.copy(), np.ones(len(sizes), bool), np.zeros((len(sizes), len(sizes)))
    for k in range(len(sizes)):
        room, column = capacity, patterns[:, k]
        for i in np.flatnonzero(there)[::-1].tolist():
            if sizes[i] <= room:
                column[i] = max(1, min(room // int(sizes[i]), int(left[i])))
                room -= int(column[i]) * int(sizes[i])
        used = np.flatnonzero(column)
        out = used[np.argmin(left[used] / column[used])]
        left = np.maximum(left - left[out] / column[out] * column, 1e-12)
        there[out] = False
        inverse[k] = -np.einsum("i,ij->j", patterns[out, :k], inverse[:k])
        inverse[k, out] += 1
        inverse[k] /= column[out]
    return patterns, inverse


def _inverse(matrix: np.ndarray) -> np.ndarray | None:
    """The inverse by elimination, without the threads of a linear algebra library; None if rounding would spoil it."""
    m = len(matrix)
    both = np.concatenate([matrix, np.eye(m)], axis=1)
    for k in range(m):
        row = k + int(np.argmax(np.abs(both[k:, k])))
        if abs(both[row, k]) < 1e-11:
            return None
        both[[k, row]] = both[[row, k]]
        both[k] /= both[k, k]
        factor = both[:, k].copy()
        factor[k] = 0
        both -= factor[:, None] * both[k]
    return both[:, m:]


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a column each: items by size) and their use that cover the demand with close to the fewest sequences.

    This is the linear program, so uses are fractions. ``sizes`` rise and lie in 1 to
    ``capacity``. The simplex method starts from patterns that take the longest sizes first.
    """
    m = len(sizes)
    wanted = demand + 1e-3 * np.random.default_rng(0).random(m)  # no two ratios tie, so the method can't cycle
    basis, inverse = _first_patterns(sizes, wanted, capacity)
    cost = np.ones(m)
    x = np.maximum(np.einsum("ij,j->i", inverse, wanted), 0)
    columns = np.zeros((m, 0))
    centre = sizes / capacity  # prices that give a valid lower bound: the tokens themselves
    least = wanted @ centre
    while True:
        price = np.einsum("i,ij->j", cost, inverse)
        if x @ cost <= max(least * (1 + tolerance), least + 1):
            break
        # prices halfway to the best known bound change less from step to step than those of the program
        for share in (0.5, 0.0):
            values = np.maximum(share * centre + (1 - share) * price, 0)
            best = _best_fill(sizes, values, capacity)
            if wanted @ values / best[capacity] > least:
                least, centre = wanted @ values / best[capacity], values / best[capacity]
            new = np.unique(np.stack([_pattern(sizes, values, best, capacity, i) for i in range(m)]), axis=0).T
            new = new[:, np.einsum("i,ij->j", price, new) > 1 + 1e-7]
            if new.shape[1]:
                break
        else:
            break  # no pattern improves the program
        columns = np.concatenate([columns[:, -8 * m :], new], axis=1)
        sound = basis.copy(), cost.copy(), x
        for _ in range(50 * m):
            gain = np.einsum("i,ij->j", price, columns) - 1  # quicker than threads at this size
            j, spare = int(np.argmax(gain)), int(np.argmin(price))
            if gain[j] > max(-price[spare], 1e-7):
                column, c = columns[:, j], 1.0
            elif price[spare] < -1e-7:  # cover more of this size than wanted
                column, c = -np.eye(m)[spare], 0.0
            else:
                break
            move = np.einsum("ij,j->i", inverse, column)
            up = move > 1e-7
            if not up.any():
                break
            ratio = np.where(up, x / np.where(up, move, 1), np.inf)
            out = int(np.argmax(np.where(ratio <= ratio.min() + 1e-9, move, 0)))  # the stablest of equals
            step = ratio[out]
            x = np.maximum(x - step * move, 0)
            x[out] = step
            row = inverse[out] / move[out]
            price = price + (c - price @ column) * row
            inverse -= np.outer(move, row)
            inverse[out] = row
            basis[:, out], cost[out] = column, c
        inverse = _inverse(basis)
        if inverse is None or x @ cost > sound[2] @ sound[1] * (1 - 1e-7):  # no progress, or rounding errors have piled up
            basis, cost, x = sound
            break
        x = np.maximum(np.einsum("ij,j->i", inverse, wanted), 0)
    return basis[:, cost > 0], x[cost > 0]


def _classes(lengths: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """A class for every length, narrow where many documents are."""
    if len(lengths) <= most:
        return np.arange(len(lengths))
    weight = np.cumsum(np.sqrt(counts))
    return np.unique(np.minimum((weight * (most / weight[-1])).astype(int), most - 1), return_inverse=True)[1]


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Where the documents of a length histogram go, as rows ``(length, first rank, sequence, ranks a sequence takes)``.

    ``lengths`` rise. From its first rank on, a row places that many documents of the
    length in each sequence, one sequence after the other, up to the length's next row.
    """
    sizes_of = _classes(lengths, counts, CLASSES)
    classes = int(sizes_of[-1]) + 1
    last = np.searchsorted(sizes_of, np.arange(classes), "right") - 1
    demand = np.bincount(sizes_of, counts, classes).astype(np.int64)
    patterns, use = cutting_patterns(lengths[last], demand.astype(float), size)
    rows: list[tuple[int, int, int, int]] = []
    done = np.zeros(len(lengths), np.int64)
    at = np.searchsorted(sizes_of, np.arange(classes))  # the length that a class takes documents of next
    left = demand.copy()
    sequence = 0
    room: list[tuple[int, int, int]] = []  # free tokens, first sequence, sequences alike

    def place(index: int, first: int, each: int) -> None:
        rows.append((int(lengths[index]), int(done[index]), first, each))

    for p in np.argsort(-use, kind="stable"):
        items = np.flatnonzero(patterns[:, p])
        each = patterns[items, p].astype(np.int64)
        times = int(min(np.floor(use[p] + 1e-6), (left[items] // each).min()))
        if times <= 0:
            continue
        for k, n in zip(items.tolist(), each.tolist(), strict=True):
            left[k] -= times * n
            to, end = sequence, sequence + times
            while to < end:
                have = int(counts[at[k]] - done[at[k]])
                if not have:
                    at[k] += 1
                elif have >= n:
                    run = min(have // n, end - to)
                    place(at[k], to, n)
                    done[at[k]] += run * n
                    to += run
                else:  # the length's last few share a sequence with the next lengths of the class
                    need = n
                    while need:
                        some = min(need, int(counts[at[k]] - done[at[k]]))
                        if some:
                            place(at[k], to, some)
                            done[at[k]] += some
                            need -= some
                        else:
                            at[k] += 1
                    to += 1
        free = size - int(lengths[last[items]] @ each)
        if free:
            room.append((free, sequence, times))
        sequence += times

    # what rounding leaves is less than one sequence for each pattern: longest first, each where it fits best
    room.sort()
    for i in range(len(lengths) - 1, -1, -1):
        length = int(lengths[i])
        while done[i] < counts[i]:
            k = bisect.bisect_left(room, (length, -1, -1))
            if k == len(room):
                free, to, alike = size, sequence, 1
                sequence += 1
            else:
                free, to, alike = room.pop(k)
            if alike > 1:
                bisect.insort(room, (free, to + 1, alike - 1))
            n = min(free // length, int(counts[i] - done[i]))
            place(i, to, n)
            done[i] += n
            if free > n * length:
                bisect.insort(room, (free - n * length, to, 1))
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_sequences(pieces: DataFrame, keys: list[str], size: int = 4096, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` (gapless from 0) and ``offset`` (place of the piece's first token in its sequence).

    ``pieces`` have 1 to ``size`` tokens (column ``length``); no piece is cut, and the
    pieces of a sequence have ``size`` tokens at most. ``keys`` name a piece; nulls in
    them are fine, and rows equal in all of them are interchangeable. Columns named like
    the new ones are replaced. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = settled(pieces.select(F.col(length).cast("long").alias("n"), F.xxhash64(*keys).alias("k"), F.struct(*[F.col(f"`{c}`") for c in own]).alias("data")))
    # at most ``size`` rows, whatever the number of pieces
    histogram = rows.groupBy("n").agg(F.count("*").alias("pieces")).orderBy("n").toPandas()
    if histogram.empty:
        return pieces.select(*own, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if histogram["n"].isna().any() or histogram["n"].iloc[0] < 1 or histogram["n"].iloc[-1] > size:
        raise ValueError(f"pieces must have 1 to {size} tokens")
    plan = plan_sequences(histogram["n"].to_numpy(np.int64), histogram["pieces"].to_numpy(np.int64), size)
    # one increasing key for (length, rank), so that a piece finds its row of the plan by binary search
    width = int(histogram["pieces"].max()) + 1
    starts = plan[:, 0] * width + plan[:, 1]
    sent = spark.sparkContext.broadcast((starts, plan))

    # a length may hold any share of all pieces, so it is ranked in parts
    parts = partitions(spark)
    dealt = rows.withColumn("part", F.pmod("k", F.lit(parts)).cast("int"))
    before = dealt.groupBy("n", "part").agg(F.count("*").alias("rows")).withColumn("before", F.sum("rows").over(Window.partitionBy("n").orderBy("part")) - F.col("rows"))
    inside = F.row_number().over(Window.partitionBy("n", "part").orderBy("k", *[F.col("data")[c] for c in keys])) - 1
    ranked = dealt.withColumn("inside", inside).join(before.drop("rows"), ["n", "part"]).select("n", "k", (F.col("before") + F.col("inside")).alias("rank"), "data")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows = sent.value
        for batch in batches:
            n, rank = np.asarray(batch.column("n")), np.asarray(batch.column("rank"))
            row = rows[np.searchsorted(first, n * width + rank, "right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(row[:, 2] + (rank - row[:, 1]) // row[:, 3])], [*batch.schema.names, "sequence_id"])

    placed = ranked.mapInArrow(place, T.StructType([*ranked.schema.fields, T.StructField("sequence_id", T.LongType())]))
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("n"), "k", "rank").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("offset", F.sum("n").over(ahead) - F.col("n")).select("data.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4,096 tokens and a checksum of its ids."""
    pieces = token_pieces(read(spark, tables_dir, "documents").select("doc_id", "text"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_sequences(pieces, ["doc_id", "start", "ids_crc32"])
