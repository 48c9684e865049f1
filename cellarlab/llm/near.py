"""Near-duplicate documents by bottom-k sketches of word shingles.

Each document keeps the k lowest hashes of its shingle set. Inverted lists of the
retained values show which sketches overlap; the sketch of the union estimates the
similarity of a candidate pair, and the full sets decide. Three things keep the
work in proportion to the input:

* Equal sets are one class from the start, so copies never meet in a list.
* Two similar sketches must share a value among each one's rarest ones. Lists hold
  only those, so a passage that many documents quote lists none of them.
* A list isn't expanded into pairs. Its members first meet the most central one;
  only members that this leaves in different groups are compared further.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlab.llm.sketch import maybe_repeated, repeated_values
from cellarlab.llm.tables import read, settled
from cellarlab.llm.words import blocks, by_block, runs, words

#: Values that a sketch retains, and how far below the threshold an estimate from them may lie.
SKETCH = 32
SLACK = 0.3
#: Members of a list that are compared each with each; those of longer lists meet over shared edits.
SHORT = 24
_FILTER_BITS = 24


def _sets(block: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    found = words(block.column("text"), lower=True)
    hashes = runs(found.hash, shingle)
    for a, b in zip(found.first.tolist(), found.first[1:].tolist(), strict=False):
        if b - a >= shingle:
            yield np.unique(hashes[a : b - shingle + 1])
        else:
            yield runs(found.hash[a:b], b - a) if b > a else hashes[:0]


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    def work(block: pa.RecordBatch) -> pa.RecordBatch:
        n, print_, low = [], [], []
        for values in _sets(block, shingle):
            n.append(len(values))
            print_.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None)
            low.append(values[:SKETCH].astype(np.int64))
        at = np.cumsum([0, *map(len, low)]).astype(np.int32)
        flat = np.concatenate(low) if low else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([block.column("id"), pa.array(n, pa.int64()), pa.array(print_, pa.binary()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))], ["id", "n", "print", "low"])

    return by_block(docs, work, "id long, n long, print binary, low array<long>")


def _full_sets(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """The whole sets of the documents in ``ids``. A bitmap of fixed size picks them while scanning, so
    other texts are never shuffled; a false hit only computes a set that nobody asks for."""
    place = F.pmod(F.xxhash64("id"), F.lit(1 << _FILTER_BITS))
    maps = ids.select((place + 1).alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("m"))
    table = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
    for k, bits in maps.toLocalIterator():
        at = (k - 1) * 4096  # the bitmap functions count buckets and places from 1
        table[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = np.asarray(batch.column("p"))
            batch = batch.filter(pa.array(wanted.value[p >> 3] >> (p & 7).astype(np.uint8) & 1 == 1))
            for block in blocks(batch):
                sets = [s.tobytes() for s in _sets(block, shingle)]
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(sets, pa.binary())], ["id", "members"])

    return docs.withColumn("p", place).mapInArrow(task, "id long, members binary")


def _links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, threshold: float, best: bool) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough; with ``best``, only each b's most promising pair is looked at."""
    low = sketches.select("id", "low")
    pairs = pairs.join(low.select(F.col("id").alias("a"), F.col("low").alias("x")), "a").join(low.select(F.col("id").alias("b"), F.col("low").alias("y")), "b")
    union = F.slice(F.array_sort(F.transform(F.array_union("x", "y"), lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))), 1, SKETCH)
    both = F.transform(F.array_intersect("x", "y"), lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))
    pairs = pairs.select("a", "b", (F.size(F.array_intersect(union, both)) / F.size(union)).alias("estimate")).where(F.col("estimate") >= threshold - SLACK)
    if best:
        pairs = pairs.groupBy("b").agg(F.max_by("a", F.struct("estimate", "a")).alias("a"))
    pairs = settled(pairs.select("a", "b"))
    percent = round(100 * threshold)

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
    return full.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def _by_edits(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of list members from different groups that may be similar, found without pairing whole lists.

    An edit is a shingle that only one of a member and its list's leader has. With
    r = (1 - threshold) / (1 + threshold), two sets of sizes n and m are similar if they
    differ in at most r * (n + m) shingles. So with a leader of size l, a member with e
    edits shares some of them with each member that it is similar to:

    * with any far from the leader (not similar to it), over (e - r * (n - l)) / 2;
    * if it is far itself, with any near the leader, at least (e - r * (n + l)) / (1 + r).

    All are above 0, so these pairs meet in a common edit among the rarest few of each.
    Two near ones need no link, as the leader joins them already.

    Members that both changed one passage share its edits without being similar. So a pair
    counts only where it can still reach the number of shared edits that its own sizes ask
    for: from the first edit that two members share, in the order of rarity, each must have
    that many left.
    """
    r, percent = (1 - threshold) / (1 + threshold), round(100 * threshold)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, edits, early, late = [], [], [], []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                edits.append(np.setxor1d(x, y, assume_unique=True).astype(np.int64))
                e = len(edits[-1])
                same = (len(x) + len(y) - e) // 2
                near.append(100 * same >= percent * (same + e))
                # how many of the rarest edits must be looked at: for far partners, and for any
                early.append(e - math.floor((e - r * (len(x) - len(y))) / 2 + 1e-6))
                late.append(early[-1] if near[-1] else max(early[-1], e - max(math.ceil((e - r * (len(x) + len(y))) / (1 + r) - 1e-6), 1) + 1))
            at = np.cumsum([0, *map(len, edits)]).astype(np.int32)
            flat = np.concatenate(edits) if edits else np.zeros(0, np.int64)
            found = [pa.array(near, pa.bool_()), pa.array(early, pa.int32()), pa.array(late, pa.int32()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))]
            yield pa.RecordBatch.from_arrays([*batch.select(["lead", "id", "n", "group"]).columns, *found], ["lead", "id", "n", "group", "near", "early", "late", "edits"])

    leaders = apart.groupBy("value").agg(F.max_by("id", F.struct("weight", "id")).alias("lead"))
    members = settled(apart.join(leaders, "value").select("lead", "id", "n", "group").distinct())
    both = members.join(sets.select("id", F.col("members").alias("x")), "id").join(sets.select(F.col("id").alias("lead"), F.col("members").alias("y")), "lead")
    edited = settled(both.select("lead", "id", "n", "group", "x", "y").mapInArrow(compare, "lead long, id long, n long, group long, near boolean, early int, late int, edits array<long>"))
    to_leader = edited.where("near and id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b"))
    every = edited.select("lead", "id", F.explode("edits").alias("edit"))
    shared = every.groupBy("lead", "edit").agg(F.count("*").alias("users")).where("users > 1")
    # an edit that one member alone has comes first in the order of rarity, and meets nobody
    ranked = every.join(shared, ["lead", "edit"]).groupBy("lead", "id").agg(F.array_sort(F.collect_list(F.struct("users", "edit"))).alias("v"))
    alone = F.size("edits") - F.size("v")
    met = edited.join(ranked, ["lead", "id"]).withColumns({"early": F.col("early") - alone, "late": F.col("late") - alone}).where("late > 0")
    # two members are similar if they share at least the sum of their needs
    met = met.withColumns({"need": (F.size("edits") - r * F.col("n")) / 2, "size": F.size("v")})
    met = met.select("lead", "id", "n", "group", "near", "early", "need", "size", F.posexplode(F.slice("v", 1, F.col("late"))).alias("at", "v"))
    met = settled(met.select("lead", "id", "n", "group", "near", (F.col("at") < F.col("early")).alias("early"), "need", (F.col("size") - F.col("at")).alias("left"), F.col("v.edit").alias("edit")))
    far = met.where("not near").select("lead", "edit", F.col("id").alias("a"), F.col("n").alias("m"), F.col("group").alias("other"), F.col("early").alias("both"), F.col("need").alias("needs"), F.col("left").alias("rest"))
    alike = (F.col("n") >= F.col("m") * threshold) & (F.col("m") >= F.col("n") * threshold)
    enough = F.col("need") + F.col("needs") <= F.least("left", "rest") + 1e-6
    pairs = met.where("early").join(far, ["lead", "edit"]).where((F.col("group") != F.col("other")) & (F.col("near") | F.col("both") & (F.col("id") < F.col("a"))) & alike & enough)
    return to_leader.union(pairs.select("a", F.col("id").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked ``id`` with the smallest id it can reach (``component``).

    Labels spread to neighbours and then follow their own labels, so long chains
    take few steps. Every step is kept in the shared folder.
    """
    edges = settled(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = settled(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("component")))
    while True:
        near = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        moved = labels.join(near, "id").select("id", F.col("component").alias("was"), F.least("component", "near").alias("now"))
        target = labels.select(F.col("id").alias("now"), F.col("component").alias("next"))
        step = settled(moved.join(target, "now", "left").select("id", "was", F.least("now", "next").alias("component")))
        labels = step.select("id", "component")
        if step.where("was != component").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more between their sets of word shingles.

    Words are runs of bytes other than white space, A-Z as a-z. A text with fewer
    words than a shingle is one shingle. Returns a row per document: ``id, n_shingles,
    component_id`` (the smallest id reachable over links, its own included).

    Texts without words (null, empty or blank) have empty sets and no links. Equal
    sets are always linked. Rows with a null id keep a null component and link to
    nothing; rows that share an id count as one document with several texts. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = settled(_sketches(docs, shingle))
    named = sketches.where("id is not null and n > 0")
    classes = settled(named.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.min_by("low", "id").alias("low"), F.min("n").alias("n")))
    firsts = classes.select(F.col("first").alias("id"), "n", "low")

    # a value that one sketch alone retains lists nobody; a count-min sketch drops most of these unshuffled
    sketch = repeated_values(firsts, lambda batch: np.asarray(batch.column("low").flatten()).view(np.uint64), bits=24, text=None)

    def retained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch.column("low")
            flat, row = np.asarray(low.flatten()), np.repeat(np.arange(len(low)), np.asarray(low.value_lengths()))
            hit = maybe_repeated(sketch, flat.view(np.uint64))
            taken = batch.select(["id", "n"]).take(pa.array(row[hit]))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(flat[hit])], ["id", "n", "value"])

    values = settled(firsts.mapInArrow(retained, "id long, n long, value long"))
    shared = values.groupBy("value").agg(F.count("*").alias("users")).where("users > 1")
    # in the order of rarity, values of one user come first, and have no list
    by_doc = values.join(settled(shared), "value").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("users", "value"))).alias("v"), F.sum("users").alias("weight"))
    need = F.floor(F.least("n", F.lit(SKETCH)) * (threshold - 0.375)).cast("int")
    take = F.size("v") - F.greatest(need, F.lit(1)) + 1
    lists = by_doc.where(take > 0).select("id", "n", "weight", F.explode(F.slice("v", 1, take)).alias("v")).select("id", "n", "weight", F.col("v.value").alias("value"))
    lists = settled(lists)
    sets = settled(_full_sets(docs.where("id is not null"), lists.select("id").distinct(), shingle))

    # the member whose values have the most users is the least edited of a family: all meet it first
    alike = (F.col("n") >= F.col("m") * threshold) & (F.col("m") >= F.col("n") * threshold)
    central = F.max_by(F.struct(F.col("id").alias("a"), F.col("n").alias("m")), F.struct("weight", "id"))
    leaders = lists.groupBy("value").agg(central.alias("lead"), F.count("*").alias("size")).where("size > 1").select("value", "lead.*")
    pairs = lists.join(settled(leaders), "value").where((F.col("id") != F.col("a")) & alike).select("a", F.col("id").alias("b")).distinct()
    links = settled(_links(pairs, firsts, sets, threshold, best=True))
    groups = components(links)

    # then members of one list that are still apart: in short lists each with each, in long ones those that
    # share an edit
    placed = settled(lists.join(groups, "id", "left").select("value", "id", "n", "weight", F.coalesce("component", "id").alias("group")))
    state = placed.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("size")).where("low < high")
    apart = settled(placed.join(settled(state.select("value", "size")), "value"))
    short = apart.where(F.col("size") <= SHORT)
    other = short.select("value", F.col("id").alias("a"), F.col("n").alias("m"), F.col("group").alias("other"))
    pairs = short.join(other, "value").where((F.col("group") < F.col("other")) & alike).select("a", F.col("id").alias("b"))
    pairs = pairs.union(_by_edits(apart.where(F.col("size") > SHORT), sets, threshold)).distinct()
    more = settled(_links(pairs, firsts, sets, threshold, best=False))
    if not more.isEmpty():
        groups = components(links.union(more))

    copies = classes.where("copies > 1").select("print", "first")
    out = sketches.join(copies, "print", "left").withColumn("first", F.coalesce("first", "id"))
    out = out.join(groups.withColumnRenamed("id", "first"), "first", "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies (three-word shingles, similarity 0.85); the smallest id of a group is kept."""
    found = near_duplicates(read(spark, tables_dir, "documents"), shingle=3, threshold=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
