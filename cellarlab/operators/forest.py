"""Random forests whose trees may be larger than the memory of any one machine.

A tree that grows until its leaves are pure has about as many nodes as it has rows to tell
apart. So neither fitting nor scoring holds a whole tree in one place:

* features are cut into bins, one byte each, and rows travel in packed chunks;
* nodes with many rows are split level by level: tasks count classes by node, feature and bin,
  and each node's counts meet in one group, which returns its best split;
* a node with at most ``CUT`` rows is grown to its leaves in one group, as its own subtree;
* scored rows visit the subtrees they belong to, tree by tree, and their votes are summed.

Bootstrap weights follow from a row's key, the candidate features of a node from its place in
the tree. Counts and votes are whole numbers. A forest is thus a function of rows and seed,
however they are partitioned and wherever the subtrees begin.
"""

from __future__ import annotations

import json
import math
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Drawn rows of a node up to which one task grows it to its leaves.
CUT = 100_000
# Rows of a packed chunk, and nodes whose splits are searched at once.
CHUNK, BLOCK = 65_536, 256
# Bins follow the quantiles of about this many training rows, chosen by their keys.
QUANTILE_ROWS = 100_000
# Votes are multiples of 1 / UNIT, so that their sum doesn't depend on its order.
UNIT = 1 << 20
# Chances that a row is drawn at most 0, 1, 2, ... times (Poisson, mean 1).
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])

SUBTREES = "slot long, nodes binary, gains binary"


def _mix(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _roots(seed: int, n_trees: int) -> np.ndarray:
    """The place of each tree's root, from which those of its other nodes follow."""
    return _mix(_mix(np.array([seed % 2**64], dtype=np.uint64)) + np.arange(n_trees, dtype=np.uint64))


def _draws(keys: np.ndarray, root: np.uint64) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row."""
    return np.searchsorted(DRAWN, (_mix(keys ^ root) >> np.uint64(11)) * 2.0**-53, side="right").astype(np.uint8)


def _pack(values: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(data: bytes, dtype, width: int = 0) -> np.ndarray:
    values = np.frombuffer(zlib.decompress(data), dtype)
    return values.reshape(-1, width) if width else values


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a partition in tables of about ``CHUNK`` rows."""
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= CHUNK:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _bins(columns: Sequence, edges: list[list[float]]) -> np.ndarray:
    """Bin numbers, a row for each row: bin ``i`` holds ``edges[i-1] <= x < edges[i]``."""
    return np.stack([np.searchsorted(cuts, c.to_numpy(zero_copy_only=False), side="right").astype(np.uint8) for c, cuts in zip(columns, edges)], axis=1)


@dataclass
class Growth:
    """What tasks need to know to grow trees."""

    n_features: int
    n_bins: int
    n_candidates: int
    max_depth: int

    def candidates(self, places: np.ndarray) -> np.ndarray:
        """The features among which each node seeks its split, in ascending order."""
        order = np.argsort(_mix(places[:, None] ^ _mix(np.arange(self.n_features, dtype=np.uint64))[None, :]), axis=1, kind="stable")
        return np.sort(order[:, : self.n_candidates], axis=1)

    def counts(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, at: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Drawn rows by node, candidate feature, bin and class; ``at`` is each row's node."""
        shape = (len(features), self.n_candidates, self.n_bins, 2)
        total = np.zeros(math.prod(shape))
        rows = np.arange(len(at))
        for j in range(self.n_candidates):
            cell = ((at * self.n_candidates + j) * self.n_bins + x[rows, features[at, j]]) * 2 + y
            total += np.bincount(cell, weights=weight, minlength=len(total))
        return total.reshape(shape)

    def best(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each node's best split by Gini impurity: candidate number, bin and gain (0 if there is none).

        Every node must have rows. Small nodes leave most bins empty, so only bins with rows are compared.
        """
        zeros, ones = counts.reshape(-1, 2).T
        cells = np.flatnonzero(zeros + ones)
        candidate = cells // self.n_bins
        first = np.flatnonzero(np.diff(candidate, prepend=-1))  # of each node's candidate, as all of them have rows
        left, right, whole = [], [], []
        for rows in (zeros[cells], ones[cells]):
            upto = np.cumsum(rows)
            before = (upto - rows)[first]
            total = np.diff(before, append=upto[-1])
            left.append(upto - before[candidate])
            right.append(total[candidate] - left[-1])
            whole.append(total)
        pure = lambda a, b: (a * a + b * b) / np.maximum(a + b, 1)
        gain = np.where(right[0] + right[1] > 0, pure(*left) + pure(*right) - pure(*whole)[candidate], 0)
        most = np.maximum.reduceat(gain, first[:: self.n_candidates])
        node = candidate // self.n_candidates
        hits = np.flatnonzero(gain == most[node])
        found = cells[hits[np.searchsorted(node[hits], np.arange(len(counts)))]]
        n_rows = (whole[0] + whole[1])[:: self.n_candidates]
        return found // self.n_bins % self.n_candidates, found % self.n_bins, np.where(most > 1e-9 * n_rows, most, 0)


def _children(places: np.ndarray) -> np.ndarray:
    """Places of the left and right children, side by side."""
    return _mix(places[:, None] * np.uint64(2) + np.arange(2, dtype=np.uint64)).reshape(-1)


def _votes(counts: np.ndarray) -> np.ndarray:
    """The share of label 1 among drawn rows of each class, in units."""
    return np.rint(counts[:, 1] * UNIT / np.maximum(counts.sum(axis=1), 1)).astype(np.int64)


def descend(x: np.ndarray, node: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The node without children that each row reaches from ``node``."""
    rows = np.flatnonzero(feature[node] >= 0)
    while len(rows):
        at = node[rows]
        at = left[at] + (x[rows, feature[at]] > cut[at])
        node[rows] = at
        rows = rows[feature[at] >= 0]
    return node


def _grow(growth: Growth, x: np.ndarray, y: np.ndarray, weight: np.ndarray, place: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Grow one node to its leaves: rows of feature (-1 in leaves), bin, left child and votes; and the gain by feature."""
    gains = np.zeros(growth.n_features)
    levels, made = [], 1
    places, at = np.array([place], dtype=np.uint64), np.zeros(len(y), dtype=np.int64)
    while len(places):
        classes = np.bincount(at * 2 + y, weights=weight, minlength=2 * len(places)).reshape(-1, 2)
        level = np.zeros((4, len(places)), dtype=np.int64)
        level[0], level[3] = -1, _votes(classes)
        levels.append(level)
        mixed = np.flatnonzero(classes.min(axis=1) > 0) if depth < growth.max_depth else []
        number = np.full(len(places), -1)
        number[mixed] = np.arange(len(mixed))
        at = number[at]
        order = np.argsort(at, kind="stable")[np.count_nonzero(at < 0) :]  # only rows of nodes with both classes go on
        x, y, weight, at = x[order], y[order], weight[order], at[order]
        for start in range(0, len(mixed), BLOCK):
            some = mixed[start : start + BLOCK]
            rows = slice(*np.searchsorted(at, [start, start + len(some)]))
            features = growth.candidates(places[some])
            which, cut, gain = growth.best(growth.counts(x[rows], y[rows], weight[rows], at[rows] - start, features))
            split = gain > 0
            feature = features[np.arange(len(some)), which]
            np.add.at(gains, feature[split], gain[split])
            level[0, some[split]], level[1, some[split]] = feature[split], cut[split]
        parents = np.flatnonzero(level[0] >= 0)
        level[2, parents] = made + 2 * np.arange(len(parents))
        child = np.full(len(places), -1)
        child[parents] = 2 * np.arange(len(parents))
        if len(parents):
            old = np.asarray(mixed)[at]
            kept = child[old] >= 0
            x, y, weight, old = x[kept], y[kept], weight[kept], old[kept]
            at = child[old] + (x[np.arange(len(old)), level[0, old]] > level[1, old])
        places = _children(places[parents])
        made += len(places)
        depth += 1
    return np.concatenate(levels, axis=1), gains


@dataclass
class Top:
    """The upper nodes of all trees; tree ``t`` starts at node ``t``. A node without children is a leaf or a subtree's slot."""

    place: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    votes: np.ndarray  # -1 except in leaves

    @classmethod
    def roots(cls, seed: int, n_trees: int) -> Top:
        zeros = np.zeros(n_trees, dtype=np.int64)
        return cls(_roots(seed, n_trees), np.arange(n_trees), zeros, zeros - 1, zeros.copy(), zeros.copy(), zeros - 1)

    def split(self, nodes: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Give children to ``nodes``; returns the new nodes, left and right side by side."""
        new = len(self.place) + np.arange(2 * len(nodes))
        self.feature[nodes], self.cut[nodes], self.left[nodes] = feature, cut, new[::2]
        none = np.full(len(new), -1)
        for name, more in (("place", _children(self.place[nodes])), ("tree", np.repeat(self.tree[nodes], 2)), ("depth", np.repeat(self.depth[nodes] + 1, 2)), ("feature", none), ("cut", none * 0), ("left", none * 0), ("votes", none)):
            setattr(self, name, np.concatenate([getattr(self, name), more]))
        return new

    def reach(self, x: np.ndarray, tree: int) -> np.ndarray:
        return descend(x, np.full(len(x), tree), self.feature, self.cut, self.left)


def _by_node(nodes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each node with the ascending numbers of its rows."""
    order = np.argsort(nodes, kind="stable")
    found, starts = np.unique(nodes[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def _binned(train: DataFrame, features: list[str], label: str, key: str, edges: list[list[float]]) -> DataFrame:
    """Training rows in packed chunks: hashes of the keys, bins and labels."""

    def pack(batches):
        for t in chunks(batches):
            keys = t.column(0).to_numpy().astype(np.int64)
            yield pa.RecordBatch.from_pydict({"keys": [keys.tobytes()], "bins": [_bins(t.columns[2:], edges).tobytes()], "labels": [t.column(1).to_numpy().astype(np.uint8).tobytes()]})

    columns = [F.xxhash64(key).alias("key"), F.col(label).cast("int").alias("label"), *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]]
    return train.select(*columns).mapInArrow(pack, "keys binary, bins binary, labels binary")


def _rows(batches: Iterator[pa.RecordBatch], n_features: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["bins"], np.uint8).reshape(-1, n_features), np.frombuffer(row["labels"], np.uint8)


def _split_level(rows: DataFrame, top: Top, wide: np.ndarray, growth: Growth) -> list:
    """The best split of each node in ``wide``, with the classes on both sides."""
    roots, features = top.place[: top.tree.max() + 1], growth.candidates(top.place[wide])
    number = np.full(len(top.place), -1)
    number[wide] = np.arange(len(wide))

    def count(batches):
        total = {}
        for keys, x, y in _rows(batches, growth.n_features):
            for tree, root in enumerate(roots):
                drawn = _draws(keys, root)
                at = number[top.reach(x, tree)]
                kept = np.flatnonzero((at >= 0) & (drawn > 0))
                if len(kept):
                    first, last = at[kept].min(), at[kept].max() + 1
                    found = growth.counts(x[kept], y[kept], drawn[kept], at[kept] - first, features[first:last])
                    for node in np.unique(at[kept]).tolist():
                        total[node] = total.get(node, 0) + found[node - first]
        for node, counts in total.items():
            yield pa.RecordBatch.from_pydict({"node": [node], "counts": [_pack(counts)]})

    def choose(table):
        node = table.column("node")[0].as_py()
        counts = sum(_unpack(c.as_py(), np.float64) for c in table.column("counts")).reshape(1, growth.n_candidates, growth.n_bins, 2)
        which, cut, gain = (v[0] for v in growth.best(counts))
        left = counts[0, which, : cut + 1].sum(axis=0)
        right = counts[0, which].sum(axis=0) - left
        return pa.table({"node": [node], "feature": [int(features[node, which])], "cut": [int(cut)], "gain": [float(gain)], "sides": [[*map(int, left), *map(int, right)]]})

    found = rows.mapInArrow(count, "node long, counts binary").groupBy("node").applyInArrow(choose, "node long, feature long, cut long, gain double, sides array<long>")
    return found.orderBy("node").collect()


def _grow_top(rows: DataFrame, top: Top, growth: Growth, n_rows: int, cut_at: int) -> np.ndarray:
    """Split all nodes with more than ``cut_at`` drawn rows; returns the gain by tree and feature."""
    gains = np.zeros((len(top.place), growth.n_features))
    wide = np.arange(len(top.place) if n_rows > cut_at and growth.max_depth > 0 else 0)
    while len(wide):
        best = _split_level(rows, top, wide, growth)
        sides = np.array([r.sides for r in best]).reshape(-1, 2, 2)
        nodes = wide[[r.node for r in best]]
        split = np.array([r.gain > 0 for r in best], dtype=bool)
        top.votes[nodes[~split]] = _votes(sides[~split].sum(axis=1))
        for r, node in zip(best, nodes.tolist()):
            gains[top.tree[node], r.feature] += r.gain
        new = top.split(nodes[split], np.array([r.feature for r in best], dtype=np.int64)[split], np.array([r.cut for r in best], dtype=np.int64)[split])
        classes = sides[split].reshape(-1, 2)
        done = (classes.min(axis=1) == 0) | (top.depth[new] >= growth.max_depth)
        top.votes[new[done]] = _votes(classes[done])
        wide = new[~done & (classes.sum(axis=1) > cut_at)]
    return gains


def _grow_subtrees(rows: DataFrame, top: Top, growth: Growth) -> DataFrame:
    """Every slot's subtree, each grown from its rows in one group."""
    roots = top.place[: top.tree.max() + 1]

    def deal(batches):
        for keys, x, y in _rows(batches, growth.n_features):
            for tree, root in enumerate(roots):
                drawn = _draws(keys, root)
                rows_of = {n: r for n, r in _by_node(top.reach(x, tree)) if top.votes[n] < 0}
                parts = {n: r[drawn[r] > 0] for n, r in rows_of.items()}
                packed = [_pack(np.column_stack([y[r], drawn[r], x[r]])) for r in parts.values()]
                yield pa.RecordBatch.from_pydict({"slot": pa.array(list(parts), pa.int64()), "rows": pa.array(packed, pa.binary())})

    def grow(table):
        slot = table.column("slot")[0].as_py()
        part = np.concatenate([_unpack(p.as_py(), np.uint8, growth.n_features + 2) for p in table.column("rows")])
        nodes, gains = _grow(growth, part[:, 2:], part[:, 0].astype(np.int64), part[:, 1], top.place[slot], int(top.depth[slot]))
        return pa.table({"slot": [slot], "nodes": [_pack(nodes.astype(np.int32))], "gains": [gains.tobytes()]})

    return rows.mapInArrow(deal, "slot long, rows binary").groupBy("slot").applyInArrow(grow, SUBTREES)


@dataclass
class Forest:
    """A fitted forest. Its upper nodes are at hand, its subtrees are rows of a table."""

    features: list[str]
    edges: list[list[float]]
    n_trees: int
    top: Top
    subtrees: DataFrame
    top_gains: np.ndarray
    _importances: list[float] = field(default_factory=list)

    @property
    def stages(self) -> list[Forest]:
        """The forest as the last stage of a pipeline, as other fitted models have it."""
        return [self]

    @property
    def featureImportances(self) -> DenseVector:
        """Mean share of each feature in the trees' gains."""
        if not self._importances:
            gains = self.top_gains.copy()
            for r in self.subtrees.select("slot", "gains").orderBy("slot").collect():
                gains[self.top.tree[r.slot]] += np.frombuffer(r.gains)
            shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
            self._importances = (shares.sum(axis=0) / max(shares.sum(), 1e-300)).tolist()
        return DenseVector(self._importances)

    @property
    def toDebugString(self) -> str:
        """All nodes as text, for small forests."""
        lines = [f"Forest of {self.n_trees} trees, {len(self.features)} features"]
        lines += [f"top {i}: {row}" for i, row in enumerate(zip(self.top.feature.tolist(), self.top.cut.tolist(), self.top.left.tolist(), self.top.votes.tolist()))]
        for r in self.subtrees.orderBy("slot").collect():
            lines += [f"slot {r.slot}, node {i}: {node}" for i, node in enumerate(_unpack(r.nodes, np.int32).reshape(4, -1).T.tolist())]
        return "\n".join(lines)

    def save(self, path: str) -> None:
        """Write the subtrees as a table, then the rest as JSON text."""
        self.subtrees.write.parquet(posixpath.join(path, "subtrees"))
        top = {name: values.tolist() for name, values in vars(self.top).items()}
        text = json.dumps({"features": self.features, "edges": self.edges, "n_trees": self.n_trees, "top": top, "importances": self.featureImportances.tolist()})
        self.subtrees.sparkSession.createDataFrame([(text,)], "value string").coalesce(1).write.text(posixpath.join(path, "metadata"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        d = json.loads(spark.read.text(posixpath.join(path, "metadata"), wholetext=True).first().value)
        top = Top(**{name: np.array(values, dtype=np.uint64 if name == "place" else np.int64) for name, values in d["top"].items()})
        return cls(d["features"], d["edges"], d["n_trees"], top, spark.read.schema(SUBTREES).parquet(posixpath.join(path, "subtrees")), np.zeros(0), d["importances"])

    def _code(self, inputs: Sequence[str]) -> Column:
        """A row's bins after a zero byte. Rows with a missing input get other codes, many of them, so that none is frequent."""
        edges = self.edges

        @F.arrow_udf("binary")
        def code(*columns: pa.Array) -> pa.Array:
            bins = _bins(columns, edges)
            missing = np.any([np.isnan(c.to_numpy(zero_copy_only=False)) for c in columns], axis=0)
            codes = np.column_stack([missing.astype(np.uint8), bins])
            codes[missing, 1:3] = np.flatnonzero(missing).astype("<u2").view(np.uint8).reshape(-1, 2)[:, : codes.shape[1] - 1]
            ends = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
            return pa.Array.from_buffers(pa.binary(), len(codes), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())])

        return code(*[F.col(c).cast("double") for c in inputs])

    def score(self, df: DataFrame, inputs: Sequence[str], out: str) -> DataFrame:
        """Add ``out``: the mean share of label 1 in the leaves a row reaches; null if an input is missing."""
        coded = df.withColumn("_code", self._code(inputs))
        votes = self._sum_votes(coded.where("substring(_code, 1, 1) = X'00'").select("_code").distinct())
        return coded.join(votes, "_code", "left").withColumn(out, F.col("_votes") / F.lit(float(self.n_trees * UNIT))).drop("_code", "_votes")

    def _sum_votes(self, codes: DataFrame) -> DataFrame:
        """The trees' votes for each code, summed."""
        top, n_trees, width = self.top, self.n_trees, len(self.features) + 1

        def deal(batches):
            """Send the codes of a chunk to their subtrees; a chunk's own row keeps them with the votes of upper leaves."""
            for k, t in enumerate(chunks(batches)):
                chunk = (TaskContext.get().partitionId() << 32) + k
                x = np.frombuffer(b"".join(t.column(0).to_pylist()), np.uint8).reshape(-1, width)[:, 1:]
                votes = np.zeros(len(x), dtype=np.int64)
                slots, places, bins = [-1 - chunk], [None], [_pack(x)]
                for tree in range(n_trees):
                    for node, rows in _by_node(top.reach(x, tree)):
                        if top.votes[node] >= 0:
                            votes[rows] += top.votes[node]
                        else:
                            slots.append(node)
                            places.append(_pack(np.diff(rows, prepend=0).astype(np.int32)))
                            bins.append(_pack(x[rows]))
                yield pa.RecordBatch.from_pydict({"slot": slots, "chunk": [chunk] * len(slots), "places": pa.array(places, pa.binary()), "bins": bins, "votes": pa.array([_pack(votes)] + [None] * (len(slots) - 1), pa.binary())})

        def visit(parts, subtree):
            if not subtree.num_rows:
                return parts.select(["chunk", "places", "bins", "votes"])
            feature, cut, left, leaf = _unpack(subtree.column("nodes")[0].as_py(), np.int32).reshape(4, -1)
            found = []
            for b in parts.column("bins"):
                x = _unpack(b.as_py(), np.uint8, width - 1)
                found.append(_pack(leaf[descend(x, np.zeros(len(x), dtype=np.int64), feature, cut, left)]))
            return pa.table({"chunk": parts.column("chunk"), "places": parts.column("places"), "bins": pa.nulls(len(found), pa.binary()), "votes": pa.array(found, pa.binary())})

        def total(table):
            parts = table.to_pylist()
            own = next(p for p in parts if p["bins"] is not None)
            x, votes = _unpack(own["bins"], np.uint8, width - 1), _unpack(own["votes"], np.int64).copy()
            for p in parts:
                if p["bins"] is None:
                    votes[np.cumsum(_unpack(p["places"], np.int32))] += _unpack(p["votes"], np.int32)
            codes = np.column_stack([np.zeros(len(x), dtype=np.uint8), x]).tobytes()
            return pa.table({"_code": pa.array([codes[i : i + width] for i in range(0, len(codes), width)], pa.binary()), "_votes": votes})

        # sorted, so that a task run again makes the same chunks
        dealt = codes.sortWithinPartitions("_code").mapInArrow(deal, "slot long, chunk long, places binary, bins binary, votes binary")
        visited = dealt.groupBy("slot").cogroup(self.subtrees.select("slot", "nodes").groupBy("slot")).applyInArrow(visit, "chunk long, places binary, bins binary, votes binary")
        return visited.groupBy("chunk").applyInArrow(total, "_code binary, _votes long")


def _edges(train: DataFrame, features: list[str], key: str, n_rows: int, max_bins: int, seed: int) -> list[list[float]]:
    """Borders between the bins of each feature."""
    some = train.where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(max(n_rows, 1))) < QUANTILE_ROWS)
    shares = [i / max_bins for i in range(1, max_bins)]
    found = some.select(*[F.percentile(F.col(f).cast("double"), shares).alias(f"f{i}") for i, f in enumerate(features)]).first()
    return [sorted({x for x in cuts or [] if math.isfinite(x)}) for cuts in found]


def grow_forest(train: DataFrame, features: Sequence[str], label: str, key: str, n_trees: int, seed: int, max_depth: int, max_bins: int, cut_at: int = CUT) -> Forest:
    """Fit a forest of trees that grow until a node is pure, can't be split or lies ``max_depth`` deep.

    Each node seeks its split among the square root of the number of features.
    """
    features = list(features)
    n_rows = train.count()
    edges = _edges(train, features, key, n_rows, max_bins, seed)
    growth = Growth(len(features), max(map(len, edges)) + 1, math.ceil(math.sqrt(len(features))), max_depth)
    rows = _binned(train, features, label, key, edges).persist()
    top = Top.roots(seed, n_trees)
    gains = _grow_top(rows, top, growth, n_rows, cut_at)
    subtrees = _grow_subtrees(rows, top, growth).checkpoint()
    rows.unpersist()
    return Forest(features, edges, n_trees, top, subtrees, gains)
