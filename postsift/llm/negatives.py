"""Mine hard negatives: rows of another label that score close to, but clearly below, a positive.

Scores are inner products of integer vectors. They are searched with a
GNAT-style tree of a few levels:

1. Every inner node has split points, chosen far apart in a bounded sample. A
   row belongs to the split point nearest to it, so hyperplanes bound the
   subtrees. All rows are indexed: they go down the tree and are stored by leaf.
2. A split point keeps the range of its distances to every sibling's subtree,
   taken over all rows.
3. A search wants the scores of a window, which is an annulus around the query.
   Where a split point's annulus doesn't meet its range to a subtree, no row of
   that subtree can be in the window. The other leaves are compared exactly.

Each search visits the query's own leaf first; the scores found there narrow the
window for all others. So that inner products are distances, every vector gets
one more component that makes all rows equally long.

Queries run against the index in blocks of ``BLOCK`` anchors, so only bounded
tables are broadcast, and every task keeps a few rows per query. A leaf with most
of the rows is spread over many tasks.

Defined results: rows with a null ``vec_id``, ``label``, ``vector`` or component
take no part; a shorter vector counts as continued with zeros; ties go to the
smaller ``vec_id``; rows that share a ``vec_id`` are all searched, but no anchor
finds a row with its own; an anchor without positives, and a positive without
negatives in its window, have no rows; an empty table gives an empty one. Other
columns are neither read nor returned. Scores are exact below 2**53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.tables import stored

SAMPLE = 8_192
FANOUT = 12
LEVELS = 2
BLOCK = 10_000
ROWS_AT_ONCE = 2_048
QUERIES_AT_ONCE = 1_024


@dataclass
class Node:
    """Split points with their added component, the subtree behind each (a leaf's number or a node), and distance ranges."""

    points: np.ndarray
    children: list = field(default_factory=list)
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    """Add the component that gives every vector the squared length ``length``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(length - (vectors**2).sum(axis=1), 0))])


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * points @ others.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """Split points over vectors of the squared length ``length``; ``nodes`` lists its inner nodes."""

    def __init__(self, sample: np.ndarray, length: float, fanout: int = FANOUT, levels: int = LEVELS):
        self.length, self.nodes, self.leaves = length, [], 0
        self.root = self._grow(_lengthened(sample, length), fanout, levels)

    def _grow(self, sample: np.ndarray, fanout: int, levels: int) -> Node | int:
        chosen, gap = [0], np.full(len(sample), np.inf)
        while levels and len(sample) > fanout and len(chosen) <= fanout:
            gap = np.minimum(gap, _distances(sample[chosen[-1:]], sample)[0])
            if gap.max() < 1e-6 * math.sqrt(self.length):
                break
            chosen.append(int(gap.argmax()))
        if len(chosen) < 3:
            self.leaves += 1
            return self.leaves - 1
        node = Node(sample[chosen[1:]])
        self.nodes.append(node)
        own = _distances(node.points, sample).argmin(axis=0)
        node.children = [self._grow(sample[own == k], fanout, levels - 1) for k in range(len(node.points))]
        size = len(node.children)
        node.nearest, node.farthest = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        return node

    def place(self, vectors: np.ndarray, node: Node | int | None = None, measure: bool = False) -> np.ndarray:
        """Every vector's leaf; ``measure`` widens the distance ranges on the way."""
        if node is None:
            node, vectors = self.root, _lengthened(vectors, self.length)
        if isinstance(node, int):
            return np.full(len(vectors), node)
        distances = _distances(node.points, vectors)
        own, leaf = distances.argmin(axis=0), np.zeros(len(vectors), np.int64)
        for k, child in enumerate(node.children):
            rows = np.flatnonzero(own == k)
            if len(rows):
                if measure:
                    node.nearest[:, k] = np.minimum(node.nearest[:, k], distances[:, rows].min(axis=1))
                    node.farthest[:, k] = np.maximum(node.farthest[:, k], distances[:, rows].max(axis=1))
                leaf[rows] = self.place(vectors[rows], child, measure)
        return leaf

    def ranges(self) -> np.ndarray:
        """All ranges as one list of numbers, of which the smallest of several tasks counts."""
        return np.concatenate([np.zeros(0), *(part.ravel() for node in self.nodes for part in (node.nearest, -node.farthest))])

    def widen(self, ranges: np.ndarray) -> None:
        for node in self.nodes:
            size = node.nearest.size
            node.nearest, node.farthest = ranges[:size].reshape(node.nearest.shape), -ranges[size:2 * size].reshape(node.nearest.shape)
            ranges = ranges[2 * size:]

    def reachable(self, queries: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Whether each leaf can hold a row whose score with a query lies between its bounds, by query and leaf."""
        squares = (queries**2).sum(axis=1)
        inner, outer = (np.sqrt(np.maximum(squares + self.length - 2 * score, 0)) for score in (highest, lowest))
        result = np.zeros((len(queries), self.leaves), bool)
        queries = np.column_stack([queries, np.zeros(len(queries))])

        def visit(node: Node | int, rows: np.ndarray) -> None:
            if isinstance(node, int):
                result[rows, node] = True
                return
            distances = _distances(node.points, queries[rows])
            near = np.maximum(np.maximum(inner[rows] - distances, distances - outer[rows]), 0)
            far, slack = distances + outer[rows], 1e-6 * math.sqrt(self.length) + 1e-6
            for k, child in enumerate(node.children):
                meets = ((node.farthest[:, k, None] >= near - slack) & (node.nearest[:, k, None] <= far + slack)).all(axis=0)
                if meets.any():
                    visit(child, rows[meets])

        visit(self.root, np.arange(len(queries)))
        return result


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as a matrix, with zeros behind short lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    result = np.zeros((len(column), width))
    result[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return result


@dataclass
class Index:
    """The rows by leaf (``leaf, vec_id, label, vector``), their tree and number of components."""

    rows: DataFrame
    tree: Tree
    width: int


def build_index(vectors: DataFrame, sample: int = SAMPLE, **shape) -> Index:
    """Index all rows of ``vec_id, label, vector``. The tree's split points come from about ``sample`` rows chosen by hash."""
    known = vectors.selectExpr("CAST(vec_id AS LONG)", "CAST(label AS LONG)", "CAST(vector AS ARRAY<LONG>)").where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, length, width = known.agg(F.count("*"), F.max(square), F.max(F.size("vector"))).first()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample / max(count, 1))
    chosen = known.where(share).select("vector").limit(2 * sample).toArrow()["vector"]
    tree = Tree(_matrix(chosen, width or 0), length or 0.0, **shape)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(_matrix(batch.column("vector"), width))
            yield pa.record_batch([pa.array(leaf.astype(np.int32)), *batch.columns], ["leaf", *batch.schema.names])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(_matrix(batch.column("vector"), width), measure=True)
        yield pa.record_batch([pa.array(np.arange(len(tree.ranges()))), pa.array(tree.ranges())], ["place", "value"])

    placed = known.mapInArrow(place, "leaf int, vec_id long, label long, vector array<long>")
    rows = stored(placed.repartitionByRange("leaf", F.xxhash64("vec_id")).sortWithinPartitions("leaf"), "vector-index")
    ranges = dict(rows.select("vector").mapInArrow(measure, "place long, value double").groupBy("place").agg(F.min("value")).collect())
    tree.widen(np.array([ranges.get(k, np.inf) for k in range(len(tree.ranges()))]))
    return Index(rows, tree, width or 0)


@dataclass
class Queries:
    """A bounded block of searches: own id, label and vector, and the lowest and highest score wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def _best(query: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """The places of each query's first ``count`` entries, by falling score, then by id."""
    order = np.lexsort((found, -score, query))
    ordered = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _compare(index: Index, wanted: Queries, visits: np.ndarray, same_label: bool, count: int) -> DataFrame:
    """``query, score, vec_id``: the best rows of the leaves that each query visits."""
    sent = index.rows.sparkSession.sparkContext.broadcast((wanted, visits))
    width = index.width

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, leaves = sent.value
        lowest = queries.lowest.copy()
        kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for batch in batches:
            leaf, ids, labels = (batch.column(name).to_numpy() for name in ("leaf", "vec_id", "label"))
            vectors = _matrix(batch.column("vector"), width)
            edges = np.append(np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1])), len(leaf))
            hits = [kept]
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                visitors = np.flatnonzero(leaves[:, leaf[begin]]) if len(leaf) else []
                for low in range(begin, end, ROWS_AT_ONCE):
                    rows = slice(low, min(low + ROWS_AT_ONCE, end))
                    for first in range(0, len(visitors), QUERIES_AT_ONCE):
                        some = visitors[first:first + QUERIES_AT_ONCE]
                        scores = queries.vectors[some] @ vectors[rows].T
                        fits = (scores >= lowest[some, None]) & (scores <= queries.highest[some, None])
                        query, row = np.nonzero(fits)
                        usable = ((queries.labels[some[query]] == labels[rows][row]) == same_label) & (queries.ids[some[query]] != ids[rows][row])
                        query, row = query[usable], row[usable]
                        found = some[query], scores[query, row], ids[rows][row]
                        best = _best(*found, count)
                        hits.append(tuple(part[best] for part in found))
            kept = tuple(np.concatenate(parts) for parts in zip(*hits, strict=True))
            best = _best(*kept, count)
            kept = tuple(part[best] for part in kept)
            # Once a query has all the rows it wants, only better ones matter.
            last = np.flatnonzero(np.bincount(kept[0], minlength=len(lowest))[kept[0]] == count)[count - 1::count]
            lowest[kept[0][last]] = np.maximum(lowest[kept[0][last]], kept[1][last])
        yield pa.record_batch([pa.array(kept[0]), pa.array(kept[1].astype(np.int64)), pa.array(kept[2])], ["query", "score", "vec_id"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (index.rows.mapInArrow(compare, "query long, score long, vec_id long")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count))


def search(index: Index, wanted: Queries, same_label: bool, count: int) -> DataFrame:
    """``query, rank, score, vec_id``: the best ``count`` rows of each query's window with the same, or with another label."""
    home = np.zeros((len(wanted.ids), index.tree.leaves), bool)
    home[np.arange(len(home)), index.tree.place(wanted.vectors)] = True
    nearby = _compare(index, wanted, home, same_label, count).where(F.col("rank") == count).toArrow()
    lowest = wanted.lowest.copy()
    lowest[nearby["query"].to_numpy()] = nearby["score"].to_numpy()
    narrowed = Queries(wanted.ids, wanted.labels, wanted.vectors, lowest, wanted.highest)
    return _compare(index, narrowed, index.tree.reachable(wanted.vectors, lowest, wanted.highest), same_label, count)


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` of ``vec_id, label, embedding``, with components in whole ``scale``-ths, rounded down.

    Rows with a null label, a null vector, or a component that is null or not finite are left out.
    """
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, block: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that ``anchors`` marks.

    ``vectors`` has ``vec_id, label, vector``, with whole numbers as components. An anchor's positives are its best
    rows of the same label; a positive's negatives are the anchor's best rows of other labels that score
    ``low_percent`` to ``high_percent`` of the positive.
    """
    index = build_index(vectors)
    spark = vectors.sparkSession
    asking = index.rows.where(anchors).select("vec_id", "label", "vector")
    blocks = max(1, math.ceil(asking.count() / block))
    results = []
    for number in range(blocks):
        own = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        given = _matrix(own["vector"], index.width)
        nothing = np.full(len(ids), -np.inf)
        near = search(index, Queries(ids, labels, given, nothing, -nothing), True, positives).toArrow()
        anchor, score = near["query"].to_numpy(), near["score"].to_numpy()
        windows = Queries(ids[anchor], labels[anchor], given[anchor], -(-low_percent * score // 100).astype(float), (high_percent * score // 100).astype(float))
        pairs = spark.createDataFrame(pa.table({"pair": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": near["vec_id"], "positive_score": score}))
        found = search(index, windows, False, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        results.append(stored(found.join(F.broadcast(pairs), F.col("query") == F.col("pair"))
                              .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result
