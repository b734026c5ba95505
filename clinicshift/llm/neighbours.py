"""Approximate nearest neighbours by largest inner product.

A forest of random-projection trees is fitted on a bounded sample and holds
every vector.  A query walks all trees through one shared priority queue, which
always opens the branch nearest to the query in any tree, until it has reached
enough leaves.  Their members are then ranked by the exact inner product.  How
many leaves are enough depends on the number of vectors and on how they lie, so
it is measured: some queries are compared with the whole table first.

Equal vectors are indexed once, with their smallest ids, so copies neither fill
a leaf nor push other neighbours out.  Vectors that are null, zero, of another
length than most, or that hold null or non-finite components take no part.  Ties
go to the smaller id; repeated ids count once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicshift.llm.words import runs
from clinicshift.sinks.scratch import written

#: Vectors on which the trees are fitted; raise it along with much larger tables, for smaller leaves.
SAMPLE = 20_000
TREES = 10
LEAF = 400
#: Leaves that a query opens over all trees at least.
OPENED = 250
#: Share of the true neighbours that the opened leaves must hold, and the queries on which it is measured.
RECALL = 0.95
MEASURED = 100
#: Numbers that one step of the work on vectors may hold at a time, whatever the size of the trees and leaves.
HELD = 8_000_000


@dataclass
class Forest:
    """Balanced trees of one depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Signed distance of each vector from each node's plane: vectors x trees x nodes."""
        trees, nodes, width = self.directions.shape
        return (vectors @ self.directions.reshape(-1, width).T).reshape(-1, trees, nodes) - self.cuts

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that holds each vector in each tree."""
        step = max(1, HELD // self.cuts.size)
        return np.concatenate([self._leaves(vectors[at : at + step]) for at in range(0, max(len(vectors), 1), step)])

    def _leaves(self, vectors: np.ndarray) -> np.ndarray:
        margins = self.margins(vectors)
        node = np.zeros(margins.shape[:2], np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (np.take_along_axis(margins, node[:, :, None], 2)[:, :, 0] > 0)
        return node - (2**self.depth - 1)

    def search(self, margins: np.ndarray, opened: int) -> list[tuple[int, int]]:
        """(tree, leaf) pairs nearest to one query, best first over all trees."""
        inner = 2**self.depth - 1
        queue = [(-np.inf, tree, 0) for tree in range(len(margins))]
        found = []
        while queue and len(found) < opened:
            nearness, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = float(margins[tree, node])
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(nearness, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append((tree, node - inner))
        return found


def fit_forest(sample: np.ndarray, rows: int, trees: int = TREES, leaf: int = LEAF, seed: int = 3) -> Forest:
    """Split the sample at the median of a random direction in every node,
    until ``rows`` vectors would leave about ``leaf`` in each leaf."""
    depth = max(0, min(int(np.ceil(np.log2(max(rows, 1) / leaf))), int(np.log2(max(len(sample), 1) / 4))))
    rng = np.random.default_rng(seed)
    directions = np.zeros((trees, max(2**depth - 1, 1), sample.shape[1]))
    cuts = np.zeros(directions.shape[:2])
    for tree in range(trees):
        parts = [sample]
        for node in range(2**depth - 1):
            own = parts[node]
            a, b = own[rng.integers(len(own), size=2)]
            way = a - b if (a != b).any() else rng.normal(size=len(a))
            directions[tree, node] = way / np.linalg.norm(way)
            side = own @ directions[tree, node]
            cuts[tree, node] = np.median(side)
            above = side > cuts[tree, node]
            parts += [own[~above] if not above.all() else own, own[above] if above.any() else own]
    return Forest(directions, cuts, depth)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    own = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(F.col("vec_id").isNotNull() & finite & some)
    width = own.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return own.where(F.size("embedding") == (width["width"] if width else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that gives all vectors the same length: by angle,
    the nearest are then those of the largest inner product."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))])


def _members(forest: Forest, longest: float):
    """Each batch of vectors as one row for every leaf it touches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            out = []
            for tree, leaves in enumerate(forest.leaves(_lifted(vectors, longest)).T):
                order = np.argsort(leaves, kind="stable")
                starts = runs(leaves[order])
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    own = order[a:b]
                    out.append((tree, int(leaves[own[0]]), False, keys[own].tobytes(), vectors[own].tobytes()))
            yield _blocks(out)

    return run


def _margins(forest: Forest, longest: float, queries: np.ndarray) -> np.ndarray:
    """The margins of queries, drawn out to the length that all lifted vectors
    have: a query's own length changes no ranking, but would its side of a cut."""
    ways = queries / np.abs(queries).max(1, keepdims=True)
    ways *= longest / np.linalg.norm(ways, axis=1, keepdims=True)
    return forest.margins(np.column_stack([ways, np.zeros(len(ways))]))


def leaves_needed(forest: Forest, longest: float, queries: np.ndarray, near: list[np.ndarray], recall: float) -> int:
    """Leaves that each query must open so that all of them together reach the
    share ``recall`` of their true neighbours, the vectors in ``near``."""
    places = []
    for margins, own in zip(_margins(forest, longest, queries), near, strict=True):
        if len(own):
            place = np.zeros((len(margins), 2**forest.depth), np.int64)
            place[tuple(np.transpose(forest.search(margins, place.size)))] = np.arange(place.size)
            places.append(place[np.arange(len(place)), forest.leaves(_lifted(own, longest))].min(1))
    places = np.sort(np.concatenate(places)) if places else np.zeros(1, np.int64)
    return int(places[int(np.ceil(recall * len(places))) - 1]) + 1


def _probes(forest: Forest, longest: float, opened: int):
    """Each batch of queries as one row for every leaf that any of them opens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A query is copied to each leaf that it opens.
            step = min(512, max(1, HELD // max(forest.cuts.size, opened * forest.directions.shape[2])))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                keys, vectors = part.column(0).to_numpy(), _matrix(part.column(1))
                margins = _margins(forest, longest, vectors)
                wanted: dict[tuple[int, int], list[int]] = {}
                for i in range(len(vectors)):
                    for leaf in forest.search(margins[i], opened):
                        wanted.setdefault(leaf, []).append(i)
                yield _blocks([(*leaf, True, keys[own].tobytes(), vectors[own].tobytes()) for leaf, own in wanted.items()])

    return run


BLOCK = "tree int, leaf int, asks boolean, keys binary, vectors binary"


def _blocks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["tree", "leaf", "asks", "keys", "vectors"])


class Best:
    """The best candidates so far of every query that a task has met."""

    def __init__(self, k: int):
        self.k, self.waiting, self.kept = k, 0, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, asked: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray) -> None:
        """Rank the members of a leaf, sorted by key, for each query.  Every
        product is summed in the same order, so equal vectors score the same."""
        step = min(64, max(1, HELD // max(vectors.size, 1)))
        for at in range(0, len(asked), step):
            scores = (queries[at : at + step, None] * vectors).sum(2)
            order = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
            own = np.repeat(asked[at : at + step], order.shape[1])
            self.parts.append((own, keys[order].ravel(), np.take_along_axis(scores, order, 1).ravel()))
            self.waiting += len(own)
        if self.waiting > 1_000_000:
            self.settle()

    def settle(self) -> tuple[np.ndarray, ...]:
        if not self.parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        asked, found, scores = (np.concatenate(column) for column in zip(*self.parts, strict=True))
        order = np.lexsort([found, -scores, asked])
        asked, found, scores = asked[order], found[order], scores[order]
        new = np.concatenate([[True], (asked[1:] != asked[:-1]) | (found[1:] != found[:-1])])
        asked, found, scores = asked[new], found[new], scores[new]
        starts = runs(asked)
        keep = np.arange(len(asked)) - np.repeat(starts[:-1], np.diff(starts)) < self.k
        self.parts, self.waiting, self.kept = [(asked[keep], found[keep], scores[keep])], 0, int(keep.sum())
        return self.parts[0]

    def rows(self) -> Iterator[pa.RecordBatch]:
        table = pa.table([pa.array(c) for c in self.settle()], names=["asked", "found", "score"])
        yield from table.to_batches(max_chunksize=20_000)


def _rank(width: int, k: int):
    """Exact inner products of the queries and members that meet in a leaf."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, leaf, keys, vectors, asking = Best(k), None, [], [], False
        for batch in batches:
            for *at, asks, own_keys, own_vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != leaf:
                    leaf, keys, vectors, asking = at, [], [], False
                own_keys, own_vectors = np.frombuffer(own_keys, np.int64), np.frombuffer(own_vectors).reshape(-1, width)
                if not asks:
                    keys.append(own_keys)
                    vectors.append(own_vectors)
                elif keys:
                    if len(keys) > 1 or not asking:
                        keys, vectors, asking = [np.concatenate(keys)], [np.concatenate(vectors)], True
                        order = np.argsort(keys[0])
                        keys, vectors = [keys[0][order]], [vectors[0][order]]
                    best.add(own_keys, own_vectors, keys[0], vectors[0])
                    if best.kept > HELD:
                        # The best of all tasks are ranked together later, so these can go ahead.
                        yield from best.rows()
                        best = Best(k)
        yield from best.rows()

    return run


def _compare(asked: np.ndarray, queries: np.ndarray, k: int):
    """Exact inner products of a few queries with every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                best.add(asked, queries, part.column(0).to_numpy(), _matrix(part.column(1)))
        yield from best.rows()

    return run


def true_neighbours(index: DataFrame, keys: DataFrame, k: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The vectors of the queries ``keys``, and for each its ``k`` nearest others."""
    some = index.join(F.broadcast(keys), "key", "left_semi").select("key", "embedding").toArrow()
    if not len(some):
        return np.zeros((0, 1)), []
    asked, queries = some["key"].to_numpy(), _matrix(some["embedding"].combine_chunks())
    found = index.select("key", "embedding").mapInArrow(_compare(asked, queries, k + 1), "asked long, key long, score double")
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "key"))
    found = found.where("asked != key").withColumn("place", place).where(F.col("place") <= k).select("asked", "key")
    near = index.select("key", "embedding").join(F.broadcast(found), "key").select("asked", "embedding").toArrow()
    owner = near["asked"].to_numpy()
    vectors = _matrix(near["embedding"].combine_chunks()) if len(near) else np.zeros((0, queries.shape[1]))
    return queries, [vectors[owner == key] for key in asked]


def nearest(vectors: DataFrame, k: int = 20, every: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest found
    for each vector whose id is divisible by ``every``, itself excluded."""
    own = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = own.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
    index = smallest.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    index = written(index.select(F.col("ids")[0].alias("key"), "embedding", "ids"), "distinct-vectors")
    queries = own.where(F.col("vec_id") % every == 0).distinct().join(index.select("key", "embedding"), "embedding").select("vec_id", "key")
    queries = written(queries, "queries")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    size = index.agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.max(F.size("embedding")).alias("width")).first()
    rows, longest, width = size["n"], size["longest"] or 0.0, size["width"] or 1
    share = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(1e6 * min(1.0, SAMPLE / max(rows, 1)))
    sample = index.where(share).select("embedding").limit(2 * SAMPLE).toArrow().column("embedding").combine_chunks()
    sample = _matrix(sample) if len(sample) else np.zeros((1, width))
    forest = fit_forest(_lifted(sample, longest), rows)
    opened = OPENED
    if len(forest.cuts) * 2**forest.depth > OPENED:
        measured = queries.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(MEASURED)
        opened = max(OPENED, leaves_needed(forest, longest, *true_neighbours(index, measured, k), recall))

    members = index.select("key", "embedding").mapInArrow(_members(forest, longest), BLOCK)
    asked = index.join(queries.select("key").distinct(), "key", "left_semi").select("key", "embedding")
    met = members.unionByName(asked.mapInArrow(_probes(forest, longest, opened), BLOCK)).repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "asks")
    found = met.mapInArrow(_rank(width, k + 1), "asked long, found long, score double").groupBy("asked", "found").agg(F.max("score").alias("score"))

    order = lambda by, key: F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), key))
    found = found.withColumn("rank", order("asked", "found")).where(F.col("rank") <= k + 1)
    each = found.join(index.select(F.col("key").alias("found"), "ids"), "found").select("asked", "score", F.explode("ids").alias("near"))
    each = each.withColumn("rank", order("asked", "near")).where(F.col("rank") <= k + 1).drop("rank")
    answers = queries.withColumnRenamed("vec_id", "query_id").join(each, F.col("key") == F.col("asked")).where("query_id != near")
    answers = answers.withColumn("rank", order("query_id", "near")).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", F.col("near").alias("vec_id"), "score")
