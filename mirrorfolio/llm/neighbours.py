"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are cut on a bounded sample and every vector is then placed in one leaf of each tree. A
query walks all trees at once: one priority queue holds the branches not taken, nearest cut
first, until enough leaves are visited. How many are enough is measured on the sample, so that
the recall asked for is met there against brute force. The vectors of the visited leaves are
compared exactly.

Leaves travel in blocks of neighbouring leaves, and a block returns each query's nearest only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 4
MOST_SAMPLE = 10_000
LEAF_ROWS = 128
BLOCK_LEAVES = 32
RECALL = 0.97
TEST_QUERIES = 200


class Tree:
    """A random-projection tree: inner nodes cut at the median of a random direction."""

    def __init__(self, points: np.ndarray, leaf: int, rng: np.random.Generator):
        self.cuts: list[tuple[np.ndarray, float]] = []
        self.children: list[tuple[int, int]] = []  # leaf number ``n`` is written as ``-n - 1``
        self.leaves = 0
        self.root = self._grow(points, leaf, rng)

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        if len(points) > leaf:
            direction = rng.normal(size=points.shape[1])
            direction /= np.linalg.norm(direction)
            along = points @ direction
            cut = float(np.median(along))
            right = along > cut
            if right.any():
                node = len(self.cuts)
                self.cuts.append((direction, cut))
                self.children.append((0, 0))
                self.children[node] = (self._grow(points[~right], leaf, rng), self._grow(points[right], leaf, rng))
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        out, todo = np.zeros(len(points), np.int32), [(self.root, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -node - 1
            elif len(rows):
                direction, cut = self.cuts[node]
                right = points[rows] @ direction > cut
                todo += [(self.children[node][0], rows[~right]), (self.children[node][1], rows[right])]
        return out


class Forest:
    """Trees over a sample, and the number of leaves that a query has to visit."""

    def __init__(self, sample: np.ndarray, rows: int, neighbours: int, recall: float, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 3):
        rng = np.random.default_rng(seed)
        leaf = max(4, round(leaf_rows * len(sample) / max(1, rows)))
        self.trees = [Tree(sample, leaf, rng) for _ in range(trees)]
        self.visits = sum(tree.leaves for tree in self.trees)
        tests = rng.permutation(len(sample))[:TEST_QUERIES]
        if len(sample) > neighbours + 1:
            squares = (sample**2).sum(axis=1)
            far = squares[tests, None] + squares - 2 * sample[tests] @ sample.T
            far[np.arange(len(tests)), tests] = np.inf
            places = np.stack([tree.place(sample) for tree in self.trees])
            needed = []
            for test, near in zip(tests, np.argpartition(far, neighbours, axis=1)[:, :neighbours]):
                turn = {leaf: n for n, leaf in enumerate(self.walk(sample[test]))}
                needed += [min(turn[t, places[t, row]] for t in range(trees)) for row in near]
            self.visits = int(np.quantile(needed, recall, method="higher")) + 1

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """(tree, leaf) in the order of the shared queue, at most ``visits`` of them."""
        queue = [(0.0, t, tree.root) for t, tree in enumerate(self.trees)]
        for _ in range(self.visits):
            if not queue:
                return
            missed, t, node = heapq.heappop(queue)
            tree = self.trees[t]
            while node >= 0:
                direction, cut = tree.cuts[node]
                side = float(query @ direction) - cut
                left, right = tree.children[node]
                node, other = (right, left) if side > 0 else (left, right)
                heapq.heappush(queue, (max(missed, abs(side)), t, other))
            yield t, -node - 1


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _nearest(neighbours: int):
    """Function for cogrouped applyInArrow: each query's nearest vectors in one block of leaves."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(queries) and len(rows):
            ids, leaf, points = rows.column("vec_id").to_numpy(), rows.column("leaf").to_numpy(), _matrix(rows.column("vector"))
            for query, wanted, point in zip(queries.column("query_id").to_numpy(), queries.column("leaves").to_pylist(), _matrix(queries.column("vector"))):
                seen = np.flatnonzero(np.isin(leaf, wanted) & (ids != query))
                score = np.sqrt(((points[seen] - point) ** 2).sum(axis=1))
                best = np.lexsort((ids[seen], score))[:neighbours]
                found.append((np.full(len(best), query), ids[seen][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, recall: float = RECALL, sample_rows: int = MOST_SAMPLE) -> DataFrame:
    """The ``neighbours`` nearest rows of ``vectors`` for each row of ``queries``, both (vec_id, embedding).

    Nearest first by Euclidean distance in double precision, ties to the smaller vec_id; a query's
    own row is no candidate. Returns query_id, rank (from 1), vec_id, score. ``sample_rows`` bounds
    the sample that shapes the trees; all vectors are indexed.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do rows
    without vec_id or with another number of components than most of the sample. Of equal vectors
    only those with the smallest ids can be among the nearest, so only as many are indexed. Rows
    that repeat a vec_id count once, at their nearest. Other columns are ignored.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    read = lambda rows: rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id is not null").where(sound)
    points, asked = read(vectors), read(queries)
    total = points.count()
    sample = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow().column("vector").to_pylist()
    sizes = [len(x) for x in sample]
    width = max(set(sizes), key=lambda n: (sizes.count(n), n), default=1)
    forest = Forest(np.array([x for x in sample if len(x) == width], np.float64).reshape(-1, width), total, neighbours, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                matrix = _matrix(batch.column("vector"))
                for t, tree in enumerate(shared.value.trees):
                    leaf = tree.place(matrix)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(leaf), t, np.int32)), pa.array(leaf // BLOCK_LEAVES), pa.array(leaf), batch.column("vec_id"), batch.column("vector")],
                        names=["tree", "block", "leaf", "vec_id", "vector"],
                    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, point in enumerate(_matrix(batch.column("vector")) if len(batch) else []):
                blocks: dict[tuple[int, int], list[int]] = {}
                for t, leaf in shared.value.walk(point):
                    blocks.setdefault((t, leaf // BLOCK_LEAVES), []).append(leaf)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([t for t, _ in blocks], pa.int32()), pa.array([b for _, b in blocks], pa.int32()), pa.array(list(blocks.values()), pa.list_(pa.int32())),
                        pa.array([batch.column("vec_id")[row].as_py()] * len(blocks), pa.int64()), batch.column("vector").take(pa.array([row] * len(blocks))),
                    ],
                    names=["tree", "block", "leaves", "query_id", "vector"],
                )

    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = points.where(F.size("vector") == width).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= neighbours + 1).drop("copy")
    placed = kept.mapInArrow(index, "tree int, block int, leaf int, vec_id long, vector array<double>")
    visits = asked.where(F.size("vector") == width).mapInArrow(visit, "tree int, block int, leaves array<int>, query_id long, vector array<double>")
    found = visits.groupBy("tree", "block").cogroup(placed.groupBy("tree", "block")).applyInArrow(_nearest(neighbours), "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours)
    return best.select("query_id", "rank", "vec_id", "score")
