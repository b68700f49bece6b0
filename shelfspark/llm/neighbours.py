"""Approximate nearest neighbours by few random projections and a kd-tree.

Unit vectors are projected on a few Gaussian directions. The squared projected
distance over the squared true distance then follows a chi-square law, so once
the nearest unseen projection is far enough, better neighbours are unlikely. A
coarse kd-tree over the projections cuts the vectors into cells of bounded size.
A query searches its own cell first, then every cell that the test does not rule
out; inside a cell, the leaves of a finer tree are verified in order of distance
until the test holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import small_side, stored

CELL, LEAF, QUERY_BLOCK = 4096, 128, 2048
SAMPLE = 20_000


def chi_square_quantile(dimensions: int, z: float) -> float:
    """Wilson-Hilferty approximation of the quantile at normal score z."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + z * spread**0.5) ** 3


def split_tree(points: np.ndarray, leaves: int) -> list[tuple]:
    """Splits (dimension, value, left, right) of a balanced kd-tree, root first; a
    child below 0 is leaf -child - 1. Points that can't be split stay together."""
    splits: list[tuple] = []
    n_leaves = 0

    def build(own: np.ndarray, leaves: int) -> int:
        nonlocal n_leaves
        spread = np.ptp(own, axis=0) if len(own) else np.zeros(1)
        if leaves > 1 and spread.max() > 0:
            d = int(spread.argmax())
            value = float(np.median(own[:, d]))
            left = own[:, d] < value
            if not left.any():
                value = float(own[own[:, d] > value, d].min())
                left = own[:, d] < value
            at = len(splits)
            splits.append(())
            splits[at] = (d, value, build(own[left], leaves // 2), build(own[~left], leaves - leaves // 2))
            return at
        n_leaves += 1
        return -n_leaves

    build(points, leaves)
    return splits


def leaf_of(splits: list[tuple], points: np.ndarray) -> np.ndarray:
    found = np.zeros(len(points), np.int64)
    waiting = [(0, np.arange(len(points)))] if splits else []
    while waiting:
        at, own = waiting.pop()
        if at < 0:
            found[own] = -at - 1
        elif len(own):
            d, value, left, right = splits[at]
            below = points[own, d] < value
            waiting += [(left, own[below]), (right, own[~below])]
    return found


def _box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes, or from points to a box."""
    return (np.maximum(np.maximum(low - points, points - high), 0) ** 2).sum(-1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _search(k: int, limit: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The k nearest candidates of one cell for each visiting query."""
    def search(cell: pa.Table, visits: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if cell.num_columns and visits.num_columns:
            ids, vectors, points = cell["vec_id"].to_numpy(), _matrix(cell["vector"]), _matrix(cell["point"])
            norms = np.sqrt((vectors * vectors).sum(1))
            leaf = leaf_of(split_tree(points, -(-len(ids) // LEAF)), points)
            members = np.split(np.argsort(leaf, kind="stable"), np.cumsum(np.bincount(leaf))[:-1])
            low, high = (np.array([f(points[m], axis=0) for m in members]) for f in (np.min, np.max))
            for query, vector, point, bound in zip(visits["query_id"].to_pylist(), _matrix(visits["query"]), _matrix(visits["at"]), visits["bound"].to_pylist()):
                length = np.sqrt((vector * vector).sum())
                away = _box_distance(point, low, high)
                best_ids, best, worst = np.zeros(0, np.int64), np.zeros(0), bound
                for at in np.argsort(away):
                    if away[at] > limit * (2 - 2 * worst):
                        break
                    own = members[at][ids[members[at]] != query]
                    best_ids = np.concatenate([best_ids, ids[own]])
                    best = np.concatenate([best, (vectors[own] * vector).sum(1) / (norms[own] * length)])
                    order = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[order], best[order]
                    if len(best) == k:
                        worst = max(worst, best[-1])
                rows += [(query, i, s) for i, s in zip(best_ids.tolist(), best.tolist())]
        return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()), "vec_id": pa.array([r[1] for r in rows], pa.int64()),
                         "score": pa.array([r[2] for r in rows], pa.float64())})
    return search


@dataclass
class ProjectionIndex:
    """Vectors in cells of a kd-tree over their projections."""

    cells: DataFrame
    parts: DataFrame
    directions: np.ndarray
    splits: list[tuple]
    low: np.ndarray = field(repr=False)
    high: np.ndarray = field(repr=False)
    numbers: list[int] = field(repr=False)
    limit: float

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """(query_id, rank, vec_id, score): the k nearest of each query (vec_id, vector).

        A query's own id is never its neighbour. Of queries that share an id, the one
        with the smallest vector counts.
        """
        usable = _one_an_id(_usable(queries.select("vec_id", "vector"), self.directions.shape[1]))
        placed = stored(_placed(usable, self.directions, self.splits).toDF("query_id", "query", "at", "home"))
        near = stored(self._visit(placed.select("query_id", "query", "at", F.col("home").alias("cell"), F.lit(-1.0).alias("bound")), k))
        # With fewer than k neighbours in the own cell, nothing can be ruled out yet.
        found = F.sort_array(F.collect_list("score"), asc=False)
        bounds = near.groupBy("query_id").agg(F.coalesce(F.get(found, F.lit(k - 1)), F.lit(-1.0)).alias("bound"))
        low, high, numbers, limit = self.low, self.high, self.numbers, self.limit

        def others(points: pa.Array, bound: pa.Array, own: pa.Array) -> pa.Array:
            away = (_box_distance(p, low, high) for p in _matrix(points))
            return pa.array([[c for c, d in zip(numbers, a) if c != o and d <= limit * (2 - 2 * b)]
                             for a, b, o in zip(away, bound.to_pylist(), own.to_pylist())], pa.list_(pa.int64()))

        more = placed.join(bounds, "query_id", "left").withColumn("bound", F.coalesce("bound", F.lit(-1.0)))
        more = stored(more.withColumn("cells", F.arrow_udf(others, "array<long>")("at", "bound", "home")))
        every = near.unionByName(self._visit(more.select("query_id", "query", "at", F.explode("cells").alias("cell"), "bound"), k))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    def _visit(self, visits: DataFrame, k: int) -> DataFrame:
        """Search the cell of each visit. A cell is copied once for each QUERY_BLOCK of
        its own visits, and not at all without any."""
        blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
        groups = small_side(stored(blocks.join(self.parts, "cell")))
        key = ["cell", "part", "block"]
        cells = self.cells.join(groups, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("block", _up_to("blocks"))
        visits = visits.join(groups, "cell").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).withColumn("part", _up_to("parts"))
        return cells.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(_search(k, self.limit), "query_id long, vec_id long, score double")


def _up_to(n: str) -> Column:
    """A row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))


def _one_an_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _usable(vectors: DataFrame, dimensions: int | Column) -> DataFrame:
    """Vectors with a direction: all components finite and not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size("vector") == dimensions) & F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _placed(vectors: DataFrame, directions: np.ndarray, splits: list[tuple]) -> DataFrame:
    """Add each vector's projection and cell."""
    def project(column: pa.Array) -> pa.Array:
        own = _matrix(column)
        points = (own / np.sqrt((own * own).sum(1, keepdims=True))) @ directions.T
        return pa.array([{"point": p, "cell": c} for p, c in zip(points.tolist(), leaf_of(splits, points).tolist())],
                        pa.struct([("point", pa.list_(pa.float64())), ("cell", pa.int64())]))
    return vectors.withColumn("_p", F.arrow_udf(project, "struct<point: array<double>, cell: long>")("vector")).select("vec_id", "vector", "_p.*")


def build_index(vectors: DataFrame, k: int = 5, projections: int = 12, z: float = 2.3, seed: int = 2) -> ProjectionIndex:
    """Index (vec_id, vector) for searches of up to k neighbours.

    `z` sets the stopping test: the normal score of the chance that a neighbour is
    still found when the test ends the search, 2.3 for 0.99. The cells come from a
    sample of at most SAMPLE vectors; every vector is indexed, and a cell that holds
    more than twice CELL is searched in parts. Of equal vectors, the k + 1 with the
    smallest ids are enough for exact ties, and of vectors that share an id, the
    smallest counts. Vectors that are null,
    zero, hold null or non-finite components, or don't have the most frequent
    number of components take no part.
    """
    size = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = size["n"] if size else 1
    usable = _usable(vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")), dimensions)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(_one_an_id(usable).withColumn("_copy", copy).where(F.col("_copy") <= k + 1).drop("_copy"))
    directions = np.random.default_rng(seed).standard_normal((projections, dimensions))
    sample = _matrix(distinct.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(SAMPLE).select("vector").toArrow()["vector"])
    points = (sample / np.sqrt((sample * sample).sum(1, keepdims=True))) @ directions.T if len(sample) else np.zeros((0, projections))
    splits = split_tree(points, -(-distinct.count() // CELL))
    cells = stored(_placed(distinct, directions, splits))
    parts = stored(cells.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts")))
    boxes = cells.groupBy("cell").agg(*[F.array(*[f(F.col("point")[i]) for i in range(projections)]).alias(name)
                                        for f, name in ((F.min, "low"), (F.max, "high"))]).orderBy("cell").collect()
    low, high = (np.array([b[name] for b in boxes]).reshape(-1, projections) for name in ("low", "high"))
    return ProjectionIndex(cells, parts, directions, splits, low, high, [b["cell"] for b in boxes], chi_square_quantile(projections, z))
