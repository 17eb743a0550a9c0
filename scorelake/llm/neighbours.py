"""Nearest vectors by inner product, through low-dimensional stable projections.

Vectors are projected to a few dimensions with Gaussian weights. A pair at distance d is then
projected to a distance whose square is d squared times a chi-square variable. A kd-tree over the
projections gives a query its projected neighbours in growing distance. They are verified on the
original vectors until the chi-square test holds: until any vector nearer than the worst one kept
would most likely have been projected nearer than all that is left.

The top of the tree cuts the vectors into cells, one for each group of rows that fits in a task;
the rest of it is built there. A query first searches its own cell, and then, with the bound
found, only the cells that the test does not exclude.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.config import materialize

#: Vectors in a cell, in a leaf, and in the sample that places the cells' borders.
CELL = 50_000
LEAF = 128
SAMPLE = 20_000


def chi_square_limit(dimensions: int, sure: float) -> float:
    """The value that a chi-square variable stays below with probability ``sure``."""
    spread = 2 / (9 * dimensions)
    return dimensions * (1 - spread + NormalDist().inv_cdf(sure) * sqrt(spread)) ** 3


def split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: row numbers, halved at the median of the widest dimension."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        part = points[rows]
        if len(rows) <= most or not len(rows) or (np.ptp(part, 0) == 0).all():
            leaves.append(rows)
            continue
        order = np.argsort(part[:, np.ptp(part, 0).argmax()], kind="stable")
        todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    out = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        p = points[:, i, None]
        out += np.maximum(np.maximum(low[:, i] - p, p - high[:, i]), 0) ** 2
    return out


class Projection:
    """Lengthens vectors to one norm, so that the largest inner product is the least distance,
    and projects them."""

    def __init__(self, width: int, longest: float, dimensions: int):
        self.longest = longest
        self.weights = np.random.default_rng(5).normal(size=(width + 1, dimensions))

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.weights

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights[:-1]


class Cell:
    """The vectors of one cell in leaves of a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.rows(vectors)
        self.leaves = split(points, LEAF)
        self.low = np.array([points[rows].min(0) for rows in self.leaves])
        self.high = np.array([points[rows].max(0) for rows in self.leaves])
        self.ids, self.vectors, self.projection = ids, vectors, projection

    def search(self, queries: np.ndarray, bounds: np.ndarray, k: int, limit: float):
        """For each query its ``k`` best rows and their inner products. ``bounds`` holds products
        that ``k`` rows elsewhere reach already."""
        away = gaps(self.projection.queries(queries), self.low, self.high)
        order = np.argsort(away, 1)
        away = np.take_along_axis(away, order, 1)
        fixed, bounds = self.projection.longest**2 + (queries**2).sum(1), bounds.astype(float)
        who, rows, scores = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        at, step = 0, 2
        while at < order.shape[1]:
            # Every query goes on to its next leaves until the test holds; those at the same leaf are verified together.
            reach = limit * np.maximum(fixed - 2 * bounds, 0)
            asking, place = np.nonzero(away[:, at : at + step] <= reach[:, None])
            if not len(asking):
                break
            leaf = order[asking, at + place]
            by_leaf = np.argsort(leaf, kind="stable")
            found = [(who, rows, scores)]
            for same in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                own, here = asking[same], self.leaves[leaf[same[0]]]
                products = queries[own] @ self.vectors[here].T
                i, j = np.nonzero(products >= bounds[own, None])
                found.append((own[i], here[j], products[i, j]))
            who, rows, scores = map(np.concatenate, zip(*found))
            best = np.lexsort([self.ids[rows], -scores, who])
            who, rows, scores = who[best], rows[best], scores[best]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            last = rank == k - 1
            bounds[who[last]] = np.maximum(bounds[who[last]], scores[last])
            who, rows, scores = who[rank < k], rows[rank < k], scores[rank < k]
            at, step = at + step, 2 * step
        ends = np.searchsorted(who, np.arange(1, len(queries)))
        yield from zip(np.split(rows, ends), np.split(scores, ends))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").where("vec_id is not null").where(finite & some)


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, dimensions: int = 10, sure: float = 0.3) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id, and a query is not its own neighbour. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those whose length
    differs from the most common one. Rows repeated with their id count once.

    ``sure`` is the chance that a vector just as near as the last neighbour found is still looked at; nearer ones have a
    better one. At 0.3 a hundredth of the neighbours was missed on clustered vectors of 64 dimensions, at 0.9 none.
    """
    rows = usable(vectors).distinct()
    widths = rows.groupBy(F.size("embedding").alias("width")).count()
    width = widths.orderBy(F.desc("count"), "width").first()
    if width is None:
        empty = "query_id long, rank int, vec_id long, score double"
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("embedding") == width["width"])
    # Equal vectors are searched once. No result needs more than the k + 1 smallest of their ids.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    same = rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("embedding")
    groups = same.agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where(F.col("vec_id") % every == 0).select("embedding").distinct()
    groups = groups.join(asked.withColumn("asked", F.lit(True)), "embedding", "left")
    key = F.struct(F.col("ids")[0].alias("id"), F.xxhash64("embedding").alias("hash"))
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    groups = materialize(groups.select(key.alias("key"), "embedding", "ids", "asked", norm.alias("norm")))

    size = groups.agg(F.count("*").alias("n"), F.max("norm").alias("norm")).first()
    projection = Projection(width["width"], sqrt(size["norm"]), dimensions)
    limit = chi_square_limit(dimensions, sure)
    draw = F.pmod(F.col("key.hash"), F.lit(1_000_000)) < 1e6 * min(1.0, SAMPLE / size["n"])
    sample = groups.where(draw).select("embedding").limit(2 * SAMPLE).toPandas()["embedding"]
    points = projection.rows(np.array(sample.tolist(), float).reshape(-1, width["width"]))
    cells = split(points, max(1, ceil(len(points) / ceil(size["n"] / CELL)))) if len(points) else []
    centres = np.array([points[c].mean(0) for c in cells]) if cells else np.zeros((1, dimensions))

    @F.pandas_udf("int")
    def home(embedding: pd.Series) -> pd.Series:
        spots = projection.rows(np.array(embedding.tolist(), float))
        return pd.Series(((spots[:, None] - centres) ** 2).sum(2).argmin(1))

    placed = materialize(groups.withColumn("cell", home("embedding")))

    def boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spots = pd.DataFrame(projection.rows(np.array(batch["embedding"].tolist(), float)))
            by = spots.groupby(batch["cell"].to_numpy())
            low, high = by.min(), by.max()
            yield pd.DataFrame(
                {"cell": low.index, "low": low.to_numpy().tolist(), "high": high.to_numpy().tolist()}
            )

    found = placed.select("cell", "embedding").mapInPandas(
        boxes, "cell int, low array<double>, high array<double>"
    )
    ends = found.groupBy("cell").agg(
        *(F.array(*(f(F.col(c)[i]) for i in range(dimensions))).alias(c) for f, c in ((F.min, "low"), (F.max, "high")))
    ).toPandas()
    low, high = np.array(ends["low"].tolist()), np.array(ends["high"].tolist())
    names = ends["cell"].to_numpy()

    @F.pandas_udf("array<int>")
    def others(embedding: pd.Series, cell: pd.Series, bound: pd.Series) -> pd.Series:
        queries = np.array(embedding.tolist(), float)
        reach = projection.longest**2 + (queries**2).sum(1) - 2 * bound.fillna(-np.inf).to_numpy()
        near = gaps(projection.queries(queries), low, high) <= limit * np.maximum(reach, 0)[:, None]
        return pd.Series([names[n & (names != c)].tolist() for n, c in zip(near, cell)])

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Reads each cell's vectors, then its queries in batches."""
        at, parts, cell = None, [], None
        for batch in batches:
            out = []
            for name, rows in batch.groupby("cell", sort=False):
                if name != at:
                    at, parts, cell = name, [], None
                stored, queries = rows[rows["bound"].isna()], rows[rows["bound"].notna()]
                if len(stored):
                    parts.append(stored[["key", "embedding", "ids"]])
                if not len(queries) or not parts:
                    continue
                if cell is None:
                    held = pd.concat(parts, ignore_index=True)
                    first = held["ids"].str[0].to_numpy(np.int64)
                    cell = Cell(first, np.array(held["embedding"].tolist(), float), projection)
                vectors = np.array(queries["embedding"].tolist(), float)
                hits = cell.search(vectors, queries["bound"].to_numpy(), k + 1, limit)
                for query, (best, scores) in zip(queries["key"], hits):
                    out += [(query, held["ids"][i], s) for i, s in zip(best.tolist(), scores.tolist())]
            yield pd.DataFrame(out, columns=["key", "ids", "score"])

    def search(queries: DataFrame) -> DataFrame:
        """The best ids for queries with the columns key, embedding, cell and bound."""
        columns = ["cell", "bound", "key", "embedding", "ids"]
        stored = placed.withColumn("bound", F.lit(None).cast("double")).select(columns)
        both = stored.union(queries.withColumn("ids", F.lit(None).cast("array<bigint>")).select(columns))
        both = both.repartition("cell").sortWithinPartitions("cell", F.col("bound").isNotNull())
        result = "key struct<id:bigint,hash:bigint>, ids array<bigint>, score double"
        return both.mapInPandas(look, result).select("key", F.explode("ids").alias("vec_id"), "score")

    queries = placed.where("asked").select("key", "embedding", "cell")
    order = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    first = materialize(search(queries.withColumn("bound", F.lit(float("-inf")))))
    ranked = first.withColumn("place", F.row_number().over(order))
    worst = ranked.where(F.col("place") == k + 1).select("key", F.col("score").alias("bound"))
    more = queries.join(worst, "key", "left").withColumn("cell", F.explode(others("embedding", "cell", "bound")))
    rest = search(more.fillna(float("-inf"), "bound"))
    best = first.union(rest).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    asking = rows.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "embedding")
    asking = asking.join(queries.select("key", "embedding"), "embedding").select("query_id", "key")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    pairs = asking.join(best.drop("place"), "key").where("vec_id != query_id")
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
