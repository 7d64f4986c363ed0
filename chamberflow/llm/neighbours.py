"""Nearest neighbours by inner product, over balanced posting lists.

Vectors are put into lists around centres learnt on a sample; one near a boundary is put
into several lists. The centres form a graph that every task holds in memory: a search along
its edges finds the lists of a vector. A query reads its nearest lists and all others whose
distance is within a ratio of the nearest one's, so it reads more of them as their number
grows. The nearest lists come first: of the others, a query then takes only vectors that reach
the worst of its best scores so far. Lists and the queries that read them are cut into blocks, so no task gets more than one
block of each.

Vectors are extended by one component so that they are equally long; then the nearest by
distance is the one of largest inner product. Scores are sums over the original components,
in double precision and in order.

Defined results: vectors that are null, zero, of another length than most, or hold a null or
a number that isn't finite take no part; equal vectors tie and are taken by the smaller id; a
repeated id counts once, with its best score; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chamberflow.session import materialize, table_path

#: Vectors that the centres are learnt from, at most about so many.
TRAINING_VECTORS = 20_000
#: Vectors for each list, and the most lists there are.
LIST_SIZE = 200
MOST_LISTS = 8_192
ROUNDS = 8
#: Lists that one vector is put into, if they are hardly farther than the nearest.
COPIES, COPY_RATIO = 4, 1.15
#: A query reads all lists within this ratio of the nearest distance.
READ_RATIO = 1.2
#: Nearest lists that it reads in any case: one that lies on a centre has few others within the ratio.
LEAST_LISTS = 48
#: Nearest lists that are read first, to know the score that vectors of other lists must reach.
FIRST_LISTS = 12
#: Rows of a list, and queries, that are compared in one task at once.
BLOCK = 2_000


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * points @ centres.T
    return np.maximum(squares, 0)


def balanced_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Centres of lists of similar size: a list that gets too much repels further points."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:count]].copy()
    burden = np.zeros(len(centres))
    for _ in range(ROUNDS):
        near = _distances(points, centres)
        own = (near + burden * near.mean()).argmin(1)
        sizes = np.bincount(own, minlength=len(centres))
        burden += 0.05 * (sizes * len(centres) / len(points) - 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class CentreGraph:
    """Centres, each with links to its nearest ones, searched along these links."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, links: int = 24) -> CentreGraph:
        links = min(links, len(centres))
        near = np.concatenate(
            [np.argpartition(_distances(part, centres), links - 1)[:, :links] for part in np.array_split(centres, 16)]
        )
        entries = np.linspace(0, len(centres) - 1, min(len(centres), 48)).astype(int)
        return cls(centres, near, entries)

    def search(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found for each point, nearest first, and their distances."""
        count = min(count, len(self.centres))
        width = max(count, min(len(self.centres), 64))
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.centres)), bool)
        distance = np.full((len(points), len(self.centres)), np.inf, np.float32)
        first = _distances(points, self.centres[self.entries])
        distance[:, self.entries] = first
        while True:
            best = np.argpartition(distance, width - 1)[:, :width]
            best = np.take_along_axis(best, np.take_along_axis(distance, best, 1).argsort(1), 1)
            fresh = ~seen[rows, best] & np.isfinite(distance[rows, best])
            # The nearest few that weren't followed yet.
            fresh &= np.cumsum(fresh, 1) <= 8
            if not fresh.any():
                return best[:, :count], np.sqrt(distance[rows, best[:, :count]])
            at, place = np.nonzero(fresh)
            seen[at, best[at, place]] = True
            new = self.links[best[at, place]]
            at = np.repeat(at, new.shape[1])
            new = new.ravel()
            unknown = np.isinf(distance[at, new])
            at, new = at[unknown], new[unknown]
            distance[at, new] = ((points[at] - self.centres[new]) ** 2).sum(1)

    def within(self, points: np.ndarray, ratio: float, least: int) -> list[np.ndarray]:
        """Centres for each point: the ``least`` nearest in order, then all found within a ratio of the nearest distance."""
        nearest, _ = self.search(points, least)
        found = []
        for point, first in zip(points, nearest, strict=True):
            limit = ((self.centres[first[0]] - point) ** 2).sum() * ratio**2
            inside, known = np.zeros((2, len(self.centres)), bool)
            inside[first] = True
            new = np.union1d(first, self.entries)
            while len(new):
                known[new] = True
                new = new[((self.centres[new] - point) ** 2).sum(1) <= limit]
                inside[new] = True
                linked = np.zeros(len(self.centres), bool)
                linked[self.links[new]] = True
                new = np.flatnonzero(linked & ~known)
            inside[first] = False
            found.append(np.concatenate([first, np.flatnonzero(inside)]))
        return found


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lowest_ids(vectors: DataFrame, count: int) -> DataFrame:
    """Of equal vectors those with the lowest ids: of others none can be among the nearest."""
    same = F.xxhash64("vector")
    for parts in (64, 1):
        by_id = Window.partitionBy(same, "vector", F.pmod(F.xxhash64("id"), F.lit(parts))).orderBy("id")
        vectors = vectors.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= count).drop("_n")
    return vectors


def _listed(vectors: DataFrame, graph: CentreGraph, longest: float, query: bool) -> DataFrame:
    """Each vector with the ``lists`` that it is put into or, as a query, reads, nearest first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.iloc[start : start + 1000]
                points = np.stack(rows["vector"]).astype(float)
                norms = np.sqrt((points**2).sum(1))
                if query:
                    points, last = points * (longest / norms)[:, None], np.zeros(len(points))
                else:
                    last = np.sqrt(np.maximum(longest**2 - norms**2, 0))
                points = np.column_stack([points, last])
                if query:
                    lists = graph.within(points, READ_RATIO, LEAST_LISTS)
                else:
                    near, far = graph.search(points, COPIES)
                    lists = [n[f <= f[0] * COPY_RATIO + 1e-9] for n, f in zip(near, far, strict=True)]
                yield pd.DataFrame({"lists": lists, "id": rows["id"].to_numpy(), "vector": rows["vector"].to_numpy()})

    return vectors.mapInPandas(run, "lists array<int>, id long, vector array<double>")


def best_of_block(queries: np.ndarray, own: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int):
    """Positions of queries and vectors, and scores, of each query's best that score at least ``least``.

    A matrix product finds the few that may be among them; their scores are then summed in
    order, so that equal vectors tie.
    """
    rough = queries @ vectors.T
    rough[own[:, None] == ids] = -np.inf
    if rough.shape[1] > count:
        least = np.maximum(least, np.partition(rough, -count, axis=1)[:, -count])
    # More than the two ways of summing can differ.
    longest = np.sqrt((vectors**2).sum(1).max() * (queries**2).sum(1))
    margin = 4 * vectors.shape[1] * np.finfo(float).eps * longest
    at, place = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
    scores = np.zeros(len(at))
    for x, y in zip(queries.T, vectors.T, strict=True):
        scores += x[at] * y[place]
    order = np.lexsort((ids[place], -scores, at))
    at, place, scores = at[order], place[order], scores[order]
    good = np.arange(len(at)) - np.searchsorted(at, at) < count
    return at[good], place[good], scores[good]


def _blocks(rows: DataFrame) -> Column:
    """Number of blocks of each list; there is a bounded number of lists."""
    sizes = {r["list"]: -(-r["count"] // BLOCK) for r in rows.groupBy("list").count().collect()}
    more = {k: n for k, n in sizes.items() if n > 1}
    if not more:
        return F.lit(1)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in more.items() for x in pair])[F.col("list")], F.lit(1))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """For each query ``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest found.

    Both tables have an ``id`` and a ``vector``; a vector with the query's own id is left out.
    """
    queries, vectors = (
        t.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(_usable(F.col("vector")) & F.col("id").isNotNull())
        for t in (queries, vectors)
    )
    result = "query_id long, vec_id long, score double"
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries, vectors = (t.where(F.size("vector") == lengths["n"]) for t in (queries, vectors))
    vectors = materialize(_lowest_ids(vectors, count + 1), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    total, longest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    place = F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) / float(1 << 20)
    sample = vectors.where(place < TRAINING_VECTORS / total).select("vector").toPandas()
    points = np.stack(sample["vector"]) if len(sample) else np.zeros((1, lengths["n"]))
    last = np.sqrt(np.maximum(longest**2 - (points**2).sum(1), 0))
    list_count = int(np.clip(total // LIST_SIZE, 1, min(MOST_LISTS, max(len(points) // 4, 1))))
    graph = CentreGraph.of(balanced_centres(np.column_stack([points, last]), list_count))

    posted = materialize(_listed(vectors, graph, longest, False), "posting_lists")
    posted = posted.select(F.explode("lists").alias("list"), "id", "vector")
    asked = materialize(_listed(queries, graph, longest, True), "list_queries")
    blocks = _blocks(posted)

    def dealt(rows: DataFrame, own: Column, others: Column, names: tuple[str, str]) -> DataFrame:
        of = F.pmod(F.xxhash64("id"), own.cast("long")).cast("int").alias(names[0])
        return rows.select("*", of, F.explode(F.sequence(F.lit(0), others - 1)).alias(names[1]))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, own = right["id"].to_numpy(), left["id"].to_numpy()
            stored, wanted, least = np.stack(right["vector"]), np.stack(left["vector"]), left["least"].to_numpy()
            for start in range(0, len(left), 500):
                some = slice(start, start + 500)
                at, place, scores = best_of_block(wanted[some], own[some], least[some], stored, ids, count)
                found.append(pd.DataFrame({"query_id": own[some][at], "vec_id": ids[place], "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def read(reading: DataFrame) -> DataFrame:
        """The best of each list for the queries that read it."""
        keys, parts = ["list", "part", "block"], _blocks(reading)
        wanted = posted.join(F.broadcast(reading.select("list").distinct()), "list", "left_semi")  # one row a list
        return (
            dealt(reading, parts, blocks, ("part", "block"))
            .groupBy(*keys)
            .cogroup(dealt(wanted, blocks, parts, ("block", "part")).groupBy(*keys))
            .applyInPandas(compare, result)
        )

    def ranked(found: DataFrame) -> DataFrame:
        best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)

    def lists(first: int, length: int) -> Column:
        return F.explode(F.slice("lists", first, length)).alias("list")

    lowest = F.lit(float("-inf"))
    first = materialize(ranked(read(asked.select(lists(1, FIRST_LISTS), "id", "vector", lowest.alias("least")))), "first_lists")
    reached = first.where(F.col("rank") == count).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    others = asked.join(reached, "id", "left").select(
        lists(FIRST_LISTS + 1, MOST_LISTS), "id", "vector", F.coalesce("reached", lowest).alias("least")
    )
    found = first.select("query_id", "vec_id", "score").union(read(others))
    return ranked(found).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors.where("id % 20 = 0"), vectors, 20)
