"""Approximate nearest neighbours by balanced posting lists.

Centroids are fitted on a bounded sample by halving it again and again, so all lists are about equally
long. Every vector is put on the list of its nearest centroid and, near a boundary, on those of others
that are hardly farther; these are found by a best-first search of a neighbour graph that each worker
holds in memory. A query reads all lists whose centroids are at most some ratio farther than its second
nearest one, as the nearest may have been fitted on the query itself. The ratio is measured on sampled vectors
that took no part in fitting, by comparing them with all rows.

The nearest lists are read first. What they hold bounds the distance of a query's neighbours, so the other
lists only return rows within it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root

#: Rows that one task compares with a query at once; a longer list is cut in blocks that are all read.
BLOCK_ROWS = 20_000
#: Sampled vectors that are needed to measure the ratio; with fewer, a query reads all lists.
LEAST_HELD = 1000
#: Sampled vectors behind each centroid; with few, it lies too close to them to be typical of others.
LIST_SAMPLE = 16
#: Lists that a query reads before the others.
NEAREST_LISTS = 12
#: Held-back vectors that are compared with all rows to measure the ratio.
MEASURED_QUERIES = 250
#: Stands for a distance of zero where a ratio is taken.
TINY = 1e-12


def halve(points: np.ndarray, leaves: int) -> list[np.ndarray]:
    """Means of ``leaves`` equal parts, cut across the direction in which the points spread most."""
    if leaves <= 1 or len(points) < 2:
        return [points.mean(axis=0)]
    centred = points - points.mean(axis=0)
    axis = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(8):  # power iteration
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1.0
    order = np.argsort(centred @ axis, kind="stable")
    cut = len(order) * (leaves // 2) // leaves
    return halve(points[order[:cut]], leaves // 2) + halve(points[order[cut:]], leaves - leaves // 2)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few far ones that keep the graph connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, near: int = 16, far: int = 4, seed: int = 0) -> CentroidGraph:
        n, square = len(centroids), (centroids**2).sum(axis=1)
        nearest = np.vstack([
            np.argsort(square - 2 * centroids[k : k + 256] @ centroids.T, axis=1)[:, : near + 1] for k in range(0, n, 256)
        ])
        # A ring through a random order reaches every centroid.
        order = np.random.default_rng(seed).permutation(n)
        place = np.argsort(order)
        distant = np.stack([order[(place + step) % n] for step in range(1, far + 1)], axis=1)
        return cls(centroids, np.hstack([nearest, distant]))

    def search(self, points: np.ndarray, width: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroids of each point, nearest first, with their distances.

        Keeps the best ``width`` centroids met so far and follows the links of the best ones not yet
        followed, until all that are kept have been.
        """
        n, rows = len(self.centroids), np.arange(len(points))[:, None]
        if width >= n:
            distance = np.array([np.linalg.norm(self.centroids - p, axis=1) for p in points])
            order = np.argsort(distance, axis=1, kind="stable")
            return order, np.take_along_axis(distance, order, 1)
        ids = np.tile(np.linspace(0, n - 1, width).astype(int), (len(points), 1))
        distance = np.linalg.norm(self.centroids[ids] - points[:, None], axis=2)
        met, followed = np.zeros((len(points), n), bool), np.zeros((len(points), n), bool)
        met[rows, ids] = True
        while True:
            rank = np.where(followed[rows, ids], np.inf, distance)
            best = np.argsort(rank, axis=1, kind="stable")[:, :expand]
            going = np.flatnonzero(np.isfinite(np.take_along_axis(rank, best, 1)[:, 0]))
            if not len(going):
                order = np.argsort(distance, axis=1, kind="stable")
                return np.take_along_axis(ids, order, 1), np.take_along_axis(distance, order, 1)
            own = going[:, None]
            nodes = ids[own, best[going]]
            followed[own, nodes] = True
            new = np.sort(self.links[nodes].reshape(len(going), -1), axis=1)
            fresh = ~met[own, new] & np.append(np.ones((len(going), 1), bool), new[:, 1:] != new[:, :-1], axis=1)
            met[own, new] = True
            apart = np.full(new.shape, np.inf)
            at = np.nonzero(fresh)
            apart[at] = np.linalg.norm(self.centroids[new[at]] - points[going[at[0]]], axis=1)
            both_ids, both = np.hstack([ids[going], new]), np.hstack([distance[going], apart])
            keep = np.argsort(both, axis=1, kind="stable")[:, :width]
            ids[going], distance[going] = np.take_along_axis(both_ids, keep, 1), np.take_along_axis(both, keep, 1)

    def choose(self, points: np.ndarray, width: int, least: int, most: int, ratio: float, base: int = 0) -> list[np.ndarray]:
        """Lists of each point: the ``least`` nearest, and up to ``most`` within ``ratio`` of the one ranked ``base``."""
        ids, distance = self.search(points, width)
        base = min(base, distance.shape[1] - 1)
        take = distance <= ratio * np.maximum(distance[:, base : base + 1], TINY)
        take[:, :least] = True
        take[:, most:] = False
        return [i[t].astype(np.int32) for i, t in zip(ids, take)]

    def homes(self, points: np.ndarray) -> list[np.ndarray]:
        """The lists on which each point is put."""
        return self.choose(points, width=16, least=1, most=4, ratio=1.15)

    def reads(self, points: np.ndarray, ratio: float) -> list[np.ndarray]:
        """The lists that a query at each point reads, however many they are."""
        n = len(self.centroids)
        return self.choose(points, width=n, least=NEAREST_LISTS, most=n, ratio=ratio, base=1)

    def ratio(self, queries: np.ndarray, neighbours: list[np.ndarray], share: float = 0.98) -> float:
        """The ratio within which queries find ``share`` of their neighbours."""
        needed = []
        for query, found in zip(queries, neighbours):
            far = np.linalg.norm(self.centroids - query, axis=1)
            base = max(np.sort(far)[:2].max(), TINY)
            needed += [far[lists].min() / base for lists in self.homes(found)] if len(found) else []
        return float(np.quantile(needed, share)) if needed else np.inf


def neighbours_of(ids: np.ndarray, points: np.ndarray, vectors: DataFrame, k: int) -> list[np.ndarray]:
    """The ``k`` nearest vectors of a few points (not those with their own ids), found by comparing all rows."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": np.zeros(0, int), "distance": np.zeros(0), "vector": np.zeros(0, object)})
        for batch in batches:
            among = np.stack(batch.vector.to_list()).astype(float)
            square, found = (among**2).sum(axis=1), [best]
            for q, (own, point) in enumerate(zip(ids, points)):
                apart = np.where(batch.id == own, np.inf, square - 2 * among @ point)
                at = np.argpartition(apart, min(k, len(apart)) - 1)[:k]
                at = at[np.isfinite(apart[at])]
                found.append(pd.DataFrame({"query": q, "distance": apart[at], "vector": list(among[at])}))
            best = pd.concat(found).sort_values("distance", kind="stable").groupby("query").head(k)
        yield best.astype({"query": "int32"})

    rows = vectors.select("id", "vector").mapInPandas(nearest, "query int, distance double, vector array<double>")
    order = Window.partitionBy("query").orderBy("distance")
    found = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).toPandas()
    return [np.array(found.vector[found["query"] == q].to_list()).reshape(-1, points.shape[1]) for q in range(len(points))]


def by_vector(lists: Callable[[np.ndarray], list[np.ndarray]], vector: Column) -> Column:
    """The lists that a function names for each vector."""

    @F.pandas_udf("array<int>")
    def chosen(vectors: pd.Series) -> pd.Series:
        out = []
        for k in range(0, len(vectors), 1024):
            out += lists(np.stack(vectors.iloc[k : k + 1024].to_list()).astype(float))
        return pd.Series(out, dtype=object)

    return chosen(vector)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't zero and has no null or non-finite component."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("id is not null and vector is not null").where(finite & F.exists("vector", lambda x: x != 0))


def fit(vectors: DataFrame, rows: int, k: int, sample: int = 20_000, list_rows: int = 100, most_lists: int = 4096) -> tuple[CentroidGraph, float]:
    """Centroids for lists of about ``list_rows``, and the ratio by which a query for ``k`` rows chooses lists.

    Both come from about ``sample`` rows drawn by a hash of their id; for the ratio, some of them are compared
    with all rows.
    """
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    drawn = vectors.where(draw < sample / max(rows, 1)).select("id", "vector").toPandas()
    if not len(drawn):
        drawn = vectors.select("id", "vector").limit(1).toPandas()
    drawn = drawn.sort_values("id")
    points = np.stack(drawn.vector.to_list()).astype(float)
    held = np.arange(len(points)) % 5 == 4
    if held.sum() < LEAST_HELD:
        held[:] = False
    lists = max(1, min(rows // list_rows, most_lists, (~held).sum() // LIST_SAMPLE))
    graph = CentroidGraph.over(np.array(halve(points[~held], lists)))
    if not held.any():
        return graph, np.inf
    asked = np.flatnonzero(held)
    asked = asked[:: max(1, len(asked) // MEASURED_QUERIES)]
    return graph, graph.ratio(points[asked], neighbours_of(drawn.id.to_numpy()[asked], points[asked], vectors, k))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each query: query_id, rank, vec_id, score.

    Both tables have ``id`` and ``vector`` (an array of numbers, all of one length); unusable rows take no
    part, other columns are ignored. The score is the Euclidean distance in double precision. Ties go to
    the smaller id, and a row with the query's own id is never found. Fewer rows come back only where
    there are fewer candidates. Repeated query ids are searched once.
    """
    schema = "query_id bigint, vec_id bigint, score double"
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vectors, queries = (usable(d.select(F.col("id").cast("bigint").alias("id"), "vector")) for d in (vectors, queries))
    # Of equal vectors only the first k + 1 ids can be among the k nearest of any query.
    same = Window.partitionBy("vector").orderBy("id")
    kept = vectors.distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    rows = kept.count()
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    graph, ratio = fit(kept, rows, k)
    listed = kept.withColumn("list", F.explode(by_vector(graph.homes, F.col("vector")))).checkpoint()
    reads = by_vector(lambda points: graph.reads(points, ratio), F.col("vector"))
    asked = queries.dropDuplicates(["id"]).select("id", "vector", F.posexplode(reads).alias("place", "list"))
    # One count per list; long lists are cut in blocks, and a query reads each of them.
    sizes = dict(listed.groupBy("list").count().collect())
    blocks = F.array(*(F.lit(1 + sizes.get(i, 0) // BLOCK_ROWS) for i in range(len(graph.centroids))))
    count = F.get(blocks, F.col("list"))
    listed = listed.withColumn("block", F.pmod(F.xxhash64("id"), count).cast("int"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), count - 1)))
    # The queries may come from the searched table, so their columns get other names.
    asked = asked.select(*(F.col(c).alias(f"asked_{c}") for c in ("id", "vector", "place", "list", "block"))).checkpoint()

    def compare(of: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(of) and len(among):
            ids, points = among.id.to_numpy(), np.stack(among.vector.to_list()).astype(float)
            for query, vector, bound in zip(of.asked_id, of.asked_vector, of.bound):
                distance = np.sqrt(((points - np.asarray(vector, float)) ** 2).sum(axis=1))
                near = np.flatnonzero((distance <= bound) & (ids != query))
                best = near[np.lexsort((ids[near], distance[near]))[:k]]
                found.append((np.full(len(best), query), ids[best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search(asked: DataFrame) -> DataFrame:
        pairs = asked.groupBy("asked_list", "asked_block").cogroup(listed.groupBy("list", "block")).applyInPandas(compare, schema)
        # A vector near a boundary may be found on several lists.
        return pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    unbound = F.lit(float("inf"))
    near = best(search(asked.where(F.col("asked_place") < NEAREST_LISTS).withColumn("bound", unbound))).checkpoint()
    # Only a query that has found k rows already has a bound.
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("asked_id"), F.col("score").alias("bound"))
    rest = asked.where(F.col("asked_place") >= NEAREST_LISTS).join(reached, "asked_id", "left").withColumn("bound", F.coalesce("bound", unbound))
    both = near.drop("rank").unionByName(search(rest)).distinct()
    return best(both).select("query_id", "rank", "vec_id", "score")
