from functools import partial

import numpy as np
import pytest

from lexitally.llm import vector_search
from lexitally.llm.vector_search import CentroidGraph, halve, nearest_neighbours


def direct(vectors, queries, k):
    """Nearest ids of each query by comparing it with every row."""
    ids = np.array([i for i, _ in vectors])
    points = np.array([v for _, v in vectors], dtype=float)
    found = {}
    for q, v in queries:
        distance = np.sqrt(((points - np.array(v, dtype=float)) ** 2).sum(axis=1))
        distance[ids == q] = np.inf
        found[q] = [(int(ids[i]), distance[i]) for i in np.lexsort((ids, distance))[:k] if np.isfinite(distance[i])]
    return found


def search(spark, rows, queries, k=10):
    schema = "id bigint, vector array<float>, score string"
    tables = (spark.createDataFrame([(i, v, "x") for i, v in r], schema) for r in (rows, queries))
    found = {}
    for r in nearest_neighbours(*tables, k=k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_the_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    queries = [r for r in rows if r[0] % 100 == 0]
    want, got = direct(rows, queries, 10), search(spark, rows, queries)
    recall = np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 10 for q in want])
    assert recall >= 0.9
    exact = {q: dict(direct(rows, [(q, v)], len(rows))[q]) for q, v in queries[:5]}
    assert all(exact[q][i] == s for q in exact for i, s in got[q])


@pytest.mark.parametrize("clusters", [0, 60])
def test_recall_with_hundreds_of_lists(spark, monkeypatch, clusters):
    monkeypatch.setattr(vector_search, "fit", partial(vector_search.fit, list_rows=5))
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12_000, 64))
    if clusters:
        points = 0.3 * points + rng.normal(size=(clusters, 64))[rng.integers(0, clusters, len(points))]
    rows = [(i, p.tolist()) for i, p in enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))]
    want, got = direct(rows, rows[::300], 10), search(spark, rows, rows[::300])
    assert np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) / 10 for q in want]) >= 0.9


def test_few_lists_are_read_where_vectors_lie_in_clusters(spark):
    rng = np.random.default_rng(1)
    points = 0.3 * rng.normal(size=(12_000, 32)) + rng.normal(size=(60, 32))[rng.integers(0, 60, 12_000)]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id bigint, vector array<double>")
    graph, ratio = vector_search.fit(df, len(points), k=10, list_rows=20)
    assert len(graph.centroids) == 600
    assert np.mean([len(r) for r in graph.reads(points[::100], ratio)]) < 60


def test_neighbours_by_comparing_all_rows(spark):
    points = np.random.default_rng(2).normal(size=(500, 6))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id bigint, vector array<double>").repartition(4)
    found = vector_search.neighbours_of(np.array([3, 77]), points[[3, 77]], df, 5)
    want = direct([(i, p) for i, p in enumerate(points)], [(3, points[3]), (77, points[77])], 5)
    assert [sorted(map(tuple, f)) for f in found] == [sorted(tuple(points[i]) for i, _ in want[q]) for q in (3, 77)]


def test_queries_from_the_searched_table(spark):
    points = np.random.default_rng(5).normal(size=(300, 4))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest_neighbours(df, df.where("id % 50 = 0"), k=3).collect()}
    assert got == {(q, k + 1): i for q, found in direct(rows, rows[::50], 3).items() for k, (i, _) in enumerate(found)}


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(0, 3, 4) + 0.5]) for i in range(150)]  # many equal vectors and ties
    got, want = search(spark, rows, rows[::10], 5), direct(rows, rows[::10], 5)
    assert got == want


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [0.0, 1.0]), (7, [0.0, 1.0])]
    assert {q: [i for i, _ in r] for q, r in search(spark, rows, rows).items()} == {1: [7], 7: [1]}
    assert search(spark, rows[1:3], rows) == {}
    assert search(spark, [], []) == {}


def test_the_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(4000, 16))
    centroids = np.array(halve(points, 400))
    assert len(centroids) == 400
    ids, _ = CentroidGraph.over(centroids).search(points[:200], width=32)
    nearest = np.linalg.norm(centroids[None] - points[:200, None], axis=2).argmin(axis=1)
    assert (ids[:, 0] == nearest).mean() > 0.97
