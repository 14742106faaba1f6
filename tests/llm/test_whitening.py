import numpy as np
import pytest

from lexitally.llm import queries
from lexitally.llm.eigen import count_below, leading_eigenvectors, tridiagonalise
from lexitally.llm.whitening import fit, identity_error, moments

rng = np.random.default_rng(3)


def covariance(n, spread):
    q = np.linalg.qr(rng.normal(size=(n, n)))[0]
    return q * spread @ q.T


MATRICES = {
    "usual": covariance(40, np.linspace(1, 9, 40)),
    "almost equal": covariance(30, 1 + 1e-7 * np.arange(30)),
    "equal pairs": covariance(12, np.repeat([1.0, 2, 3], 4)),
    "identity": np.eye(9),
    "low rank": covariance(20, np.append(np.zeros(17), [1, 2, 3])),
    "diagonal": np.diag([3.0, 1, 2, 2]),
    "tiny": covariance(6, 1e-150 * np.arange(1, 7)),
    "one": np.array([[4.0]]),
    "two": np.array([[2.0, 1], [1, 2]]),
    "zero": np.zeros((5, 5)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenvectors(name):
    a = MATRICES[name]
    want, scale = np.linalg.eigvalsh(a)[::-1], np.abs(a).max()
    tiny = 4 * np.finfo(float).tiny  # numbers nearer to zero have fewer digits
    for count in {1, (len(a) + 1) // 2, len(a)}:
        values, vectors = leading_eigenvectors(a, count)
        assert np.abs(values - want[:count]).max() <= 1e-13 * len(a) * scale + tiny
        assert np.abs(a @ vectors - vectors * values).max() <= 1e-12 * len(a) * scale + tiny
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-11


def test_sturm_counts():
    diagonal, off, _ = tridiagonalise(MATRICES["usual"])
    at = np.array([0.0, 3.3, 5.01, 10.0])
    assert count_below(diagonal, off, at).tolist() == [(np.linspace(1, 9, 40) < x).sum() for x in at]


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, r, 1.0) for i, r in enumerate(rows)], f"id int, vector array<{kind}>, whitened double")


def test_whitening_equals_the_direct_formula(spark):
    points = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 1e6
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    df = table(spark, points.tolist() + odd).repartition(7)
    found = fit(df, 3)
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    good = df.where("id < 300")
    got = np.array([r[0] for r in good.orderBy("id").select(found.column(good)).collect()])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-6
    assert found.explained == pytest.approx(values[::-1][:3] / values.sum())
    assert identity_error(good.withColumn("whitened", found.column(good))) < 1e-8


def test_sums_of_whole_numbers_are_exact(spark):
    big = (1 << 53) + 1
    found = moments(table(spark, [[big, 1], [big, 2], [0, 0]], "bigint"))
    assert found.n == 3 and [int(s) for s in found.sums] == [2 * big, 3]


def test_constant_missing_and_uneven_vectors(spark):
    same = fit(table(spark, [[1.0, 2.0]] * 4), 2)
    assert same.components.shape == (2, 0) and same.moments.n == 4
    assert fit(table(spark, [None, None]), 2).moments.n == 0
    line = fit(table(spark, [[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]]), 2)
    assert line.explained == pytest.approx([1.0])
    with pytest.raises(ValueError, match="lengths"):
        fit(table(spark, [[1.0], [1.0, 2.0]]), 1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_job_equals_a_direct_version(spark, data_root, name):
    rows = spark.read.parquet(str(data_root / name / "embeddings.parquet")).collect()
    kept = [r for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.array([[int(np.floor(64 * float(c))) + 1000000 for c in r.embedding] for r in kept])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    v = centred.T @ centred / n
    values, vectors = (a[..., ::-1] for a in np.linalg.eigh(v))
    white = centred @ vectors[:, :32] / np.sqrt(values[:32])
    got = queries.whitened_embeddings(spark, str(data_root / name))
    want = {}
    for r, xs, w in zip(kept, x, white):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(xs, sums))
        for k in range(32):
            want.setdefault((r.vec_id, k + 1), []).append((deviation, abs(w[k]), values[k] / np.trace(v)))
    found = {}
    for r in got.collect():
        assert r.n == n and r.identity_error < 1e-9
        found.setdefault((r.vec_id, r.component), []).append((r.deviation, abs(r.whitened), r.explained))
    assert found.keys() == want.keys()
    for key, rows in want.items():
        assert np.allclose(sorted(rows), sorted(found[key]), rtol=1e-9, atol=1e-7)
        assert sorted(r[0] for r in rows) == sorted(r[0] for r in found[key])
