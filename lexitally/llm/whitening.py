"""Whitening embeddings: uncorrelated components of equal variance.

Two passes over the vectors gather their sums and then their covariance, centred before it is multiplied, so
that a large common offset costs no digits. Each task hands on one matrix as wide as the vectors are long,
however many there are. The leading eigenvectors are found on the driver, and the projection on them is
broadcast to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.eigen import EPS, leading_eigenvectors


@dataclass
class Moments:
    """Number of vectors, their sums per dimension (whole numbers stay exact) and their covariance."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums.tolist()])


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of one length as the rows of a matrix."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def usable(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Rows whose vector isn't null and has no null or non-finite entry."""
    entry = F.col(vector)
    return vectors.where(entry.isNotNull() & F.forall(entry, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))


def moments(vectors: DataFrame, vector: str = "vector") -> Moments:
    """Moments of all vectors of a table; they must have one length and only finite entries."""
    rows = vectors.select(F.col(vector).alias("v"))
    whole = rows.schema["v"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for batch in batches:
            if batch.num_rows:
                part = matrix_of(batch.column(0))
                part = part.astype(np.int64 if whole else float).sum(axis=0)
                n, total = n + batch.num_rows, part if total is None else total + part
        if n:
            yield pa.record_batch({"n": pa.array([n], pa.int64()), "total": pa.array([total.tolist()])})

    kind = "bigint" if whole else "double"
    sums = rows.mapInArrow(add, f"n bigint, total array<{kind}>")
    gathered = sums.select("n", F.posexplode("total")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    found = gathered.orderBy("pos").toPandas()
    if not len(found):
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if found.n.nunique() > 1:
        raise ValueError("the vectors have different lengths")
    result = Moments(int(found.n[0]), found.total.to_numpy(), np.zeros((len(found), len(found))))
    mean = result.mean

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = matrix_of(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.record_batch({"i": pa.array(range(len(mean)), pa.int32()), "products": pa.array(total.tolist(), pa.list_(pa.float64()))})

    products = rows.mapInArrow(multiply, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "p"))
    cells = products.groupBy("i", "j").agg(F.sum("p").alias("p")).toPandas()
    result.covariance[cells.i, cells.j] = cells.p / result.n
    return result


@dataclass
class Whitening:
    """The moments of the vectors, and their leading components with the share of the variance that each has."""

    moments: Moments
    components: np.ndarray  # one column each
    values: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        return self.values / np.trace(self.moments.covariance)

    def column(self, vectors: DataFrame, vector: str = "vector") -> Column:
        """Whitened components of a vector of the table, as an array."""
        mean, scaled = self.moments.mean, self.components / np.sqrt(self.values)
        shared = vectors.sparkSession.sparkContext.broadcast((mean, scaled))

        @F.arrow_udf("array<double>")
        def project(rows: pa.Array) -> pa.Array:
            mean, scaled = shared.value
            if not len(rows):
                return pa.array([], pa.list_(pa.float64()))
            found = (matrix_of(rows) - mean) @ scaled
            starts = pa.array(np.arange(len(rows) + 1) * scaled.shape[1], pa.int32())
            return pa.ListArray.from_arrays(starts, pa.array(found.ravel()))

        return project(F.col(vector))


def fit(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Whitening by at most ``components`` leading components of all usable vectors of a table.

    Vectors that are null or hold null or non-finite entries take no part; repeated ones count as often as they
    occur, and other columns are ignored. Directions without variance have no component, so constant or
    missing vectors give none. Vectors of different lengths are an error.
    """
    found = moments(usable(vectors, vector), vector)
    size = len(found.covariance)
    if not size:
        return Whitening(found, np.zeros((0, 0)), np.zeros(0))
    values, columns = leading_eigenvectors(found.covariance, min(components, size))
    real = values > size * EPS * np.trace(found.covariance)
    return Whitening(found, columns[:, real], values[real])


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    found = moments(whitened, column).covariance
    return float(np.abs(found - np.eye(len(found))).max(initial=0.0))
