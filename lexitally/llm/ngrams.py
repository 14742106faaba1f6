"""Hashed character n-grams of whole texts with TF-IDF weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed into.
SIZE = 1 << 15
#: Characters hashed at once, so that a very long text needs little memory.
BLOCK = 1 << 20


def counts(text: str, orders: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """How often each bucket occurs among the n-grams of a text, word ends included."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    found = np.zeros(SIZE, np.int64)
    for k in range(0, len(codes), BLOCK):
        hashes = []
        for n in orders:
            end = min(k + BLOCK, len(codes) - n + 1)
            h = np.full(max(end - k, 0), n, np.uint32)
            for i in range(n if len(h) else 0):
                h ^= codes[k + i : end + i]
                h *= np.uint32(0x9E3779B1)
                h ^= h >> np.uint32(15)
            hashes.append(h & np.uint32(SIZE - 1))
        found += np.bincount(np.concatenate(hashes), minlength=SIZE)
    return found


def weigh(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their TF-IDF weights, scaled to length one."""
    at = np.flatnonzero(found)
    weights = np.log1p(found[at]) * idf[at]
    return at, weights / (np.sqrt(weights @ weights) or 1.0)


def inverse_document_frequencies(texts: DataFrame, lower: bool = True, orders: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """Smoothed idf of every bucket over all rows of a one-column table; nulls count as empty texts.

    Each task sums its own counts; one row per bucket reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros(SIZE, np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                held += counts((text.lower() if lower else text) if text else "", orders) > 0
                rows += 1
        yield pd.DataFrame({"bucket": np.arange(-1, SIZE), "n": np.append(rows, held)}).query("n > 0")

    summed = texts.mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(SIZE + 1)
    total[summed.bucket.to_numpy(int) + 1] = summed.n
    return np.log((1 + total[0]) / (1 + total[1:])) + 1
