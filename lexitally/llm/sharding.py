"""A reproducible global shuffle whose shard and slot can be computed from a row's number.

Rows are numbered in the order of their key. A Feistel network permutes the numbers within
``[0, n)``: it is a bijection on a power-of-four domain, and a value that falls outside is
permuted again ("cycle walking") until it lands inside. Position ``p`` of the shuffle lies in shard
``p mod shards`` at slot ``p div shards``, so shard sizes differ by at most one row and slots have
no gaps. Anyone holding ``n`` and the seed can tell where row ``i`` went, and back, without a lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root

ROUNDS = 6


def _half_bits(n: int) -> int:
    """Bits of each half of the smallest domain ``4^k`` that holds ``n`` values."""
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _mix(half: np.ndarray, key: int, mask: int) -> np.ndarray:
    """Round function: any function of the half and the round key keeps the network a bijection."""
    x = half * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x & np.uint64(mask)


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def permute(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Positions of the row ``numbers`` in a shuffle of ``n`` rows."""
    return _walk(numbers, n, seed, forward=True)


def invert(positions: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Row numbers found at ``positions``: the inverse of :func:`permute`."""
    return _walk(positions, n, seed, forward=False)


def _walk(values: np.ndarray, n: int, seed: int, forward: bool) -> np.ndarray:
    bits = _half_bits(n)
    mask, shift = (1 << bits) - 1, np.uint64(bits)
    keys = _round_keys(seed)
    out = np.asarray(values, dtype=np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & np.uint64(mask)
        for key in keys if forward else reversed(keys):
            if forward:
                left, right = right, left ^ _mix(right, key, mask)
            else:
                left, right = right ^ _mix(left, key, mask), left
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, *keys: str, into: str = "row_number") -> DataFrame:
    """Adds the global row number, from 0, in the order of ``keys`` (nulls first).

    Rows are range-partitioned and sorted on the keys; a row's number is its place in its partition
    plus the rows of the partitions before. Rows equal in all keys are told apart by their place in
    the input, so that a value held by many rows is still spread over partitions. The sorted rows are
    checkpointed once: a lost executor can't renumber them. Only one count per partition is gathered.
    An existing column named ``into`` is replaced.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = df.drop(into).withColumn("__place", F.monotonically_increasing_id())
    ordered = df.repartitionByRange(*keys, "__place").sortWithinPartitions(*keys, "__place")
    placed = ordered.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33).cast("int")
    counts = dict(placed.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(p, 0)
    offset = F.get(F.array(*map(F.lit, before or [0])).cast("array<bigint>"), part)
    within = F.col("__place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn(into, offset + within).drop("__place")


def shuffle_into_shards(df: DataFrame, *keys: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Adds ``row_number``, ``shard`` and ``slot`` to every row.

    ``keys`` order the rows before the shuffle and should identify a row; the result then depends on
    the rows and the seed alone, not on files or partitions. Null keys come first; fully equal rows
    take neighbouring numbers in any order. An empty table gives an empty result. Existing columns
    with the names of the added ones are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = number_rows(df.drop("shard", "slot"), *keys)
    n = numbered.count()

    @F.pandas_udf("bigint")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (
        numbered.withColumn("slot", position("row_number"))
        .withColumn("shard", F.pmod("slot", F.lit(shards)).cast("int"))
        .withColumn("slot", F.expr(f"slot div {shards}"))
    )
