"""Exact top-k per group without sorting a whole large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, spread_by: list[str], salts: int = 64):
    """Rows ranked 1..k within each group by ``order``, with the rank in column ``rank``.

    Ranking runs twice: first within (group, hash(spread_by) % salts), keeping k rows per
    sub-group, then within the group over at most ``k * salts`` survivors. The global top k of a
    group is always among the top k of its sub-groups, so the result is exact, and no task has to
    sort more than one sub-group of a large group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    pruned = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return pruned.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
