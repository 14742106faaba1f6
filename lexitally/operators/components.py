"""Connected components of a graph whose nodes are numbers or strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, ``root``, for every node of an edge ``(u, v)``.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows. Each step is a minimum per node and a join back on
    the node, which Spark can split for a node with very many edges. The edges are checkpointed after
    each round. Loops and repeated edges do no harm; no edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    before, now = None, _state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = smaller.unionByName(lowest.withColumnRenamed("low", "v")).distinct().checkpoint()
        before, now = now, _state(stars)
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
