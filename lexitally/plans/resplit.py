"""Dividing a corpus anew into training and test documents without copies across the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.components import connected_components
from lexitally.operators.duplicates import with_digest
from lexitally.sources import tree

SPLIT_SCHEMA = (
    "split string, doc_id string, label string, file_name string, content binary, text string, "
    "group_id string, group_size bigint"
)


def copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, group_size: documents that are linked by their id or by equal bytes, through others too.

    Empty documents are linked by their id only. ``group_id`` is the smallest id of the group, and
    ``group_size`` counts documents, so an id that occurs in both splits counts twice. Only ids and digests
    are shuffled, and each body's documents are linked to the smallest of them, not to each other.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
    bodies = with_digest(docs.where(F.col("length") > 0)).select("doc_id", "content_sha256")
    shared = bodies.groupBy("content_sha256").agg(F.min("doc_id").alias("v"), F.max("doc_id").alias("last")).where("v < last")
    links = bodies.join(shared, "content_sha256").select(F.col("doc_id").alias("u"), "v")
    roots = connected_components(links).select(F.col("node").alias("doc_id"), "root")
    placed = ids.join(roots, "doc_id", "left").select("doc_id", "n", F.coalesce("root", "doc_id").alias("group_id"))
    sizes = placed.groupBy("group_id").agg(F.sum("n").alias("group_size"))
    return placed.join(sizes, "group_id").select("doc_id", "group_id", "group_size")


def resplit(docs: DataFrame, out: str, one_in: int = 5) -> DataFrame:
    """Writes new training and test corpora, ``train`` and ``test`` below ``out``.

    About one group in ``one_in`` goes to test, chosen by a hash of its id, whatever split its documents had.
    Both corpora replace those of an earlier run. Returns the documents of both, read back.
    """
    draw = F.conv(F.substring(F.sha2(F.col("group_id").cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    groups = copy_groups(docs).withColumn("new_split", F.when(draw % one_in == 0, "test").otherwise("train"))
    placed = docs.select(*tree.DOCUMENT_COLUMNS).join(groups, "doc_id").checkpoint()
    spark = docs.sparkSession
    parts = []
    for split in tree.SPLITS:
        placed.where(F.col("new_split") == split).drop("new_split").write.mode("overwrite").parquet(f"{out}/{split}")
        parts.append(spark.read.schema(SPLIT_SCHEMA).parquet(f"{out}/{split}").withColumn("new_split", F.lit(split)))
    return parts[0].unionByName(parts[1])
