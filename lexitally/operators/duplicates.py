"""Exact copies between documents, found by joining on a content digest instead of on bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("content_sha256", F.sha2(F.col("content"), 256))


def leaked_flags(test_docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Test documents with ``leaked`` = their bytes equal those of some training document.

    The training side is reduced to its distinct digests (with a partial aggregate) before the
    join, so a body copied many times joins once.
    """
    train_digests = with_digest(train_docs).select("content_sha256").distinct().withColumn("leaked", F.lit(True))
    return (
        with_digest(test_docs)
        .join(train_digests, "content_sha256", "left")
        .withColumn("leaked", F.coalesce(F.col("leaked"), F.lit(False)))
        .drop("content_sha256")
    )


def train_test_overlap(test_docs: DataFrame, train_docs: DataFrame) -> DataFrame:
    """Every (test document, training document) pair with identical non-empty bytes."""
    t = with_digest(test_docs.where(F.col("length") > 0)).select(
        F.col("doc_id").alias("test_doc_id"), F.col("label").alias("test_label"), F.col("file_name").alias("test_name"), "content_sha256"
    )
    r = with_digest(train_docs.where(F.col("length") > 0)).select(
        F.col("doc_id").alias("train_doc_id"), F.col("label").alias("train_label"), F.col("file_name").alias("train_name"), "content_sha256"
    )
    return t.join(r, "content_sha256").select(
        "test_doc_id",
        "train_doc_id",
        (F.col("test_label") == F.col("train_label")).alias("same_label"),
        (F.col("test_name") == F.col("train_name")).alias("same_name"),
    )


def duplicate_bodies(train_docs: DataFrame) -> DataFrame:
    """Groups of two or more non-empty training documents with the same bytes."""
    return (
        with_digest(train_docs.where(F.col("length") > 0))
        .groupBy("content_sha256")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .where(F.col("copies") >= 2)
        .withColumn("conflicting", F.size("labels") > 1)
    )
