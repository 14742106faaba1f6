"""Deciding which documents can be filed automatically, by a confidence limit learned from labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators import counts as C
from lexitally.operators import scoring as S
from lexitally.plans.model import NaiveBayesModel

TRIAGE_SCHEMA = "doc_id bigint, predicted string, margin double"


def least_margin(judged: DataFrame, percent: int = 99) -> float | None:
    """The smallest margin for which at least ``percent`` % of the rows with that margin or more are right.

    ``judged`` has margin and right (a boolean). Equal margins are counted together; the running totals from
    the largest margin down are taken within ranges of margins, to which those of the ranges above are
    added, so no task sorts all of them. None if no margin will do.
    """
    counted = judged.where("margin is not null").groupBy("margin").agg(F.count(F.lit(1)).alias("n"), F.count_if("right").alias("k"))
    # Range bounds are drawn from a sample, so they are fixed before they are used twice.
    ranges = counted.repartitionByRange("margin").withColumn("part", F.spark_partition_id()).checkpoint()
    above = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    totals = ranges.groupBy("part").agg(F.sum("n").alias("part_n"), F.sum("k").alias("part_k"))
    totals = totals.select("part", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("part_n", "part_k")))
    down = Window.partitionBy("part").orderBy(F.desc("margin"))
    n, k = (F.sum(c).over(down) + F.col(f"part_{c}") for c in ("n", "k"))
    running = ranges.join(F.broadcast(totals), "part").select("margin", n.alias("n"), k.alias("k"))
    return running.where(F.col("k") * 100 >= F.col("n") * percent).agg(F.min("margin")).first()[0]


def triage(model: NaiveBayesModel, docs: DataFrame, out: str, percent: int = 99) -> DataFrame:
    """Files the documents without a label, or queues them for a person: doc_id, predicted, margin, automatic.

    ``docs`` has doc_id, text and label; a null text is empty. Documents are scored with add-one smoothing,
    and ``margin`` is the best score less the second best, null if the model has one class. Those with a label
    that the model knows set the limit (:func:`least_margin`). The tables ``filed`` and ``review`` below
    ``out`` replace those of an earlier run.
    """
    terms = C.vocabulary(model.term_counts).count()
    docs = docs.select("doc_id", F.col("label").alias("actual"), F.coalesce("text", F.lit("")).alias("text"))
    known = S.small_broadcast(model.doc_counts.select(F.col("label").alias("actual")))
    wanted = docs.where("actual is null").unionByName(docs.join(known, "actual", "left_semi"))
    ids = ["doc_id", "actual"]
    scored = S.score_margin(S.class_scores(model, wanted, ids, laplace_vocabulary=terms, best=2), ids)
    judged = scored.select(*ids, "predicted", F.round("margin", 6).alias("margin")).checkpoint()

    limit = least_margin(judged.where("actual is not null").select("margin", (F.col("predicted") == F.col("actual")).alias("right")), percent)
    sure = F.coalesce(F.col("margin") >= F.lit(limit).cast("double"), F.lit(False))
    found = judged.where("actual is null").select("doc_id", "predicted", "margin")
    spark = docs.sparkSession
    parts = []
    for name, automatic in (("filed", True), ("review", False)):
        found.where(sure if automatic else ~sure).write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append(spark.read.schema(TRIAGE_SCHEMA).parquet(f"{out}/{name}").withColumn("automatic", F.lit(automatic)))
    return parts[0].unionByName(parts[1])
