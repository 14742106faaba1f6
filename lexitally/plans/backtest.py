"""Replaying a training corpus: each day's documents are classified by a model of all earlier days.

Counts are taken once per day. Running sums over the days give every day's model, kept only for terms that
occur in that day's documents. Days are scored together, in a join keyed by (day, term), as far as their models
fit a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators import scoring as S
from lexitally.plans.crossval import grouped_lookup
from lexitally.plans.workspace import run_dir


def _before(daily: DataFrame, keys: list[str], value: str, days: DataFrame) -> DataFrame:
    """For each key and each of its ``days``, the sum of ``value`` over earlier days, where it isn't 0."""
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.join(daily, ["day", *keys], "left")
        .select("day", *keys, F.sum(value).over(earlier).alias(value))
        .where(F.col(value) > 0)
    )


def _ranges(lookup: DataFrame) -> list[tuple]:
    """First and last day of successive ranges whose models fit a broadcast together; a larger day is alone."""
    labels = lookup.select("label").distinct().count()
    term = (80 + 8 * min(labels, S.CLASSES_PER_ROW)) * -(-labels // S.CLASSES_PER_ROW)
    ranges, size = [], 0
    for day, terms in lookup.groupBy("day").agg(F.count_distinct("term")).orderBy("day").collect():
        size += terms * term
        if ranges and size <= S.BROADCAST_BYTES:
            ranges[-1] = (ranges[-1][0], day)
        else:
            ranges.append((day, day))
            size = terms * term
    return ranges


def _count_right(docs: DataFrame, lookup: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """day, correct: the documents of each day whose class is found by that day's model."""
    ids = ["day", "doc_id", "actual"]
    ranges = _ranges(lookup)
    if len(ranges) > 1:  # stored by day, so that each range reads its own documents only
        stored = run_dir(docs.sparkSession, "days")
        docs.write.partitionBy("day").parquet(stored)
        docs = docs.sparkSession.read.schema(docs.schema).parquet(stored)
    counts = []
    for first, last in ranges:
        within = F.col("day").between(F.lit(first), F.lit(last))
        found = S.predict(S.sum_scores(docs.where(within), ids, tokenizer, lookup.where(within), group=["day"]), ids)
        counts.append(found.where("predicted = actual").groupBy("day").agg(F.count(F.lit(1)).alias("correct")).checkpoint())
    return reduce(DataFrame.unionByName, counts, docs.sparkSession.createDataFrame([], "day date, correct bigint"))


def backtest(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """day, train_docs, n_test, correct, accuracy for each ``day`` of the documents but the first.

    A class without tokens on earlier days is missing from that day's model; its documents still count in
    ``train_docs``. Where no class is left, nothing is predicted and no document is correct.
    """
    docs = train_docs.where(F.col("label").isNotNull()).select("day", "doc_id", F.col("label").alias("actual"), "text")
    day_docs = docs.groupBy("day", F.col("actual").alias("label")).agg(F.count(F.lit(1)).alias("d")).checkpoint()
    day_terms = (
        docs.select("day", F.col("actual").alias("label"), F.explode(tokenizer.kept(F.col("text"))).alias("term"))
        .groupBy("day", "label", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    day_tokens = day_terms.groupBy("day", "label").agg(F.sum("n").alias("t"))
    sizes = day_docs.groupBy("day").agg(F.sum("d").alias("n_test"))

    # A class can be in the models from its first day on.
    last = F.lit(sizes.agg(F.max("day")).first()[0])
    every = day_docs.groupBy("label").agg(F.explode(F.sequence(F.min("day"), last)).alias("day")).join(sizes.select("day"), "day")
    classes = _before(day_docs, ["label"], "d", every).join(_before(day_tokens, ["label"], "t", every), ["day", "label"])
    met = day_terms.select("day", "term").distinct().join(day_terms.select("term", "label").distinct(), "term")
    terms = _before(day_terms, ["label", "term"], "n", met)
    lookup = grouped_lookup(classes, terms, "day").checkpoint()

    right = _count_right(docs, lookup, tokenizer)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    days = sizes.withColumn("train_docs", F.sum("n_test").over(earlier)).where("train_docs is not null")
    correct = F.coalesce("correct", F.lit(0)).cast("bigint")
    return days.join(right, "day", "left").select(
        "day", "train_docs", "n_test", correct.alias("correct"), (correct / F.col("n_test")).alias("accuracy")
    )
