"""K-fold cross-validation in one pass, using that counts are additive.

The model trained without fold ``f`` has counts ``total - fold f`` for documents, terms and
tokens. So counts are taken once per fold, subtracted from the totals for each held-out fold,
and every document is scored against the model of the other folds in a single join keyed by
(fold, term). No model is trained five times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators.scoring import predict, sum_scores


def fold_of_name(file_name, folds: int = 5):
    """The file name's leading decimal digits as an integer modulo ``folds`` (0 without digits).

    The remainder is carried from digit to digit, so digit runs of any length are exact.
    """
    digits = F.regexp_extract(file_name, r"^([0-9]+)", 1)
    each = F.filter(F.split(digits, ""), lambda d: d != "")
    return F.aggregate(each, F.lit(0), lambda rest, d: (rest * 10 + d.cast("int")) % folds)


def grouped_lookup(classes: DataFrame, terms: DataFrame, group: str) -> DataFrame:
    """Score lookup of several models at once, one for each value of the column ``group``.

    ``classes`` has the documents ``d`` and tokens ``t`` of each label, ``terms`` the occurrences ``n`` of each
    (label, term). The result is laid out as by :func:`lexitally.operators.scoring.score_lookup`.
    """
    total = F.sum("d").over(Window.partitionBy(group))
    base = classes.select(
        group, F.lit(None).cast("string").alias("term"), "label", F.log10(F.col("d") / total).alias("a"), (-F.log10("t")).alias("b")
    )
    known = terms.where(F.col("n") > 1).join(classes.select(group, "label"), [group, "label"], "left_semi")
    return base.unionByName(known.select(group, "term", "label", F.lit(0.0).alias("a"), F.log10("n").alias("b")))


def cross_validate(train_docs: DataFrame, folds: int = 5, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """fold, n_test, correct, accuracy; one row per fold 0..folds-1."""
    docs = train_docs.where(F.col("label").isNotNull()).withColumn("fold", fold_of_name(F.col("file_name"), folds))
    all_folds = F.sequence(F.lit(0), F.lit(folds - 1))

    fold_docs = docs.groupBy("fold", "label").agg(F.count(F.lit(1)).cast("bigint").alias("d"))
    fold_terms = (
        docs.select("fold", "label", F.explode(tokenizer.kept(F.col("text"))).alias("term"))
        .groupBy("fold", "label", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .checkpoint()
    )
    fold_tokens = fold_terms.groupBy("fold", "label").agg(F.sum("n").cast("bigint").alias("t"))

    def held_out(per_fold: DataFrame, keys: list[str], value: str) -> DataFrame:
        """For each held-out fold h: the sum of ``value`` over the other folds."""
        total = per_fold.groupBy(*keys).agg(F.sum(value).alias("_total"))
        expanded = total.select(*keys, "_total", F.explode(all_folds).alias("fold"))
        return (
            expanded.join(per_fold, [*keys, "fold"], "left")
            .select("fold", *keys, (F.col("_total") - F.coalesce(F.col(value), F.lit(0))).alias(value))
            .where(F.col(value) > 0)
        )

    d_minus = held_out(fold_docs, ["label"], "d")
    t_minus = held_out(fold_tokens, ["label"], "t")
    classes = d_minus.join(t_minus, ["fold", "label"])
    lookup = grouped_lookup(classes, held_out(fold_terms, ["label", "term"], "n"), "fold").checkpoint()

    ids = ["fold", "doc_id", "actual"]
    scores = sum_scores(docs.withColumnRenamed("label", "actual"), ids, tokenizer, lookup, group=["fold"])
    preds = predict(scores, ids)
    per_fold = preds.groupBy("fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.sum((F.col("predicted") == F.col("actual")).cast("int")).cast("bigint").alias("correct"),
    )
    sizes = docs.groupBy("fold").agg(F.count(F.lit(1)).cast("bigint").alias("n_test"))
    every = docs.sparkSession.range(folds).select(F.col("id").cast("int").alias("fold"))
    return (
        every.join(sizes, "fold", "left")
        .join(per_fold, "fold", "left")
        .select(
            "fold",
            F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
            F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n_test")).cast("double"))
    )
