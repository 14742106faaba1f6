"""Quality reports over predictions (doc_id, actual, predicted, score)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("actual", "predicted").agg(F.count(F.lit(1)).cast("bigint").alias("docs"))


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Per label that is an actual or predicted class: tp, n_actual, n_predicted, precision, recall, f1."""
    pairs = confusion_matrix(predictions)
    rows = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("actual").alias("label"), F.lit(0).alias("role"), "docs", (F.col("actual") == F.col("predicted")).alias("hit")),
                F.struct(F.col("predicted").alias("label"), F.lit(1).alias("role"), "docs", F.lit(False).alias("hit")),
            )
        ).alias("e")
    ).select("e.*")
    agg = rows.groupBy("label").agg(
        F.sum(F.when(F.col("hit"), F.col("docs")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(F.col("role") == 0, F.col("docs")).otherwise(0)).cast("bigint").alias("n_actual"),
        F.sum(F.when(F.col("role") == 1, F.col("docs")).otherwise(0)).cast("bigint").alias("n_predicted"),
    )
    precision = F.try_divide(F.col("tp"), F.when(F.col("n_predicted") > 0, F.col("n_predicted")))
    recall = F.try_divide(F.col("tp"), F.when(F.col("n_actual") > 0, F.col("n_actual")))
    out = agg.select("label", "tp", "n_actual", "n_predicted", precision.cast("double").alias("precision"), recall.cast("double").alias("recall"))
    denom = F.col("precision") + F.col("recall")
    f1 = F.when(denom > 0, 2 * F.col("precision") * F.col("recall") / denom)
    return out.withColumn("f1", f1.cast("double"))


def accuracy(predictions: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """One row: n_test, correct, accuracy, and the majority-class baseline from training counts."""
    majority = doc_counts.agg(F.min(F.struct((-F.col("n_docs")).alias("k"), F.col("label"))).alias("m")).select(
        F.col("m.label").alias("majority_label")
    )
    m = majority.first()
    label = m.majority_label if m is not None else None
    lab = F.lit(label).cast("string")
    return predictions.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sum((F.col("predicted") == F.col("actual")).cast("int")).cast("bigint").alias("correct"),
        F.sum((F.col("actual") == lab).cast("int")).cast("bigint").alias("majority_correct"),
    ).select(
        "n_test",
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.try_divide(F.col("correct"), F.col("n_test")).cast("double").alias("accuracy"),
        lab.alias("majority_label"),
        F.coalesce("majority_correct", F.lit(0)).cast("bigint").alias("majority_correct"),
        F.try_divide(F.col("majority_correct"), F.col("n_test")).cast("double").alias("majority_accuracy"),
    )


def grouped_accuracy(predictions: DataFrame, group_col: str) -> DataFrame:
    return predictions.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sum((F.col("predicted") == F.col("actual")).cast("int")).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("n_test")).cast("double"))
