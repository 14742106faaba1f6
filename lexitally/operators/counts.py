"""Training counts: the sufficient statistics of the multinomial model.

Each is a grouped aggregate with a map-side partial aggregation, so a class holding a large share
of the corpus is pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators.tokens import kept_token_rows


def class_list(train_docs: DataFrame) -> DataFrame:
    """Labels with at least one training document, case-sensitive and untrimmed."""
    return train_docs.select("label").where(F.col("label").isNotNull()).distinct()


def class_doc_counts(train_docs: DataFrame) -> DataFrame:
    """Documents per class, counting empty, duplicate and token-free documents."""
    return (
        train_docs.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_docs"))
    )


def class_term_counts(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Occurrences of each kept term per class; pairs that never occur are absent."""
    return (
        kept_token_rows(train_docs.where(F.col("label").isNotNull()), ("label",), tokenizer)
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def class_token_totals(term_counts: DataFrame) -> DataFrame:
    """Kept tokens per class, as the sum of its term counts."""
    return term_counts.groupBy("label").agg(F.sum("n").cast("bigint").alias("n_tokens"))


def vocabulary(term_counts: DataFrame) -> DataFrame:
    """Distinct terms over all classes."""
    return term_counts.select("term").distinct()


def class_priors(doc_counts: DataFrame) -> DataFrame:
    """Each class's share of training documents, unsmoothed.

    The window spans the class table only (one row per class), never documents.
    """
    total = F.sum("n_docs").over(Window.partitionBy())
    return doc_counts.select("label", (F.col("n_docs") / total).alias("prior"))


def class_summary(doc_counts: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Per class: n_docs, n_tokens and n_terms (distinct terms); a class without tokens fails."""
    per_class = term_counts.groupBy("label").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).cast("bigint").alias("n_terms")
    )
    out = doc_counts.join(per_class, "label", "left").select(
        "label",
        "n_docs",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
    )
    return out.withColumn(
        "n_tokens",
        F.when(
            F.col("n_tokens") <= 0,
            F.raise_error(F.concat(F.lit("class has no tokens in training: "), F.col("label"))),
        ).otherwise(F.col("n_tokens")),
    )
