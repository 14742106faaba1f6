"""How much terms tell about the class of a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators.counts import class_doc_counts
from lexitally.operators.scoring import small_broadcast

#: Information below this is rounding.
LEAST_BITS = 1e-12


def _bits(share: Column, of: Column | float = 1.0) -> Column:
    """``share * log2(share / of)``, 0 for an empty share."""
    return F.when(share > 0, share * F.log2(share / of)).otherwise(0.0)


def informative_terms(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """Mutual information between a document's class and whether it has a term: term, docs, classes, information.

    With ``p`` as shares of all documents, the sum over classes c and both cases e of
    ``p(c,e) log2(p(c,e) / (p(c) p(e)))`` is split so that a term needs only the classes that have it: for a
    class without the term, ``p(c,lacks) = p(c)``, and what remains of its part depends on the term's total.
    """
    sizes = class_doc_counts(train_docs).withColumn("total", F.sum("n_docs").over(Window.partitionBy()))
    held = (
        train_docs.select("label", F.explode(F.array_distinct(tokenizer.kept(F.col("text")))).alias("term"))
        .groupBy("label", "term")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(small_broadcast(sizes), "label")
    )
    has, lacks, of = F.col("n") / F.col("total"), (F.col("n_docs") - F.col("n")) / F.col("total"), F.col("n_docs") / F.col("total")
    summed = held.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("docs"),
        F.count(F.lit(1)).cast("bigint").alias("classes"),
        F.max("total").alias("total"),
        F.sum(_bits(has, of) + _bits(lacks, of)).alias("bits"),
    )
    bits = F.col("bits") - _bits(F.col("docs") / F.col("total")) - _bits((F.col("total") - F.col("docs")) / F.col("total"))
    return summed.select("term", "docs", "classes", F.when(bits < LEAST_BITS, 0.0).otherwise(bits).alias("information"))
