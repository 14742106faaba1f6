"""Approximate statistics that stay one pass and bounded in memory per class.

* Distinct terms per class: a theta sketch (exact while a class has fewer distinct terms than
  the sketch's nominal entries).
* Heavy-hitter terms per class: Spark's frequent-items sketch, whose size follows from the error
  allowed. Every task keeps one sketch per class, and sketches merge.
* Document-length quantiles: Spark's approximate percentile, which returns actual values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer

THETA_LG_NOMINAL_ENTRIES = 14


def approx_vocabulary_size(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """label, approx_terms: estimated distinct kept terms per class with at least one token."""
    terms = train_docs.select("label", F.explode(tokenizer.kept(F.col("text"))).alias("term"))
    return terms.groupBy("label").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("term", THETA_LG_NOMINAL_ENTRIES)).cast("double").alias("approx_terms")
    )


def approx_length_quantiles(docs: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """split, q, tokens: per split, a document length (kept tokens) at each quantile q."""
    lengths = docs.select("split", F.size(tokenizer.kept(F.col("text"))).cast("bigint").alias("n"))
    per_split = lengths.groupBy("split").agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("tokens"))
    return per_split.select("split", F.explode(pairs).alias("p")).select(
        "split", F.col("p.q").alias("q"), F.col("p.tokens").cast("bigint").alias("tokens")
    )


def approx_top_terms(train_docs: DataFrame, k: int = 1000, support: float = 0.01, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """label, term, approx_n for terms whose estimate reaches ``support`` of the class's tokens.

    approx_n never understates a term's count and overstates it by at most T/(k+1), with T the tokens of
    the class. Every term with at least ``support * T`` occurrences is reported.
    """
    # A sketch with room for m terms errs by at most 3.5 T/m and lists terms above twice its error;
    # three quarters of its room are tracked.
    room = 3.5 * max(k + 1, 2 / support)
    tracked = math.ceil(0.75 * room)
    tokens = train_docs.select("label", F.explode(tokenizer.kept(F.col("text"))).alias("term"))
    per_class = tokens.groupBy("label").agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(term, {tracked}, {tracked})").alias("top")
    )
    found = per_class.select("label", "total", F.inline("top").alias("term", "approx_n"))
    return found.where(F.col("approx_n") >= F.lit(support) * F.col("total")).drop("total")
