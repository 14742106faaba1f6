"""How alike classes are in wording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import Tokenizer
from lexitally.operators import scoring as S
from lexitally.plans.model import fit


def _products(shares: DataFrame) -> DataFrame:
    """a, b, dot: for each two columns of numbers that share a term, the sum of their products over all terms.

    Each term has one short list with a number per class, so its pairs are bounded by the classes, and they
    are summed in every task before the shuffle.
    """
    lists = shares.groupBy("term").agg(F.collect_list(F.struct("label", "share")).alias("x"))
    first = lists.select("x", F.inline("x")).withColumnsRenamed({"label": "a", "share": "share_a"})
    return first.select("a", "share_a", F.inline("x")).groupBy("a", F.col("label").alias("b")).agg(
        F.sum(F.col("share_a") * F.col("share")).alias("dot")
    )


def similar_classes(train_docs: DataFrame, tokenizer: Tokenizer = Tokenizer()) -> DataFrame:
    """label, docs, tokens, closest, similarity: for each class with tokens, the other one closest in wording.

    A class is described by each term's share of its tokens, less the term's share of all tokens. Similarity is
    the cosine between two such descriptions, 0 if one is all zeros; equal ones, to nine places, go to
    the smaller label. A single class has no closest one. Only terms that two classes share are multiplied:
    the shares of all tokens enter as one more column, with a null label, and are taken off the sums.
    """
    model = fit(train_docs.select("label", "text"), tokenizer, check_nonempty=False, materialize=True)
    total = model.token_totals.agg(F.sum("n_tokens")).first()[0] or 0
    overall = model.term_counts.groupBy("term").agg(F.sum("n").alias("n_all"))
    n_terms = overall.count()
    counted = model.term_counts.join(S.small_broadcast(model.token_totals), "label").join(overall, "term")

    # Whole numbers tell whether a class has every term exactly as often as all classes together.
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    same = wide("n") * F.lit(total).cast("decimal(19,0)") == wide("n_all") * wide("n_tokens")
    plain = counted.groupBy("label").agg((F.count_if(same) == n_terms).alias("plain"))
    shares = counted.select("term", "label", (F.col("n") / F.col("n_tokens")).alias("share"))
    shares = shares.unionByName(overall.select("term", F.lit(None).cast("string").alias("label"), (F.col("n_all") / total).alias("share")))
    dots = _products(shares).checkpoint()

    of_all = dots.where("a is null and b is not null").select(F.col("b").alias("label"), F.col("dot").alias("with_all"))
    square = dots.where("a = b").select(F.col("a").alias("label"), F.col("dot").alias("square"))
    row = dots.where("a is null and b is null").first()
    all_square = row.dot if row else 0.0
    norm = F.sqrt(F.greatest(F.col("square") - 2 * F.col("with_all") + F.lit(all_square), F.lit(0.0)))
    classes = of_all.join(square, "label").join(plain, "label").select(
        "label", "with_all", F.when(F.col("plain"), 0.0).otherwise(norm).alias("norm")
    ).checkpoint()

    other = classes.withColumnsRenamed({"with_all": "other_with_all", "norm": "other_norm"})
    mine = classes.withColumnRenamed("label", "a")
    pairs = S.with_classes(mine, ["a"], other).where("a != label").withColumnRenamed("label", "b").join(dots, ["a", "b"], "left")
    dot = F.coalesce("dot", F.lit(0.0)) - F.col("with_all") - F.col("other_with_all") + F.lit(all_square)
    cosine = F.coalesce(F.try_divide(dot, F.col("norm") * F.col("other_norm")), F.lit(0.0))
    bounded = F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("k"), "b", "similarity"))
    closest = pairs.withColumn("similarity", bounded).groupBy(F.col("a").alias("label")).agg(best.alias("best"))
    return model.doc_counts.join(model.token_totals, "label").join(closest, "label", "left").select(
        "label",
        F.col("n_docs").alias("docs"),
        F.col("n_tokens").alias("tokens"),
        F.col("best.b").alias("closest"),
        F.col("best.similarity").alias("similarity"),
    )
