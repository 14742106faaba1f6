"""Likelihoods, class scores and predictions.

With ``L(d)`` kept tokens in document ``d`` and ``tf`` the count of term ``t`` in it,

    score(d, c) = log10 prior(c) + sum_t tf * log10(max(n(c,t), 1) / T(c))
                = log10 prior(c) - L(d) * log10 T(c) + sum_{t: n(c,t) > 1} tf * log10 n(c,t)

because ``log10 1 = 0``. Scoring therefore joins each document's terms only with the model rows where
``n > 1`` and adds one base term per class. One model row holds the weights of many classes, so a token is
joined once and a document's sums travel together. A model that fits a broadcast meets the tokens where they
are; a larger one is joined by term with each document's distinct terms (``sum_scores``).
Each scored document contributes one row per class, so the scores table is dense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexitally.functions.text import Tokenizer
from lexitally.operators.tokens import kept_token_rows
from lexitally.plans.model import NaiveBayesModel

BASE_SALTS = 64
#: Classes whose weights and sums lie side by side in one row.
CLASSES_PER_ROW = 32
#: Largest table that is broadcast, by its estimated size in memory.
BROADCAST_BYTES = 128 << 20


def table_size(df: DataFrame) -> tuple[int, int]:
    """Rows of a table and the bytes that they take in memory, estimated from the lengths of its strings."""
    strings = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType == StringType()]
    row = sum(strings, F.lit(32 + 8 * len(df.columns)))
    return tuple(df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first())


def fits_broadcast(df: DataFrame) -> bool:
    return table_size(df)[1] <= BROADCAST_BYTES


def small_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a table whose measured size allows it; otherwise unchanged."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_side(df: DataFrame) -> DataFrame:
    """The model side of a join with document rows.

    Broadcast when its measured size allows it. Otherwise it is marked as the build side of a
    shuffled hash join, so the planner never broadcasts the document rows, whose size it cannot
    estimate well after tokens are exploded.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def with_classes(rows: DataFrame, keys, classes: DataFrame, group=()) -> DataFrame:
    """Every row beside every class (of its ``group``); should the classes be shuffled, a salt spreads the rows."""
    salts = F.sequence(F.lit(0), F.lit(BASE_SALTS - 1))
    salted = classes.withColumn("salt", F.explode(salts))
    salt = F.pmod(F.xxhash64(*keys), F.lit(BASE_SALTS)).cast("int")
    return rows.withColumn("salt", salt).join(lookup_side(salted), [*group, "salt"]).drop("salt")


def _term_key(term: Column) -> Column:
    """A term as a join key that is never null; the empty key stands for the document as a whole."""
    return F.coalesce(F.concat(F.lit("="), term), F.lit(""))


def doc_token_rows(docs: DataFrame, ids, tokenizer: Tokenizer) -> DataFrame:
    """ids, term, tf: one row per kept token occurrence (tf = 1), plus one base row per document.

    Terms start with ``=``. The base row has an empty one and carries the document's number of kept
    tokens, so a document without tokens still gets a score for every class.
    """
    tokens = docs.select(*ids, tokenizer.kept(F.col("text")).alias("_tokens"))
    whole = F.array(F.lit(None).cast("string"))
    rows = tokens.select(*ids, F.size("_tokens").cast("bigint").alias("_length"), F.explode(F.concat(whole, "_tokens")).alias("term"))
    return rows.select(*ids, _term_key(F.col("term")).alias("term"), F.when(F.col("term").isNull(), F.col("_length")).otherwise(1).alias("tf"))


def doc_term_frequencies(docs: DataFrame, ids, tokenizer: Tokenizer) -> DataFrame:
    """ids, term, tf: each distinct kept term of a document with its number of occurrences."""
    return (
        kept_token_rows(docs, ids, tokenizer)
        .groupBy(*ids, "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("tf"))
    )


def score_lookup(model: NaiveBayesModel, laplace_vocabulary: int | None = None) -> DataFrame:
    """term, label, a, b: a document row (term, tf) adds ``a + tf * b`` to the score of ``label``.

    The base row of a class has a null term.
    """
    if laplace_vocabulary is None:
        per_token, seen, weight = F.col("log_tokens"), F.col("n") > 1, F.log10("n")
    else:
        per_token = F.log10(F.col("n_tokens") + F.lit(laplace_vocabulary))
        seen, weight = F.col("n") > 0, F.log10(F.col("n") + 1)
    base = model.class_table().select(
        F.lit(None).cast("string").alias("term"), "label", F.col("log_prior").alias("a"), (-per_token).alias("b")
    )
    terms = model.term_counts.where(seen & F.col("term").isNotNull()).select("term", "label", F.lit(0.0).alias("a"), weight.alias("b"))
    # Terms of a class without documents have no base row and must not score.
    return base.unionByName(terms.join(model.doc_counts.select("label"), "label", "left_semi").select(*base.columns))


def _side_by_side(lookup: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """A score lookup with the weights of up to ``CLASSES_PER_ROW`` classes in one row.

    Returns the terms (group, term, part and the weight columns), the classes of each group and part (a list of
    label, slot and the constant ``a``), and the names of the weight columns. Terms are written as by
    :func:`doc_token_rows`.
    """
    names = class_ranks(lookup.where("term is null"))
    count, size = table_size(names)
    width = max(1, min(count, CLASSES_PER_ROW))
    rank = F.col("rank")
    placed = lookup.join(F.broadcast(names) if size <= BROADCAST_BYTES else names, "label").select(
        *group, _term_key(F.col("term")).alias("term"), "label", "a", "b", F.floor(rank / width).cast("int").alias("part"), (rank % width).alias("slot")
    )
    weights = [f"b{i}" for i in range(width)]
    sums = [F.sum(F.when(F.col("slot") == i, F.col("b")).otherwise(0.0)).alias(w) for i, w in enumerate(weights)]
    classes = placed.where("term = ''").groupBy(*group, "part").agg(F.collect_list(F.struct("label", "slot", "a")).alias("classes"))
    return placed.groupBy(*group, "term", "part").agg(*sums), classes, weights


def sum_scores(docs: DataFrame, ids, tokenizer: Tokenizer, lookup: DataFrame, group=(), best: int | None = None) -> DataFrame:
    """ids, label, score: the sum of ``a + tf * b`` over a document's rows, for every class.

    ``lookup`` is laid out as by :func:`score_lookup`. With ``group``, columns of both tables and of ``ids``, each
    document is scored by the lookup rows of its own group. With ``best``, for callers that want a document's so
    many best classes, most of the others are left out before they become rows.
    """
    ids, group = list(ids), list(group)
    terms, classes, weights = _side_by_side(lookup, group)
    if fits_broadcast(terms):
        rows = doc_token_rows(docs, ids, tokenizer).join(F.broadcast(terms), ["term", *group])
        sums = rows.groupBy(*ids, "part").agg(*[F.sum(F.col("tf") * F.col(w)).alias(w) for w in weights])
        packed = sums.select(*ids, "part", F.array(*weights).alias("sums"))
        score = lambda c: c.a + F.get("sums", c.slot)
        rows = with_classes(packed, ids, classes, [*group, "part"])
        if best is None:
            return rows.select(*ids, F.inline(F.transform("classes", lambda c: F.struct(c.label.alias("label"), score(c).alias("score")))))
        ranked = lambda c: F.struct((-F.round(score(c), 6)).alias("key"), c.label.alias("label"), score(c).alias("score"))
        return rows.select(*ids, F.inline(F.slice(F.array_sort(F.transform("classes", ranked)), 1, best))).drop("key")
    # One lookup row per term holds its classes, so each distinct term of a document is sent twice:
    # to its lookup row, and from there, with the classes still packed, to the document's total.
    lengths = docs.select(*ids, F.size(tokenizer.kept(F.col("text"))).alias("length"))
    classes = lookup.where("term is null").drop("term")
    total = F.struct("label", (F.col("a") + F.col("length") * F.col("b")).alias("b"))
    base = with_classes(lengths, ids, classes, group).select(*ids, F.lit(1).cast("bigint").alias("tf"), F.array(total).alias("parts"))
    terms = lookup.where("term is not null").groupBy(*group, "term").agg(F.collect_list(F.struct("label", "b")).alias("parts"))
    met = doc_term_frequencies(docs, ids, tokenizer).join(terms.hint("shuffle_hash"), [*group, "term"])
    parts = base.unionByName(met.select(*base.columns)).repartition(*ids)
    return (
        parts.select(*ids, "tf", F.inline("parts"))
        .groupBy(*ids, "label")
        .agg(F.sum(F.col("tf") * F.col("b")).alias("score"))
    )


def class_scores(
    model: NaiveBayesModel, docs: DataFrame, ids=("doc_id",), laplace_vocabulary: int | None = None, best: int | None = None
) -> DataFrame:
    """ids, label, score for every document and every class of the model, or at least its ``best`` classes."""
    return sum_scores(docs, ids, model.tokenizer, score_lookup(model, laplace_vocabulary), best=best)


def _rank_key() -> Column:
    return F.round(F.col("score"), 6)


def class_ranks(classes: DataFrame) -> DataFrame:
    """label, rank: each class's 0-based position in binary label order (a window over classes only)."""
    return classes.select("label").distinct().withColumn("rank", F.row_number().over(Window.orderBy("label")) - 1)


def predict(scores: DataFrame, ids=("doc_id",), ranks: DataFrame | None = None) -> DataFrame:
    """ids, predicted, score: the best class per document.

    Ties go to the higher score rounded to 6 places, then the smaller label in binary order.
    With ``ranks`` (from :func:`class_ranks`) that order is one exact decimal number,
    ``micro-rounded score * K + (K - 1 - rank)``, so ``max_by`` over numeric columns picks the
    winner in a hash aggregate. Without it, the smallest (negated rounded score, label) struct
    is kept, which Spark aggregates by sorting.
    """
    ids = list(ids)
    if ranks is None:
        best = F.min(F.struct((-_rank_key()).alias("k"), F.col("label"), F.col("score")))
        return scores.groupBy(*ids).agg(best.alias("best")).select(
            *ids, F.col("best.label").alias("predicted"), F.col("best.score").alias("score")
        )
    k, size = table_size(ranks)
    ranks = F.broadcast(ranks) if size <= BROADCAST_BYTES else ranks
    micro = F.round(_rank_key() * F.lit(1_000_000.0)).cast("decimal(38,0)")
    order = (micro * F.lit(k) + (F.lit(k - 1) - F.col("rank"))).cast("decimal(38,0)")
    best = scores.join(ranks, "label").groupBy(*ids).agg(
        F.max_by("rank", order).alias("rank"), F.max_by("score", order).alias("score")
    )
    names = ranks.select(F.col("label").alias("predicted"), "rank")
    return best.join(names, "rank").select(*ids, "predicted", "score")


def top_two(scores: DataFrame, ids=("doc_id",)) -> DataFrame:
    """ids, predicted, score, runner_up, runner_up_score (runner-up null when only one class)."""
    ids = list(ids)
    w = Window.partitionBy(*ids).orderBy(_rank_key().desc(), F.col("label"))
    ranked = scores.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 2)
    return ranked.groupBy(*ids).agg(
        F.max(F.when(F.col("r") == 1, F.col("label"))).alias("predicted"),
        F.max(F.when(F.col("r") == 1, F.col("score"))).alias("score"),
        F.max(F.when(F.col("r") == 2, F.col("label"))).alias("runner_up"),
        F.max(F.when(F.col("r") == 2, F.col("score"))).alias("runner_up_score"),
    )


def score_margin(scores: DataFrame, ids=("doc_id",)) -> DataFrame:
    """ids, predicted, runner_up, margin = best score minus runner-up score, 0 for a tie up to rounding."""
    t = top_two(scores, ids)
    margin = F.col("score") - F.col("runner_up_score")
    return t.select(*ids, "predicted", "runner_up", F.when(margin < 0, 0.0).otherwise(margin).alias("margin"))


def term_likelihoods(term_counts: DataFrame, token_totals: DataFrame) -> DataFrame:
    """label, term, likelihood = n / T(c) for every seen pair."""
    totals = small_broadcast(token_totals)
    return term_counts.join(totals, "label").select(
        "label", "term", (F.col("n") / F.col("n_tokens")).alias("likelihood")
    )


def token_likelihoods(model: NaiveBayesModel, docs: DataFrame, ids=("doc_id",)) -> DataFrame:
    """ids, label, term, tf, seen, log_likelihood for every distinct document term and class."""
    ids = list(ids)
    # The values of a term are the same in every document: they are worked out once, with all classes in one row.
    classes = small_broadcast(model.class_table().select("label", "log_tokens"))
    counts = model.term_counts.select("label", "term", "n")
    pairs = counts.select("term").distinct().crossJoin(classes).join(counts, ["label", "term"], "left")
    seen = F.struct("label", F.col("n").isNotNull().alias("seen"), (F.log10(F.coalesce("n", F.lit(1))) - F.col("log_tokens")).alias("log_likelihood"))
    known = pairs.groupBy("term").agg(F.collect_list(seen).alias("values"))
    known = F.broadcast(known) if fits_broadcast(pairs) else known.hint("shuffle_hash")
    unseen = F.struct("label", F.lit(False).alias("seen"), (-F.col("log_tokens")).alias("log_likelihood"))
    others = classes.agg(F.collect_list(unseen).alias("others"))  # one row
    rows = doc_term_frequencies(docs, ids, model.tokenizer).join(known, "term", "left").crossJoin(F.broadcast(others))
    values = rows.select(*ids, "term", "tf", F.inline(F.coalesce("values", "others")))
    return values.select(*ids, "label", "term", "tf", "seen", "log_likelihood")


def explain_prediction(model: NaiveBayesModel, docs: DataFrame, scores: DataFrame, top: int = 5) -> DataFrame:
    """doc_id, rank, term, tf, contribution: the terms that most favour the winner over the runner-up.

    contribution = tf * (log-likelihood under the predicted class - under the runner-up).
    """
    pairs = top_two(scores).where(F.col("runner_up").isNotNull()).select("doc_id", "predicted", "runner_up")
    rows = doc_term_frequencies(docs, ["doc_id"], model.tokenizer)
    classes = small_broadcast(model.class_table().select("label", "log_tokens"))
    counts = lookup_side(model.term_counts.select("label", "term", "n"))
    p = counts.select(F.col("label").alias("predicted"), "term", F.col("n").alias("n_p"))
    r = counts.select(F.col("label").alias("runner_up"), "term", F.col("n").alias("n_r"))
    cp = classes.select(F.col("label").alias("predicted"), F.col("log_tokens").alias("lt_p"))
    cr = classes.select(F.col("label").alias("runner_up"), F.col("log_tokens").alias("lt_r"))
    joined = (
        rows.join(pairs, "doc_id")
        .join(p, ["predicted", "term"], "left")
        .join(r, ["runner_up", "term"], "left")
        .join(cp, "predicted")
        .join(cr, "runner_up")
    )
    ll_p = F.log10(F.coalesce("n_p", F.lit(1))) - F.col("lt_p")
    ll_r = F.log10(F.coalesce("n_r", F.lit(1))) - F.col("lt_r")
    contrib = joined.select("doc_id", "term", "tf", (F.col("tf") * (ll_p - ll_r)).alias("contribution"))
    w = Window.partitionBy("doc_id").orderBy(F.col("contribution").desc(), F.col("term"))
    return (
        contrib.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("doc_id", "rank", "term", "tf", "contribution")
    )
