"""Grouping spelling variants: words that one inserted, deleted or replaced character turns into each other.

A word is cut into its first and its last half. A single edit spares at least one of the two, and moves it by
at most one place. So each word is looked up by its two halves among all pieces of other words that have the
same length and lie within one place of it, and only what is found is compared character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.plans.workspace import checkpoint_root

#: Runs of Latin letters, accented ones of Western European languages included.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every run of letters as a row in the column ``word``, A-Z in lower case; other columns but the text stay.

    Null texts and texts without letters give no rows. An existing column ``word`` is replaced.
    """
    lower = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    found = F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word")
    return docs.select(*(c for c in docs.columns if c not in (text, "word")), found)


def _piece(word: Column, start: Column, length: Column) -> Column:
    return F.substring(word, start + 1, length)


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by exactly one edit: word, near, near_n.

    Each pair comes in both directions. Words need at least two characters, and each one row.
    """
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    halves = F.array(F.lit(0), size - half)
    chunks = (
        counted.select("word", size.alias("length"), half.alias("half"), F.explode(halves).alias("start"))
        .withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        .select("word", "length", "shift", (F.col("start") + F.col("shift")).alias("at"), _piece(F.col("word"), F.col("start"), F.col("half")).alias("piece"))
        .where("at >= 0")
    )
    # Pieces as long as the halves of words that are one shorter, as long, or one longer.
    grams = (
        counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"), size.alias("own"), F.explode(F.array(size - 1, size, size + 1)).alias("length"))
        .withColumn("half", F.floor(F.col("length") / 2).cast("int"))
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("own") - F.col("half"))))
        .select("near", "near_n", "own", "length", "at", _piece(F.col("near"), F.col("at"), F.col("half")).alias("piece"))
    )
    # What lies after the edit moves by as much as the length changes; what lies before it stays.
    moved = (F.col("shift") == 0) | (F.col("shift") == F.col("own") - chunks["length"])
    same = (chunks["length"] == grams["length"]) & (chunks["at"] == grams["at"]) & (chunks["piece"] == grams["piece"])
    one_edit = F.levenshtein(F.col("word"), F.col("near"), 1) == 1
    return chunks.join(grams, same & moved & one_edit).select("word", "near", "near_n").distinct()


def last_forms(links: DataFrame) -> DataFrame:
    """Follows ``form`` from each ``word`` to the last one: word, root. The links must not run in a circle.

    Each round doubles the length of the way that is known.
    """
    roots = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = joined.checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5) -> DataFrame:
    """Each distinct ``word`` with its commoner form: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence; null words and other columns are ignored. Words with fewer than
    ``least_length`` characters (at least 2) or ``least_count`` occurrences take no part. The form is the most
    frequent word one edit away (of equal ones the smallest), if it is ``factor`` times as frequent as the word
    itself; the root is the last form reached in this way, or the word itself.
    """
    if least_length < 2 or factor < 2:
        raise ValueError("words need two characters, and forms must be commoner than their variants")
    checkpoint_root(words.sparkSession)
    long = words.where(F.length("word") >= least_length)
    counted = long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left")
    commoner = -F.col("best.order") >= factor * F.col("n")
    found = joined.select(
        "word",
        F.when(commoner, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(commoner, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
